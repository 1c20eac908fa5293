"""The ledger's tasks stay small however long the stock history is."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockroom.operators import ledger
from stockroom.plans import stock


def test_more_history_means_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(ledger, "ROWS_PER_TASK", 1000, raising=False)
    history = spark.range(50_000).select(
        (F.col("id") % 5).cast("string").alias("outlet_id"),
        F.lit("SALE").alias("status"),
        (F.col("id") % 5000).cast("string").alias("product_id"),
        F.timestamp_seconds("id").alias("received_at"),
        F.lit(-1).cast("decimal(26,12)").alias("units"),
    )
    rows = stock.ledger_steps(history).groupBy(F.spark_partition_id()).count()
    assert rows.agg(F.max("count"), F.sum("count")).first()[1] == 50_000
    assert rows.agg(F.max("count")).first()[0] < 2500
