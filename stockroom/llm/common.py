"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import new_store_root

def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    What was expensive to compute is then read by every later step, and a
    lost executor costs its own tasks only, not the steps before them.
    """
    path = new_store_root(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``rows`` has; case doesn't tell columns apart."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered(documents: DataFrame) -> tuple[DataFrame, str]:
    """The documents, stored with a number of its own for each row, and that column's name.

    What is decided by that number holds for one row only, whether ids are
    missing or repeated.
    """
    row = free_name(documents, "row")
    return stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-rows"), row


def broadcast_blocks(terms: DataFrame, column: str, limit: int = 32 << 20) -> list[DataFrame]:
    """A stored table of distinct texts in blocks that are safe to broadcast.

    The table is measured first.  Up to ``limit`` bytes it is one block; a
    larger one is dealt by hash into as many blocks as it needs, each for a
    pass of its own over the other side.
    """
    total = terms.agg(F.sum(F.octet_length(column) + 64)).first()[0] or 0
    n = total // limit + 1
    dealt = F.pmod(F.xxhash64(column), F.lit(n))
    return [F.broadcast(terms.where(dealt == k) if n > 1 else terms) for k in range(n)]


def bound_batches(spark: SparkSession, rows: int = 256) -> None:
    """Hand Python workers at most ``rows`` whole texts at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
