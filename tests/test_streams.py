"""Stream jobs: runs applied in steps, batches replayed, results equal to the batch jobs."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockroom.plans import raw_load
from stockroom.plans.landing_audit import late_arrivals
from stockroom.plans.refresh import Refresh
from stockroom.schemas import PRODUCTS, SALES
from stockroom.sources.landing import read_landed
from stockroom.streaming import sales
from stockroom.streaming.catalogue import InventoryLogStream
from stockroom.streaming.sales import SalesStream


@pytest.fixture(autouse=True)
def fold_at_every_compaction(monkeypatch):
    """Let ``compact()`` fold few versions too, so that the tests read base tables."""
    monkeypatch.setattr(sales, "VERSIONS_STORED", 0)


def rendered(df):
    doc = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("j")
    return Counter(r.j for r in df.select(doc).collect())


def land(landed, runs, target):
    (
        landed.where(F.col("run_id").isin(runs))
        .withColumn("landing_run", F.col("run_id"))
        .write.mode("append")
        .partitionBy("landing_run")
        .parquet(target)
    )


def test_sales_stream_survives_restarts_replays_and_compaction(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    landed = read_landed(spark, folder, SALES)
    runs = sorted(r.run_id for r in landed.select("run_id").distinct().collect())
    batch_tables = Refresh(spark, folder, str(tmp_path / "batch"))
    stream = SalesStream(
        spark, str(tmp_path / "stream"), registers=batch_tables.registers, outputs=("hourly", "late")
    )
    want_lines = batch_tables.sales_lines
    target = str(tmp_path / "landing")
    for n, start in enumerate(range(0, len(runs), 7)):
        land(landed, runs[start : start + 7], target)
        stream.run(target)
        if n in (1, 2):
            stream.compact()

    want_raw = raw_load.as_documents(batch_tables.raw(SALES), SALES)
    assert rendered(stream.raw_documents()) == rendered(want_raw)
    assert rendered(stream.hourly_sales()) == rendered(batch_tables.hourly_sales)
    assert rendered(stream.sales_lines()) == rendered(want_lines)

    # Replaying the last run's batch, as after a crash before its progress
    # was recorded, changes nothing.
    last = landed.where(F.col("run_id") == runs[-1])
    before = (rendered(stream.raw_documents()), rendered(stream.hourly_sales()), rendered(stream.late_report()))
    stream.handle(last, 999)
    after = (rendered(stream.raw_documents()), rendered(stream.hourly_sales()), rendered(stream.late_report()))
    assert after == before


def test_inventory_log_stream_equals_batch_log(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    landed = read_landed(spark, folder, PRODUCTS)
    runs = sorted(r.run_id for r in landed.select("run_id").distinct().collect())
    stream = InventoryLogStream(spark, str(tmp_path / "stream"))
    target = str(tmp_path / "landing")
    for run in runs:
        land(landed, [run], target)
        stream.run(target)
    want = Refresh(spark, folder, str(tmp_path / "batch")).inventory_log.drop("run_id")
    assert rendered(stream.log()) == rendered(want)
    stream.handle(landed.where(F.col("run_id") == runs[-1]), 999)
    assert rendered(stream.log()) == rendered(want)


def test_sales_stream_takes_late_and_split_runs(spark, data_root, tmp_path):
    landed = read_landed(spark, os.path.join(data_root, "odd"), SALES)
    batch_tables = Refresh(spark, os.path.join(data_root, "odd"), str(tmp_path / "batch"))
    runs = sorted(r.run_id for r in landed.select("run_id").distinct().collect())
    late, split = runs[2], runs[4]
    stream = SalesStream(
        spark, str(tmp_path / "stream"), registers=batch_tables.registers, outputs=("hourly", "late")
    )
    first_part = (F.col("run_id") == split) & (F.col("pos") % 2 == 0)
    stream.handle(landed.where(~F.col("run_id").isin(late, split) | first_part), 0)
    stream.compact()
    stream.handle(landed.where(F.col("run_id") == late), 1)
    stream.compact()
    stream.handle(landed.where((F.col("run_id") == split) & (F.col("pos") % 2 == 1)), 2)
    want = raw_load.as_documents(batch_tables.raw(SALES), SALES)
    assert rendered(stream.raw_documents()) == rendered(want)
    assert rendered(stream.sales_lines()) == rendered(batch_tables.sales_lines)
    assert rendered(stream.hourly_sales()) == rendered(batch_tables.hourly_sales)
    assert rendered(stream.late_report()) == rendered(late_arrivals(landed))


def test_inventory_log_takes_late_and_split_runs(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    landed = read_landed(spark, folder, PRODUCTS)
    runs = sorted(r.run_id for r in landed.select("run_id").distinct().collect())
    stream = InventoryLogStream(spark, str(tmp_path / "stream"))
    even = F.col("pos") % 2 == 0
    stream.apply_new_runs(landed.where(~F.col("run_id").isin(runs[1], runs[3], runs[5])))
    stream.apply_new_runs(landed.where(F.col("run_id") != runs[1]).where((F.col("run_id") != runs[5]) | even))
    stream.apply_new_runs(landed.where(F.col("run_id") == runs[1]))
    stream.handle(landed.where((F.col("run_id") == runs[5]) & ~even), 1)
    want = Refresh(spark, folder, str(tmp_path / "batch")).inventory_log.drop("run_id")
    assert rendered(stream.log()) == rendered(want)


def test_inventory_log_applies_the_rest_of_a_run_and_what_a_failure_left(spark, data_root, tmp_path, monkeypatch):
    folder = os.path.join(data_root, "odd")
    landed = read_landed(spark, folder, PRODUCTS)
    runs = sorted(r.run_id for r in landed.select("run_id").distinct().collect())
    stream = InventoryLogStream(spark, str(tmp_path / "stream"))
    before = landed.where(F.col("run_id") <= runs[2])
    stream.apply_new_runs(before.where((F.col("run_id") != runs[2]) | (F.col("pos") % 2 == 0)))
    stream.apply_new_runs(before)

    def fail(*_):
        raise OSError("made up for the test")

    for step in ("write_unit", "replace"):
        with monkeypatch.context() as patch:
            patch.setattr(stream.store, step, fail)
            with pytest.raises(OSError):
                stream.apply_new_runs(landed)
    stream.apply_new_runs(landed)
    want = Refresh(spark, folder, str(tmp_path / "batch")).inventory_log.drop("run_id")
    assert rendered(stream.log()) == rendered(want)
