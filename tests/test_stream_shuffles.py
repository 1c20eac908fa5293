"""The sales stream moves each sale document between tasks once a batch."""

from __future__ import annotations

import os

from stockroom.plans import raw_load, warehouse
from stockroom.schemas import SALES
from stockroom.sources.landing import read_landed
from stockroom.streaming import sales
from stockroom.streaming.sales import SalesStream


def test_lines_are_built_without_shuffling_documents_again(spark, data_root, scratch_dir, monkeypatch):
    plans, build = [], warehouse.build_sales_lines

    def watched(raw, *args, **options):
        plans.append(raw._jdf.queryExecution().executedPlan().toString())
        return build(raw, *args, **options)

    batch = read_landed(spark, os.path.join(data_root, "odd"), SALES).where("run_id < 202603100000")
    stream = SalesStream(spark, scratch_dir, outputs=("lines",))
    monkeypatch.setattr(warehouse, "build_sales_lines", watched)
    stream.handle(batch, 0)
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_documents_stay_in_place_unless_their_id_repeats_in_a_run(spark, data_root, scratch_dir):
    batch = read_landed(spark, os.path.join(data_root, "odd"), SALES)
    kept = SalesStream(spark, scratch_dir)._last_per_run(batch)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti, BuildRight" in plan
    assert kept.count() == batch.where("length(id) <= 100").select("run_id", "id").distinct().count()


def test_compaction_waits_until_replaced_versions_prevail(spark, data_root, scratch_dir, monkeypatch):
    landed = read_landed(spark, os.path.join(data_root, "odd"), SALES)
    stream = SalesStream(spark, scratch_dir)
    stream.handle(landed, 0)
    before = stream.winners().count()
    monkeypatch.setattr(sales, "VERSIONS_STORED", 1000, raising=False)
    stream.compact()
    assert stream._through_run() is None
    monkeypatch.setattr(sales, "VERSIONS_STORED", 1)
    stream.compact()
    assert stream._through_run() == landed.agg({"run_id": "max"}).first()[0]
    assert stream.winners().count() == stream._arrivals().count() == before


def test_late_report_reads_landed_rows_once_besides_the_seen_ids(spark, data_root, scratch_dir, monkeypatch):
    landed = read_landed(spark, os.path.join(data_root, "odd"), SALES)
    stream = SalesStream(spark, scratch_dir, outputs=("late",))
    scans, write = {}, stream.store.write_unit

    def watched(table, df, unit):
        # Below the subquery stands the other side of the join once more, which Spark runs once.
        plan = df._jdf.queryExecution().executedPlan().toString().partition("SubqueryAdaptiveBroadcast")[0]
        scans[table] = sum("FileScan" in line and "/landed]" in line for line in plan.splitlines())
        write(table, df, unit)

    monkeypatch.setattr(stream.store, "write_unit", watched)
    stream.handle(landed.where("run_id > 202603100000"), 0)
    assert (scans[sales.SEEN], scans[sales.LATE]) == (1, 1)
    # A late run takes over ids that later runs were the first to have.
    stream.handle(landed.where("run_id < 202603100000"), 1)
    rows = landed.where("id IS NOT NULL")
    first = rows.groupBy("id").agg({"run_id": "min"}).toDF("id", "run_id")
    want = {r.run_id: r["count"] for r in first.groupBy("run_id").count().collect()}
    found = {r.run_id: r.new_ids for r in stream.late_report().collect()}
    assert found == {r.run_id: want.get(r.run_id, 0) for r in rows.select("run_id").distinct().collect()}


def test_documents_are_read_once_and_each_run_keeps_one_row_an_id(spark, scratch_dir):
    # Made-up sales: a page that landed twice, an id that moved to a later page, ids that are refused.
    long = "x" * 101
    places = [("a", 1, 0), ("a", 1, 0), ("b", 1, 1), ("b", 2, 0), ("c", 2, 1), (None, 2, 2), (long, 2, 3), (long, 2, 3)]
    rows = [(id, run, page, pos) for run in (1, 2) for id, page, pos in places]
    landed = spark.createDataFrame(rows, "id STRING, run_id BIGINT, page INT, pos INT")
    landed.repartition(3).write.parquet(f"{scratch_dir}/rows")
    stream = SalesStream(spark, f"{scratch_dir}/stream")
    stream.handle(spark.read.schema(SALES.ddl).parquet(f"{scratch_dir}/rows"), 0)
    kept = stream._arrivals().select("run_id", "id", "page", "pos").collect()
    assert sorted(map(tuple, kept)) == [(run, *row) for run in (1, 2) for row in (("a", 1, 0), ("b", 2, 0), ("c", 2, 1))]
    refused = stream.quarantine().select("run_id", "page", "pos", "reason").collect()
    reasons = ((2, 2, raw_load.NULL_ID), (2, 3, raw_load.LONG_ID))
    assert sorted(map(tuple, refused)) == [(run, *row) for run in (1, 2) for row in reasons]
    plan = stream._last_per_run(stream.landed.with_copies())._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "/landed]" in line for line in plan.splitlines()) == 1
