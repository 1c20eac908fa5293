"""Queries without reference SQL, checked against plain Python on rows the tests build."""

from __future__ import annotations

import math
import os
from datetime import timezone

import duckdb
import pytest
from pyspark.sql import functions as F
from stockroom.operators.components import connected_components
from stockroom.plans import sales_reports
from stockroom.schemas import ENTITIES
from stockroom.sql import reference_sql


def test_components_match_union_find(spark):
    # Made-up records: emails and phones chain a, b, c together; d stands alone.
    rows = [("a", "x@m"), ("b", "x@m"), ("b", "555"), ("c", "555"), ("d", None), ("e", "y@m"), ("f", "y@m")]
    nodes = spark.createDataFrame([(n,) for n in "abcdef"], "node STRING")
    edges = spark.createDataFrame(rows, "node STRING, key STRING")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "e"}


def test_long_chain_converges(spark):
    n = 40
    edges = [(f"n{i:03d}", f"k{i}") for i in range(n)] + [(f"n{i + 1:03d}", f"k{i}") for i in range(n - 1)]
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)], "node STRING")
    got = connected_components(nodes, spark.createDataFrame(edges, "node STRING, key STRING")).collect()
    assert {r.component for r in got} == {"n000"}


def _ledger_rows(folder: str, max_run: int | None) -> dict:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cut = "" if max_run is None else f" WHERE run_id <= {max_run}"
    for table in ENTITIES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet'){cut}")
    rows = con.execute(reference_sql("ats_ledger")).fetchall()
    return {
        (o, p, t.astimezone(timezone.utc).replace(tzinfo=None) if t.tzinfo else t): a
        for o, p, a, t in rows
        if o is not None and p is not None and t is not None
    }


def test_approximate_sketches_stay_in_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    from stockroom.plans.refresh import Refresh
    from stockroom.plans.stock import sales_with_outlet
    from stockroom.session import new_store_root

    r = Refresh(spark, folder, new_store_root(spark, "approx-test"))
    at_outlet = sales_with_outlet(r.sales_lines, r.registers)

    est = sales_reports.approx_distinct_customers_daily(at_outlet)
    exact = (
        at_outlet.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("register_outlet_id").alias("outlet_id"), F.to_date("sale_date").alias("sale_day"))
        .agg(F.countDistinct("customer_id").alias("n"))
    )
    key = ["outlet_id", "sale_day"]
    joined = est.alias("e").join(exact.alias("x"), [F.col(f"e.{k}").eqNullSafe(F.col(f"x.{k}")) for k in key], "full")
    for row in joined.collect():
        assert row.customers is not None and row.n is not None
        assert abs(row.customers - row.n) <= 0.05 * row.n

    q = sales_reports.approx_basket_value_quantiles(at_outlet).collect()
    orders = (
        at_outlet.groupBy(F.col("register_outlet_id").alias("outlet_id"), "order_id")
        .agg(F.sum("price_total").alias("v"))
        .where(F.col("v").isNotNull())
    )
    values: dict = {}
    for row in orders.collect():
        values.setdefault(row.outlet_id, []).append(row.v)
    assert {row.outlet_id for row in q} == set(values)
    for row in q:
        vs = sorted(values[row.outlet_id])
        n = len(vs)
        assert row.orders == n
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)

    hh = {r.product_id: r.lines_estimate for r in sales_reports.heavy_hitter_products(r.sales_lines).collect()}
    counts = {x.product_id: x.n for x in r.sales_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for p, n in counts.items():
        if n >= 0.01 * total:
            assert p in hh and abs(hh[p] - n) <= 0.001 * total
        if n < 0.009 * total:
            assert p not in hh


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    n = 300
    edges = [(f"n{i:04d}", f"k{i}") for i in range(n)] + [(f"n{i + 1:04d}", f"k{i}") for i in range(n - 1)]
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)], "node STRING")
    edges = spark.createDataFrame(edges, "node STRING, key STRING")
    frame, kept = type(nodes), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self: kept.append(1) or checkpoint(self))
    got = connected_components(nodes, edges).collect()
    assert {r.component for r in got} == {"n0000"} and len(got) == n
    # Links and first labels are kept once, then labels once a round; a chain halves each round.
    assert len(kept) - 2 <= 2 * n.bit_length()


@pytest.mark.parametrize("last_day, first_forecast", [("2026-03-29", "2026-03-30"), ("2026-03-31", "2026-03-30")])
def test_forecast_follows_the_trend_of_finished_weeks(spark, last_day, first_forecast):
    weeks = ["2026-03-02", "2026-03-09", "2026-03-16", "2026-03-23"]
    rows = [("o", "p", day, 10 * (k + 1)) for k, day in enumerate(weeks)] + [("o", "q", last_day, 1)]
    lines = spark.createDataFrame(rows, "register_outlet_id string, product_id string, sale_date string, quantity int")
    lines = lines.withColumn("sale_date", F.col("sale_date").cast("timestamp"))
    found = sales_reports.demand_forecast(lines, horizon_weeks=2).where("product_id = 'p'").orderBy("weeks_ahead")
    got = [(str(r.week_start), round(r.forecast_units, 6)) for r in found.collect()]
    assert got == [(first_forecast, 50.0), ("2026-04-06", 60.0)]
