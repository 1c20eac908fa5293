"""Physical plans: no row-at-a-time Python, no Cartesian products, pruned scans, one ledger shuffle."""

from __future__ import annotations

import os
import re
from datetime import date

import pytest

from stockroom.plans import landing_audit, raw_load, sales_reports, stock, stock_reports, warehouse
from stockroom.plans.refresh import Refresh
from stockroom.schemas import PRODUCTS, SALES
from stockroom.sources.landing import read_landed

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython")


@pytest.fixture(scope="module")
def refresh(spark, data_root, tmp_path_factory):
    return Refresh(spark, os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("plans")))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def frames(refresh):
    spark, folder = refresh.spark, refresh.landing_dir
    at = stock.sales_with_outlet(refresh.sales_lines, refresh.registers)
    first = warehouse.first_arrival_per_run(raw_load.valid_ids(read_landed(spark, folder, PRODUCTS)))
    return {
        "raw_sales": raw_load.load_raw(read_landed(spark, folder, SALES), SALES),
        "customers": refresh.customers,
        "sales_lines": refresh.sales_lines,
        "hourly_sales": refresh.hourly_sales,
        "replay": stock.replay_ledger(stock.ledger_steps(refresh.history)),
        "closing": stock.closing_stock_daily(refresh.ledger, date(2026, 3, 1), date(2026, 5, 31)),
        "turnover": stock_reports.stock_turnover_monthly(refresh.ledger, refresh.hourly_sales, date(2026, 3, 1), 3),
        "variance": stock_reports.stocktake_variance(refresh.movement_lines, refresh.ledger),
        "anomalies": sales_reports.sales_anomalies(at),
        "pairs": sales_reports.basket_pair_counts(refresh.sales_lines),
        "snapshot_diff": landing_audit.inventory_snapshot_diff(first),
    }


def test_no_python_rows_or_cartesian_products(refresh):
    for name, df in frames(refresh).items():
        hits = sorted(set(FORBIDDEN.findall(plan(df))))
        assert hits == [], f"{name}: {hits}"


def test_sales_line_scan_reads_only_used_columns(refresh):
    p = plan(refresh.hourly_sales)
    scans = [cols.split(",") for cols in re.findall(r"FileScan parquet \[([^\]]*)\]", p)]
    lines_scans = [{c.split("#")[0] for c in cols} for cols in scans if any("register_sale_products" in c for c in cols)]
    assert lines_scans
    for cols in lines_scans:
        assert cols <= {"register_id", "sale_date", "register_sale_payments", "register_sale_products"}


def test_replay_shuffles_once_per_branch(refresh):
    p = plan(stock.replay_ledger(stock.ledger_steps(refresh.history)))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)
    # One exchange on (outlet, product) feeds the window replay, the per-key
    # fold reads the same subtree, and the unanchored steps have their own.
    assert len(exchanges) <= 3
    assert all("outlet_id" in e and "product_id" in e for e in exchanges)
    assert "Exchange" not in p.split("Union")[0]


def test_rounding_audit_joins_without_a_new_exchange(refresh):
    spark = refresh.spark
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(stock_reports.ledger_rounding_audit(refresh.ledger_steps, refresh.ledger))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", p)
    # One exchange for the steps (segments and grouping share it) and one for
    # the ledger's last balance; the join reads both partitionings as they are.
    assert len(exchanges) == 2
    assert all("outlet_id" in e and "product_id" in e for e in exchanges)
    assert "SortMergeJoin" in p
