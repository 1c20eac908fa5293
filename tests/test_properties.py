"""Properties: loads are idempotent, repeated snapshots log nothing, results ignore partitioning."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom.operators.ledger import replay_ledger
from stockroom.plans import raw_load, warehouse
from stockroom.schemas import PRODUCTS, SALES
from stockroom.sources.landing import read_landed


def rendered(df):
    doc = F.to_json(F.struct(*sorted(df.columns)), {"ignoreNullFields": "false"}).alias("j")
    return Counter(r.j for r in df.select(doc).collect())


def test_upsert_applied_twice_changes_nothing(spark, data_root):
    landed = read_landed(spark, os.path.join(data_root, "odd"), SALES)
    once = raw_load.load_upsert(landed, SALES)
    twice = raw_load.load_upsert(landed, SALES, stored=once)
    assert rendered(twice) == rendered(once)


def test_repeated_snapshot_logs_only_unmatchable_rows(spark, data_root):
    landed = read_landed(spark, os.path.join(data_root, "odd"), PRODUCTS)
    last = landed.select(F.max("run_id")).scalar()
    again = landed.where(F.col("run_id") == last).select(
        *[
            (F.col("run_id") + 1).alias("run_id") if c == "run_id"
            else (F.col("fetched_at") + F.expr("INTERVAL 1 DAY")).alias("fetched_at") if c == "fetched_at"
            else F.col(c)
            for c in landed.columns
        ]
    )

    def log_of(rows):
        first = warehouse.first_arrival_per_run(raw_load.valid_ids(rows))
        snaps = warehouse.inventory_snapshot(first.withColumn("asof_time", F.col("fetched_at")), extra=("run_id",))
        return warehouse.inventory_change_log(snaps)

    base = log_of(landed)
    grown = log_of(landed.unionByName(again))
    added = grown.where(F.col("run_id") == last + 1)
    # Only rows that can never match (NULL outlet or count) and keys repeated
    # within one product's inventory list are logged again.
    unmatched = added.where(F.col("outlet_id").isNotNull() & F.col("ats").isNotNull())
    repeated = (
        log_of(landed.where(F.col("run_id") == last))
        .where(F.col("outlet_id").isNotNull())
        .groupBy("product_id", "outlet_id")
        .count()
        .where("count > 1")
    )
    assert unmatched.join(repeated, ["product_id", "outlet_id"], "left_anti").count() == 0
    assert base.count() + added.count() == grown.count()


def test_ledger_ignores_partitioning_and_row_order(spark):
    rng = random.Random(11)
    t0 = datetime(2026, 3, 1)
    rows = []
    for key in range(40):
        for _ in range(rng.randint(1, 30)):
            rows.append(
                (
                    f"o{key % 5}",
                    rng.choice(["RECEIVED", "SALE", "STOCKTAKE_COMPLETE"]),
                    f"p{key}",
                    t0 + timedelta(hours=rng.randint(0, 50)),
                    Decimal(rng.choice(["-1.5", "2", "-0.5", "3.25", "-4"])),
                )
            )
    ddl = "outlet_id STRING, status STRING, product_id STRING, received_at TIMESTAMP, units DECIMAL(26,12)"
    from stockroom.plans.stock import ledger_steps

    a = replay_ledger(ledger_steps(spark.createDataFrame(rows, ddl).repartition(1)))
    rng.shuffle(rows)
    b = replay_ledger(ledger_steps(spark.createDataFrame(rows, ddl).repartition(7)))
    assert rendered(a) == rendered(b)


def test_raw_ingest_rerun_is_idempotent(spark, data_root, tmp_path):
    from stockroom import jobs
    from stockroom.sources.store import TableStore

    folder = os.path.join(data_root, "odd")
    root = str(tmp_path / "store")
    first = rendered(jobs.ingest_all_raw(spark, folder, root))
    tables = {t: rendered(TableStore(spark, root).read(f"raw/{t}")) for t in ("raw_register_sales", "raw_products")}
    assert rendered(jobs.ingest_all_raw(spark, folder, root)) == first
    again = {t: rendered(TableStore(spark, root).read(f"raw/{t}")) for t in tables}
    assert again == tables


def test_refresh_after_new_runs_matches_a_fresh_build(spark, data_root, tmp_path):
    from stockroom.plans.refresh import Refresh

    folder = os.path.join(data_root, "odd")
    root = str(tmp_path / "store")
    early = Refresh(spark, folder, root, max_run=202604290530)
    early.ledger.count()
    later = Refresh(spark, folder, root)
    fresh = Refresh(spark, folder, str(tmp_path / "fresh"))
    assert rendered(later.ledger) == rendered(fresh.ledger)
    assert rendered(later.registers) == rendered(fresh.registers)
