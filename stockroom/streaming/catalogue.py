"""Catalogue snapshots as a stream of extract runs, maintaining the inventory change log.

Each run of ``raw_products`` is reduced as the raw load reduces it (first
arrival of each accepted id), turned into inventory rows stamped with the
run's fetch time, and compared with the log as it stood before the run.
The log is a run-partitioned table; the state a batch needs is, per
product and outlet, the rows logged at that key's latest logged time by
earlier runs, which each batch also stores as a table named by its last
run.  Those rows are put in front of the batch's snapshots and the same
change-log fold as the batch job runs over them, so several runs in one
batch apply in run order, and replaying a batch after a crash rewrites the same
rows.  All landed snapshots are kept: a run that lands after later ones, or
in parts, is folded again together with every run after it.  Rows count as
applied once the log and the state that hold them are written.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.plans import raw_load, warehouse
from stockroom.schemas import ARRIVAL_ORDER, PRODUCTS
from stockroom.sources.store import TableStore, list_dirs, path_exists
from stockroom.streaming.source import LandedRuns, drain, run_stream

LOG = "inventory_log"
STATE = "latest_state"
APPLIED = "applied"
APPLIED_DDL = "run_id BIGINT, page INT, pos INT"
LOG_DDL = warehouse.INVENTORY_LOG_DDL + ", run_id BIGINT"
LOG_COLUMNS = ["product_id", "outlet_id", "ats", "reorder_point", "restock_level", "asof_time"]


class InventoryLogStream:
    """The inventory change log kept current as catalogue runs land."""

    def __init__(self, spark: SparkSession, store_root: str):
        self.spark = spark
        self.store = TableStore(spark, store_root)
        self.landed = LandedRuns(self.store, PRODUCTS)

    def run(self, runs_dir: str) -> None:
        drain(run_stream(self.spark, runs_dir, PRODUCTS), self.handle, self.store.path("_progress"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        runs = self.landed.add(batch, batch_id)
        if not runs:
            return
        run0, through = runs[0], max(self.landed.runs())
        since = self.landed.rows().where(F.col("run_id") >= F.lit(run0))
        first = warehouse.first_arrival_per_run(raw_load.valid_ids(since))
        snapshots = warehouse.inventory_snapshot(
            first.withColumn("asof_time", F.col("fetched_at")), extra=("run_id",)
        )
        state = self._state_before(run0, in_order=through == runs[-1])
        cols = LOG_COLUMNS + ["run_id"]
        log = warehouse.inventory_change_log(state.select(cols).unionByName(snapshots.select(cols)))
        added = log.where(F.col("run_id") >= F.lit(run0))
        # A row without a product for each run: a run that logs nothing any more is overwritten too.
        marks = since.select("run_id").distinct()
        self.store.write_unit(LOG, added.unionByName(marks, allowMissingColumns=True), "run_id")
        logged = self.table().where(F.col("run_id") >= F.lit(run0))
        latest = _latest(state.select(cols).unionByName(logged.select(cols)))
        self.store.replace(f"{STATE}/{through}", latest)
        self.store.write_unit(APPLIED, since.select(*ARRIVAL_ORDER), "run_id")

    def _state_before(self, run: int, in_order: bool) -> DataFrame:
        """Per product and outlet, the rows logged at its latest logged time before ``run``.

        Each batch stores this state under the last run it applied; the
        newest stored state before ``run`` is read, so a batch reads one
        snapshot's worth of rows rather than the whole log.  For a late run
        the log itself is read, as stored states may miss other late runs.
        """
        runs = [int(d) for d in list_dirs(self.spark, self.store.path(STATE)) if d.isdigit()]
        earlier = [r for r in runs if r < run and self.store.exists(f"{STATE}/{r}")]
        if earlier and in_order:
            return self.store.read(f"{STATE}/{max(earlier)}", LOG_DDL)
        return _latest(self.table().where(F.col("run_id") < F.lit(run)))

    def apply_new_runs(self, landed: DataFrame) -> None:
        """Apply the landed catalogue rows that aren't applied yet, late ones included.

        Rows that a failed call left unapplied are among them.  They are kept
        under a batch number of their own, beside what came before.
        """
        applied = self.store.read_units(APPLIED, APPLIED_DDL).alias("applied")
        same = [landed[c].eqNullSafe(F.col(f"applied.{c}")) for c in ARRIVAL_ORDER]
        self.handle(landed.join(applied, same, "left_anti"), time.time_ns())

    def table(self) -> DataFrame:
        """The log with the run that appended each row."""
        if not path_exists(self.spark, self.store.path(LOG)):
            return self.spark.createDataFrame([], LOG_DDL)
        return self.store.read_units(LOG, LOG_DDL).where(F.col("product_id").isNotNull())

    def log(self) -> DataFrame:
        return self.table().select(*LOG_COLUMNS)


def _latest(log: DataFrame) -> DataFrame:
    """Rows at each product and outlet's latest logged time; NULL outlets never match, so none."""
    keyed = log.where(F.col("outlet_id").isNotNull() & F.col("asof_time").isNotNull())
    latest_t = F.max("asof_time").over(Window.partitionBy("product_id", "outlet_id"))
    return keyed.withColumn("_t", latest_t).where(F.col("asof_time") == F.col("_t")).drop("_t")
