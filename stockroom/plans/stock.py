"""Stock history, ledger steps, the ledger, and readers of the ledger.

The history puts every stock event on one time axis: receipts and
stocktakes from movement lines, transfers out of the source outlet, logged
snapshot counts (as stocktakes) and hourly sales (as negative units).
Sales are summed per hour, product and outlet first, with map-side partial
aggregation, so the per-key replay sees at most one sale step per hour no
matter how many lines a hot product has.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.values import UNITS, negate_units
from stockroom.operators.ledger import replay_ledger, spread_keys
from stockroom.rules import OUTLET_TRANSFER, RECEIVED, SALE, STOCKTAKE_COMPLETE

HISTORY_COLUMNS = ["outlet_id", "status", "product_id", "received_at", "units"]
HISTORY_DDL = (
    "outlet_id STRING, status STRING, product_id STRING, received_at TIMESTAMP, "
    "units DECIMAL(26,12)"
)


def sales_with_outlet(sales_lines: DataFrame, registers: DataFrame) -> DataFrame:
    """Sales lines joined to the register dimension on the remapped register id.

    Lines at unknown or NULL registers vanish.  The register dimension is a
    stored table of one row per till; Spark broadcasts it when its measured
    size is under the broadcast threshold and falls back to a shuffled join
    otherwise.
    """
    regs = registers.select("register_id", F.col("outlet_id").alias("_reg_outlet"))
    return sales_lines.join(regs, "register_id", "inner").withColumn(
        "register_outlet_id", F.col("_reg_outlet")
    ).drop("_reg_outlet")


def hourly_sales(sales_lines: DataFrame, registers: DataFrame) -> DataFrame:
    """Units sold per outlet, product and hour, as negative stock units."""
    joined = sales_with_outlet(
        sales_lines.select("register_id", "product_id", "sale_date", "quantity"), registers
    )
    return joined.groupBy(
        F.col("register_outlet_id").alias("outlet_id"),
        "product_id",
        F.date_trunc("hour", "sale_date").alias("hour"),
    ).agg(negate_units(F.sum("quantity")).alias("units"))


def movement_events(movement_lines: DataFrame, *extra: str) -> DataFrame:
    """Receipts, stocktakes and transfers out as history rows; ``extra`` columns are carried along."""
    done = movement_lines.where(F.col("status").isin(RECEIVED, STOCKTAKE_COMPLETE))
    arrivals = done.select(
        "outlet_id",
        "status",
        "product_id",
        F.when(F.col("status") == RECEIVED, F.col("received_at"))
        .when(F.col("status") == STOCKTAKE_COMPLETE, F.col("created_at"))
        .alias("received_at"),
        F.col("received").cast(UNITS).alias("units"),
        *extra,
    )
    transfers = done.where(
        (F.col("status") == RECEIVED) & (F.col("type") == OUTLET_TRANSFER)
    ).select(
        F.col("source_outlet_id").alias("outlet_id"),
        "status",
        "product_id",
        "received_at",
        negate_units(F.col("count").cast(UNITS)).alias("units"),
        *extra,
    )
    return arrivals.unionByName(transfers)


def count_events(inventory_log: DataFrame, *extra: str) -> DataFrame:
    """Logged catalogue counts as completed stocktakes; ``extra`` columns are carried along."""
    return inventory_log.select(
        "outlet_id",
        F.lit(STOCKTAKE_COMPLETE).alias("status"),
        "product_id",
        F.col("asof_time").alias("received_at"),
        F.col("ats").cast(UNITS).alias("units"),
        *extra,
    )


def sale_events(sales: DataFrame, *extra: str) -> DataFrame:
    """Units sold per ``hour`` as history rows; ``extra`` columns are carried along."""
    return sales.select(
        "outlet_id",
        F.lit(SALE).alias("status"),
        "product_id",
        F.col("hour").alias("received_at"),
        F.col("units").cast(UNITS).alias("units"),
        *extra,
    )


def movement_history(
    movement_lines: DataFrame, inventory_log: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Every stock event as ``(outlet_id, status, product_id, received_at, units)``."""
    counts_and_sales = count_events(inventory_log).unionByName(sale_events(hourly))
    return movement_events(movement_lines).unionByName(counts_and_sales)


def ledger_steps(history: DataFrame) -> DataFrame:
    """Summed units per outlet, product, status and time (NULLs group together).

    The history is hash-partitioned on (outlet, product) once; that
    partitioning satisfies both this grouping and the ledger's windows, so
    steps and replay share one shuffle.  Its number of partitions follows the
    rows of the history, which a stored table counts without being read.
    """
    return (
        spread_keys(history, history.count())
        .groupBy("outlet_id", "status", "product_id", "received_at")
        .agg(F.sum("units").cast(UNITS).alias("units"))
        .select(*HISTORY_COLUMNS)
    )


def ats_ledger(history: DataFrame) -> DataFrame:
    """Replay the whole history into ``(outlet_id, product_id, ats, asof_time)``."""
    return replay_ledger(ledger_steps(history))


def _ts(t):
    """A timestamp column from a datetime, a text or a column."""
    if isinstance(t, Column):
        return t
    return F.lit(t).cast("timestamp") if isinstance(t, str) else F.lit(t)


def keyed_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("outlet_id").isNotNull() & F.col("product_id").isNotNull())


def stock_on_hand_at(ledger: DataFrame, t: datetime | str | Column) -> DataFrame:
    """Balance of every ledger key as of ``t`` (inclusive); 0 before the first row or for NULL."""
    at = _ts(t)
    ordering = F.when(F.col("asof_time") <= at, F.col("asof_time"))
    rows = keyed_rows(ledger)
    return rows.groupBy("outlet_id", "product_id").agg(
        F.coalesce(F.max_by("ats", ordering), F.lit(0).cast("bigint")).alias("ats")
    )


def balance_asof(
    probes: DataFrame,
    ledger: DataFrame,
    time_col: str,
    strict: bool = False,
    out_col: str = "ats_asof",
) -> DataFrame:
    """Backward as-of lookup of the ledger for each probe row.

    Each probe ``(outlet_id, product_id, <time_col>, ...)`` gets the ats of
    its key's ledger row with the greatest time at or before (``strict``:
    strictly before) the probe time, 0 if none or NULL.  Probes and ledger
    rows are unioned and scanned once per key in time order, so the lookup
    costs one shuffle on the key and no range join.
    """
    probe_cols = probes.columns
    p = probes.select(
        *[F.col(c) for c in probe_cols],
        F.col(time_col).alias("_t"),
        F.lit(0 if strict else 1).alias("_kind"),
        F.lit(None).cast("struct<ats:bigint>").alias("_hit"),
    )
    led = keyed_rows(ledger).where(F.col("asof_time").isNotNull())
    filler = [
        F.lit(None).cast(probes.schema[c].dataType).alias(c)
        for c in probe_cols
        if c not in ("outlet_id", "product_id")
    ]
    lr = led.select(
        "outlet_id",
        "product_id",
        *filler,
        F.col("asof_time").alias("_t"),
        F.lit(1 if strict else 0).alias("_kind"),
        F.struct(F.col("ats")).alias("_hit"),
    ).select(*p.columns)
    # Ledger rows sort before probes at the same time unless the lookup is strict.
    w = (
        Window.partitionBy("outlet_id", "product_id")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = p.withColumn("_is_probe", F.lit(True)).unionByName(
        lr.withColumn("_is_probe", F.lit(False))
    )
    found = both.withColumn("_last", F.last("_hit", ignorenulls=True).over(w))
    return found.where("_is_probe").select(
        *probe_cols,
        F.coalesce(F.col("_last")["ats"], F.lit(0).cast("bigint")).alias(out_col),
    )


def closing_stock_daily(ledger: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Closing balance of every key on every day of ``[first_day, last_day]``.

    Each ledger row holds from its own day until the day before the next
    row's day; it is expanded into exactly those days with ``sequence``,
    so the work is linear in the output and no key is crossed with a
    calendar.  Days before a key's first row close at 0.
    """
    lo, hi = F.lit(first_day), F.lit(last_day)
    rows = keyed_rows(ledger)
    timed = rows.where(F.col("asof_time").isNotNull())
    w = Window.partitionBy("outlet_id", "product_id").orderBy("asof_time")
    spans = timed.select(
        "outlet_id",
        "product_id",
        F.coalesce("ats", F.lit(0).cast("bigint")).alias("ats"),
        F.to_date("asof_time").alias("_from"),
        F.date_sub(F.to_date(F.lead("asof_time").over(w)), 1).alias("_to"),
    )
    spans = spans.select(
        "outlet_id",
        "product_id",
        "ats",
        F.greatest("_from", lo).alias("_from"),
        F.least(F.coalesce("_to", hi), hi).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))
    firsts = rows.groupBy("outlet_id", "product_id").agg(
        F.min(F.to_date("asof_time")).alias("_first")
    )
    opening = firsts.select(
        "outlet_id",
        "product_id",
        F.lit(0).cast("bigint").alias("ats"),
        lo.alias("_from"),
        F.least(F.coalesce(F.date_sub("_first", 1), hi), hi).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))
    allspans = spans.unionByName(opening)
    return allspans.select(
        "outlet_id",
        "product_id",
        F.explode(F.sequence("_from", "_to")).alias("day"),
        "ats",
    )
