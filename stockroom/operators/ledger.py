"""Stock ledger replay as window operators.

Steps are replayed per outlet and product, ordered by time (NULL last) and
status; ``ATS`` and ``STOCKTAKE_COMPLETE`` reset the balance to their units,
other statuses add to it.  The balance is an integer rounded half away from
zero after every step, a row is written only when the balance changes (or
nothing valid was written before), and later steps at the same instant
overwrite the row written earlier at that instant.

The replay is expressed without a row loop:

* non-NULL steps are split into segments, each started by a reset;
* within a segment the balance is ``base + k``: ``base`` is the running sum
  of ``round(units)`` (``floor(units)`` for exact halves), and ``k`` counts
  the halves met while the balance was not negative, since rounding a half
  depends on the sign of the balance.  ``k`` is a fold over the segment's
  halves (``aggregate`` over a running ``collect_list``), so its cost is
  quadratic in the number of halves between two resets and zero for
  segments without halves.  Keys with more than ``MAX_WINDOW_HALVES``
  halves are replayed by a plain per-key fold instead, which is linear;
* NULL units change nothing once a balance exists;
* the write test compares each balance with the previous one, and rows at
  one instant collapse to the balance after the last step of that instant.

All windows share one partitioning (outlet, product) and one sort order, so
the replay costs one shuffle and one sort, and keys replay in parallel.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.values import round_half_away
from stockroom.rules import RESET_STATUSES

LEDGER_DDL = "outlet_id STRING, product_id STRING, ats BIGINT, asof_time TIMESTAMP"

_KEY = ["outlet_id", "product_id"]


def _order():
    return [F.col("received_at").asc_nulls_last(), F.col("status").asc_nulls_last()]


# Keys with more exact-half steps than this replay in a per-key fold,
# since the window replay's running list of halves grows with them.
MAX_WINDOW_HALVES = 256

# Rows one task takes on: a replay sorts its rows several times, so a longer
# history is split over more tasks instead of growing each task's memory.
ROWS_PER_TASK = 100_000

_STEP_COLUMNS = ["outlet_id", "status", "product_id", "received_at", "units"]


def spread_keys(rows: DataFrame, number: int) -> DataFrame:
    """Rows partitioned by outlet and product for a replay; ``number`` is how many there are at most."""
    return rows.repartition(1 + number // ROWS_PER_TASK, *_KEY)


def replay_keyed(steps: DataFrame, max_window_halves: int = MAX_WINDOW_HALVES) -> DataFrame:
    """Ledger rows of steps that have an outlet, a product and a time.

    Keys with at most ``max_window_halves`` exact-half steps replay with
    window functions; the others replay in one ``applyInPandas`` fold per
    key, linear in the key's steps.  Both read the same partitioning on
    (outlet, product), so the split adds no shuffle.
    """
    u = F.col("units")
    half = u.isNotNull() & ~F.col("status").isin(*RESET_STATUSES) & ((u - F.floor(u)) == F.lit(0.5))
    counted = steps.withColumn(
        "_key_halves", F.sum(half.cast("int")).over(Window.partitionBy(*_KEY))
    )
    few = counted.where(F.col("_key_halves") <= max_window_halves).select(*_STEP_COLUMNS)
    many = counted.where(F.col("_key_halves") > max_window_halves).select(*_STEP_COLUMNS)
    folded = many.groupBy(*_KEY).applyInPandas(_fold_key, LEDGER_DDL)
    return _replay_windows(few).unionByName(folded)


def _replay_windows(steps: DataFrame) -> DataFrame:
    """Ledger rows of anchored steps, replayed with window functions."""
    key_w = Window.partitionBy(*_KEY).orderBy(*_order())
    running = key_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    u = F.col("units")
    has_units = u.isNotNull()
    is_reset = F.col("status").isin(*RESET_STATUSES) & has_units
    frac = u - F.floor(u)
    is_half = has_units & ~is_reset & (frac == F.lit(0.5))
    increment = (
        F.when(is_half, F.floor(u).cast("bigint"))
        .when(has_units, round_half_away(u))
        .otherwise(F.lit(0).cast("bigint"))
    )

    s = (
        steps.withColumn("_reset", is_reset)
        .withColumn("_half", is_half)
        .withColumn("_inc", increment)
        .withColumn("_seg", F.sum(F.col("_reset").cast("int")).over(running))
    )
    seg_w = Window.partitionBy(*_KEY, "_seg").orderBy(*_order()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    s = s.withColumn("_base", F.sum("_inc").over(seg_w))
    halves = F.collect_list(F.when(F.col("_half"), F.col("_base"))).over(seg_w)
    k = F.aggregate(
        halves,
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.when(x + acc >= 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
    )
    s = s.withColumn("_k", k)
    balance = F.when(has_units, F.col("_base") + F.col("_k"))
    s = s.withColumn("_bal", balance)

    state = F.last("_bal", ignorenulls=True).over(running)
    s = s.withColumn("_state", state)
    before = F.lag("_state").over(key_w)
    first = F.row_number().over(key_w) == 1
    written = first | before.isNull() | (has_units & (F.col("_bal") != before))
    s = s.withColumn("_written", written)

    instant_w = Window.partitionBy(*_KEY, "received_at")
    nxt = F.lead("received_at").over(key_w)
    last_at_instant = nxt.isNull() | (nxt != F.col("received_at"))
    s = s.withColumn("_last", last_at_instant).withColumn(
        "_any_written", F.max(F.col("_written").cast("int")).over(instant_w) == 1
    )
    out = s.where(F.col("_last") & F.col("_any_written"))
    return out.select("outlet_id", "product_id", F.col("_state").alias("ats"), F.col("received_at").alias("asof_time"))


def replay_unanchored(steps: DataFrame) -> DataFrame:
    """Steps with a NULL outlet or time: no earlier balance, each writes its own row."""
    return steps.select(
        "outlet_id",
        "product_id",
        round_half_away("units").alias("ats"),
        F.col("received_at").alias("asof_time"),
    )


def replay_ledger(steps: DataFrame, max_window_halves: int = MAX_WINDOW_HALVES) -> DataFrame:
    """The ledger for ledger steps ``(outlet_id, status, product_id, received_at, units)``.

    Steps with a NULL product never reach the ledger.
    """
    with_product = steps.where(F.col("product_id").isNotNull())
    anchored = F.col("outlet_id").isNotNull() & F.col("received_at").isNotNull()
    keyed = replay_keyed(with_product.where(anchored), max_window_halves)
    loose = replay_unanchored(with_product.where(~anchored))
    return keyed.unionByName(loose)


def _round_half_away(x: Decimal) -> int:
    return int(x.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _fold_key(pdf: pd.DataFrame) -> pd.DataFrame:
    """The ledger rows of one key, replaying its steps one at a time (linear)."""
    pdf = pdf.sort_values(["received_at", "status"], kind="mergesort")
    rows: list[list] = []
    for status, units, t in zip(pdf["status"], pdf["units"], pdf["received_at"]):
        prev = rows[-1] if rows else None
        if units is None or units != units:
            new = None
        elif status in RESET_STATUSES:
            new = _round_half_away(Decimal(units))
        else:
            base = prev[0] if prev is not None and prev[0] is not None else 0
            new = _round_half_away(base + Decimal(units))
        if prev is None or prev[0] is None or (new is not None and new != prev[0]):
            if prev is not None and prev[1] == t:
                prev[0] = new
            else:
                rows.append([new, t])
    first = pdf.iloc[0]
    return pd.DataFrame(
        {
            "outlet_id": [first["outlet_id"]] * len(rows),
            "product_id": [first["product_id"]] * len(rows),
            "ats": pd.array([r[0] for r in rows], dtype="Int64"),
            "asof_time": [r[1] for r in rows],
        }
    )
