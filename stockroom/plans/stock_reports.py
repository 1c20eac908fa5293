"""Reports over the stock ledger, the hourly sales and the movement lines.

Ledger readers work per (outlet, product) with windows or as-of scans over
one shuffle on that key; step functions are expanded only into the days or
months they cover, so the work is linear in the ledger plus the output.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.values import AMOUNT, UNITS, amount
from stockroom.plans.stock import balance_asof, keyed_rows, stock_on_hand_at
from stockroom.rules import OUTLET_TRANSFER, RECEIVED, RESET_STATUSES, STOCKTAKE_COMPLETE

_KEY = ["outlet_id", "product_id"]


def timed_rows(ledger: DataFrame) -> DataFrame:
    return keyed_rows(ledger).where(F.col("asof_time").isNotNull())


def negative_stock_events(ledger: DataFrame) -> DataFrame:
    """Ledger rows where a balance first drops below zero after a non-negative one."""
    w = Window.partitionBy(*_KEY).orderBy("asof_time")
    rows = timed_rows(ledger).withColumn("previous_ats", F.lag("ats").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    crossing = (F.col("ats") < 0) & (
        F.col("_first") | F.col("previous_ats").isNull() | (F.col("previous_ats") >= 0)
    )
    return rows.where(crossing).select(*_KEY, "asof_time", "ats", "previous_ats")


def stockout_periods(ledger: DataFrame) -> DataFrame:
    """Maximal runs of rows with a balance at or below zero, with their end time."""
    rows = timed_rows(ledger).where(F.col("ats").isNotNull())
    w = Window.partitionBy(*_KEY).orderBy("asof_time")
    out = F.col("ats") <= 0
    marked = rows.withColumn("_out", out).withColumn(
        "_start", F.col("_out") & ~F.coalesce(F.lag("_out").over(w), F.lit(False))
    )
    marked = marked.withColumn("_period", F.sum(F.col("_start").cast("int")).over(w)).withColumn(
        "_next_t", F.lead("asof_time").over(w)
    )
    periods = marked.where("_out").groupBy(*_KEY, "_period").agg(
        F.min("asof_time").alias("start_time"),
        F.max_by("_next_t", "asof_time").alias("end_time"),
        F.min("ats").alias("min_ats"),
    )
    return periods.select(*_KEY, "start_time", "end_time", "min_ats")


def stocktake_variance(movement_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each completed stocktake count against the ledger balance just before it."""
    counts = (
        movement_lines.where(
            (F.col("status") == STOCKTAKE_COMPLETE)
            & F.col("outlet_id").isNotNull()
            & F.col("product_id").isNotNull()
            & F.col("created_at").isNotNull()
        )
        .groupBy("outlet_id", "product_id", F.col("created_at").alias("counted_at"))
        .agg(F.sum("received").cast(UNITS).alias("counted"))
    )
    looked = balance_asof(counts, ledger, "counted_at", strict=True, out_col="expected")
    return looked.select(
        *_KEY,
        "counted_at",
        "counted",
        "expected",
        (F.col("counted") - F.col("expected")).cast(UNITS).alias("variance"),
    )


def ledger_keys(ledger: DataFrame) -> DataFrame:
    return keyed_rows(ledger).select(*_KEY).distinct()


def days_of_cover(
    ledger: DataFrame, hourly: DataFrame, as_of: datetime, window_days: int = 28
) -> DataFrame:
    """Days current stock lasts at the mean daily sales of the trailing window."""
    on_hand = stock_on_hand_at(ledger, as_of).withColumnRenamed("ats", "current_ats")
    start = F.lit(as_of) - F.make_dt_interval(days=F.lit(window_days))
    sold = hourly.where((F.col("hour") >= start) & (F.col("hour") < F.lit(as_of))).groupBy(
        *_KEY
    ).agg((-F.sum("units")).alias("_units"))
    joined = on_hand.join(sold, _KEY, "left")
    daily = (F.coalesce(F.col("_units"), F.lit(0)).cast("double") / F.lit(window_days))
    return joined.select(
        *_KEY,
        "current_ats",
        daily.alias("daily_units"),
        F.when(daily > 0, F.col("current_ats") / daily).alias("days_of_cover"),
    )


def dead_stock(ledger: DataFrame, hourly: DataFrame, since: datetime) -> DataFrame:
    """Keys with stock on hand and no sale since ``since``."""
    latest = timed_rows(ledger).groupBy(*_KEY).agg(F.max_by("ats", "asof_time").alias("ats"))
    sales = hourly.where(F.col("outlet_id").isNotNull() & F.col("product_id").isNotNull())
    recent = sales.where(F.col("hour") >= F.lit(since)).select(*_KEY).distinct()
    last_sale = sales.groupBy(*_KEY).agg(F.max("hour").alias("last_sale_hour"))
    stocked = latest.where(F.col("ats") > 0).join(recent, _KEY, "left_anti")
    return stocked.join(last_sale, _KEY, "left").select(*_KEY, "ats", "last_sale_hour")


def stock_turnover_monthly(
    ledger: DataFrame, hourly: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Units sold over the time-weighted mean balance, per key and calendar month.

    Each ledger row's balance holds until the key's next row; it is split
    over the months it overlaps (``sequence`` over month starts), weighted
    by the seconds of overlap, and summed per key and month.
    """
    lo = F.lit(first_month)
    hi = F.add_months(lo, months)
    rows = timed_rows(ledger)
    w = Window.partitionBy(*_KEY).orderBy("asof_time")
    spans = rows.select(
        *_KEY,
        F.coalesce("ats", F.lit(0)).alias("ats"),
        "asof_time",
        F.lead("asof_time").over(w).alias("_until"),
    )
    lo_ts, hi_ts = lo.cast("timestamp"), hi.cast("timestamp")
    spans = spans.select(
        *_KEY,
        "ats",
        F.greatest("asof_time", lo_ts).alias("_s"),
        F.least(F.coalesce("_until", hi_ts), hi_ts).alias("_e"),
    ).where(F.col("_s") < F.col("_e"))
    pieces = spans.select(
        "*",
        F.explode(
            F.sequence(
                F.trunc(F.to_date("_s"), "month"),
                F.trunc(F.to_date(F.col("_e") - F.expr("INTERVAL 1 SECOND")), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
    )
    m_start = F.col("month").cast("timestamp")
    m_end = F.add_months("month", 1).cast("timestamp")
    overlap = F.unix_timestamp(F.least("_e", m_end)) - F.unix_timestamp(F.greatest("_s", m_start))
    weighted = pieces.groupBy(*_KEY, "month").agg(
        F.sum(F.col("ats") * overlap).cast("double").alias("_area")
    )
    keys = rows.select(*_KEY).distinct()
    calendar = keys.select(
        *_KEY, F.explode(F.sequence(lo, F.add_months(lo, months - 1), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    sold = hourly.where((F.col("hour") >= lo_ts) & (F.col("hour") < hi_ts)).groupBy(
        *_KEY, F.trunc(F.to_date("hour"), "month").alias("month")
    ).agg((-F.sum("units")).cast("double").alias("_sold"))
    month_seconds = F.unix_timestamp(F.add_months("month", 1).cast("timestamp")) - F.unix_timestamp(
        F.col("month").cast("timestamp")
    )
    joined = calendar.join(weighted, [*_KEY, "month"], "left").join(sold, [*_KEY, "month"], "left")
    avg_ats = F.coalesce("_area", F.lit(0.0)) / month_seconds
    units_sold = F.coalesce("_sold", F.lit(0.0))
    return joined.select(
        *_KEY,
        "month",
        units_sold.alias("units_sold"),
        avg_ats.alias("avg_ats"),
        F.when(avg_ats > 0, units_sold / avg_ats).alias("turnover"),
    )


def ledger_exclusions(
    lines: DataFrame, registers: DataFrame, history: DataFrame, movement_lines: DataFrame, steps: DataFrame
) -> DataFrame:
    """How many stock events never reach the ledger, by reason."""
    known = registers.select("register_id").where(F.col("register_id").isNotNull()).distinct()
    unknown = lines.join(known, "register_id", "left_anti").select(
        F.lit("unknown_register").alias("reason")
    )
    null_product = history.where(F.col("product_id").isNull()).select(
        F.lit("null_product").alias("reason")
    )
    open_lines = movement_lines.where(
        ~F.coalesce(F.col("status").isin(RECEIVED, STOCKTAKE_COMPLETE), F.lit(False))
    ).select(F.lit("open_movement_line").alias("reason"))
    loose = steps.where(
        F.col("product_id").isNotNull()
        & (F.col("outlet_id").isNull() | F.col("received_at").isNull())
    ).select(F.lit("null_outlet_or_time").alias("reason"))
    events = unknown.unionByName(null_product).unionByName(open_lines).unionByName(loose)
    counts = events.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    reasons = events.sparkSession.createDataFrame(
        [("unknown_register",), ("null_product",), ("open_movement_line",), ("null_outlet_or_time",)],
        "reason STRING",
    )
    return reasons.join(counts, "reason", "left").select(
        "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def transfer_discrepancies(movement_lines: DataFrame) -> DataFrame:
    """Received outlet transfers whose sent and received units differ."""
    t = movement_lines.where((F.col("type") == OUTLET_TRANSFER) & (F.col("status") == RECEIVED))
    return t.where(~F.col("count").eqNullSafe(F.col("received"))).select(
        "sm_id",
        "product_id",
        "source_outlet_id",
        "outlet_id",
        "received_at",
        "count",
        "received",
        (F.col("count") - F.col("received")).cast(AMOUNT).alias("difference"),
    )


def supplier_receipts_monthly(movement_lines: DataFrame) -> DataFrame:
    """Lines, units and cost received from each supplier per UTC month."""
    r = movement_lines.where((F.col("type") == "SUPPLIER") & (F.col("status") == RECEIVED))
    both = F.col("received").isNotNull() & F.col("cost").isNotNull()
    return r.groupBy("supplier_id", F.trunc(F.to_date("received_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(both, F.col("received"))).cast("decimal(28,5)").alias("units"),
        F.sum(F.when(both, F.col("received") * F.col("cost"))).cast("decimal(38,10)").alias("cost"),
    )


def reorder_alerts(snapshot: DataFrame) -> DataFrame:
    """Stock at or below its reorder point in a catalogue snapshot."""
    rp = amount("reorder_point")
    rl = amount("restock_level")
    kept = snapshot.where(F.col("ats").isNotNull() & rp.isNotNull() & (F.col("ats") <= rp))
    return kept.select(
        "product_id",
        "outlet_id",
        "ats",
        rp.alias("reorder_point"),
        rl.alias("restock_level"),
        (rl - F.col("ats")).cast(AMOUNT).alias("shortfall"),
    )


def unknown_supplier_products(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Products whose supplier name is missing or matches no supplier exactly."""
    missing = F.col("supplier_name").isNull() | (F.col("supplier_name") == "")
    names = suppliers.select("supplier_name").where(F.col("supplier_name").isNotNull()).distinct()
    unmatched = products.where(~missing).join(names, "supplier_name", "left_anti")
    return (
        products.where(missing)
        .select("product_id", "supplier_name", F.lit("missing").alias("reason"))
        .unionByName(unmatched.select("product_id", "supplier_name", F.lit("unmatched").alias("reason")))
    )


def supplier_lead_times(raw_movements: DataFrame) -> DataFrame:
    """Days from ordering to receipt of supplier deliveries, per supplier and month received.

    One row per stored supplier movement with status ``RECEIVED`` and a
    receipt time, grouped by supplier (NULL forms a group) and the UTC
    month of receipt: deliveries, mean and longest days from ``created_at``
    to ``received_at`` (deliveries without a creation time are left out of
    both), and deliveries received after their ``due_at``.
    """
    from stockroom.functions.values import timestamp

    rec = raw_movements.where(
        (F.col("type") == "SUPPLIER") & (F.col("status") == RECEIVED)
    ).select(
        "supplier_id",
        timestamp("received_at").alias("received_at"),
        timestamp("created_at").alias("created_at"),
        timestamp("due_at").alias("due_at"),
    ).where(F.col("received_at").isNotNull())
    days = (F.unix_timestamp("received_at") - F.unix_timestamp("created_at")) / F.lit(86400.0)
    return rec.groupBy("supplier_id", F.trunc(F.to_date("received_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(days).alias("avg_lead_days"),
        F.max(days).alias("max_lead_days"),
        F.count(F.when(F.col("received_at") > F.col("due_at"), 1)).alias("late"),
    )


def supplier_fill_rate(movement_lines: DataFrame) -> DataFrame:
    """Units received against units expected on supplier deliveries, per supplier and month received.

    Over the product lines of supplier movements with status ``RECEIVED``
    and a receipt time, grouped by supplier (NULL forms a group) and the
    UTC month of receipt: lines, units expected (``count``) and received,
    lines received short of their count, and the fill rate (received over
    expected units; NULL when nothing was expected).  A grouped sum with
    map-side combine, so it shuffles only the partial sums.
    """
    lines = movement_lines.where(
        (F.col("type") == "SUPPLIER") & (F.col("status") == RECEIVED) & F.col("received_at").isNotNull()
    )
    grouped = lines.groupBy("supplier_id", F.trunc(F.to_date("received_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("count").alias("units_expected"),
        F.sum("received").alias("units_received"),
        F.count(F.when(F.col("received") < F.col("count"), 1)).alias("short_lines"),
    )
    expected = F.col("units_expected")
    return grouped.withColumn(
        "fill_rate",
        F.when(expected != 0, F.col("units_received").cast("double") / expected.cast("double")),
    )


def ledger_reconciliation(inventory_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each logged catalogue count against the ledger balance just before it.

    The log's counts are themselves ledger resets, so the difference shows
    how far the replay of receipts, transfers and sales drifted from the
    counted stock since the previous reset.  Counts of one outlet, product
    and time are summed, as the ledger sums them.
    """
    counts = (
        inventory_log.where(
            F.col("outlet_id").isNotNull() & F.col("ats").isNotNull() & F.col("asof_time").isNotNull()
        )
        .groupBy("outlet_id", "product_id", F.col("asof_time").alias("counted_at"))
        .agg(F.sum("ats").cast(UNITS).alias("counted"))
    )
    looked = balance_asof(counts, ledger, "counted_at", strict=True, out_col="expected")
    return looked.select(
        *_KEY,
        "counted_at",
        "counted",
        "expected",
        (F.col("counted") - F.col("expected")).cast(UNITS).alias("drift"),
    )


def ledger_rounding_audit(steps: DataFrame, ledger: DataFrame) -> DataFrame:
    """How far per-step rounding moves each key's final balance from the exact sum.

    The ledger rounds its balance to a whole number after every step, so
    fractional units (half-unit sales above all) can move it away from the
    exact running sum.  For each (outlet, product) with a time, over the
    steps since the last reset with units (or all steps if there is none):
    ``fractional_steps`` counts steps whose units are not whole,
    ``half_steps`` those ending in exactly .5, ``exact_balance`` is the
    reset's units plus the later units unrounded, ``ledger_balance`` the
    key's last ledger balance and ``rounding_drift`` their difference.
    Keys whose steps all lack units have NULL balances.

    The steps come hash-partitioned on (outlet, product); the segment
    windows and the grouping run on that partitioning, and the ledger's
    last balance is grouped on the same key, so the join adds no exchange.
    """
    u = F.col("units")
    anchored = steps.where(
        F.col("outlet_id").isNotNull() & F.col("product_id").isNotNull() & F.col("received_at").isNotNull()
    )
    is_reset = F.col("status").isin(*RESET_STATUSES) & u.isNotNull()
    ordered = Window.partitionBy(*_KEY).orderBy(
        F.col("received_at").asc_nulls_last(), F.col("status").asc_nulls_last()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = anchored.withColumn("_seg", F.sum(is_reset.cast("int")).over(ordered)).withColumn(
        "_last_seg", F.max("_seg").over(Window.partitionBy(*_KEY))
    )
    frac = u - F.floor(u)
    audited = (
        seg.where(F.col("_seg") == F.col("_last_seg"))
        .groupBy(*_KEY)
        .agg(
            F.count(F.when(u.isNotNull() & (frac != 0), True)).alias("fractional_steps"),
            F.count(F.when(u.isNotNull() & (frac == F.lit(0.5)), True)).alias("half_steps"),
            F.sum("units").cast(UNITS).alias("exact_balance"),
        )
    )
    last = (
        timed_rows(ledger)
        .groupBy(*_KEY)
        .agg(F.max_by("ats", "asof_time").alias("ledger_balance"))
    )
    return audited.join(last, _KEY, "left").select(
        *_KEY,
        "fractional_steps",
        "half_steps",
        "exact_balance",
        "ledger_balance",
        (F.col("ledger_balance") - F.col("exact_balance")).cast(UNITS).alias("rounding_drift"),
    )


def consignment_performance(raw_consignments: DataFrame) -> DataFrame:
    """Delivery performance of consignments per receiving outlet, type and month ordered.

    One row per outlet (NULL forms a group), type (NULL forms a group) and
    the UTC month of ``consignment_date`` (NULL forms a group):
    consignments, those received, those received no later than their due
    time, and the mean days from ordering to receipt over the consignments
    that have both times.
    """
    from stockroom.functions.values import timestamp

    c = raw_consignments.select(
        "outlet_id",
        "type",
        timestamp("consignment_date").alias("ordered"),
        timestamp("due_at").alias("due"),
        timestamp("received_at").alias("received"),
    )
    days = (F.unix_timestamp("received") - F.unix_timestamp("ordered")) / F.lit(86400.0)
    return c.groupBy("outlet_id", "type", F.trunc(F.to_date("ordered"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("consignments"),
        F.count("received").alias("received"),
        F.count(F.when(F.col("received") <= F.col("due"), 1)).alias("on_time"),
        F.avg(days).alias("avg_days_to_receive"),
    )


def lost_sales(ledger: DataFrame, hourly: DataFrame, products: DataFrame, first: date, until: date, enough_hours: int = 168) -> DataFrame:
    """Units and revenue each outlet lost from ``first`` until ``until`` while a product was out of stock.

    The rate of sale while in stock is taken for the hours without.  Fewer
    than ``enough_hours`` in stock give no rate.  Sales and stock-outs are read
    once per outlet and product, in time order: a sale falls in the last
    stock-out begun before it, or in none if that has ended.
    """
    end = F.lit(str(until)).cast("timestamp")
    begun = F.greatest(F.min("asof_time"), F.lit(str(first)).cast("timestamp")).alias("begin")
    spans = timed_rows(ledger).where("ats IS NOT NULL").groupBy(*_KEY).agg(begun)
    stockouts = stockout_periods(ledger).select(
        *_KEY, F.col("start_time").alias("at"), F.least(F.coalesce("end_time", end), end).alias("over"),
        F.lit(None).cast(UNITS).alias("sold"),
    )
    sales = hourly.where(F.col("hour") < end).select(
        *_KEY, F.col("hour").alias("at"), F.lit(None).cast("timestamp").alias("over"), (-F.col("units")).cast(UNITS).alias("sold")
    )
    # A sale at the start of a stock-out took the last stock, so it comes first.
    in_order = Window.partitionBy(*_KEY).orderBy("at", F.col("over").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    events = stockouts.unionByName(sales).join(spans, _KEY).withColumn("out_until", F.last("over", ignorenulls=True).over(in_order))
    counted = F.col("sold").isNotNull() & (F.col("at") >= F.col("begin"))
    is_out = F.coalesce(F.col("at") < F.col("out_until"), F.lit(False))

    def micros(since, to):
        return F.greatest(F.unix_micros(to) - F.unix_micros(since), F.lit(0))

    def units(condition):
        return F.coalesce(F.sum(F.when(counted & condition, F.col("sold"))), F.lit(0)).cast("double")

    hour = 3_600_000_000
    sums = events.groupBy(*_KEY, "begin").agg(
        F.coalesce(F.sum(micros(F.greatest("at", "begin"), F.col("over"))), F.lit(0)).alias("out"),
        units(~is_out).alias("sold_in"),
        units(is_out).alias("sold_out"),
    ).where("out > 0")
    hours = sums.withColumn("hours_out", F.col("out") / hour).withColumn(
        "hours_in", (micros(F.col("begin"), end) - F.col("out")) / hour
    )
    missed = F.col("sold_in") / F.col("hours_in") * F.col("hours_out") - F.col("sold_out")
    lost = hours.withColumn("lost_units", F.when(F.col("hours_in") >= enough_hours, F.greatest(missed, F.lit(0.0))))
    priced = lost.join(products.select("product_id", F.col("price").cast("double").alias("price")), "product_id", "left")
    return priced.select(
        *_KEY, "hours_out", "hours_in", "sold_in", "sold_out", "lost_units", (F.col("lost_units") * F.col("price")).alias("lost_revenue")
    )
