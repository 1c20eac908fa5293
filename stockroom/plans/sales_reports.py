"""Sales analytics over the sales lines and the stored sale records.

Every report is one aggregation plan over the lines (or over the stored
records with higher-order functions on their nested lists), so Spark runs
map-side partial aggregation before each shuffle; a hot register, product
or the walk-in customer costs one partial row per map task, not a hot task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.values import SUM_AMOUNT, UNITS, amount, timestamp
from stockroom.rules import DEFAULT_RULES, Rules

WIDE_UNITS = "decimal(38,12)"


def _day(c: str = "sale_date"):
    return F.to_date(F.col(c))


def outlet_daily_sales(lines_at_outlet: DataFrame) -> DataFrame:
    """Orders, lines, units and revenue per outlet, UTC day and channel."""
    return lines_at_outlet.groupBy(
        F.col("register_outlet_id").alias("outlet_id"),
        _day().alias("sale_day"),
        "store_type",
    ).agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast(WIDE_UNITS).alias("units"),
        F.sum("price_total").cast(SUM_AMOUNT).alias("revenue"),
    )


def sales_channel_daily(lines: DataFrame) -> DataFrame:
    """Bricks-and-mortar against online sales per UTC day, all registers."""
    return lines.groupBy(_day().alias("sale_day"), "store_type").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("price_total").cast(SUM_AMOUNT).alias("revenue"),
    )


def product_weekly_velocity(lines_at_outlet: DataFrame) -> DataFrame:
    """Units and orders per outlet, product and week (weeks start on Monday)."""
    return lines_at_outlet.groupBy(
        F.col("register_outlet_id").alias("outlet_id"),
        "product_id",
        F.to_date(F.date_trunc("week", "sale_date")).alias("week_start"),
    ).agg(
        F.sum("quantity").cast(WIDE_UNITS).alias("units"),
        F.countDistinct("order_id").alias("orders"),
    )


def top_products_per_outlet(lines_at_outlet: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most units at each outlet, ties by product id."""
    per = (
        lines_at_outlet.where(F.col("product_id").isNotNull())
        .groupBy(F.col("register_outlet_id").alias("outlet_id"), "product_id")
        .agg(F.sum("quantity").cast(WIDE_UNITS).alias("units"))
    )
    w = Window.partitionBy("outlet_id").orderBy(F.col("units").desc(), F.col("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("outlet_id", F.col("rank").cast("int"), "product_id", "units")


def known_customers(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lines of identified customers: no NULL customer, not the walk-in customer."""
    return lines.where(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != F.lit(rules.walk_in_customer))
    )


def _spend():
    return F.coalesce(F.sum("price_total"), F.lit(0)).cast(SUM_AMOUNT)


def top_customers_by_spend(lines: DataFrame, k: int = 20, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ``k`` customers with the greatest spend, ties by customer id.

    The global top-k is Spark's take-ordered: each partition keeps its own
    top ``k`` and only those rows meet in one task.
    """
    per = known_customers(lines, rules).groupBy("customer_id").agg(
        _spend().alias("spend"), F.countDistinct("order_id").alias("orders")
    )
    top = per.orderBy(F.col("spend").desc(), F.col("customer_id")).limit(k)
    w = Window.orderBy(F.col("spend").desc(), F.col("customer_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "spend", "orders"
    )


def customer_rfm(lines: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Recency, frequency and monetary value of each known customer."""
    per = known_customers(lines, rules).groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale"),
        F.countDistinct("order_id").alias("orders"),
        _spend().alias("spend"),
    )
    return per.select(
        "customer_id",
        "last_sale",
        F.datediff(F.lit(as_of), F.to_date("last_sale")).cast("int").alias("recency_days"),
        "orders",
        "spend",
    )


def customer_cohorts(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active customers per first-purchase month and later month."""
    months = (
        known_customers(lines, rules)
        .where(F.col("sale_date").isNotNull())
        .select("customer_id", F.trunc(F.to_date("sale_date"), "month").alias("month"))
        .distinct()
    )
    w = Window.partitionBy("customer_id")
    with_cohort = months.withColumn("cohort_month", F.min("month").over(w))
    sizes = with_cohort.where(F.col("month") == F.col("cohort_month")).groupBy(
        "cohort_month"
    ).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = with_cohort.groupBy("cohort_month", F.col("month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("active")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active",
    )


def _sum_array(arr, value, total: str = SUM_AMOUNT) -> F.Column:
    """SQL SUM over an array's elements as ``total``: NULLs skipped, NULL when none is set."""
    vals = F.filter(F.transform(arr, value), lambda v: v.isNotNull())
    return F.when(
        F.size(vals) > 0,
        F.aggregate(vals, F.lit(0).cast(total), lambda acc, v: (acc + v).cast(total)),
    )


def sale_totals_check(raw_sales: DataFrame) -> DataFrame:
    """Stored sales whose header totals disagree with their lines or payments.

    The sums run over each record's own nested lists, so the check needs no
    explode and no shuffle.
    """
    lines = F.coalesce(F.col("register_sale_products"), F.array())
    pays = F.coalesce(F.col("register_sale_payments"), F.array())
    zero = F.lit(0).cast(SUM_AMOUNT)

    def lsum(field, arr):
        return F.when(F.size(arr) == 0, zero).otherwise(_sum_array(arr, lambda x: amount(x[field])))

    checked = raw_sales.select(
        F.col("id").alias("order_id"),
        amount("total_price").alias("total_price"),
        lsum("price_total", lines).alias("lines_price"),
        amount("total_tax").alias("total_tax"),
        lsum("tax_total", lines).alias("lines_tax"),
        amount(F.col("totals")["total_payment"]).alias("total_payment"),
        lsum("amount", pays).alias("payments"),
    )

    def differs(a, b):
        return F.col(a).isNull() | F.col(b).isNull() | (F.col(a) != F.col(b))

    return checked.where(
        differs("total_price", "lines_price")
        | differs("total_tax", "lines_tax")
        | differs("total_payment", "payments")
    )


def payments(raw_sales: DataFrame) -> DataFrame:
    """Every payment of every stored sale (split tenders give several rows)."""
    return raw_sales.select("id", "register_id", F.explode("register_sale_payments").alias("p"))


def payment_mix_daily(raw_sales: DataFrame) -> DataFrame:
    p = payments(raw_sales)
    return p.groupBy(
        F.to_date(timestamp(F.col("p")["payment_date"])).alias("pay_day"),
        F.col("p")["name"].alias("name"),
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(amount(F.col("p")["amount"])).cast(SUM_AMOUNT).alias("amount"),
    )


def register_takings_daily(raw_sales: DataFrame, registers: DataFrame) -> DataFrame:
    """Takings per till (the record's own register), UTC day and payment type."""
    p = payments(raw_sales.where(F.col("register_id").isNotNull()))
    per = p.groupBy(
        "register_id",
        F.to_date(timestamp(F.col("p")["payment_date"])).alias("pay_day"),
        F.col("p")["name"].alias("name"),
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(amount(F.col("p")["amount"])).cast(SUM_AMOUNT).alias("amount"),
    )
    regs = registers.select("register_id", "outlet_id")
    return per.join(regs, "register_id", "left")


def returns_analysis(raw_sales: DataFrame) -> DataFrame:
    """Each return linked to the sale it refunds, with delay and units returned."""
    rets = raw_sales.where(F.col("return_for").isNotNull() & (F.col("return_for") != "")).select(
        F.col("id").alias("return_id"),
        F.col("return_for").alias("original_id"),
        timestamp("sale_date").alias("_ret_date"),
        F.when(
            F.size(F.coalesce("register_sale_products", F.array())) > 0,
            _sum_array(F.col("register_sale_products"), lambda x: x["quantity"].try_cast(UNITS), "decimal(38,12)"),
        )
        .cast(UNITS)
        .alias("return_units"),
    )
    originals = raw_sales.select(
        F.col("id").alias("original_id"),
        F.lit(True).alias("_found"),
        timestamp("sale_date").alias("_orig_date"),
    )
    joined = rets.join(originals, "original_id", "left")
    seconds = F.unix_timestamp("_ret_date") - F.unix_timestamp("_orig_date")
    days = F.when(F.col("_found"), (seconds / F.lit(86400)).cast("int"))
    return joined.select(
        "return_id",
        "original_id",
        F.coalesce("_found", F.lit(False)).alias("original_found"),
        days.alias("days_to_return"),
        "return_units",
    )


def customer_id_mismatch(raw_sales: DataFrame) -> DataFrame:
    nested = F.col("customer")["id"]
    return raw_sales.where(~F.col("customer_id").eqNullSafe(nested)).select(
        F.col("id").alias("order_id"), "customer_id", nested.alias("nested_customer_id")
    )


def orphan_sales(lines: DataFrame, registers: DataFrame) -> DataFrame:
    """Sales whose (remapped) register is NULL or unknown, which the ledger drops."""
    known = registers.select("register_id").where(F.col("register_id").isNotNull()).distinct()
    orphans = lines.join(known, "register_id", "left_anti")
    return orphans.groupBy("order_id").agg(
        F.first("register_id", ignorenulls=True).alias("register_id"),
        F.first("sale_date", ignorenulls=True).alias("sale_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast(UNITS).alias("units"),
    )


def approx_distinct_customers_daily(lines_at_outlet: DataFrame, log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct customers per outlet and UTC day.

    The sketch lists small groups one by one, so those are exact.
    """
    return (
        lines_at_outlet.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("register_outlet_id").alias("outlet_id"), _day().alias("sale_day"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_buckets))
            .cast("double")
            .alias("customers")
        )
    )


def approx_basket_value_quantiles(lines_at_outlet: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile order value per outlet (Greenwald-Khanna sketch)."""
    orders = (
        lines_at_outlet.groupBy(F.col("register_outlet_id").alias("outlet_id"), "order_id")
        .agg(F.sum("price_total").cast(SUM_AMOUNT).alias("value"))
        .where(F.col("value").isNotNull())
    )
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    per = orders.groupBy("outlet_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return per.select(
        "outlet_id",
        "orders",
        F.col("_q")[0].cast(SUM_AMOUNT).alias("p50"),
        F.col("_q")[1].cast(SUM_AMOUNT).alias("p90"),
        F.col("_q")[2].cast(SUM_AMOUNT).alias("p99"),
    )


def heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all lines, with their line counts.

    Counts are exact: a grouped count with map-side combine is as cheap as a
    sketch here and meets any error bound.  The total is a scalar subquery.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = lines.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("lines_estimate") >= F.lit(share) * total)


def sales_anomalies(
    lines_at_outlet: DataFrame, window_days: int = 28, min_days: int = 14, z_limit: float = 3.0
) -> DataFrame:
    """Outlet days whose revenue is more than ``z_limit`` deviations off the trailing window."""
    daily = lines_at_outlet.groupBy(
        F.col("register_outlet_id").alias("outlet_id"), _day().alias("sale_day")
    ).agg(F.sum("price_total").alias("revenue")).where(F.col("sale_day").isNotNull())
    span = daily.groupBy("outlet_id").agg(
        F.min("sale_day").alias("_first"), F.max("sale_day").alias("_last")
    )
    days = span.select("outlet_id", F.explode(F.sequence("_first", "_last")).alias("sale_day"))
    d = daily.select(
        F.col("outlet_id").alias("_o"), F.col("sale_day").alias("_d"), "revenue"
    )
    on = days["outlet_id"].eqNullSafe(d["_o"]) & (days["sale_day"] == d["_d"])
    filled = days.join(d, on, "left").select(
        "outlet_id", "sale_day", F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue")
    )
    w = Window.partitionBy("outlet_id").orderBy("sale_day").rowsBetween(-window_days, -1)
    stats = filled.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("revenue").over(w).alias("mean_28"),
        F.stddev_pop("revenue").over(w).alias("sd_28"),
    )
    scored = stats.where(F.col("_n") >= min_days).withColumn(
        "z", (F.col("revenue") - F.col("mean_28")) / F.col("sd_28")
    )
    return scored.where((F.col("sd_28") > 0) & (F.abs("z") > z_limit)).select(
        "outlet_id", "sale_day", "revenue", "mean_28", "sd_28", "z"
    )


def demand_forecast(
    lines_at_outlet: DataFrame,
    horizon_weeks: int = 4,
    history_weeks: int = 8,
    ledger: DataFrame | None = None,
) -> DataFrame:
    """Weekly units forecast per outlet and product from a linear trend of recent weeks.

    Weekly units (weeks without sales count as 0, between the first week of
    the product at the outlet and the last week of all sales) feed a least
    squares line over the last ``history_weeks`` weeks; the forecast for each
    of the next ``horizon_weeks`` weeks is that line, never below 0.  A last
    week whose Sunday has no sale yet is unfinished: it is the first one
    forecast, and products sold in it alone have no forecast.

    With a ``ledger``, each forecast row also carries the key's stock on hand
    when the forecast starts (``current_ats``), the stock left after the
    forecast demand up to and including that week (``projected_ats``) and
    the units to order so that it does not fall below 0 (``order_units``).
    """
    sold = lines_at_outlet.where(F.col("product_id").isNotNull() & F.col("sale_date").isNotNull())
    day_after = F.date_add(F.max(F.to_date("sale_date")), 1)
    last_week = sold.select(F.date_sub(F.to_date(F.date_trunc("week", day_after)), 7)).scalar()
    weekly = (
        sold.groupBy(
            F.col("register_outlet_id").alias("outlet_id"),
            "product_id",
            F.to_date(F.date_trunc("week", "sale_date")).alias("week_start"),
        )
        .agg(F.sum("quantity").cast("double").alias("units"))
        .where(F.col("week_start") <= last_week)
    )
    span = weekly.groupBy("outlet_id", "product_id").agg(F.min("week_start").alias("_first"))
    start = F.greatest("_first", F.date_sub(last_week, 7 * (history_weeks - 1)))
    weeks = span.select(
        "outlet_id",
        "product_id",
        F.explode(F.sequence(start, last_week, F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    filled = weeks.join(weekly, ["outlet_id", "product_id", "week_start"], "left").select(
        "outlet_id",
        "product_id",
        "week_start",
        F.coalesce("units", F.lit(0.0)).alias("units"),
        (F.datediff("week_start", last_week) / F.lit(7)).cast("double").alias("_x"),
    )
    fit = filled.groupBy("outlet_id", "product_id").agg(
        F.count(F.lit(1)).alias("weeks_used"),
        F.avg("units").alias("mean_units"),
        F.coalesce(F.regr_slope("units", "_x"), F.lit(0.0)).alias("slope"),
        F.avg("_x").alias("_mx"),
    )
    ahead = fit.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon_weeks))).alias("weeks_ahead")
    )
    level = F.col("mean_units") + F.col("slope") * (F.col("weeks_ahead") - F.col("_mx"))
    forecast = ahead.select(
        "outlet_id",
        "product_id",
        F.date_add(last_week, F.col("weeks_ahead") * 7).alias("week_start"),
        F.col("weeks_ahead").cast("int"),
        F.greatest(level, F.lit(0.0)).alias("forecast_units"),
        F.col("mean_units").alias("recent_mean_units"),
        F.col("slope").alias("trend_per_week"),
        F.col("weeks_used").cast("int"),
    )
    if ledger is None:
        return forecast
    from stockroom.plans.stock import stock_on_hand_at

    start = F.date_add(F.lit(last_week), 7).cast("timestamp")
    on_hand = stock_on_hand_at(ledger, start).withColumnRenamed("ats", "current_ats")
    joined = forecast.join(on_hand, ["outlet_id", "product_id"], "left").withColumn(
        "current_ats", F.coalesce("current_ats", F.lit(0).cast("bigint"))
    )
    upto = Window.partitionBy("outlet_id", "product_id").orderBy("weeks_ahead").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    projected = F.col("current_ats") - F.sum("forecast_units").over(upto)
    return joined.withColumn("projected_ats", projected).withColumn(
        "order_units", F.ceil(F.greatest(-F.col("projected_ats"), F.lit(0.0))).cast("bigint")
    )


def basket_pair_counts(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of distinct products bought together in at least ``min_orders`` sales.

    A pair can only reach ``min_orders`` if each of its products does, so
    products below the threshold are dropped first (a grouped count with
    map-side combine, joined back by a semi join).  The remaining
    (order, product) pairs are joined with themselves on the order id,
    keeping ``a < b`` so each unordered pair appears once per order, and
    the pair counts are summed with map-side combine.  An order's product
    list is bounded by the lines of one sale, and adaptive skew handling
    splits an order key that is unusually large.
    """
    baskets = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    frequent = (
        baskets.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_orders)
        .select("product_id")
    )
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def outlet_margin_daily(lines_at_outlet: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Revenue, cost of goods sold and margin per outlet and day.

    A line's cost is per unit as sold, so the bulk product counts with the
    quantity before its conversion to stock units.  Lines without price total,
    cost or quantity are left out of both sums and counted.
    """
    as_sold = F.when(F.col("product_id") == rules.bulk_product, F.col("quantity") * rules.bulk_divisor)
    sold = F.coalesce(as_sold, "quantity").cast("decimal(19,7)")
    complete = F.col("price_total").isNotNull() & F.col("cost").isNotNull() & F.col("quantity").isNotNull()
    revenue = F.sum(F.when(complete, F.col("price_total"))).cast(SUM_AMOUNT)
    cost = F.sum(F.when(complete, F.col("cost") * sold)).cast("decimal(38,12)")
    outlet = F.col("register_outlet_id").alias("outlet_id")
    sums = lines_at_outlet.groupBy(outlet, F.to_date("sale_date").alias("sale_day")).agg(
        revenue.alias("revenue"), cost.alias("cost"), F.count_if(~complete).alias("incomplete_lines")
    )
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(38,12)")
    return sums.select("outlet_id", "sale_day", "revenue", "cost", margin.alias("margin"), "incomplete_lines")


def receivables_aging(raw_sales: DataFrame, as_of: date) -> DataFrame:
    """What each customer still owes on open laybys and account sales, by days since the sale."""
    sale_date = timestamp("sale_date")
    owed = raw_sales.where(F.col("status").isin("LAYBY", "ONACCOUNT")).select(
        "customer_id",
        sale_date.alias("sale_date"),
        F.datediff(F.lit(as_of), F.to_date(sale_date)).alias("age"),
        amount(F.col("totals")["total_to_pay"]).alias("owed"),
    ).where("owed > 0")

    def total(condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col("owed"))), F.lit(0)).cast(SUM_AMOUNT)

    age = F.col("age")
    return owed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"),
        total().alias("owed"),
        total(age <= 30).alias("owed_to_30"),
        total((age > 30) & (age <= 60)).alias("owed_31_to_60"),
        total(age > 60).alias("owed_over_60"),
        total(age.isNull()).alias("owed_undated"),
        F.min("sale_date").alias("oldest_sale"),
    )


def sales_cube(lines_at_outlet: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue by outlet, product type and month, with every subtotal and the total.

    An order has one outlet and one month, so only its types can repeat.  Its
    lines are summed per type first, and one of these rows stands for the whole
    order.  Orders then add up like amounts, and the subtotals come from rows as
    few as the groups, not from distinct counts over all lines.
    """
    types = products.select("product_id", F.col("type").alias("product_type"))
    month = F.trunc(F.to_date("sale_date"), "month").alias("month")
    typed = lines_at_outlet.join(types, "product_id", "left").repartition("order_id")
    per_order = typed.groupBy("order_id", F.col("register_outlet_id").alias("outlet_id"), "product_type", month).agg(
        F.sum("quantity").alias("units"), F.sum("price_total").alias("revenue")
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_type")) == 1
    dimensions = ["outlet_id", "product_type", "month"]
    groups = per_order.withColumn("first", first).groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("with_type"),
        F.count_if("first").alias("whole"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    flags = [(F.grouping(c) == 1).alias(f) for c, f in zip(dimensions, ("all_outlets", "all_types", "all_months"))]
    sums = [F.sum(c).alias(c) for c in ("with_type", "whole", "units", "revenue")]
    return groups.cube(*dimensions).agg(*flags, *sums).select(
        *dimensions,
        "all_outlets",
        "all_types",
        "all_months",
        F.when(F.col("all_types"), F.col("whole")).otherwise(F.col("with_type")).alias("orders"),
        F.col("units").cast(WIDE_UNITS).alias("units"),
        F.col("revenue").cast(SUM_AMOUNT).alias("revenue"),
    )
