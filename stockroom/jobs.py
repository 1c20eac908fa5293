"""Job entry points: each takes a session and the folder of landed tables.

A job reads the landed ``raw_*`` tables of ``landing_dir``, keeps the tables
it builds in ``store_root`` (by default a fresh folder under the session's
``spark.checkpoint.dir``) and returns its result as a DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.components import connected_components
from stockroom.plans import (
    data_access,
    erasure,
    incremental,
    landing_audit,
    page_load,
    raw_load,
    recommendations,
    replenishment,
    sales_reports,
    segments,
    stock,
    stock_reports,
    warehouse,
)
from stockroom.plans.refresh import Refresh
from stockroom.rules import DEFAULT_RULES, Rules
from stockroom.schemas import (
    CONSIGNMENTS,
    CUSTOMERS,
    ENTITIES,
    OUTLETS,
    PRODUCTS,
    REGISTERS,
    SALES,
    STOCK_MOVEMENTS,
    SUPPLIERS,
    Entity,
)
from stockroom.session import configure, new_store_root
from stockroom.sources import pages
from stockroom.sources.landing import document_json, landed_rows, read_landed
from stockroom.sources.lookup import write_for_lookup
from stockroom.sources.releases import ReleaseStore
from stockroom.sources.store import TableStore

# Report parameters: the sales period and the instants the reports look at.
PERIOD_FIRST_DAY = date(2026, 3, 1)
PERIOD_LAST_DAY = date(2026, 5, 31)
MONTH_ENDS = [date(2026, 3, 31), date(2026, 4, 30), date(2026, 5, 31)]
STOCK_PROBE_TIME = datetime(2026, 5, 1)
REPORT_DATE = date(2026, 5, 30)
COVER_AS_OF = datetime(2026, 5, 30)
DEAD_STOCK_SINCE = datetime(2026, 4, 30)
RESTATE_CUTOFF_RUN = 202605140530

# The job that builds each table of the stored warehouse in full.
BUILT_BY = {
    "sales_lines": "build_sales_lines",
    "customers": "build_customers",
    "products": "build_products",
    "inventory_log": "inventory_change_log",
    "movement_lines": "build_stock_movement_lines",
    "suppliers": "build_suppliers",
    "outlets": "build_outlets",
    "registers": "build_registers",
    "ledger": "ats_ledger",
}


def _refresh(spark, landing_dir, store_root, name, rules=DEFAULT_RULES, max_run=None) -> Refresh:
    configure(spark)
    root = store_root or new_store_root(spark, name)
    return Refresh(spark, landing_dir, root, rules, max_run=max_run)


def _landed_all(spark, landing_dir) -> dict[str, DataFrame]:
    return {t: read_landed(spark, landing_dir, e) for t, e in ENTITIES.items()}


# ---- raw loads ----------------------------------------------------------------------
def _load(spark, landing_dir, store_root, entity: Entity) -> DataFrame:
    r = _refresh(spark, landing_dir, store_root, f"load-{entity.table}")
    return raw_load.as_documents(r.raw(entity), entity)


def load_raw_sales(spark, landing_dir, store_root=None):
    """Raw sales after upserting every landed run in arrival order: last arrival per id, as JSON documents."""
    return _load(spark, landing_dir, store_root, SALES)


def load_raw_outlets(spark, landing_dir, store_root=None):
    """Raw outlets after upserting every landed run: last arrival per id, as JSON documents."""
    return _load(spark, landing_dir, store_root, OUTLETS)


def load_raw_registers(spark, landing_dir, store_root=None):
    """Raw registers after upserting every landed run: last arrival per id, as JSON documents."""
    return _load(spark, landing_dir, store_root, REGISTERS)


def load_raw_products(spark, landing_dir, store_root=None):
    """Raw products replaced by the latest catalogue run: first arrival per id, stamped with its time."""
    return _load(spark, landing_dir, store_root, PRODUCTS)


def load_raw_stock_movements(spark, landing_dir, store_root=None):
    """Raw stock movements replaced by the latest run: first arrival per id, later copies rejected."""
    return _load(spark, landing_dir, store_root, STOCK_MOVEMENTS)


def load_raw_customers(spark, landing_dir, store_root=None):
    """Raw customers replaced by the latest run: first arrival per id, later copies rejected."""
    return _load(spark, landing_dir, store_root, CUSTOMERS)


def load_raw_consignments(spark, landing_dir, store_root=None):
    """Raw consignments replaced by the latest run: first arrival per id, later copies rejected."""
    return _load(spark, landing_dir, store_root, CONSIGNMENTS)


def load_raw_suppliers(spark, landing_dir, store_root=None):
    """Raw suppliers emptied, then upserted from the latest run: last arrival per id."""
    return _load(spark, landing_dir, store_root, SUPPLIERS)


def rejected_records(spark, landing_dir, store_root=None):
    """Quarantine of refused landed records, written to the store."""
    r = _refresh(spark, landing_dir, store_root, "rejected-records")
    return r.store.replace("quarantine", r.rejected())


def erase_deleted_customers(spark, landing_dir, store_root=None):
    """Both raw tables with the personal data of deleted customers erased, one row per stored record."""
    r = _refresh(spark, landing_dir, store_root, "erase-customers")
    store = ReleaseStore(spark, r.store.path("released"))
    loaded = {e.table: store.write(e.table, r.raw(e)) for e in (SALES, CUSTOMERS)}
    store.publish(loaded)
    sales, customers = erasure.erase_stored(store)
    rows = [
        table.select(
            F.lit(entity.table).alias("entity"), "id", "erased", document_json(entity).alias("data"), "note", email
        )
        for entity, table, email in (
            (SALES, sales, F.col("customer")["email"].alias("email")),
            (CUSTOMERS, customers, F.col("email")),
        )
    ]
    return reduce(DataFrame.unionByName, rows)


def customer_data_export(spark, landing_dir, store_root=None):
    """A copy for each customer of all records held about them, stored so that one customer's are read alone."""
    r = _refresh(spark, landing_dir, store_root, "data-export")
    copies = data_access.customer_copies(r.raw(SALES), r.raw(CUSTOMERS), r.rules)
    return write_for_lookup(r.store, "customer_copies", copies, ["customer_id"]).select(copies.columns)


def ingest_all_raw(spark, landing_dir, store_root=None):
    """Load all eight raw tables, write the quarantine, report per entity.

    Upserted tables merge with what the store already holds, replaced tables
    are rebuilt from their latest run, so running the job again over the same
    landing gives the same tables and the same report.
    """
    r = _refresh(spark, landing_dir, store_root, "ingest-all-raw")
    quarantine = r.store.replace("quarantine", r.rejected())
    rows = []
    for table, entity in ENTITIES.items():
        landed = r.landed(entity)
        written = r.raw(entity)
        read = landed_rows(raw_load.loaded_rows(landed, entity).select("run_id", "page", "pos"))
        rejected = quarantine.where(F.col("entity") == table)
        rows.append(
            spark.range(1).select(
                F.lit(table).alias("entity"),
                read.select(F.count(F.lit(1))).scalar().alias("rows_read"),
                rejected.select(F.count(F.lit(1))).scalar().alias("rejected"),
                written.select(F.count(F.lit(1))).scalar().alias("stored"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


# ---- warehouse ----------------------------------------------------------------------
def build_customers(spark, landing_dir, store_root=None):
    """Customer dimension from the stored sales: greatest text per attribute, cleaned name and email."""
    return _refresh(spark, landing_dir, store_root, "customers").customers


def build_sales_lines(spark, landing_dir, store_root=None):
    """One row per sale line with header, first payment, channel, register remap and bulk units."""
    return _refresh(spark, landing_dir, store_root, "sales-lines").sales_lines


def build_products(spark, landing_dir, store_root=None):
    """Product dimension from the stored catalogue, inactive products included."""
    return _refresh(spark, landing_dir, store_root, "products").products


def inventory_snapshot(spark, landing_dir, store_root=None):
    """Stock on hand per product and outlet in the stored catalogue, stamped with its time."""
    return _refresh(spark, landing_dir, store_root, "inventory-snapshot").inventory_snapshot


def build_stock_movement_lines(spark, landing_dir, store_root=None):
    """One row per product line of the stored stock movements, sent and received counts kept."""
    return _refresh(spark, landing_dir, store_root, "movement-lines").movement_lines


def build_suppliers(spark, landing_dir, store_root=None):
    """Supplier dimension from the stored supplier records."""
    return _refresh(spark, landing_dir, store_root, "suppliers").suppliers


def build_outlets(spark, landing_dir, store_root=None):
    """Insert-only outlet dimension: each outlet as first seen, later edits never applied."""
    return _refresh(spark, landing_dir, store_root, "outlets").outlets


def build_registers(spark, landing_dir, store_root=None):
    """Insert-only register dimension: each register keeps the outlet it first had."""
    return _refresh(spark, landing_dir, store_root, "registers").registers


def inventory_change_log(spark, landing_dir, store_root=None):
    """The append-only inventory log after applying every catalogue run in order."""
    return _refresh(spark, landing_dir, store_root, "inventory-log").inventory_log.drop("run_id")


def inventory_changes_latest(spark, landing_dir, store_root=None):
    """The log rows that the newest catalogue run appends."""
    r = _refresh(spark, landing_dir, store_root, "inventory-latest")
    newest = r.landed(PRODUCTS).select(F.max("run_id")).scalar()
    return r.inventory_log.where(F.col("run_id") == newest).drop("run_id")


def warehouse_refresh(spark, landing_dir, store_root=None):
    """Write all eight warehouse tables to the store and report their sizes."""
    r = _refresh(spark, landing_dir, store_root, "warehouse-refresh")
    built = {
        "customers": r.customers,
        "sales_lines": r.sales_lines,
        "products": r.products,
        "inventory_log": r.inventory_log.drop("run_id"),
        "movement_lines": r.movement_lines,
        "suppliers": r.suppliers,
        "outlets": r.outlets,
        "registers": r.registers,
    }
    parts = []
    for name, df in built.items():
        stored = df if name in ("outlets", "registers", "inventory_log") else r.store.replace(f"wh/{name}", df)
        parts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    return reduce(DataFrame.unionByName, parts)


# ---- stock --------------------------------------------------------------------------
def hourly_sales(spark, landing_dir, store_root=None):
    """Units sold per outlet, product and hour, as negative stock movements."""
    return _refresh(spark, landing_dir, store_root, "hourly-sales").hourly_sales


def movement_history(spark, landing_dir, store_root=None):
    """Every stock event (receipts, transfers out, counts, hourly sales) on one time axis; stored."""
    return _refresh(spark, landing_dir, store_root, "history").history


def ledger_steps(spark, landing_dir, store_root=None):
    """The stock history summed per outlet, product, status and time."""
    return _refresh(spark, landing_dir, store_root, "steps").ledger_steps


def ats_ledger(spark, landing_dir, store_root=None):
    """Available-to-sell stock per outlet and product over time, written where it changes; stored."""
    return _refresh(spark, landing_dir, store_root, "ledger").ledger


def stock_on_hand_at(spark, landing_dir, store_root=None, t: datetime = STOCK_PROBE_TIME):
    """Stock of every ledger key as of an instant (inclusive), 0 before its first row."""
    return _refresh(spark, landing_dir, store_root, "on-hand").stock_on_hand_at(t)


def closing_stock_daily(spark, landing_dir, store_root=None):
    """Closing stock of every ledger key on every day of the sales period."""
    r = _refresh(spark, landing_dir, store_root, "closing-stock")
    return stock.closing_stock_daily(r.ledger, PERIOD_FIRST_DAY, PERIOD_LAST_DAY)


def negative_stock_events(spark, landing_dir, store_root=None):
    """Moments a key's stock drops below zero, with the balance before."""
    return stock_reports.negative_stock_events(_refresh(spark, landing_dir, store_root, "negative").ledger)


def stockout_periods(spark, landing_dir, store_root=None):
    """Periods a key's stock is at or below zero, with their end and lowest balance."""
    return stock_reports.stockout_periods(_refresh(spark, landing_dir, store_root, "stockouts").ledger)


def stocktake_variance(spark, landing_dir, store_root=None):
    """Completed stocktake counts against the ledger balance just before them."""
    r = _refresh(spark, landing_dir, store_root, "stocktake-variance")
    return stock_reports.stocktake_variance(r.movement_lines, r.ledger)


def days_of_cover(spark, landing_dir, store_root=None):
    """Days current stock lasts at the trailing 28-day sales rate."""
    r = _refresh(spark, landing_dir, store_root, "days-of-cover")
    return stock_reports.days_of_cover(r.ledger, r.hourly_sales, COVER_AS_OF)


def dead_stock(spark, landing_dir, store_root=None):
    """Keys holding stock with no sale since the cut-off day."""
    r = _refresh(spark, landing_dir, store_root, "dead-stock")
    return stock_reports.dead_stock(r.ledger, r.hourly_sales, DEAD_STOCK_SINCE)


def stock_turnover_monthly(spark, landing_dir, store_root=None):
    """Monthly units sold over the time-weighted mean balance per key."""
    r = _refresh(spark, landing_dir, store_root, "turnover")
    return stock_reports.stock_turnover_monthly(r.ledger, r.hourly_sales, PERIOD_FIRST_DAY, 3)


def ledger_exclusions(spark, landing_dir, store_root=None):
    """Counts of stock events that never reach the ledger, by reason."""
    r = _refresh(spark, landing_dir, store_root, "exclusions")
    return stock_reports.ledger_exclusions(
        r.sales_lines, r.registers, r.history, r.movement_lines, r.ledger_steps
    )


def restate_late_sales(spark, landing_dir, store_root=None, cutoff: int = RESTATE_CUTOFF_RUN):
    """Ledger rows that records landed after ``cutoff`` change, before and after."""
    root = store_root or new_store_root(spark, "restate")
    before = _refresh(spark, landing_dir, f"{root}/before", "restate", max_run=cutoff).ledger
    after = _refresh(spark, landing_dir, f"{root}/after", "restate").ledger
    key = ["outlet_id", "product_id", "asof_time"]
    a = stock_reports.timed_rows(before).select(*key, F.col("ats").alias("ats_before"), F.lit(True).alias("_a"))
    b = stock_reports.timed_rows(after).select(*key, F.col("ats").alias("ats_after"), F.lit(True).alias("_b"))
    both = a.join(b, key, "full_outer")
    return both.where(
        F.col("_a").isNull() | F.col("_b").isNull() | ~F.col("ats_before").eqNullSafe(F.col("ats_after"))
    ).select(*key, "ats_before", "ats_after")


def _stored_warehouse(spark, landing_dir, store_root, cutoff):
    """The stored warehouse with every run up to ``cutoff`` applied, the landed rows, and the runs left."""
    landed = {e.table: read_landed(spark, landing_dir, e) for e in incremental.ENTITIES_USED}
    stored = incremental.StoredWarehouse(spark, store_root or new_store_root(spark, "incremental"))
    runs = stored.pending(landed)
    if first := [r for r in runs if r <= cutoff]:
        stored.apply(incremental.of_runs(landed, first))
    return stored, landed, [r for r in runs if r > cutoff]


def ledger_incremental_update(spark, landing_dir, store_root=None, cutoff: int = RESTATE_CUTOFF_RUN):
    """Bring the ledger stored after ``cutoff`` up to date from what the later runs change."""
    stored, landed, later = _stored_warehouse(spark, landing_dir, store_root, cutoff)
    if later:
        stored.apply(incremental.of_runs(landed, later))
    return stored.table("ledger")


def incremental_refresh(spark, landing_dir, store_root=None, cutoff: int = RESTATE_CUTOFF_RUN):
    """Apply each run after ``cutoff`` to the stored warehouse; rows each table has, gained and lost.

    Tables are named like the jobs that build them in full.
    """
    stored, landed, later = _stored_warehouse(spark, landing_dir, store_root, cutoff)
    changes = [
        (run, BUILT_BY[name], *counts)
        for run in later
        for name, *counts in stored.apply(incremental.of_runs(landed, [run]))
    ]
    return spark.createDataFrame(
        changes, "run_id BIGINT, table_name STRING, row_count BIGINT, added BIGINT, removed BIGINT"
    )


def fifo_stock_valuation(spark, landing_dir, store_root=None):
    """First-in first-out value of each product's stock at the end of each month of the sales period."""
    r = _refresh(spark, landing_dir, store_root, "fifo-value")
    return replenishment.fifo_stock_valuation(r.ledger, r.movement_lines, MONTH_ENDS)


def transfer_proposals(spark, landing_dir, store_root=None):
    """Transfers that refill outlets low on a product from other outlets' surplus."""
    r = _refresh(spark, landing_dir, store_root, "transfer-proposals")
    return replenishment.transfer_proposals(r.inventory_snapshot)


def purchase_proposals(spark, landing_dir, store_root=None):
    """What to order from suppliers: shortages that neither transfers nor open deliveries cover."""
    r = _refresh(spark, landing_dir, store_root, "purchase-proposals")
    return replenishment.purchase_proposals(r.inventory_snapshot, r.movement_lines, r.products)


def lost_sales(spark, landing_dir, store_root=None):
    """Units and revenue each outlet lost while a product was out of stock."""
    r = _refresh(spark, landing_dir, store_root, "lost-sales")
    return stock_reports.lost_sales(r.ledger, r.hourly_sales, r.products, PERIOD_FIRST_DAY, REPORT_DATE)


# ---- sales analytics ---------------------------------------------------------------
def _at_outlet(r: Refresh) -> DataFrame:
    return stock.sales_with_outlet(r.sales_lines, r.registers)


def outlet_daily_sales(spark, landing_dir, store_root=None):
    """Orders, lines, units and revenue per outlet, day and channel."""
    return sales_reports.outlet_daily_sales(_at_outlet(_refresh(spark, landing_dir, store_root, "outlet-daily")))


def sales_channel_daily(spark, landing_dir, store_root=None):
    """Orders, lines and revenue per day for bricks-and-mortar and online sales."""
    return sales_reports.sales_channel_daily(_refresh(spark, landing_dir, store_root, "channel-daily").sales_lines)


def product_weekly_velocity(spark, landing_dir, store_root=None):
    """Weekly units and orders per outlet and product."""
    return sales_reports.product_weekly_velocity(_at_outlet(_refresh(spark, landing_dir, store_root, "velocity")))


def top_products_per_outlet(spark, landing_dir, store_root=None):
    """The ten products with most units at each outlet."""
    return sales_reports.top_products_per_outlet(_at_outlet(_refresh(spark, landing_dir, store_root, "top-products")))


def top_customers_by_spend(spark, landing_dir, store_root=None):
    """The twenty customers with the greatest spend, walk-in sales left out."""
    return sales_reports.top_customers_by_spend(_refresh(spark, landing_dir, store_root, "top-customers").sales_lines)


def customer_rfm(spark, landing_dir, store_root=None):
    """Recency, frequency and spend of each known customer."""
    return sales_reports.customer_rfm(_refresh(spark, landing_dir, store_root, "rfm").sales_lines, REPORT_DATE)


def customer_segments(spark, landing_dir, store_root=None):
    """Five segments of known customers with similar recency, frequency and spend."""
    r = _refresh(spark, landing_dir, store_root, "segments")
    return segments.customer_segments(r.store, sales_reports.customer_rfm(r.sales_lines, REPORT_DATE))


def outlet_margin_daily(spark, landing_dir, store_root=None):
    """Revenue, cost of goods sold and gross margin per outlet and day."""
    return sales_reports.outlet_margin_daily(_at_outlet(_refresh(spark, landing_dir, store_root, "margin")))


def receivables_aging(spark, landing_dir, store_root=None):
    """Open layby and account debts per customer, by age."""
    return sales_reports.receivables_aging(_refresh(spark, landing_dir, store_root, "receivables").raw(SALES), REPORT_DATE)


def sales_cube(spark, landing_dir, store_root=None):
    """Orders, units and revenue by outlet, product type and month, with every subtotal."""
    r = _refresh(spark, landing_dir, store_root, "sales-cube")
    return sales_reports.sales_cube(_at_outlet(r), r.products)


def product_recommendations(spark, landing_dir, store_root=None):
    """Up to ten products for each known customer, by what customers with shared purchases bought."""
    r = _refresh(spark, landing_dir, store_root, "recommendations")
    bought = r.store.replace("purchases", recommendations.purchases(r.sales_lines, r.rules))
    return recommendations.product_recommendations(bought, r.products)


def basket_pair_counts(spark, landing_dir, store_root=None):
    """Pairs of products bought together in at least three sales."""
    return sales_reports.basket_pair_counts(_refresh(spark, landing_dir, store_root, "basket-pairs").sales_lines)


def customer_cohorts(spark, landing_dir, store_root=None):
    """Customers of each first-purchase month active again in each later month."""
    return sales_reports.customer_cohorts(_refresh(spark, landing_dir, store_root, "cohorts").sales_lines)


def returns_analysis(spark, landing_dir, store_root=None):
    """Each return linked to the sale it refunds, with delay and units."""
    return sales_reports.returns_analysis(_refresh(spark, landing_dir, store_root, "returns").raw(SALES))


def payment_mix_daily(spark, landing_dir, store_root=None):
    """Payments per day and payment type, every tender of a split payment counted."""
    return sales_reports.payment_mix_daily(_refresh(spark, landing_dir, store_root, "payment-mix").raw(SALES))


def register_takings_daily(spark, landing_dir, store_root=None):
    """Takings per register, day and payment type, with the register's outlet."""
    r = _refresh(spark, landing_dir, store_root, "takings")
    return sales_reports.register_takings_daily(r.raw(SALES), r.registers)


def sale_totals_check(spark, landing_dir, store_root=None):
    """Stored sales whose header totals disagree with their lines or payments."""
    return sales_reports.sale_totals_check(_refresh(spark, landing_dir, store_root, "totals-check").raw(SALES))


def customer_id_mismatch(spark, landing_dir, store_root=None):
    """Stored sales whose customer id differs from the nested customer's id."""
    return sales_reports.customer_id_mismatch(_refresh(spark, landing_dir, store_root, "id-mismatch").raw(SALES))


def orphan_sales(spark, landing_dir, store_root=None):
    """Sales at unknown or missing registers, which the ledger drops."""
    r = _refresh(spark, landing_dir, store_root, "orphans")
    return sales_reports.orphan_sales(r.sales_lines, r.registers)


def approx_distinct_customers_daily(spark, landing_dir, store_root=None):
    """Distinct customers per outlet and day, estimated with HyperLogLog++ (1% relative error)."""
    return sales_reports.approx_distinct_customers_daily(
        _at_outlet(_refresh(spark, landing_dir, store_root, "approx-customers"))
    )


def approx_basket_value_quantiles(spark, landing_dir, store_root=None):
    """Median, 90th and 99th percentile order value per outlet from a quantile sketch."""
    return sales_reports.approx_basket_value_quantiles(
        _at_outlet(_refresh(spark, landing_dir, store_root, "basket-quantiles"))
    )


def heavy_hitter_products_approx(spark, landing_dir, store_root=None):
    """Products on at least 1% of all sale lines, with their line counts."""
    return sales_reports.heavy_hitter_products(_refresh(spark, landing_dir, store_root, "heavy-hitters").sales_lines)


def sales_anomalies(spark, landing_dir, store_root=None):
    """Outlet days whose revenue departs over three deviations from the trailing 28 days."""
    return sales_reports.sales_anomalies(_at_outlet(_refresh(spark, landing_dir, store_root, "anomalies")))


def demand_forecast(spark, landing_dir, store_root=None):
    """Weekly demand forecast per outlet and product, with the stock it leaves in the ledger."""
    r = _refresh(spark, landing_dir, store_root, "forecast")
    return sales_reports.demand_forecast(_at_outlet(r), ledger=r.ledger)


def customer_identity_clusters(spark, landing_dir, store_root=None):
    """Customer records linked by a shared email or phone number, transitively."""
    raw = _refresh(spark, landing_dir, store_root, "identity").raw(CUSTOMERS)
    email = F.lower(F.trim("email"))
    phone = F.regexp_replace(F.coalesce("phone", F.lit("")), r"[^0-9]", "")
    keys = raw.select(
        F.col("id").alias("node"),
        F.array(
            F.when(F.length(email) > 0, F.concat(F.lit("e:"), email)),
            F.when(F.length(phone) >= 7, F.concat(F.lit("p:"), phone)),
        ).alias("_k"),
    ).select("node", F.explode("_k").alias("key"))
    comps = connected_components(raw.select(F.col("id").alias("node")), keys)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


# ---- stock and catalogue analytics ---------------------------------------------------
def transfer_discrepancies(spark, landing_dir, store_root=None):
    """Received outlet transfers whose sent and received units differ."""
    return stock_reports.transfer_discrepancies(_refresh(spark, landing_dir, store_root, "transfers").movement_lines)


def supplier_receipts_monthly(spark, landing_dir, store_root=None):
    """Units and cost received from each supplier per month."""
    return stock_reports.supplier_receipts_monthly(_refresh(spark, landing_dir, store_root, "receipts").movement_lines)


def supplier_lead_times(spark, landing_dir, store_root=None):
    """Days from ordering to receipt of supplier deliveries, per supplier and month received."""
    r = _refresh(spark, landing_dir, store_root, "lead-times")
    return stock_reports.supplier_lead_times(r.raw(STOCK_MOVEMENTS))


def supplier_fill_rate(spark, landing_dir, store_root=None):
    """Units received against units expected on supplier deliveries, per supplier and month received."""
    r = _refresh(spark, landing_dir, store_root, "fill-rate")
    return stock_reports.supplier_fill_rate(r.movement_lines)


def consignment_performance(spark, landing_dir, store_root=None):
    """Consignments per outlet, type and month ordered: received, on time, mean days to receive."""
    r = _refresh(spark, landing_dir, store_root, "consignments")
    return stock_reports.consignment_performance(r.raw(CONSIGNMENTS))


def ledger_reconciliation(spark, landing_dir, store_root=None):
    """Logged catalogue counts against the ledger balance just before them."""
    r = _refresh(spark, landing_dir, store_root, "reconciliation")
    return stock_reports.ledger_reconciliation(r.inventory_log, r.ledger)


def ledger_rounding_audit(spark, landing_dir, store_root=None):
    """Per outlet and product, the final ledger balance against the exact unrounded sum since the last reset."""
    r = _refresh(spark, landing_dir, store_root, "rounding-audit")
    return stock_reports.ledger_rounding_audit(r.ledger_steps, r.ledger)


def reorder_alerts(spark, landing_dir, store_root=None):
    """Catalogue stock at or below its reorder point, with the shortfall to the restock level."""
    return stock_reports.reorder_alerts(_refresh(spark, landing_dir, store_root, "reorder").inventory_snapshot)


def unknown_supplier_products(spark, landing_dir, store_root=None):
    """Products whose supplier name is missing or matches no supplier."""
    r = _refresh(spark, landing_dir, store_root, "unknown-suppliers")
    return stock_reports.unknown_supplier_products(r.products, r.suppliers)


def product_price_history(spark, landing_dir, store_root=None):
    """Price changes of each product between the catalogue runs where it is present."""
    landed = read_landed(spark, landing_dir, PRODUCTS)
    return landing_audit.product_price_history(
        warehouse.first_arrival_per_run(raw_load.valid_ids(landed))
    )


def inventory_snapshot_diff(spark, landing_dir, store_root=None):
    """Stock counts added, removed or changed between consecutive catalogue runs."""
    landed = read_landed(spark, landing_dir, PRODUCTS)
    return landing_audit.inventory_snapshot_diff(
        warehouse.first_arrival_per_run(raw_load.valid_ids(landed))
    )


# ---- landing audits -----------------------------------------------------------------
def landing_quality_report(spark, landing_dir, store_root=None):
    """Per entity and run: rows, copies, bad ids, repeated ids and pages landed."""
    return landing_audit.landing_quality_report(_landed_all(spark, landing_dir))


def page_counts(spark, landing_dir, store_root=None):
    """Records, least and greatest position of every landed page."""
    return landing_audit.page_counts(_landed_all(spark, landing_dir))


def limit_pages(spark, landing_dir, store_root=None):
    """Landed rows on the first pages of each run, under the extractor's page caps."""
    parts = [
        landing_audit.limit_pages(t, df, ENTITIES[t].page_cap)
        for t, df in _landed_all(spark, landing_dir).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def lookback_extract(spark, landing_dir, store_root=None, rules: Rules = DEFAULT_RULES):
    """Landed sales updated within the look-back window before their run."""
    return landing_audit.lookback_extract(read_landed(spark, landing_dir, SALES), rules.lookback_hours)


def sale_status_transitions(spark, landing_dir, store_root=None):
    """Every change of a sale's status between successive arrivals."""
    return landing_audit.sale_status_transitions(read_landed(spark, landing_dir, SALES))


def sale_version_history(spark, landing_dir, store_root=None):
    """Each version of every sale with the runs it was valid for."""
    return landing_audit.sale_version_history(read_landed(spark, landing_dir, SALES))


def upsert_change_summary(spark, landing_dir, store_root=None):
    """Per sales run, the ids the upsert inserts and the ids it updates."""
    return landing_audit.upsert_change_summary(read_landed(spark, landing_dir, SALES))


def revenue_restatements(spark, landing_dir, store_root=None):
    """How each extract run changed the revenue already stored for a day."""
    return landing_audit.revenue_restatements(read_landed(spark, landing_dir, SALES))


def outlet_changes(spark, landing_dir, store_root=None):
    """Outlet renames and address changes between runs."""
    return landing_audit.outlet_changes(read_landed(spark, landing_dir, OUTLETS))


def register_moves(spark, landing_dir, store_root=None):
    """Registers that moved outlet between runs, with the outlet the dimension keeps."""
    r = _refresh(spark, landing_dir, store_root, "register-moves")
    return landing_audit.register_moves(r.landed(REGISTERS), r.registers)


# ---- files --------------------------------------------------------------------------
def write_pages(spark, landing_dir, store_root=None):
    """Land every entity's runs as page files and count the records read back."""
    root = store_root or new_store_root(spark, "pages")
    out = []
    for table, entity in ENTITIES.items():
        target = f"{root}/pages/{entity.envelope_key}"
        pages.write_pages(read_landed(spark, landing_dir, entity), entity, target)
        back = pages.read_pages(spark, target, entity)
        out.append(
            back.groupBy("run_id", "page").agg(F.count(F.lit(1)).alias("records")).select(
                F.lit(entity.envelope_key).alias("entity"), "run_id", "page", "records"
            )
        )
    return reduce(DataFrame.unionByName, out)


def landing_folder_cycle(spark, landing_dir, store_root=None):
    """Every sales run through the one landing folder they share: files cleared and landed, records, rows stored."""
    configure(spark)
    store = TableStore(spark, store_root or new_store_root(spark, "landing-cycle"))
    return page_load.landing_folder_cycle(spark, store, read_landed(spark, landing_dir, SALES))


def write_clustered_sales_lines(spark, landing_dir, store_root=None):
    """The sales lines written clustered by product with a bloom filter on contact email."""
    r = _refresh(spark, landing_dir, store_root, "clustered-lines")
    path = pages.write_clustered(
        r.sales_lines,
        f"{r.store.root}/sales_lines_clustered",
        cluster_by="product_id",
        bloom="contact_email",
        split_by="order_id",
    )
    return spark.read.parquet(path).select(
        "order_id", "row_id", "product_id", "contact_email", "quantity", "price_total"
    )


def write_lookup_tables(spark, landing_dir, store_root=None):
    """Customers, products and suppliers written so that one record is found by its id without reading the rest."""
    r = _refresh(spark, landing_dir, store_root, "lookup-tables")
    tables = (
        ("customers", r.customers, "customer_id", "customer_name"),
        ("products", r.products, "product_id", "name"),
        ("suppliers", r.suppliers, "supplier_id", "supplier_name"),
    )
    return reduce(DataFrame.unionByName, [
        write_for_lookup(r.store, f"lookup/{name}", rows, [key]).select(
            F.lit(name).alias("table_name"), F.col(key).alias("id"), F.col(title).alias("name")
        )
        for name, rows, key, title in tables
    ])


def write_sales_line_lookups(spark, landing_dir, store_root=None):
    """The sales lines written so that lookups by product and by email each open one slice of the files."""
    r = _refresh(spark, landing_dir, store_root, "line-lookups")
    stored = write_for_lookup(r.store, "lookup/sales_lines", r.sales_lines, ["product_id", "contact_email"])
    return stored.select("order_id", "row_id", "product_id", "contact_email", "quantity", "price_total")


def end_to_end_refresh(spark, landing_dir, store_root=None):
    """Land page files, load raw tables from them, refresh the warehouse, rebuild the ledger.

    The page files are packed: their field names repeat in every record.
    """
    root = store_root or new_store_root(spark, "end-to-end")
    landing = f"{root}/landing"
    for table, entity in ENTITIES.items():
        pages.write_pages(read_landed(spark, landing_dir, entity), entity, f"{landing}/{entity.envelope_key}", "gzip")
    r = Refresh(
        spark,
        landing,
        f"{root}/store",
        reader=lambda entity: pages.read_pages(spark, f"{landing}/{entity.envelope_key}", entity),
    )
    summary = {
        "raw_register_sales": r.raw(SALES),
        "raw_products": r.raw(PRODUCTS),
        "raw_stock_movements": r.raw(STOCK_MOVEMENTS),
        "raw_suppliers": r.raw(SUPPLIERS),
        "raw_outlets": r.raw(OUTLETS),
        "raw_registers": r.raw(REGISTERS),
        "raw_customers": r.raw(CUSTOMERS),
        "raw_consignments": r.raw(CONSIGNMENTS),
        "customers": r.store.replace("wh/customers", r.customers),
        "sales_lines": r.store.replace("wh/sales_lines", r.sales_lines),
        "products": r.store.replace("wh/products", r.products),
        "inventory_log": r.inventory_log,
        "movement_lines": r.store.replace("wh/movement_lines", r.movement_lines),
        "suppliers": r.store.replace("wh/suppliers", r.suppliers),
        "outlets": r.outlets,
        "registers": r.registers,
        "history": r.history,
        "ledger": r.ledger,
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        for name, df in summary.items()
    ]
    return reduce(DataFrame.unionByName, parts)
