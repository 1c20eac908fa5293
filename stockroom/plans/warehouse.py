"""Warehouse tables built from the raw tables.

Each builder takes stored raw tables (typed record columns, see
``raw_load``) and returns a flat DataFrame.  Header-level expressions are
computed once per record before ``explode``, so the per-line work is a plain
projection; every builder reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.sales import (
    convert_quantity,
    first_payment,
    remap_register,
    sales_channel,
)
from stockroom.functions.text import clean_name, contact_email
from stockroom.functions.values import amount, integer, timestamp
from stockroom.rules import DEFAULT_RULES, Rules

CUSTOMER_FIELDS = (
    "first_name", "last_name", "company_name", "phone", "mobile", "fax", "email",
    "physical_address1", "physical_address2", "physical_suburb", "physical_city",
    "physical_postcode", "physical_state", "physical_country_id", "postal_address1",
    "postal_address2", "postal_suburb", "postal_city", "postal_postcode", "postal_state",
    "postal_country_id", "enable_loyalty", "loyalty_balance", "updated_at", "deleted_at",
    "balance", "year_to_date", "date_of_birth", "sex",
)

PRODUCT_TEXT_FIELDS = (
    "name", "date", "type", "sku", "active", "supplier_name", "supplier_code", "brand_name",
    "tags", "variant_option_one_name", "variant_option_one_value",
)

INVENTORY_LOG_DDL = (
    "product_id STRING, outlet_id STRING, ats DECIMAL(18,5), reorder_point STRING, "
    "restock_level STRING, asof_time TIMESTAMP"
)
OUTLETS_DDL = (
    "outlet_id STRING, location STRING, physical_city STRING, physical_address1 STRING, "
    "physical_address2 STRING, physical_postcode STRING, physical_state STRING"
)
REGISTERS_DDL = "register_id STRING, name STRING, outlet_id STRING"


def greatest_texts(raw_sales: DataFrame) -> DataFrame:
    """Per nested customer id, the greatest text of each attribute and the number of ``sales``.

    The greatest value is taken column by column, so one row can mix
    records.  Records without a nested customer form the NULL group.  The
    grouping uses map-side partial aggregation, so a customer holding a large
    share of the sales (the walk-in customer) costs one row per map task in
    the shuffle.
    """
    cust = F.col("customer")
    aggs = [F.max(cust[f]).alias(f) for f in CUSTOMER_FIELDS]
    aggs += [
        F.max(cust["contact"]["company_name"]).alias("contact_company_name"),
        F.max(cust["contact"]["phone"]).alias("contact_phone"),
        F.max(cust["contact"]["email"]).alias("_email"),
        F.max("customer_name").alias("_name"),
    ]
    return raw_sales.groupBy(cust["id"].alias("customer_id")).agg(*aggs, F.count(F.lit(1)).alias("sales"))


def customer_rows(greatest: DataFrame) -> DataFrame:
    """The customer dimension from each customer's greatest texts; the name is cleaned last."""
    named = greatest.withColumn("customer_name", clean_name("_name"))
    return named.select(
        "customer_id",
        "customer_name",
        *CUSTOMER_FIELDS,
        "contact_company_name",
        "contact_phone",
        contact_email("_email", "customer_name").alias("contact_email"),
    )


def build_customers(raw_sales: DataFrame) -> DataFrame:
    """One row per nested customer id; each attribute is the greatest text seen."""
    return customer_rows(greatest_texts(raw_sales))


SALES_LINE_COLUMNS = (
    "order_id", "row_id", "register_id", "old_register_id", "customer_id", "contact_email",
    "customer_name", "sale_date", "created_at", "order_total_price", "order_total_cost",
    "order_total_tax", "order_tax_name", "order_status", "invoice_number", "order_return_for",
    "order_total_payment", "payment_type", "payment_label", "store_type", "product_id",
    "line_item_sequence", "quantity", "price", "cost", "discount", "loyalty_value", "tax",
    "tax_id", "tax_name", "tax_rate", "tax_total", "price_total",
    "display_retail_price_tax_inclusive", "line_status",
)


def sales_headers(
    raw_sales: DataFrame, rules: Rules = DEFAULT_RULES, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Per-sale header columns of the sales lines, plus the line list.

    ``extra`` columns of the sale records are carried along.
    """
    pay = first_payment("register_sale_payments")
    name = clean_name("customer_name")
    return raw_sales.select(
        F.col("id").alias("order_id"),
        remap_register("register_id", pay["label"], rules).alias("register_id"),
        F.col("register_id").alias("old_register_id"),
        "customer_id",
        contact_email(F.col("customer")["contact"]["email"], name).alias("contact_email"),
        name.alias("customer_name"),
        timestamp("sale_date").alias("sale_date"),
        timestamp("created_at").alias("created_at"),
        amount("total_price").alias("order_total_price"),
        amount("total_cost").alias("order_total_cost"),
        amount("total_tax").alias("order_total_tax"),
        F.col("tax_name").alias("order_tax_name"),
        F.col("status").alias("order_status"),
        "invoice_number",
        F.col("return_for").alias("order_return_for"),
        amount(F.col("totals")["total_payment"]).alias("order_total_payment"),
        pay["name"].alias("payment_type"),
        pay["label"].alias("payment_label"),
        sales_channel(pay["label"], rules).alias("store_type"),
        "register_sale_products",
        *extra,
    )


def build_sales_lines(
    raw_sales: DataFrame, rules: Rules = DEFAULT_RULES, extra: tuple[str, ...] = ()
) -> DataFrame:
    """One row per sale line with the order header, payment, channel and unit rules.

    ``extra`` columns of the sale records are carried along after the others.
    """
    headers = sales_headers(raw_sales, rules, extra)
    lines = headers.withColumn("line", F.explode("register_sale_products")).drop(
        "register_sale_products"
    )
    ln = F.col("line")
    return lines.select(
        "order_id",
        ln["id"].alias("row_id"),
        *SALES_LINE_COLUMNS[2:20],
        ln["product_id"].alias("product_id"),
        integer(ln["sequence"]).alias("line_item_sequence"),
        convert_quantity(ln["product_id"], ln["quantity"], rules).alias("quantity"),
        amount(ln["price"]).alias("price"),
        amount(ln["cost"]).alias("cost"),
        amount(ln["discount"]).alias("discount"),
        amount(ln["loyalty_value"]).alias("loyalty_value"),
        amount(ln["tax"]).alias("tax"),
        ln["tax_id"].alias("tax_id"),
        ln["tax_name"].alias("tax_name"),
        amount(ln["tax_rate"]).alias("tax_rate"),
        amount(ln["tax_total"]).alias("tax_total"),
        amount(ln["price_total"]).alias("price_total"),
        ln["display_retail_price_tax_inclusive"].alias("display_retail_price_tax_inclusive"),
        ln["status"].alias("line_status"),
        *extra,
    )


def build_products(raw_products: DataFrame) -> DataFrame:
    """One row per stored product; text copied, price and taxes as decimals."""
    return raw_products.select(
        F.col("id").alias("product_id"),
        *PRODUCT_TEXT_FIELDS,
        amount("price").alias("price"),
        amount("tax").alias("tax"),
        amount("tax_rate").alias("tax_rate"),
    )


def inventory_snapshot(raw_products: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per inventory element of each stored product, stamped with its time.

    ``extra`` columns of the product rows are carried along after the others.
    """
    inv = raw_products.select(
        F.col("id").alias("product_id"), "asof_time", *extra, F.explode("inventory").alias("inv")
    )
    return inv.select(
        "product_id",
        F.col("inv")["outlet_id"].alias("outlet_id"),
        amount(F.col("inv")["count"]).alias("ats"),
        F.col("inv")["reorder_point"].alias("reorder_point"),
        F.col("inv")["restock_level"].alias("restock_level"),
        "asof_time",
        *extra,
    )


def build_stock_movement_lines(raw_movements: DataFrame) -> DataFrame:
    """One row per product line of each stored movement, sent and received counts kept."""
    mv = raw_movements.select(
        F.col("id").alias("sm_id"),
        "name", "type", "outlet_id", "source_outlet_id", "supplier_id",
        timestamp("received_at").alias("received_at"),
        timestamp("created_at").alias("created_at"),
        "status",
        F.explode("products").alias("line"),
    )
    ln = F.col("line")
    return mv.select(
        "sm_id", "name", "type", "outlet_id", "source_outlet_id", "supplier_id",
        "received_at", "created_at", "status",
        ln["product_id"].alias("product_id"),
        ln["name"].alias("product_name"),
        amount(ln["count"]).alias("count"),
        amount(ln["received"]).alias("received"),
        amount(ln["cost"]).alias("cost"),
    )


def build_suppliers(raw_suppliers: DataFrame) -> DataFrame:
    return raw_suppliers.select(
        F.col("id").alias("supplier_id"),
        F.col("name").alias("supplier_name"),
        "description",
        "company_name",
    )


def outlet_rows(raw_outlets: DataFrame) -> DataFrame:
    return raw_outlets.select(
        F.col("id").alias("outlet_id"),
        F.col("name").alias("location"),
        "physical_city", "physical_address1", "physical_address2",
        "physical_postcode", "physical_state",
    )


def register_rows(raw_registers: DataFrame) -> DataFrame:
    return raw_registers.select(F.col("id").alias("register_id"), "name", "outlet_id")


def not_in(new: DataFrame, existing: DataFrame, key: str, existing_key: str | None = None) -> DataFrame:
    """Rows of ``new`` whose ``key`` is NOT IN ``existing``, with SQL NULL semantics.

    One NULL among the existing keys admits nothing; a NULL new key is never
    admitted unless ``existing`` is empty.  Spark plans this as a NULL-aware
    anti join (broadcast for small dimensions, shuffled otherwise).
    """
    ek = existing_key or key
    return new.where(~F.col(key).isin(existing.select(F.col(ek))))


def first_seen_versions(landed: DataFrame) -> DataFrame:
    """Per id, its last arrival within the first run where the id appears.

    This is the version an insert-only dimension keeps when it is refreshed
    after every run: the raw table after the id's first run holds the last
    arrival of that run, and later refreshes never touch the id again.
    """
    payload = [c for c in landed.columns if c != "id"]
    order = F.struct(F.col("run_id"), -F.col("page"), -F.col("pos"))
    picked = landed.groupBy("id").agg(
        F.min_by(F.struct(*[F.col(c) for c in payload]), order).alias("_rec")
    )
    return picked.select("id", "_rec.*")


def inventory_change_log(snapshots: DataFrame) -> DataFrame:
    """The append-only inventory log after applying every snapshot in time order.

    ``snapshots`` holds inventory rows of several catalogue runs with a
    ``run_id`` column (each run reduced as the raw product load does).  A row
    is logged unless the log holds, for its product and outlet, a row with an
    equal count at the key's latest logged time.  Rows with a NULL outlet or
    count never match.

    For a key with one element per snapshot this is "count differs from the
    previous snapshot's count", one window over the key.  A key with repeated
    elements in some snapshot keeps a set of counts as its state; those keys
    are replayed with a fold over their snapshots.  Both run after one
    shuffle on (product, outlet); the result keeps ``run_id``.
    """
    base = snapshots.select(
        "product_id", "outlet_id", "ats", "reorder_point", "restock_level", "asof_time", "run_id"
    )
    no_outlet = base.where(F.col("outlet_id").isNull())
    # One hash partitioning on (product, outlet) serves every window and
    # grouping below, which all cluster on those two columns and more.
    keyed = base.where(F.col("outlet_id").isNotNull()).repartition("product_id", "outlet_id")

    per_run = Window.partitionBy("product_id", "outlet_id", "run_id")
    per_key = Window.partitionBy("product_id", "outlet_id")
    counted = keyed.withColumn("_n", F.count(F.lit(1)).over(per_run)).withColumn(
        "_multi", F.max("_n").over(per_key) > 1
    )

    simple = counted.where(~F.col("_multi"))
    prev = F.lag("ats").over(per_key.orderBy("run_id"))
    first = F.row_number().over(per_key.orderBy("run_id")) == 1
    simple_log = simple.withColumn(
        "_logged", first | F.col("ats").isNull() | prev.isNull() | (F.col("ats") != prev)
    ).where(F.col("_logged"))

    multi = counted.where(F.col("_multi"))
    runs = multi.groupBy("product_id", "outlet_id", "run_id").agg(
        F.collect_list(
            F.struct("ats", "reorder_point", "restock_level", "asof_time", "run_id")
        ).alias("rows")
    )
    per_key_runs = runs.groupBy("product_id", "outlet_id").agg(
        F.sort_array(F.collect_list(F.struct("run_id", "rows"))).alias("snaps")
    )
    row_t = "struct<ats:decimal(18,5),reorder_point:string,restock_level:string,asof_time:timestamp,run_id:bigint>"
    init = F.struct(
        F.array().cast("array<decimal(18,5)>").alias("latest"),
        F.array().cast(f"array<{row_t}>").alias("out"),
    )

    def step(acc, snap):
        added = F.filter(
            snap["rows"],
            lambda r: r["ats"].isNull() | ~F.array_contains(acc["latest"], r["ats"]),
        )
        logged = F.filter(F.transform(added, lambda r: r["ats"]), lambda a: a.isNotNull())
        return F.struct(
            F.when(F.size(added) > 0, logged).otherwise(acc["latest"]).alias("latest"),
            F.concat(acc["out"], added).alias("out"),
        )

    folded = per_key_runs.select(
        "product_id", "outlet_id", F.explode(F.aggregate("snaps", init, step)["out"]).alias("r")
    ).select("product_id", "outlet_id", "r.*")

    cols = ["product_id", "outlet_id", "ats", "reorder_point", "restock_level", "asof_time", "run_id"]
    return (
        simple_log.select(cols)
        .unionByName(folded.select(cols))
        .unionByName(no_outlet.select(cols))
    )


def inventory_changes(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of one snapshot that the log does not already hold as the key's latest count.

    Used to append one new snapshot to a stored log: the log is reduced to
    its rows at each key's latest time, then ``snapshot`` is anti-joined on
    product, outlet and count (plain equality, so NULLs never match).
    """
    latest_t = F.max("asof_time").over(Window.partitionBy("product_id", "outlet_id"))
    latest = (
        log.where(F.col("asof_time").isNotNull())
        .withColumn("_t", latest_t)
        .where(F.col("asof_time") == F.col("_t"))
        .select("product_id", "outlet_id", "ats")
    )
    return snapshot.join(latest, ["product_id", "outlet_id", "ats"], "left_anti")


def first_arrival_per_run(landed: DataFrame) -> DataFrame:
    """Per run and id, the first arrival (page, then pos): each run as a replace load keeps it."""
    payload = [c for c in landed.columns if c not in ("id", "run_id")]
    picked = landed.groupBy("run_id", "id").agg(
        F.min_by(F.struct(*[F.col(c) for c in payload]), F.struct("page", "pos")).alias("_rec")
    )
    return picked.select("id", "run_id", "_rec.*")
