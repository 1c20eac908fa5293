"""Sale values that can't be read as amounts or times, kept aside for whoever corrects them.

The warehouse reads such a value as NULL, so one bad text doesn't stop a
refresh; this table tells which figures lack it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.values import is_number, is_time, is_whole_number
from stockroom.plans.warehouse import build_sales_lines
from stockroom.rules import DEFAULT_RULES, Rules
from stockroom.sources.store import TableStore

HEADER = {
    is_number: ("total_price", "total_cost", "total_tax", "totals.total_payment"),
    is_time: ("sale_date", "created_at"),
}
LINE = {
    is_number: (
        "quantity", "price", "cost", "discount", "loyalty_value", "tax", "tax_rate", "tax_total", "price_total",
    ),
    is_whole_number: ("sequence",),
}


def unreadable_values(raw_sales: DataFrame) -> DataFrame:
    """One row per unreadable value of the stored sales: ``order_id, row_id, field, value``.

    ``row_id`` is the line's id, NULL for values of the sale itself.  NULL is
    readable, empty text isn't.
    """

    def faults(checks, value_of, row_id: Column) -> Column:
        found = []
        for readable, fields in checks.items():
            for field in fields:
                value = value_of(field)
                fault = F.struct(row_id.alias("row_id"), F.lit(field).alias("field"), value.alias("value"))
                found.append(F.when(value.isNotNull() & ~readable(value), fault))
        return F.array_compact(F.array(*found))

    lines = F.transform("register_sale_products", lambda line: faults(LINE, lambda f: line[f], line["id"]))
    header = faults(HEADER, F.col, F.lit(None).cast("string"))
    every = F.concat(header, F.coalesce(F.flatten(lines), F.array()))
    return raw_sales.select(F.col("id").alias("order_id"), F.explode(every).alias("fault")).select("order_id", "fault.*")


def refresh_sales_lines(store: TableStore, raw_sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Store the sales lines, and beside them the values they lack; returns the latter."""
    unreadable = store.replace("quarantine/sale_values", unreadable_values(raw_sales))
    store.replace("sales_lines", build_sales_lines(raw_sales, rules))
    return unreadable
