"""Sales rules: first payment, sales channel, online register remap, bulk units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.values import UNITS, units
from stockroom.rules import Rules

ECOMM = "eComm"
BRICKS_AND_MORTAR = "B&M"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_payment(payments: Column | str) -> Column:
    """Element 0 of the payments list; NULL for an empty or missing list."""
    return F.get(_col(payments), 0)


def is_online(label: Column | str, rules: Rules) -> Column:
    """True when the payment label ends with the online suffix (case-sensitive)."""
    return F.coalesce(_col(label).endswith(rules.online_suffix), F.lit(False))


def sales_channel(label: Column | str, rules: Rules) -> Column:
    return F.when(is_online(label, rules), F.lit(ECOMM)).otherwise(F.lit(BRICKS_AND_MORTAR))


def remap_register(register_id: Column | str, label: Column | str, rules: Rules) -> Column:
    """Online sales of the online register are booked to the web register."""
    rid = _col(register_id)
    return F.when(
        (rid == F.lit(rules.online_register)) & is_online(label, rules),
        F.lit(rules.web_register),
    ).otherwise(rid)


def convert_quantity(product_id: Column | str, quantity: Column | str, rules: Rules) -> Column:
    """Quantity text as stock units: the bulk product is divided exactly by its divisor."""
    q = units(quantity)
    return F.when(
        _col(product_id) == F.lit(rules.bulk_product),
        (q / F.lit(rules.bulk_divisor)).cast(UNITS),
    ).otherwise(q)
