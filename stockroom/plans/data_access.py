"""Copies of the records held about each customer, for requests to see one's own data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.rules import DEFAULT_RULES, Rules
from stockroom.schemas import CUSTOMERS, SALES
from stockroom.sources.landing import document_json

# What a sale tells about the person in its nested customer record.
ABOUT_NESTED = ("customer_name", "note", "customer")


def customer_copies(sales: DataFrame, customers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per customer and record about them: their own record, and each sale that names them.

    A sale can name one customer itself and another in its nested record.  Both
    get a copy; the first one's leaves out what describes the other.  The
    walk-in customer is nobody and gets none.
    """
    people = customers.where(F.col("id") != rules.walk_in_customer)
    own = people.select(
        F.col("id").alias("customer_id"),
        F.lit(CUSTOMERS.table).alias("entity"),
        F.col("id").alias("record_id"),
        document_json(CUSTOMERS).alias("data"),
        "email",
        "note",
    )
    nested = F.col("customer")["id"]
    named = sales.withColumn("holder", F.explode(F.array_distinct(F.array("customer_id", nested))))
    held = named.join(people.select(F.col("id").alias("holder")), "holder")
    of_other = F.coalesce(nested != F.col("holder"), F.lit(False))
    masked = held.withColumns({name: F.when(~of_other, F.col(name)) for name in ABOUT_NESTED})
    bought = masked.select(
        F.col("holder").alias("customer_id"),
        F.lit(SALES.table).alias("entity"),
        F.col("id").alias("record_id"),
        document_json(SALES).alias("data"),
        F.col("customer")["email"].alias("email"),
        "note",
    )
    return own.unionByName(bought)
