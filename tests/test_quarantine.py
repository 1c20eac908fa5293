"""Values that can't be read; the damaged texts are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockroom.functions.values import is_number, is_time, is_whole_number
from stockroom.plans.quarantine import refresh_sales_lines
from stockroom.schemas import SALES
from stockroom.sources.store import TableStore

CASES = {
    is_number: (
        ["1", "-1.50", "+.5", "2.", " 12.5 ", "1e3", "-1.5E-7", "9999999999999.99999"],
        ["", " ", "1,5", "1.5 NZD", "NaN", "Infinity", "1e13", "10000000000000", "1d", "0x1F", ".", "1e999"],
    ),
    is_whole_number: (["0", "-7", "+12", " 3 "], ["", "1.0", "1e3", "a"]),
    is_time: (
        ["2026-02-28", "2024-02-29 10:00:00", "2026-05-01T10:00:00Z", " 2026-05-01 "],
        ["", "2026-02-30 10:00:00", "2026-13-01", "10:00:00", "2026-05", "tomorrow", "2026-05-01 25:00:00"],
    ),
}


@pytest.mark.parametrize("check", CASES)
def test_texts_the_warehouse_reads(spark, check):
    good, bad = CASES[check]
    rows = spark.createDataFrame([(text,) for text in good + bad], "v STRING").select("v", check("v").alias("ok"))
    assert {r.v for r in rows.collect() if r.ok} == set(good)


def test_unreadable_values_are_kept_aside(spark, scratch_dir):
    line = "named_struct('id', {}, 'price', {}, 'sequence', {}, 'quantity', '1')"
    lines = f"array({line.format('"l1"', '"4 NZD"', '"1"')}, {line.format('"l2"', 'NULL', '"x"')}, {line.format('NULL', '"4 NZD"', 'NULL')})"
    empty = spark.createDataFrame([], SALES.ddl)
    sales = spark.sql(f"SELECT 's' AS id, '' AS total_price, {lines} AS register_sale_products UNION ALL SELECT 't', '3', NULL")
    kind = empty.schema["register_sale_products"].dataType
    whole = F.from_json(F.to_json("register_sale_products"), kind)
    sales = empty.unionByName(sales.withColumn("register_sale_products", whole), allowMissingColumns=True)
    store = TableStore(spark, scratch_dir)
    got = sorted(map(tuple, refresh_sales_lines(store, sales).collect()), key=str)
    assert got == sorted([
        ("s", None, "total_price", ""), ("s", "l1", "price", "4 NZD"), ("s", "l2", "sequence", "x"), ("s", None, "price", "4 NZD"),
    ], key=str)
    assert store.read("sales_lines").count() == 3
