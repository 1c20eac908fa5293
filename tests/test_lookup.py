"""Tables laid out for lookups: what a lookup finds, and which files it opens."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from stockroom.sources.lookup import lookup, write_for_lookup
from stockroom.sources.store import TableStore


def rows_of(spark, n):
    """Made-up lines: every other one sells the same product, and every third has no email."""
    id = F.col("id")
    return spark.range(n).select(
        id.alias("line"),
        F.when(id % 2 == 0, "bag").otherwise(F.concat(F.lit("p"), (id % 50).cast("string"))).alias("product"),
        F.when(id % 3 != 0, F.concat((id % 40).cast("string"), F.lit("@example.com"))).alias("email"),
    )


@pytest.mark.parametrize("keys", [["product"], ["email"], ["product", "email"]])
def test_lookup_equals_search_of_the_whole_table(spark, scratch_dir, keys):
    rows = rows_of(spark, 1000)
    for _ in range(2):  # writing again replaces the table
        table = write_for_lookup(TableStore(spark, scratch_dir), "lines", rows, keys, shards=16)
    assert sorted(table.select(rows.columns).collect(), key=str) == sorted(rows.collect(), key=str)
    for key in keys:
        for value in ("bag", "p7", "1@example.com", "P7", "unknown", ""):
            found = lookup(table, key, value)
            assert found.columns == rows.columns
            assert sorted(found.collect()) == sorted(rows.where(F.col(key) == value).collect())


@pytest.mark.parametrize("key, value", [("product", "p7"), ("email", "1@example.com")])
def test_lookup_by_either_key_opens_one_slice_of_the_files(spark, scratch_dir, key, value):
    rows = rows_of(spark, 1000)
    store = TableStore(spark, scratch_dir)
    table = write_for_lookup(store, "lines", rows, ["product", "email"], shards=16)
    want = sorted(rows.where(F.col(key) == value).collect())
    slice_of = lookup(table.withColumn("file", F.input_file_name()), key, value).select("file").first().file
    shard = next(part for part in slice_of.split("/") if part.startswith(f"{key}_shard="))
    files = glob.glob(os.path.join(store.current_path("lines"), "**", "*.parquet"), recursive=True)
    others = [f for f in files if f"/{shard}/" not in f]
    assert len(others) > len(files) / 2
    for path in others:  # a reader of these files would fail
        with open(path, "wb") as out:
            out.write(b"no table")
    assert sorted(lookup(table, key, value).collect()) == want and want


def test_empty_table(spark, scratch_dir):
    table = write_for_lookup(TableStore(spark, scratch_dir), "lines", rows_of(spark, 0), ["product"], shards=4)
    assert table.count() == 0
