"""Tables laid out in shards by key, so that a lookup opens only files that may hold the key.

A key's shard is a hash of its value.  Shard and number of shards are
partition columns, so both stand in the folder names: Spark leaves out all
other folders before it opens a file, without an index or a catalogue.  A
table with several keys is a grid of shards, and a lookup by any of them reads
one slice of it.  Rows are sorted by key within a file, so Parquet's own
statistics narrow the read further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.sources.store import TableStore


def _names(key: str) -> tuple[str, str]:
    return f"{key}_shards", f"{key}_shard"


def _shard(value: Column, shards: Column) -> Column:
    return F.pmod(F.xxhash64(value), shards).cast("int")


def write_for_lookup(store: TableStore, table: str, rows: DataFrame, keys: list[str], shards: int | None = None) -> DataFrame:
    """Replace ``table`` by ``rows``, laid out for lookups by each of ``keys``; returns the stored rows.

    ``shards`` is their number over all keys together, by default the session's
    number of shuffle partitions, which follows the size of its data.  A shard
    that outgrows the others, such as that of a product on a third of all
    lines, is written by several tasks.
    """
    total = shards or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    each = max(1, round(total ** (1 / len(keys))))
    placed = rows
    for key in keys:
        count, place = _names(key)
        placed = placed.withColumn(count, F.lit(each)).withColumn(place, _shard(F.col(key), F.lit(each)))
    folders = [name for key in keys for name in _names(key)]
    spread = placed.hint("rebalance", *[_names(key)[1] for key in keys]).sortWithinPartitions(*folders, *keys)
    return store.replace(table, spread, partition_by=folders).select(*rows.columns, *folders)


def lookup(table: DataFrame, key: str, value: str) -> DataFrame:
    """Rows of a stored table whose ``key`` equals ``value``, from the shards that may hold it."""
    count, place = _names(key)
    found = table.where((F.col(place) == _shard(F.lit(value), F.col(count))) & (F.col(key) == value))
    return found.drop(*[c for c in table.columns if c.endswith(("_shards", "_shard"))])
