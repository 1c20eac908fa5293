"""Parquet table store: atomic replace by versions, appends, and reads.

A replaced table is written to a new version folder ``<root>/<table>/v<n>``;
Spark's committer drops ``_SUCCESS`` only once every file is in place, and a
reader always takes the highest version that has it.  A failed write leaves
an uncommitted folder that readers never see, so a table is swapped in one
step and a rerun simply writes the next version.  Appended tables are plain
Parquet folders partitioned by the unit of work that produced the rows, so
that rewriting one unit (a replayed run) replaces only its own files.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

# Stored tables repeat long ids and texts, which this packs much smaller than Spark's default.
COMPRESSION = "zstd"


def hadoop_path(spark: SparkSession, path: str):
    """A path with the file system it lies on, as Spark opens it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


class TableStore:
    """A folder of named tables on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _versions(self, table: str) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.path(table)):
            if name.startswith("v") and name[1:].isdigit():
                if path_exists(self.spark, f"{self.path(table)}/{name}/_SUCCESS"):
                    out.append(int(name[1:]))
        return sorted(out)

    def current_path(self, table: str) -> str | None:
        versions = self._versions(table)
        if not versions:
            return None
        return f"{self.path(table)}/v{versions[-1]:020d}"

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the table's next version and return a scan of it."""
        versions = self._versions(table)
        nxt = max([time.time_ns()] + [v + 1 for v in versions])
        target = f"{self.path(table)}/v{nxt:020d}"
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        # A partitioned table without rows has no file to read the columns from.
        return self.spark.read.schema(df.schema).parquet(target)

    def reset(self, table: str, ddl: str) -> DataFrame:
        """Empty the table, whatever it holds: its next version has the columns of ``ddl`` and no rows."""
        return self.replace(table, self.spark.createDataFrame([], ddl))

    def read(self, table: str, ddl: str | None = None) -> DataFrame:
        """The table's committed version; an empty frame of ``ddl`` if none."""
        current = self.current_path(table)
        if current is None:
            if ddl is None:
                raise FileNotFoundError(f"no committed version of {table} in {self.root}")
            return self.spark.createDataFrame([], ddl)
        reader = self.spark.read
        if ddl is not None:
            reader = reader.schema(ddl)
        return reader.parquet(current)

    def write_unit(self, table: str, df: DataFrame, unit_column: str) -> None:
        """Append rows of one or more units, replacing earlier copies of those units.

        ``df`` must carry ``unit_column``; the table is partitioned by it and
        written with dynamic partition overwrite, so writing a unit again
        (after a crash or a replay) leaves one copy of it.
        """
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", COMPRESSION)
            .partitionBy(unit_column)
            .parquet(self.path(table))
        )

    def read_units(self, table: str, ddl: str) -> DataFrame:
        """All units of a unit-partitioned table (empty frame of ``ddl`` if none)."""
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(self.path(table))
