"""Landed extract runs as a stream.

The extractor lands each run of an entity as its own folder of Parquet
files under one landing folder.  Runs may land late, and a run's files may
arrive in parts; ``LandedRuns`` keeps what has landed, so that every batch
works on the whole of its runs.  A file
stream over that folder, read with the entity's declared schema, delivers
new runs as they land; one micro-batch may hold several runs, and the
stream's checkpoint remembers which files were processed, so a stopped job
resumes with the first unprocessed run.

Batch handlers in this package are written so that replaying a batch after
a crash changes nothing: each writes only the partitions of the runs in the
batch (dynamic partition overwrite) and reads only state of earlier runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.schemas import Entity
from stockroom.sources.landing import landed_rows
from stockroom.sources.store import COMPRESSION, TableStore, list_dirs, path_exists


def run_stream(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    """Landed rows of ``entity`` arriving under ``source_dir``, as a streaming DataFrame."""
    cols = [f.split(" ")[0] for f in entity.ddl.split(", ") if " " in f]
    stream = spark.readStream.schema(entity.ddl).parquet(source_dir)
    return stream.select(*[c for c in stream.columns if c in cols])


def drain(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process every run landed so far, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class LandedRuns:
    """Landed rows kept by run and by the batch that brought them.

    A batch replayed after a crash replaces its own rows only, and the parts
    of a run that came in different batches are read together.
    """

    TABLE = "landed"

    def __init__(self, store: TableStore, entity: Entity):
        self.store, self.entity = store, entity

    def add(self, batch: DataFrame, batch_id: int) -> list[int]:
        """Keep a batch; returns its runs in order."""
        (
            batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", COMPRESSION)
            .partitionBy("run_id", "batch")
            .parquet(self.store.path(self.TABLE))
        )
        return sorted(r.run_id for r in batch.select("run_id").distinct().collect())

    def rows(self) -> DataFrame:
        """Every landed row once."""
        return landed_rows(self.with_copies())

    def with_copies(self) -> DataFrame:
        """Every landed row as often as it landed, for steps that copies don't change; needs no shuffle."""
        ddl = f"{self.entity.ddl}, batch BIGINT"
        return self.store.read_units(self.TABLE, ddl).drop("batch")

    def runs(self) -> set[int]:
        """All runs kept so far, by the names of their folders."""
        names = list_dirs(self.store.spark, self.store.path(self.TABLE))
        return {int(n.removeprefix("run_id=")) for n in names if n.startswith("run_id=")}


def read_units_before(store: TableStore, table: str, ddl: str, run: int) -> DataFrame:
    """Rows of a run-partitioned table written for runs before ``run``."""
    if not path_exists(store.spark, store.path(table)):
        return store.spark.createDataFrame([], ddl)
    return store.read_units(table, ddl).where(F.col("run_id") < F.lit(run))
