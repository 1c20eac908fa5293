"""Reading landed records: one row per record per page per extract run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.schemas import ENTITIES, Entity


def landed_path(landing_dir: str, entity: Entity) -> str:
    return f"{landing_dir.rstrip('/')}/{entity.table}.parquet"


def read_landed(spark: SparkSession, landing_dir: str, entity: Entity | str) -> DataFrame:
    """Landed rows of one entity, read with its declared schema."""
    if isinstance(entity, str):
        entity = ENTITIES[entity]
    return spark.read.schema(entity.ddl).parquet(landed_path(landing_dir, entity))


def landed_rows(df: DataFrame) -> DataFrame:
    """One row per landed row: copies of a page landed twice share run, page and pos."""
    return df.dropDuplicates(["run_id", "page", "pos"])


def arrival(prefix: str = "") -> Column:
    """Sort key of arrival order: run, then page, then position on the page."""
    return F.struct(
        F.col(f"{prefix}run_id").alias("run_id"),
        F.col(f"{prefix}page").alias("page"),
        F.col(f"{prefix}pos").alias("pos"),
    )


def latest_run(df: DataFrame) -> DataFrame:
    """Rows of the greatest ``run_id`` only.

    The greatest run is a scalar subquery, so the filter reaches the scan and
    other runs' row groups aren't read.
    """
    return df.where(F.col("run_id") == df.select(F.max("run_id")).scalar())


def document(entity: Entity, prefix: str = "") -> Column:
    """The record's document as a struct of its API fields."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in entity.document_columns])


def document_json(entity: Entity) -> Column:
    """The record's document as JSON text; JSON nulls are written, text kept as is."""
    return F.to_json(document(entity), {"ignoreNullFields": "false"})
