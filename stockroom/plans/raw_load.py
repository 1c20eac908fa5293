"""Raw loads: landed records into one keyed raw table per entity.

Each loader is a pure function from landed rows (and, for upserts, the raw
table as stored) to the new raw table.  A raw table holds ``id``, the arrival
(``run_id``, ``page``, ``pos``) of the stored version and the record's
document as typed columns, so later scans read only the fields they use;
``as_documents`` renders the document as JSON text.

Arrival order is ``run_id``, then ``page``, then ``pos``.  Rows landed twice
at the same place are copies and count once.  Ids that are NULL or longer
than 100 characters are rejected; replace loads of some entities also reject
later arrivals of a repeated id.  All dedup runs as one aggregation per id,
with map-side partial aggregation, so the shuffle carries at most one row per
id and map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.schemas import ENTITIES, MAX_ID_LENGTH, PRODUCTS, Entity
from stockroom.sources.landing import arrival, document_json, landed_rows, latest_run

NULL_ID = "null_id"
LONG_ID = "long_id"
DUPLICATE_ID = "duplicate_id"

REJECT_DDL = "entity STRING, id STRING, run_id BIGINT, page INT, pos INT, reason STRING"


def id_problem(id_col: Column | None = None) -> Column:
    """Reason a record id is refused, NULL when it is accepted."""
    c = F.col("id") if id_col is None else id_col
    return (
        F.when(c.isNull(), F.lit(NULL_ID))
        .when(F.length(c) > MAX_ID_LENGTH, F.lit(LONG_ID))
        .otherwise(F.lit(None).cast("string"))
    )


def valid_ids(df: DataFrame) -> DataFrame:
    return df.where(id_problem().isNull())


def stored_columns(entity: Entity, document: list[str] | None = None) -> list[str]:
    """Columns of a raw table; ``document`` names those that hold the record, by default its fields."""
    cols = ["id", "run_id", "page", "pos"]
    if entity.load_mode == "snapshot":
        cols.append("asof_time")
    return cols + (document or entity.document_columns)


def _pick(df: DataFrame, last: bool) -> DataFrame:
    """One row per id: the last (or first) arrival, whole record kept."""
    payload = [c for c in df.columns if c != "id"]
    picker = F.max_by if last else F.min_by
    agg = picker(F.struct(*[F.col(c) for c in payload]), arrival()).alias("_rec")
    return df.groupBy("id").agg(agg).select("id", "_rec.*").select(df.columns)


def loaded_rows(landed: DataFrame, entity: Entity) -> DataFrame:
    """The landed rows a load reads: every run for upserts, the latest run otherwise."""
    if entity.load_mode == "upsert":
        return landed
    return latest_run(landed)


def load_upsert(
    landed: DataFrame, entity: Entity, stored: DataFrame | None = None, document: list[str] | None = None
) -> DataFrame:
    """Apply landed runs in arrival order: the last arrival of an id replaces it whole.

    ``stored`` is the raw table before the load.  Taking the greatest arrival
    over stored and landed rows is the same as applying the runs one by one,
    and applying a run again changes nothing.
    """
    columns = stored_columns(entity, document)
    batch = valid_ids(landed).select(columns)
    if stored is not None:
        batch = stored.select(columns).unionByName(batch)
    return _pick(batch, last=True)


def load_replace(landed: DataFrame, entity: Entity, last: bool, document: list[str] | None = None) -> DataFrame:
    """Replace with the latest run; a repeated id keeps its ``last`` or its first arrival."""
    run = valid_ids(latest_run(landed))
    if entity.load_mode == "snapshot":
        run = run.withColumn("asof_time", F.col("fetched_at"))
    return _pick(run.select(stored_columns(entity, document)), last)


def load_raw(
    landed: DataFrame, entity: Entity, stored: DataFrame | None = None, document: list[str] | None = None
) -> DataFrame:
    """The raw table after loading ``landed`` under the entity's load mode.

    ``document`` names the columns that hold the record when they aren't the
    entity's declared fields, such as one VARIANT column.
    """
    if entity.load_mode == "upsert":
        return load_upsert(landed, entity, stored, document)
    if entity.load_mode in ("replace_first", "snapshot", "replace_last"):
        return load_replace(landed, entity, entity.load_mode == "replace_last", document)
    raise ValueError(f"unknown load mode {entity.load_mode}")


def rejected(landed: DataFrame, entity: Entity) -> DataFrame:
    """Landed rows the load refuses, once per landed row, with the reason."""
    rows = loaded_rows(landed, entity).select("id", "run_id", "page", "pos")
    reason = id_problem()
    if entity.load_mode in ("replace_first", "snapshot"):
        first = F.min(arrival()).over(Window.partitionBy("run_id", "id"))
        reason = F.when(reason.isNotNull(), reason).when(
            arrival() > first, F.lit(DUPLICATE_ID)
        )
    out = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return landed_rows(out).select(
        F.lit(entity.table).alias("entity"), "id", "run_id", "page", "pos", "reason"
    )


def rejected_all(landed: dict[str, DataFrame]) -> DataFrame:
    """Quarantine over several entities (``table name -> landed rows``)."""
    parts = [rejected(df, ENTITIES[name]) for name, df in landed.items()]
    return reduce(DataFrame.unionByName, parts)


def as_documents(raw: DataFrame, entity: Entity) -> DataFrame:
    """Raw table with the record rendered as JSON text in ``data``."""
    keys = ["id", "asof_time", "page", "pos"] if entity is PRODUCTS else ["id", "run_id", "page", "pos"]
    return raw.select(*keys, document_json(entity).alias("data"))
