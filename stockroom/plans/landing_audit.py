"""Audits of landed extract runs and of record histories across runs.

These reports read the landed rows directly.  Work is keyed by run and
page (small: one row per landed page) or by record id; no report gathers a
whole run into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.functions.values import AMOUNT, SUM_AMOUNT, amount, timestamp
from stockroom.plans.raw_load import valid_ids
from stockroom.schemas import MAX_ID_LENGTH
from stockroom.sources.landing import arrival, landed_rows


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def quality_report(entity: str, landed: DataFrame) -> DataFrame:
    """Per run: rows, copies, NULL and long ids, ids on several places, pages."""
    rows = landed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("page").alias("pages")
    )
    places = landed_rows(landed.select("run_id", "page", "pos", "id"))
    per_place = places.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_places"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(F.length("id") > MAX_ID_LENGTH, 1)).alias("long_ids"),
    )
    repeated = (
        places.where(F.col("id").isNotNull())
        .groupBy("run_id", "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("repeated_ids"))
    )
    out = rows.join(per_place, "run_id").join(repeated, "run_id", "left")
    return out.select(
        F.lit(entity).alias("entity"),
        "run_id",
        "rows",
        (F.col("rows") - F.col("_places")).alias("copies"),
        "null_ids",
        "long_ids",
        F.coalesce("repeated_ids", F.lit(0)).cast("bigint").alias("repeated_ids"),
        "pages",
    )


def landing_quality_report(landed: dict[str, DataFrame]) -> DataFrame:
    return _union([quality_report(name, df) for name, df in landed.items()])


def page_counts(landed: dict[str, DataFrame]) -> DataFrame:
    """Records, least and greatest position on each landed page of each run."""
    parts = []
    for name, df in landed.items():
        places = landed_rows(df.select("run_id", "page", "pos"))
        parts.append(
            places.groupBy("run_id", "page").agg(
                F.count(F.lit(1)).alias("records"),
                F.min("pos").alias("min_pos"),
                F.max("pos").alias("max_pos"),
            ).select(F.lit(name).alias("entity"), "run_id", "page", "records", "min_pos", "max_pos")
        )
    return _union(parts)


def limit_pages(entity: str, landed: DataFrame, cap: int) -> DataFrame:
    """Rows on the ``cap`` lowest-numbered pages of each run.

    Pages are ranked on the distinct (run, page) pairs, a small table, and
    the kept pairs are joined back, so no run is sorted as a whole.
    """
    pages = landed.select("run_id", "page").distinct()
    ranked = pages.withColumn(
        "_r", F.dense_rank().over(Window.partitionBy("run_id").orderBy("page"))
    ).where(F.col("_r") <= cap).drop("_r")
    kept = landed_rows(landed.select("run_id", "page", "pos", "id")).join(
        ranked, ["run_id", "page"], "left_semi"
    )
    return kept.select(F.lit(entity).alias("entity"), "run_id", "page", "pos", "id")


def lookback_extract(landed_sales: DataFrame, hours: int = 120) -> DataFrame:
    """Rows updated within ``hours`` before their run's fetch time."""
    rows = landed_sales.select("run_id", "page", "pos", "id", "fetched_at", "updated_at")
    upd = timestamp("updated_at")
    since = F.col("fetched_at") - F.make_dt_interval(hours=F.lit(hours))
    # Copies of a row are equal, so old ones can go before the copies do.
    return landed_rows(rows.where(upd >= since)).select("run_id", "page", "pos", "id", upd.alias("updated_at"))


def _arrivals(landed: DataFrame, cols: list[str]) -> DataFrame:
    return landed_rows(valid_ids(landed).select("id", "run_id", "page", "pos", *cols))


def sale_status_transitions(landed_sales: DataFrame) -> DataFrame:
    rows = _arrivals(landed_sales, ["status"])
    w = Window.partitionBy("id").orderBy("run_id", "page", "pos")
    marked = rows.withColumn("from_status", F.lag("status").over(w)).withColumn(
        "_n", F.row_number().over(w)
    )
    return marked.where(
        (F.col("_n") > 1) & ~F.col("status").eqNullSafe(F.col("from_status"))
    ).select("id", "run_id", "page", "pos", "from_status", F.col("status").alias("to_status"))


def sale_version_history(landed_sales: DataFrame) -> DataFrame:
    """One row per sale and distinct ``updated_at``, with validity by run."""
    rows = _arrivals(landed_sales, ["updated_at", "status", "invoice_number"])
    versions = rows.groupBy("id", "updated_at").agg(
        F.max_by(F.struct("status", "invoice_number"), arrival()).alias("_last"),
        F.min(arrival()).alias("_first_arrival"),
        F.max(arrival()).alias("_last_arrival"),
    )
    w = Window.partitionBy("id")
    ordered = Window.partitionBy("id").orderBy("_first_arrival")
    out = versions.withColumn("is_current", F.col("_last_arrival") == F.max("_last_arrival").over(w))
    out = out.withColumn("_next", F.lead(F.col("_first_arrival")["run_id"]).over(ordered))
    return out.select(
        "id",
        "updated_at",
        F.col("_last")["status"].alias("status"),
        F.col("_last")["invoice_number"].alias("invoice_number"),
        F.col("_first_arrival")["run_id"].alias("first_run_id"),
        F.when(~F.col("is_current"), F.col("_next")).alias("next_run_id"),
        "is_current",
    )


def upsert_change_summary(landed_sales: DataFrame) -> DataFrame:
    """Per run, ids inserted by the upsert and ids it updated."""
    ids = valid_ids(landed_sales).select("run_id", "id").distinct()
    first = ids.withColumn("_first", F.min("run_id").over(Window.partitionBy("id")))
    return first.groupBy("run_id").agg(
        F.count(F.when(F.col("_first") == F.col("run_id"), 1)).alias("inserted"),
        F.count(F.when(F.col("_first") < F.col("run_id"), 1)).alias("updated"),
    )


def first_seen(landed_sales: DataFrame, earlier_ids: DataFrame | None = None) -> DataFrame:
    """Each sale id with the first run that has it, without the ids in ``earlier_ids``."""
    first = landed_sales.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("run_id").alias("run_id"))
    return first if earlier_ids is None else first.join(earlier_ids.select("id"), "id", "left_anti")


def late_arrivals(landed_sales: DataFrame, first: DataFrame | None = None, hours: int = 120) -> DataFrame:
    """Per run: records, records dated over ``hours`` before the fetch, first-seen ids.

    ``first`` is what ``first_seen`` gives for these runs, when it is stored
    already (used when runs arrive in batches).
    """
    late = timestamp("sale_date") < F.col("fetched_at") - F.make_dt_interval(hours=F.lit(hours))
    rows = landed_rows(
        landed_sales.where(F.col("id").isNotNull()).select("run_id", "page", "pos", late.alias("late"))
    )
    counts = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("late").alias("late"),
    )
    first = first_seen(landed_sales) if first is None else first
    new = first.groupBy("run_id").agg(F.count("id").alias("new_ids"))
    return counts.join(new, "run_id", "left").select(
        "run_id", "records", "late", F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids")
    )


def last_per_run(landed: DataFrame, cols: list[str]) -> DataFrame:
    """Each id's last arrival within each run."""
    rows = valid_ids(landed)
    picked = rows.groupBy("id", "run_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("page", "pos")).alias("_r")
    )
    return picked.select("id", "run_id", "_r.*")


OUTLET_FIELDS = (
    "name", "physical_address1", "physical_address2", "physical_suburb", "physical_city",
    "physical_postcode", "physical_state",
)


def outlet_changes(landed_outlets: DataFrame) -> DataFrame:
    """Field changes of each outlet between its consecutive runs."""
    per_run = last_per_run(landed_outlets, list(OUTLET_FIELDS))
    w = Window.partitionBy("id").orderBy("run_id")
    pairs = per_run.select(
        "id",
        "run_id",
        F.row_number().over(w).alias("_n"),
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("field"),
                    F.lag(f).over(w).alias("old_value"),
                    F.col(f).alias("new_value"),
                )
                for f in OUTLET_FIELDS
            ]
        ).alias("_f"),
    ).where(F.col("_n") > 1)
    exploded = pairs.select("id", "run_id", F.explode("_f").alias("c")).select("id", "run_id", "c.*")
    return exploded.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def register_moves(landed_registers: DataFrame, registers_dim: DataFrame) -> DataFrame:
    per_run = last_per_run(landed_registers, ["outlet_id"])
    w = Window.partitionBy("id").orderBy("run_id")
    moves = per_run.select(
        "id",
        "run_id",
        F.lag("outlet_id").over(w).alias("old_outlet_id"),
        F.col("outlet_id").alias("new_outlet_id"),
        F.row_number().over(w).alias("_n"),
    ).where((F.col("_n") > 1) & ~F.col("old_outlet_id").eqNullSafe(F.col("new_outlet_id")))
    dim = registers_dim.select(
        F.col("register_id").alias("id"), F.col("outlet_id").alias("dimension_outlet_id")
    )
    return moves.join(dim, "id", "left").select(
        "id", "run_id", "old_outlet_id", "new_outlet_id", "dimension_outlet_id"
    )


def product_price_history(first_per_run: DataFrame) -> DataFrame:
    """Price changes of each product between the snapshots where it is present."""
    w = Window.partitionBy("id").orderBy("run_id")
    priced = first_per_run.select(
        "id",
        "run_id",
        amount("price").alias("new_price"),
        F.lag(amount("price")).over(w).alias("old_price"),
        F.row_number().over(w).alias("_n"),
    )
    return priced.where((F.col("_n") > 1) & ~F.col("old_price").eqNullSafe(F.col("new_price"))).select(
        F.col("id").alias("product_id"), "run_id", "old_price", "new_price"
    )


def inventory_snapshot_diff(first_per_run: DataFrame) -> DataFrame:
    """Product and outlet counts added, removed or changed between consecutive snapshots.

    Each element row is sent to the two snapshot pairs it belongs to (as the
    later side of one and the earlier side of the next) and the pairs are
    grouped, so the diff is one aggregation rather than a full outer join
    per pair.  Runs are numbered on the small table of distinct runs.
    """
    elems = first_per_run.select(
        F.col("id").alias("product_id"), "run_id", F.posexplode("inventory").alias("_pos", "inv")
    ).where(F.col("inv")["outlet_id"].isNotNull())
    firsts = elems.groupBy("product_id", F.col("inv")["outlet_id"].alias("outlet_id"), "run_id").agg(
        F.min_by(amount(F.col("inv")["count"]), F.col("_pos")).alias("count")
    )
    runs = first_per_run.select("run_id").distinct()
    runs = runs.withColumn("_idx", F.row_number().over(Window.orderBy("run_id")))
    runs = runs.withColumn("_next_run", F.lead("run_id").over(Window.orderBy("run_id")))
    indexed = firsts.join(F.broadcast(runs), "run_id")
    as_new = indexed.select(
        "product_id", "outlet_id", F.col("run_id").alias("pair_run"),
        F.lit(None).cast("decimal(18,5)").alias("old_count"), F.col("count").alias("new_count"),
        F.lit(False).alias("is_old"), (F.col("_idx") > 1).alias("_keep"),
    )
    as_old = indexed.where(F.col("_next_run").isNotNull()).select(
        "product_id", "outlet_id", F.col("_next_run").alias("pair_run"),
        F.col("count").alias("old_count"), F.lit(None).cast("decimal(18,5)").alias("new_count"),
        F.lit(True).alias("is_old"), F.lit(True).alias("_keep"),
    )
    sides = as_new.where("_keep").drop("_keep").unionByName(as_old.drop("_keep"))
    pairs = sides.groupBy("product_id", "outlet_id", "pair_run").agg(
        F.max(F.when(F.col("is_old"), 1)).isNotNull().alias("_has_old"),
        F.max(F.when(~F.col("is_old"), 1)).isNotNull().alias("_has_new"),
        F.max("old_count").alias("old_count"),
        F.max("new_count").alias("new_count"),
    )
    kind = (
        F.when(F.col("_has_new") & ~F.col("_has_old"), F.lit("added"))
        .when(F.col("_has_old") & ~F.col("_has_new"), F.lit("removed"))
        .when(~F.col("old_count").eqNullSafe(F.col("new_count")), F.lit("changed"))
    )
    return pairs.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "product_id", "outlet_id", F.col("pair_run").alias("run_id"), "kind", "old_count", "new_count"
    )


def revenue_restatements(landed_sales: DataFrame) -> DataFrame:
    """How each run changed the sales, revenue and voided revenue stored for a day.

    A run that brings a new version of a sale takes the old one from its day
    and adds the new one to its own.  These changes are summed per run and day,
    and each day's sums are added up in run order.
    """
    price = F.coalesce(amount("total_price"), F.lit(0).cast(AMOUNT))
    version = F.struct(
        F.to_date(timestamp("sale_date")).alias("sale_day"),
        F.lit(1).alias("sales"),
        price.alias("revenue"),
        F.when(F.col("status") == "VOIDED", price).otherwise(F.lit(0).cast(AMOUNT)).alias("voided"),
    )
    stored = last_per_run(landed_sales, ["sale_date", "total_price", "status"]).select("id", "run_id", version.alias("new"))
    stored = stored.withColumn("old", F.lag("new").over(Window.partitionBy("id").orderBy("run_id")))
    edits = stored.where(~F.col("new").eqNullSafe(F.col("old")))
    measures = ("sales", "revenue", "voided")
    removed = edits.where("old IS NOT NULL").select("run_id", "old.sale_day", *[(-F.col("old")[m]).alias(m) for m in measures])
    moved = edits.select("run_id", "new.*").unionByName(removed)
    changes = moved.groupBy("run_id", "sale_day").agg(*[F.sum(m).alias(m) for m in measures])
    changes = changes.where("sales != 0 OR revenue != 0 OR voided != 0")
    upto = Window.partitionBy("sale_day").orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "run_id",
        "sale_day",
        F.sum("sales").over(upto).alias("sales"),
        F.sum("revenue").over(upto).cast(SUM_AMOUNT).alias("revenue"),
        F.sum("voided").over(upto).cast(SUM_AMOUNT).alias("voided"),
        F.col("revenue").cast(SUM_AMOUNT).alias("revenue_change"),
    )
