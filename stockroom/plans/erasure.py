"""Erasing what stored records tell about customers who were deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from stockroom.schemas import CUSTOMERS, SALES
from stockroom.sources.releases import WHOLE, ReleaseStore


def emptied(value: Column, kind: DataType, keep: tuple[str, ...] = ()) -> Column:
    """A value of the same type without content; objects stay objects, with their ``keep`` fields."""
    if not isinstance(kind, StructType):
        return F.lit(None).cast(kind)
    fields = [
        (value[f.name] if f.name in keep else emptied(value[f.name], f.dataType)).alias(f.name) for f in kind.fields
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def erase(records: DataFrame, of_deleted: Column, fields: dict[str, tuple[str, ...]]) -> DataFrame:
    """Empty ``fields`` of the records ``of_deleted`` holds for, each but for the parts it names."""
    erased = {
        name: F.when(of_deleted, emptied(F.col(name), records.schema[name].dataType, keep)).otherwise(F.col(name))
        for name, keep in fields.items()
    }
    return records.withColumns(erased)


def erase_deleted_customers(sales: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw sales and customers without the personal data of deleted customers; ``erased`` marks their records.

    A deleted customer's record keeps its id and the time of deletion.  Their
    sales keep all that revenue and stock are counted from, and the ids.
    Erasing twice changes nothing.
    """
    is_deleted = F.coalesce(F.col("deleted_at") != "", F.lit(False))
    personal = [c for c in CUSTOMERS.document_columns if c != "deleted_at"]
    gone = customers.where(is_deleted).select("id").distinct()
    marked = sales
    for mark, buyer in (("_own", F.col("customer_id")), ("_nested", F.col("customer")["id"])):
        ids = gone.select(F.col("id").alias(mark))
        marked = marked.join(ids, buyer == ids[mark], "left")
    marked = marked.withColumn("erased", F.coalesce("_own", "_nested").isNotNull()).drop("_own", "_nested")
    return (
        erase(marked, F.col("erased"), {"customer_name": (), "note": (), "customer": ("id",)}),
        erase(customers.withColumn("erased", is_deleted), F.col("erased"), dict.fromkeys(personal, ())),
    )


def erase_stored(store: ReleaseStore) -> tuple[DataFrame, DataFrame]:
    """Replace both raw tables of a store by their erased versions, in one step; returns them with ``erased``."""
    names = (SALES.table, CUSTOMERS.table)
    raw = [store.spark.read.parquet(*store.parts(name).values()) for name in names]
    erased = erase_deleted_customers(*(table.drop("erased") for table in raw))
    staged = {name: store.write(name, table) for name, table in zip(names, erased)}
    store.publish({name: dict.fromkeys(store.parts(name)) | staged[name] for name in names})
    sales, customers = (store.spark.read.parquet(staged[name][WHOLE]) for name in names)
    return sales, customers
