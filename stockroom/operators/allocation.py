"""Serving demands from supplies in order, as overlaps of running totals.

Laid end to end in their order, the demands of a key cover a line from 0 to
their total, and so do its supplies.  A supply serves a demand by as much as
the two overlap on that line.  The ends of all demands and supplies cut the
line into pieces that belong to one demand and one supply each, so one sort
per key finds every overlap; no pair without units is looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def allocate(demand: DataFrame, supply: DataFrame, keys: list[str]) -> DataFrame:
    """Units that each supply gives to each demand of its key: ``keys``, ``demand``, ``supply``, ``units``.

    Both sides have ``keys``, ``units`` and ``place``, which orders the rows of
    a key, smallest first, and names them in the result.  Rows without units
    above zero take no part; nor do rows with a NULL place.
    """
    rows = []
    for side, other, table in (("demand", "supply", demand), ("supply", "demand", supply)):
        nothing = F.lit(None).cast((supply if side == "demand" else demand).schema["place"].dataType)
        used = table.where((F.col("units") > 0) & F.col("place").isNotNull())
        rows.append(used.select(*keys, F.col("place").alias(side), nothing.alias(other), "units"))
    marked = rows[0].unionByName(rows[1]).withColumn("supplies", F.col("demand").isNull()).repartition(*keys)
    in_order = Window.partitionBy(*keys, "supplies").orderBy("demand", "supply")
    ends = marked.withColumn("end", F.sum("units").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))

    # From the far end back, the last demand and supply seen are those that cover a piece.
    back = Window.partitionBy(*keys).orderBy(F.desc("end"))
    seen = back.rowsBetween(Window.unboundedPreceding, 0)
    pieces = ends.select(
        *keys,
        F.last("demand", ignorenulls=True).over(seen).alias("demand"),
        F.last("supply", ignorenulls=True).over(seen).alias("supply"),
        (F.col("end") - F.coalesce(F.lead("end").over(back), F.lit(0))).alias("units"),
    )
    return pieces.where("demand IS NOT NULL AND supply IS NOT NULL AND units > 0")
