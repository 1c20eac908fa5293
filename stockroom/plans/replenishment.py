"""Stock that moves or is valued in order: transfers between outlets, first-in first-out value."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.values import AMOUNT, SUM_AMOUNT, amount
from stockroom.operators.allocation import allocate
from stockroom.plans.stock import keyed_rows
from stockroom.rules import RECEIVED, SUPPLIER


def needs_and_surpluses(inventory_snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What outlets need of a product and what others can spare: ``product_id, units, place``, greatest first.

    An outlet is short at or below its reorder point, and needs what its
    restock level is above its stock; stock above the restock level is surplus.
    Outlets that a product lists more than once are left out, as their stock is
    unclear.
    """
    rows = inventory_snapshot.select(
        "product_id", "outlet_id", "ats",
        amount("reorder_point").alias("reorder_point"),
        amount("restock_level").alias("restock_level"),
    ).where("outlet_id IS NOT NULL AND ats IS NOT NULL AND restock_level IS NOT NULL")
    levels = F.struct("ats", "reorder_point", "restock_level")
    once = rows.groupBy("product_id", "outlet_id").agg(F.count(F.lit(1)).alias("listed"), F.max(levels).alias("at"))
    once = once.where("listed = 1").select("product_id", "outlet_id", "at.*")

    def side(units, condition=F.lit(True)):
        place = F.struct((-units).alias("most"), "outlet_id")
        return once.where(condition & (units > 0)).select("product_id", units.alias("units"), place.alias("place"))

    need = side(F.col("restock_level") - F.col("ats"), F.col("ats") <= F.col("reorder_point"))
    return need, side(F.col("ats") - F.col("restock_level"))


def transfer_proposals(inventory_snapshot: DataFrame) -> DataFrame:
    """Units of each product that outlets with a surplus can send to outlets that are short of it.

    The greatest need is served first, from the greatest surplus.
    """
    return allocate(*needs_and_surpluses(inventory_snapshot), ["product_id"]).select(
        "product_id",
        F.col("supply.outlet_id").alias("from_outlet_id"),
        F.col("demand.outlet_id").alias("to_outlet_id"),
        F.col("units").cast(AMOUNT).alias("units"),
    )


def purchase_proposals(inventory_snapshot: DataFrame, movement_lines: DataFrame, products: DataFrame) -> DataFrame:
    """What to order from suppliers: needs that neither transfers nor open deliveries cover.

    ``need`` is always ``transferred + on_order + units``.
    """
    key = ["outlet_id", "product_id"]
    nothing = F.lit(0).cast(SUM_AMOUNT)
    need, _ = needs_and_surpluses(inventory_snapshot)
    short = need.select(F.col("place.outlet_id").alias("outlet_id"), "product_id", F.col("units").cast(AMOUNT).alias("need"))
    moved = transfer_proposals(inventory_snapshot).groupBy(F.col("to_outlet_id").alias("outlet_id"), "product_id")
    coming = movement_lines.where((F.col("type") == SUPPLIER) & F.col("status").isin("OPEN", "SENT") & (F.col("count") > 0))
    covered = short.join(moved.agg(F.sum("units").alias("transferred")), key, "left").join(
        coming.groupBy(*key).agg(F.sum("count").alias("on_order")), key, "left"
    )
    amounts = covered.select(
        *key, "need", *[F.coalesce(c, nothing).cast(SUM_AMOUNT).alias(c) for c in ("transferred", "on_order")]
    )
    ordered = amounts.withColumn("units", (F.col("need") - F.col("transferred") - F.col("on_order")).cast(SUM_AMOUNT))
    return ordered.where("units > 0").join(products.select("product_id", "supplier_name"), "product_id", "left").select(
        *key, "supplier_name", "need", "transferred", "on_order", "units"
    )


def fifo_stock_valuation(ledger: DataFrame, movement_lines: DataFrame, month_ends: list[date]) -> DataFrame:
    """Value of each product's stock at the end of some months, when the oldest stock leaves first.

    What is on hand then came with the newest supplier deliveries; the last of
    them counts in part.  Deliveries of a product at one time are one delivery
    at their mean unit cost.  Units beyond all deliveries have no cost.
    """
    key = ["month", "product_id"]

    def balance(day: date):
        until = F.lit(f"{day} 23:59:59.999999").cast("timestamp")
        latest = F.max_by("ats", F.when(F.col("asof_time") <= until, F.col("asof_time")))
        return F.struct(F.lit(day).alias("day"), F.coalesce(latest, F.lit(0)).alias("ats"))

    balances = keyed_rows(ledger).groupBy("outlet_id", "product_id").agg(F.array(*map(balance, month_ends)).alias("at"))
    on_hand = balances.select("product_id", F.inline("at")).groupBy("day", "product_id").agg(F.sum("ats").alias("on_hand"))
    on_hand = on_hand.where("on_hand > 0").withColumn("month", F.trunc("day", "month"))
    costed = (F.col("type") == SUPPLIER) & (F.col("status") == RECEIVED) & (F.col("received") > 0)
    spent = F.sum(F.col("received").cast("double") * F.col("cost").cast("double"))
    deliveries = (
        movement_lines.where(costed & F.col("cost").isNotNull() & F.col("received_at").isNotNull())
        .groupBy("product_id", "received_at")
        .agg(F.sum("received").alias("units"), (spent / F.sum("received").cast("double")).alias("cost"))
    )
    known = on_hand.join(deliveries, "product_id").where(F.to_date("received_at") <= F.col("day"))
    newest_first = F.struct((-F.unix_micros("received_at")).alias("newest"), "cost")
    supply = known.select(*key, "units", newest_first.alias("place"))
    demand = on_hand.select(*key, F.col("on_hand").cast(SUM_AMOUNT).alias("units"), F.lit(1).alias("place"))
    taken = allocate(demand, supply, key).groupBy(key).agg(
        F.sum(F.col("units").cast("double") * F.col("supply.cost")).alias("value"),
        F.sum("units").alias("costed"),
    )
    return on_hand.join(taken, key, "left").select(
        *key,
        "on_hand",
        F.coalesce("value", F.lit(0.0)).alias("value"),
        (F.col("on_hand") - F.coalesce("costed", F.lit(0))).cast(SUM_AMOUNT).alias("uncosted_units"),
    )
