"""One refresh of the store: landed runs -> raw tables -> warehouse -> ledger.

``Refresh`` wires the pure builders to a ``TableStore``.  Tables that the
pipeline keeps (raw tables, dimensions, the inventory log, the history and
the ledger) are written once and read back, which cuts lineage: a lost
executor re-reads a written table instead of recomputing the chain, and
small stored dimensions carry file-size statistics that let Spark choose a
broadcast join by measured size.  Everything else stays lazy.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans import raw_load, stock, warehouse
from stockroom.rules import DEFAULT_RULES, Rules
from stockroom.schemas import (
    ENTITIES,
    OUTLETS,
    PRODUCTS,
    REGISTERS,
    SALES,
    STOCK_MOVEMENTS,
    SUPPLIERS,
    Entity,
)
from stockroom.session import configure
from stockroom.sources.landing import read_landed
from stockroom.sources.store import TableStore


class Refresh:
    """Lazily built, stored tables of one store refreshed from one landing folder.

    ``max_run`` limits every landed table to runs up to and including it,
    which replays the store as it stood after that run.  ``reader`` maps an
    entity to its landed rows when they come from somewhere other than the
    landed tables (page files, for instance).
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        store_root: str,
        rules: Rules = DEFAULT_RULES,
        max_run: int | None = None,
        reader=None,
    ):
        self.spark = configure(spark)
        self.reader = reader
        self.landing_dir = landing_dir
        self.store = TableStore(spark, store_root)
        self.rules = rules
        self.max_run = max_run

    # ---- landing and raw tables -------------------------------------------------
    def landed(self, entity: Entity) -> DataFrame:
        """Landed rows of ``entity`` (from ``reader`` when given, else the landed table)."""
        if self.reader is not None:
            df = self.reader(entity)
        else:
            df = read_landed(self.spark, self.landing_dir, entity)
        if self.max_run is not None:
            df = df.where(F.col("run_id") <= F.lit(self.max_run))
        return df

    def raw(self, entity: Entity) -> DataFrame:
        """The entity's raw table after loading the landed runs, written once per refresh.

        Upserted entities merge the landed runs into the raw table the store
        already holds (so a rerun, or a refresh after new runs, keeps every
        id seen before); replaced entities are rebuilt from their latest run.
        """
        cache = self.__dict__.setdefault("_raw", {})
        if entity.table not in cache:
            name = f"raw/{entity.table}"
            previous = None
            if entity.load_mode == "upsert" and self.store.exists(name):
                previous = self.store.read(name)
            built = raw_load.load_raw(self.landed(entity), entity, previous)
            cache[entity.table] = self.store.replace(name, built)
        return cache[entity.table]

    def rejected(self) -> DataFrame:
        return raw_load.rejected_all({t: self.landed(e) for t, e in ENTITIES.items()})

    # ---- warehouse --------------------------------------------------------------
    @cached_property
    def sales_lines(self) -> DataFrame:
        return warehouse.build_sales_lines(self.raw(SALES), self.rules)

    @cached_property
    def customers(self) -> DataFrame:
        return warehouse.build_customers(self.raw(SALES))

    @cached_property
    def products(self) -> DataFrame:
        return warehouse.build_products(self.raw(PRODUCTS))

    @cached_property
    def inventory_snapshot(self) -> DataFrame:
        return warehouse.inventory_snapshot(self.raw(PRODUCTS))

    @cached_property
    def movement_lines(self) -> DataFrame:
        return warehouse.build_stock_movement_lines(self.raw(STOCK_MOVEMENTS))

    @cached_property
    def suppliers(self) -> DataFrame:
        return warehouse.build_suppliers(self.raw(SUPPLIERS))

    def _insert_only(self, name: str, entity: Entity, rows, key: str, ddl: str) -> DataFrame:
        existing = self.store.read(name, ddl)
        candidates = rows(warehouse.first_seen_versions(raw_load.valid_ids(self.landed(entity))))
        new = warehouse.not_in(candidates, existing, key)
        return self.store.replace(name, existing.unionByName(new))

    @cached_property
    def outlets(self) -> DataFrame:
        """Insert-only outlet dimension: first version of each outlet, never updated."""
        return self._insert_only(
            "dim/outlets", OUTLETS, warehouse.outlet_rows, "outlet_id", warehouse.OUTLETS_DDL
        )

    @cached_property
    def registers(self) -> DataFrame:
        """Insert-only register dimension: a register keeps its first outlet."""
        return self._insert_only(
            "dim/registers", REGISTERS, warehouse.register_rows, "register_id",
            warehouse.REGISTERS_DDL,
        )

    @cached_property
    def inventory_log(self) -> DataFrame:
        """The persistent inventory change log, with the catalogue rows not yet applied appended.

        Only runs with rows that the store's log doesn't cover yet, and those
        after them, are compared (the stream job's batch step, applied to the
        landed runs), so the log grows by the changes of the new snapshots.
        """
        from stockroom.streaming.catalogue import InventoryLogStream

        log = InventoryLogStream(self.spark, self.store.path("inventory"))
        log.apply_new_runs(self.landed(PRODUCTS))
        return log.table()

    # ---- stock ------------------------------------------------------------------
    @cached_property
    def hourly_sales(self) -> DataFrame:
        return stock.hourly_sales(self.sales_lines, self.registers)

    @cached_property
    def history(self) -> DataFrame:
        hist = stock.movement_history(
            self.movement_lines, self.inventory_log.drop("run_id"), self.hourly_sales
        )
        return self.store.replace("history", hist)

    @cached_property
    def ledger_steps(self) -> DataFrame:
        return stock.ledger_steps(self.history)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.store.replace("ledger", stock.replay_ledger(self.ledger_steps))

    def stock_on_hand_at(self, t: datetime | str) -> DataFrame:
        return stock.stock_on_hand_at(self.ledger, t)
