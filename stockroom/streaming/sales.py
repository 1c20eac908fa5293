"""Sale records as a stream of extract runs: raw upserts, lines, hourly sales, late arrivals.

A micro-batch may hold several runs, a part of one, or a run that landed
after later ones.  The handler keeps all landed rows, and writes the
following run-partitioned tables for the whole of the batch's runs:

``sale_quarantine``       landed rows the load refuses, with the reason;
``sale_arrivals``         each accepted id's last arrival within the run;
``sale_arrival_lines``    the sales lines of those arrivals;
``seen_sale_ids``         ids first seen in the run;
``late_arrival_report``   per run: records, late records, new ids.

The raw table is the last arrival of each id over all runs (one grouped
``max_by`` per id, merged on read), the lines table holds the lines of
those winning arrivals only, and hourly sales are summed from them, so
edits, late sales and late runs need no correction of earlier hours.
Writing per run is proportional to the run, not to the tables.

A batch writes only the partitions of its own runs (dynamic partition
overwrite), so a batch replayed after a crash writes the same files again
and changes nothing.  Which ids a run is the first to have depends on the
runs before it; a late run therefore renews that of the later ones.

``compact()`` folds everything applied so far into a new version of three
base tables (current arrivals and their lines) stamped with the last run
they include; reads then take the base plus only the runs after it, so their
cost stops growing with the number of runs.  Folding moves every document, so
it waits until replaced versions prevail: reads meet at most
``VERSIONS_STORED`` versions a sale on average after a ``compact()``.  When rows of a run that the base
includes arrive later, the base is given up until the next ``compact()``.
Earlier files are left in place and simply no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.plans import raw_load, stock, warehouse
from stockroom.plans.landing_audit import first_seen, late_arrivals
from stockroom.rules import DEFAULT_RULES, Rules
from stockroom.schemas import SALES
from stockroom.sources.store import TableStore, path_exists
from stockroom.streaming.source import LandedRuns, drain, read_units_before, run_stream

QUARANTINE = "sale_quarantine"
ARRIVALS = "sale_arrivals"
ARRIVAL_LINES = "sale_arrival_lines"
SEEN = "seen_sale_ids"
LATE = "late_arrival_report"
REPEATED = "repeated_in_run"
BASE_MARKER = "base_through_run"

# Stored versions a sale, on average, from which ``compact()`` folds them into one.
VERSIONS_STORED = 3

_ARRIVAL = ("run_id", "page", "pos")
SEEN_DDL = "id STRING, run_id BIGINT"
LATE_DDL = "run_id BIGINT, records BIGINT, late BIGINT, new_ids BIGINT"


class SalesStream:
    """Stored state of a sale-record stream and the views read from it.

    ``registers`` (the register dimension) is needed only for hourly sales.
    ``outputs`` names what the handler maintains besides the raw upserts:
    ``lines``, ``hourly`` and ``late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_root: str,
        registers: DataFrame | None = None,
        rules: Rules = DEFAULT_RULES,
        outputs: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.store = TableStore(spark, store_root)
        self.landed = LandedRuns(self.store, SALES)
        self.registers = registers
        self.rules = rules
        self.outputs = set(outputs)
        if "hourly" in self.outputs:
            self.outputs.add("lines")
            if registers is None:
                raise ValueError("hourly sales need the register dimension")
        self._columns = raw_load.stored_columns(SALES)

    # ---- running -------------------------------------------------------------------
    def run(self, runs_dir: str) -> None:
        """Apply every run landed under ``runs_dir`` that is not applied yet."""
        drain(run_stream(self.spark, runs_dir, SALES), self.handle, self.store.path("_progress"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        runs = self.landed.add(batch, batch_id)
        if not runs:
            return
        through = self._through_run()
        if through is not None and runs[0] <= through:
            self._mark_base(None)
        of_batch = F.col("run_id").isin(runs)
        own = self.landed.with_copies().where(of_batch)
        self.store.write_unit(QUARANTINE, raw_load.rejected(own, SALES), "run_id")
        self.store.write_unit(ARRIVALS, self._last_per_run(own), "run_id")
        if "lines" in self.outputs:
            # Read back, so that the documents aren't shuffled again.
            arrivals = self.store.read_units(ARRIVALS, _arrivals_ddl()).where(of_batch)
            lines = warehouse.build_sales_lines(arrivals, self.rules, extra=_ARRIVAL)
            self.store.write_unit(ARRIVAL_LINES, lines, "run_id")
        if "late" in self.outputs:
            from_first = F.col("run_id") >= F.lit(runs[0])
            since = self.landed.with_copies().where(from_first)
            seen = first_seen(since, read_units_before(self.store, SEEN, SEEN_DDL, runs[0]))
            # A row without an id for each run: a run that isn't the first to have any id now is overwritten too.
            marks = self.spark.createDataFrame([(None, r) for r in self.landed.runs() if r >= runs[0]], SEEN_DDL)
            self.store.write_unit(SEEN, seen.unionByName(marks), "run_id")
            seen = self.store.read_units(SEEN, SEEN_DDL).where(from_first)
            self.store.write_unit(LATE, late_arrivals(since, seen), "run_id")

    def _last_per_run(self, batch: DataFrame) -> DataFrame:
        """Each accepted id's last arrival within each run of the batch.

        Only ids that arrive again within a run have to be compared.  The row
        to keep of each is stored first, so that Spark knows how few they are:
        it then reads the documents once and leaves them where they are.
        """
        place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
        rows = raw_load.valid_ids(batch).select(*self._columns, place)
        last = F.max_by("place", F.struct("page", "pos")).alias("last")
        again = rows.groupBy("run_id", "id").agg(F.count("*").alias("n"), last).where("n > 1")
        again = self.store.replace(REPEATED, again)
        replaced = [rows["run_id"] == again["run_id"], rows["id"] == again["id"], rows["place"] != again["last"]]
        return rows.join(again, replaced, "left_anti").select(self._columns)

    # ---- views ---------------------------------------------------------------------
    def _through_run(self) -> int | None:
        """The last run folded into the base tables, None before any compaction."""
        if not self.store.exists(BASE_MARKER):
            return None
        return self.store.read(BASE_MARKER).select(F.max("through_run")).first()[0]

    def _mark_base(self, through: int | None) -> None:
        marker = self.spark.range(1).select(F.lit(through).cast("bigint").alias("through_run"))
        self.store.replace(BASE_MARKER, marker)

    @staticmethod
    def _base(through: int, table: str) -> str:
        return f"base/{through}/{table}"

    def _since_base(self, table: str, ddl: str) -> DataFrame:
        """Rows of a run-partitioned table after the base, plus the base's rows."""
        if path_exists(self.spark, self.store.path(table)):
            rows = self.store.read_units(table, ddl)
        else:
            rows = self.spark.createDataFrame([], ddl)
        through = self._through_run()
        if through is None:
            return rows
        newer = rows.where(F.col("run_id") > F.lit(through))
        base = self.store.read(self._base(through, table), ddl)
        return base.select(*newer.columns).unionByName(newer)

    def _arrivals(self) -> DataFrame:
        return self._since_base(ARRIVALS, _arrivals_ddl())

    def _arrival_lines(self) -> DataFrame:
        return self._since_base(ARRIVAL_LINES, _lines_ddl(self.spark))

    def compact(self) -> None:
        """Fold every applied run into a new set of base tables, once enough versions are replaced.

        The base tables are named by the last run they include and the
        marker naming that run is written last, so a reader sees either the
        previous base set or the new one, never a mix.
        """
        through, stored, sales = self._arrivals().select(
            F.max("run_id"), F.count("*"), F.approx_count_distinct("id")
        ).first()
        if through is None or stored < VERSIONS_STORED * sales:
            return
        winners = self.store.replace(self._base(through, ARRIVALS), self.winners())
        keys = winners.select(F.col("id").alias("order_id"), *_ARRIVAL)
        if "lines" in self.outputs:
            lines = self._arrival_lines().join(keys, ["order_id", *_ARRIVAL], "left_semi")
            self.store.replace(self._base(through, ARRIVAL_LINES), lines)
        self._mark_base(through)

    def winners(self) -> DataFrame:
        """The raw sales table: each id's last arrival over all runs applied."""
        payload = [c for c in self._columns if c != "id"]
        picked = self._arrivals().groupBy("id").agg(
            F.max_by(F.struct(*payload), F.struct(*_ARRIVAL)).alias("_r")
        )
        return picked.select("id", "_r.*").select(self._columns)

    def raw_documents(self) -> DataFrame:
        return raw_load.as_documents(self.winners(), SALES)

    def quarantine(self) -> DataFrame:
        return self.store.read_units(QUARANTINE, raw_load.REJECT_DDL)

    def sales_lines(self) -> DataFrame:
        """Lines of the current version of every stored sale."""
        current = self._arrivals().groupBy("id").agg(F.max(F.struct(*_ARRIVAL)).alias("_w")).select(
            F.col("id").alias("order_id"), *[F.col("_w")[c].alias(c) for c in _ARRIVAL]
        )
        lines = self._arrival_lines()
        return lines.join(current, ["order_id", *_ARRIVAL], "left_semi").drop(*_ARRIVAL)

    def hourly_sales(self) -> DataFrame:
        """Units per outlet, product and hour of the current sale versions, as negative stock."""
        return stock.hourly_sales(self.sales_lines(), self.registers)

    def late_report(self) -> DataFrame:
        return self.store.read_units(LATE, LATE_DDL).select("run_id", "records", "late", "new_ids")


def _arrivals_ddl() -> str:
    return ", ".join(
        f"{f.name} {f.dataType.simpleString()}"
        for f in _stored_schema().fields
    )


def _stored_schema():
    from pyspark.sql.types import StructType, _parse_datatype_string

    full = _parse_datatype_string(SALES.ddl)
    keep = raw_load.stored_columns(SALES)
    return StructType([f for f in full.fields if f.name in keep])


def _lines_ddl(spark: SparkSession) -> str:
    empty = spark.createDataFrame([], _stored_schema())
    schema = warehouse.build_sales_lines(empty, extra=_ARRIVAL).schema
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
