"""Compare a query's DataFrame with its reference SQL run by DuckDB.

Rows are compared as multisets after normalising values: decimals by
value, floats to seven significant digits, timestamps as UTC, and JSON
documents (the ``data`` column of raw tables) by their parsed content.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

from stockroom.schemas import ENTITIES


def _norm(value, column: str):
    if value is None:
        return None
    if column == "data" and isinstance(value, str):
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        return ("num", Decimal(f"{value:.7g}").normalize() if value != 0 else Decimal(0))
    if isinstance(value, int):
        return ("num", Decimal(value))
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    return value


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every landed table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{os.environ.get('REFERENCE_TZ', 'UTC')}'")
    for table in ENTITIES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf_dir}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, sf_dir: str, sql: str, show: int = 5) -> list[str]:
    """Differences between ``df`` and the result of ``sql``; empty when equal."""
    cols, ref = duckdb_rows(sf_dir, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns differ: {df.columns} vs {cols}")
        return problems
    got = Counter(tuple(_norm(v, c) for v, c in zip(r, cols)) for r in df.collect())
    want = Counter(tuple(_norm(v, c) for v, c in zip(r, cols)) for r in ref)
    extra, missing = got - want, want - got
    if extra or missing:
        problems.append(
            f"{sum(extra.values())} unexpected and {sum(missing.values())} missing rows "
            f"of {sum(want.values())}"
        )
        problems += [f"  unexpected {r}" for r in list(extra)[:show]]
        problems += [f"  missing    {r}" for r in list(missing)[:show]]
    return problems
