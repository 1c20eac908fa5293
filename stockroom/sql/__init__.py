"""Reference SQL of the queries, for DuckDB over the landed tables.

Each ``<query>.sql`` states what one query returns, in plain SQL over views
named like the landed tables (``raw_register_sales`` and the others).  The
shared definitions in ``common.sql`` restate the raw loads, the warehouse
tables and the ledger (as a recursive fold), so the statements share no
logic with the DataFrame plans.  They serve as an independent check of the
plans on small data; they are not how the jobs run.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")


def compose(body: str) -> str:
    """A full statement: the shared definitions, then ``body`` over them."""
    common = (_HERE / "common.sql").read_text()
    return f"WITH RECURSIVE\n{common}\nSELECT * FROM (\n{body}\n) AS result\n"


def reference_sql(name: str) -> str:
    """The full statement for ``name``."""
    return compose((_HERE / f"{name}.sql").read_text())
