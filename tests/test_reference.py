"""Each query against its reference SQL, run by DuckDB over the same tables.

The ``odd`` tables carry NULLs, repeated rows, repeated keys and landings
of a page twice; ``sf0.001`` is a plain small scale.
"""

from __future__ import annotations

import os

import pytest

from reference import compare
from stockroom import jobs
from stockroom.sql import names, reference_sql

LEDGER_CHAIN = {"hourly_sales", "ledger_steps", "ats_ledger", "inventory_change_log", "build_sales_lines"}


@pytest.mark.parametrize("name", names())
def test_odd_tables(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    assert compare(getattr(jobs, name)(spark, folder), folder, reference_sql(name)) == []
