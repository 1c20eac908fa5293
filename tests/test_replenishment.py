"""Stock allocated in order, against a plain loop over the same rows."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

from stockroom.operators.allocation import allocate
from stockroom.plans.replenishment import fifo_stock_valuation
from stockroom.rules import RECEIVED, SUPPLIER


def served_in_turn(demand, supply):
    """Each demand takes from the first supplies that have units left."""
    out, left = [], [list(s) for s in sorted(supply)]
    for place, need in sorted(demand):
        for s in left:
            units = min(need, s[1])
            if units > 0:
                out.append((place, s[0], units))
                need, s[1] = need - units, s[1] - units
    return out


def test_supplies_serve_demands_in_order(spark):
    rng = random.Random(7)
    sides, want = ([], []), []
    for key in range(60):
        rows = []
        for side in sides:
            # Small whole numbers, so that ends of demands and supplies often meet; some have no units.
            own = [(place, Decimal(rng.randint(0, 4))) for place in range(rng.randint(0, 6))]
            side += [(key, place, units) for place, units in own]
            rows.append(own)
        want += [(key, *row) for row in served_in_turn(*rows)]
    tables = [spark.createDataFrame(side, "key INT, place INT, units DECIMAL(18,5)") for side in sides]
    got = [(r.key, r.demand, r.supply, r.units) for r in allocate(*tables, ["key"]).collect()]
    assert sorted(got) == sorted(want) and want


def test_stock_is_worth_its_newest_deliveries(spark):
    day = datetime(2026, 3, 9)
    ledger = [("o1", "few", 5, day), ("o2", "few", 3, day), ("o1", "many", 20, day), ("o1", "bare", 2, day), ("o1", "none", 0, day)]
    lines = [
        (p, SUPPLIER, RECEIVED, Decimal(units), Decimal(cost), datetime(2026, month, 2))
        for p in ("few", "many")
        for units, cost, month in ((10, 2, 1), (5, 3, 2), (7, 9, 5))
    ]
    got = fifo_stock_valuation(
        spark.createDataFrame(ledger, "outlet_id STRING, product_id STRING, ats BIGINT, asof_time TIMESTAMP"),
        spark.createDataFrame(
            lines,
            "product_id STRING, type STRING, status STRING, received DECIMAL(18,5), cost DECIMAL(18,5), received_at TIMESTAMP",
        ),
        [date(2026, 2, 28), date(2026, 3, 31)],
    ).collect()
    assert {r.month for r in got} == {date(2026, 3, 1)}
    assert {(r.product_id, r.on_hand, r.value, r.uncosted_units) for r in got} == {
        ("few", 8, 21.0, 0), ("many", 20, 35.0, 5), ("bare", 2, 0.0, 2),
    }
