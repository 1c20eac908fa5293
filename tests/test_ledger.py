"""Ledger replay against hand-worked cases and a plain sequential fold."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stockroom.operators.ledger import replay_ledger
from stockroom.plans.stock import stock_on_hand_at
from stockroom.plans.stock_reports import ledger_rounding_audit

T0 = datetime(2026, 3, 1)
STATUS = {"R": "RECEIVED", "S": "SALE", "T": "STOCKTAKE_COMPLETE", "A": "ATS"}
STEP_DDL = "outlet_id STRING, status STRING, product_id STRING, received_at TIMESTAMP, units DECIMAL(26,12)"


def at(h):
    return None if h is None else T0 + timedelta(hours=h)


def steps_df(spark, events, outlet="O", product="P"):
    rows = [
        (outlet, STATUS[s], product, at(t), None if u is None else Decimal(str(u)))
        for s, u, t in events
    ]
    return spark.createDataFrame(rows, STEP_DDL)


def ledger_of(spark, events, max_window_halves=256, **kw):
    out = replay_ledger(steps_df(spark, events, **kw), max_window_halves).collect()
    return sorted(
        ((r.ats, r.asof_time) for r in out),
        key=lambda x: (x[1] is None, x[1] or T0, x[0] is None, x[0] or 0),
    )


CASES = {
    "L1": ([("R", 10, 1), ("S", -3, 2), ("T", 20, 3), ("S", -1, 4)], [(10, 1), (7, 2), (20, 3), (19, 4)]),
    "L2": ([("S", -2, 1)], [(-2, 1)]),
    "L3": ([("T", 5, 1), ("T", 5, 2), ("R", 0, 3)], [(5, 1)]),
    "L4": ([("R", 0, 1)], [(0, 1)]),
    "L5": ([("T", 7, 1), ("S", -1, 1), ("R", 4, 1)], [(7, 1)]),
    "L6": ([("T", 5, 1), ("R", 3, 2), ("S", -3, 2)], [(5, 1), (5, 2)]),
    "L8": ([("T", 10, 1), ("S", -0.4, 2), ("S", -0.4, 3), ("S", -0.4, 4)], [(10, 1)]),
    "L9": ([("T", 10, 1), ("S", -0.5, 2)], [(10, 1)]),
    "L10": ([("T", 0, 1), ("S", -0.5, 2), ("S", -0.5, 3)], [(0, 1), (-1, 2), (-2, 3)]),
    "L11": ([("R", None, 1), ("R", 2, 2), ("T", None, 3), ("S", -1, 4)], [(None, 1), (2, 2), (1, 4)]),
    "L12": ([("T", 5, 1), ("R", 3, None)], [(5, 1), (3, None)]),
    "L15": ([("A", 4, 1), ("R", 1, 1)], [(5, 1)]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_worked_cases(spark, name):
    events, expected = CASES[name]
    assert ledger_of(spark, events) == [(a, at(t)) for a, t in expected]


@pytest.mark.parametrize("name", sorted(CASES))
def test_worked_cases_folded_step_by_step(spark, name):
    events, expected = CASES[name]
    assert ledger_of(spark, events, max_window_halves=0) == [(a, at(t)) for a, t in expected]


def test_simultaneous_resets_add_after_grouping(spark):
    from stockroom.plans.stock import ledger_steps

    hist = steps_df(spark, [("T", 5, 1), ("T", 5, 1)])
    out = replay_ledger(ledger_steps(hist)).collect()
    assert [(r.ats, r.asof_time) for r in out] == [(10, at(1))]


def test_null_outlet_rows_stand_alone(spark):
    got = ledger_of(spark, [("R", -2, 1), ("R", -3, 2)], outlet=None)
    assert got == [(-2, at(1)), (-3, at(2))]


def test_null_product_writes_nothing(spark):
    assert ledger_of(spark, [("R", 2, 1)], product=None) == []


def test_probe_inclusive(spark):
    events, _ = CASES["L1"]
    ledger = replay_ledger(steps_df(spark, events))
    got = [stock_on_hand_at(ledger, at(t)).collect()[0].ats for t in (0, 2, 9)]
    assert got == [0, 7, 19]


def fold(events):
    """Plain sequential replay of the ledger rules, one step at a time."""
    order = {"ATS": 0, "RECEIVED": 1, "SALE": 2, "STOCKTAKE_COMPLETE": 3}
    rows = []
    for status, units, t in sorted(events, key=lambda e: (e[2], order[e[0]])):
        prev = rows[-1] if rows else None
        if units is None:
            new = None
        elif status in ("ATS", "STOCKTAKE_COMPLETE"):
            new = int(units.quantize(Decimal(1), ROUND_HALF_UP))
        else:
            base = prev[0] if prev and prev[0] is not None else 0
            new = int((base + units).quantize(Decimal(1), ROUND_HALF_UP))
        if prev is None or prev[0] is None or (new is not None and prev[0] != new):
            if prev is not None and prev[1] == t:
                rows[-1] = (new, t)
            else:
                rows.append((new, t))
    return rows


@pytest.mark.parametrize("max_window_halves", [256, 0, 2])
def test_matches_sequential_fold(spark, max_window_halves):
    rng = random.Random(7)
    all_rows, expected = [], []
    for key in range(60):
        events = {}
        for _ in range(rng.randint(1, 40)):
            status = rng.choice(["RECEIVED", "SALE", "STOCKTAKE_COMPLETE", "ATS"])
            t = rng.randint(0, 30)
            units = None if rng.random() < 0.08 else Decimal(rng.choice([-1.5, -0.5, 0.5, 2.5, -3, 4, 0.25, -0.75, 7]))
            events[(status, t)] = units
        ev = [(s, u, t) for (s, t), u in events.items()]
        for s, u, t in ev:
            all_rows.append((f"o{key}", s, "p", at(t), u))
        expected += [(f"o{key}", a, at(t)) for a, t in fold(ev)]
    df = spark.createDataFrame(all_rows, STEP_DDL)
    def key(r):
        return (r[0], r[2], r[1] is None, r[1] or 0)

    out = replay_ledger(df, max_window_halves).collect()
    got = sorted(((r.outlet_id, r.ats, r.asof_time) for r in out), key=key)
    assert got == sorted(expected, key=key)


def test_rounding_audit_matches_plain_sums(spark):
    rng = random.Random(11)
    all_rows, expected = [], {}
    for key in range(40):
        events = {}
        for _ in range(rng.randint(1, 25)):
            status = rng.choice(["RECEIVED", "SALE", "STOCKTAKE_COMPLETE", "ATS"])
            t = rng.randint(0, 20)
            units = None if rng.random() < 0.1 else Decimal(rng.choice([-1.5, -0.5, 0.5, 2.5, -3, 4, 0.25, -0.75]))
            events[(status, t)] = units
        ev = sorted(((s, u, t) for (s, t), u in events.items()), key=lambda e: (e[2], e[0]))
        for s, u, t in ev:
            all_rows.append((f"o{key}", s, "p", at(t), u))
        last_reset = max(
            (i for i, (s, u, _) in enumerate(ev) if s in ("ATS", "STOCKTAKE_COMPLETE") and u is not None),
            default=0,
        )
        tail = [u for _, u, _ in ev[last_reset:] if u is not None]
        exact = sum(tail) if tail else None
        final = fold(ev)[-1][0]
        expected[f"o{key}"] = (
            sum(1 for u in tail if u != u.to_integral_value(rounding="ROUND_FLOOR")),
            sum(1 for u in tail if u - u.to_integral_value(rounding="ROUND_FLOOR") == Decimal("0.5")),
            exact,
            final,
            None if exact is None or final is None else final - exact,
        )
    # Steps without an outlet or a time stay out of the audit.
    all_rows += [(None, "SALE", "p", at(1), Decimal("0.5")), ("o0", "SALE", "p", None, Decimal("0.5"))]
    steps = spark.createDataFrame(all_rows, STEP_DDL)
    got = {
        r.outlet_id: (r.fractional_steps, r.half_steps, r.exact_balance, r.ledger_balance, r.rounding_drift)
        for r in ledger_rounding_audit(steps, replay_ledger(steps)).collect()
    }
    assert got == expected
