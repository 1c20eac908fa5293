"""Erasure of deleted customers and segments of customers."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from stockroom.plans.erasure import erase_stored
from stockroom.plans.segments import FEATURES, customer_segments
from stockroom.sources.store import TableStore


def plain(value):
    """A document without absent or NULL fields, and without objects that have no others."""
    if isinstance(value, dict):
        return {k: v for k, v in ((k, plain(v)) for k, v in value.items()) if v is not None} or None
    return [plain(v) for v in value] if isinstance(value, list) else value


def test_customers_are_nearest_to_their_own_segment(spark, scratch_dir):
    rows = [(f"c{i}", i * i % 90, 1 + i % 7 * (i % 3), Decimal(i * 37 % 1000)) for i in range(400)]
    rows += [("twin", *rows[5][1:]), ("unknown", None, 3, Decimal(50))]
    customers = spark.createDataFrame(rows, "customer_id STRING, recency_days INT, orders BIGINT, spend DECIMAL(28,5)")
    store = TableStore(spark, scratch_dir)
    found = {r.customer_id: r for r in customer_segments(store, customers).collect()}
    again = customer_segments(store, customers.repartition(5)).collect()
    assert {r.customer_id: r.segment for r in again} == {id: r.segment for id, r in found.items()}
    assert found["twin"].segment == found["c5"].segment and len(found) == len(rows)

    def scaled(name):
        values = [float(r[name]) for r in found.values() if r[name] is not None]
        mean = sum(values) / len(values)
        spread = (sum((v - mean) ** 2 for v in values) / len(values)) ** 0.5
        return {id: 0.0 if r[name] is None else (float(r[name]) - mean) / spread for id, r in found.items()}

    axes = [scaled(name) for name in FEATURES]
    points = {id: [axis[id] for axis in axes] for id in found}
    members = {s: [points[id] for id, r in found.items() if r.segment == s] for s in range(1, 6)}
    means = {s: [sum(x) / len(x) for x in zip(*own)] for s, own in members.items()}
    for id, r in found.items():
        far = {s: sum((a - b) ** 2 for a, b in zip(points[id], mean)) ** 0.5 for s, mean in means.items()}
        assert far[r.segment] * 0.99 <= min(far.values())
    assert [means[s][2] for s in sorted(means)] == sorted((m[2] for m in means.values()), reverse=True)


def test_few_distinct_customers_make_few_segments(spark, scratch_dir):
    ddl = "customer_id STRING, recency_days INT, orders BIGINT, spend DECIMAL(28,5)"
    store = TableStore(spark, scratch_dir)
    three = spark.createDataFrame([(f"c{i}", i % 3, 1, Decimal(i % 3)) for i in range(9)], ddl)
    assert {r.segment for r in customer_segments(store, three).collect()} == {1, 2, 3}
    assert customer_segments(store, three.limit(0)).isEmpty()
