"""Fingerprints: entropy and feature search against plain loops, and what they tell apart."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from conftest import prose
from pyspark.sql import functions as F

from stockroom.llm import fingerprints as fp


def test_entropy_of_each_window():
    data = np.frombuffer((prose(3, 60) + "a" * 40 + "äö中").encode(), np.uint8)
    found = fp.entropies(data)
    assert len(found) == len(data) - fp.WINDOW + 1
    for k, value in enumerate(found):
        shares = [n / fp.WINDOW for n in Counter(data[k : k + fp.WINDOW].tolist()).values()]
        entropy = -sum(p * math.log2(p) for p in shares) / math.log2(fp.WINDOW)
        assert abs(value - entropy * fp.ENTROPIES) <= 1
    assert len(fp.entropies(data[:5])) == 0


def test_features_are_the_rarest_around_them(monkeypatch):
    rank = np.random.default_rng(1).permutation(fp.ENTROPIES + 1)
    rank[: fp.LEAST_ENTROPY] = fp.ENTROPIES + 1
    data = np.frombuffer((prose(4, 200) + "b" * 100 + prose(5, 90)).encode(), np.uint8)
    own = rank[fp.entropies(data)].tolist()
    votes = Counter(
        min(range(k, k + fp.NEIGHBOURS), key=lambda i: (own[i], i)) for k in range(len(own) - fp.NEIGHBOURS + 1)
    )
    want = sorted(k for k, n in votes.items() if n >= fp.VOTES and own[k] <= fp.ENTROPIES)
    assert fp.features(data, rank).tolist() == want
    monkeypatch.setattr(fp, "BLOCK", 100)
    assert fp.features(data, rank).tolist() == want


def test_likeness(spark, documents, texts):
    long = {20: prose(1, 4000), 21: prose(1, 4000) + " and a new end", 22: prose(2, 4000), 23: "short", 24: "b" * 9000}
    rows = [(k, t, "x", 1) for k, t in long.items()]
    table = documents.unionByName(spark.createDataFrame(rows, documents.schema))
    prints = fp.fit_fingerprints(table)
    found = {r.doc_id: r.p for r in table.select("doc_id", prints.of(F.col("text")).alias("p")).collect()}
    assert found[1] == found[2] == b"" and found[3] == found[4] and found[10] == found[23] != b""
    assert found[7] != found[24]
    pairs = spark.createDataFrame(
        [(a, b, found[a], found[b]) for a, b in [(3, 4), (3, 5), (1, 2), (1, 3), (20, 21), (21, 20), (20, 22), (7, 24)]]
        + [(0, 0, None, b"")],
        "a long, b long, one binary, other binary",
    )
    near = prints.likeness(F.col("one"), F.col("other")).alias("near")
    like = {(r.a, r.b): r.near for r in pairs.select("a", "b", near).collect()}
    assert like[3, 4] == like[1, 2] == like[0, 0] == 1 and like[1, 3] == 0
    assert like[3, 5] > 0.7 and like[20, 21] > 0.9 and like[20, 21] == like[21, 20]
    assert like[20, 22] < 0.3 and like[7, 24] < 0.3


def test_empty_table(spark, documents):
    prints = fp.fit_fingerprints(documents.where("false"))
    one = documents.where("doc_id = 3").select(prints.of(F.col("text")).alias("p")).first()
    assert len(one.p) % (fp.FILTER_BITS // 8) == 0 and one.p
