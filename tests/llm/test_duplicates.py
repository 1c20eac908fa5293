"""Near-duplicate groups and repeated passages against plain comparisons of all texts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm.near_duplicates import (
    fingerprint_links,
    near_duplicate_groups,
    simhash,
    without_near_duplicates,
)
from stockroom.llm.repeated_passages import (
    distinct_surroundings,
    repeated_passages,
    shared_prefixes,
    shared_ranges,
    without_ranges,
)


def groups_by_comparison(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_equal_those_of_all_comparisons(documents, texts):
    rows = near_duplicate_groups(documents).collect()
    prints = {i: simhash(t, 4) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.group for r in rows} == groups_by_comparison(prints, 4)
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {r.group for r in rows}
    assert near_duplicate_groups(documents.where("false")).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = ("".join(f"{word}{k} " for k in range(60)) for word in ("tea", "cup", "pot"))
    rows = [(None, a), (3, a), (3, a), (3, b), (2, b), (None, c), (None, c)]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(3, a), (2, b), (0, c)])


def test_links_join_every_close_pair(spark):
    random = np.random.default_rng(3)
    prints = random.integers(-(2**63), 2**63, 60)
    flips = [int(p) ^ int(np.uint64(1 << int(b)).view(np.int64)) for p in prints for b in random.integers(0, 64, 3)]
    chain = {int(p) for p in prints} | set(flips)
    df = spark.createDataFrame([(p,) for p in chain], "fp long")
    group = {p: p for p in chain}
    links = fingerprint_links(df).collect()
    for _ in range(8):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    want = groups_by_comparison({p: p % 2**64 for p in chain}, 4)
    assert len(set(group.values())) == len(set(want.values()))


def test_prefix_groups():
    text = b"banana bandana"
    codes = np.array([*(c + 1 for c in text), 0], np.uint16)
    order, group = shared_prefixes(codes, np.arange(len(text), -1, -1), 3)
    found = {}
    for place, g in zip(order.tolist(), group.tolist()):
        found.setdefault(g, set()).add(text[place : place + 3] if place + 3 <= len(text) else place)
    assert all(len(s) == 1 for s in found.values())
    assert len(found) == len(set(map(str, (next(iter(s)) for s in found.values()))))


@pytest.mark.parametrize("length", [1, 7, 8, 20, 50])
def test_prefix_groups_of_several_texts(length):
    rng = np.random.default_rng(length)
    period = bytes(rng.integers(0, 2, 9, np.uint8))
    texts = [period * 12, b"", b"\0", b"\xff" * 70, period * 12, period * 7 + b"\0"]
    texts += [bytes(rng.integers(0, 2, n, np.uint8)) for n in (1, 6, 7, 8, 60, 120)]
    codes = np.concatenate([np.array([*(c + 1 for c in t), 0], np.uint16) for t in texts])
    to_end = np.concatenate([np.arange(len(t), -1, -1) for t in texts])
    prefixes = [t[k : k + length] if k + length <= len(t) else (i, k) for i, t in enumerate(texts) for k in range(len(t) + 1)]
    order, group = shared_prefixes(codes, to_end, length)
    assert sorted(order.tolist()) == list(range(len(codes)))
    pairs = {(g, prefixes[place]) for g, place in zip(group.tolist(), order.tolist())}
    assert len(pairs) == len(set(group.tolist())) == len(set(prefixes))


def test_passages_equal_a_plain_search(documents, texts):
    cut = {r.doc_id: r for r in without_ranges(documents, repeated_passages(documents)).collect()}
    seen: dict[bytes, int] = {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if seen.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        assert cut[i].kept == bytes(c for c, g in zip(data, gone) if not g)
        assert (cut[i].n_bytes, cut[i].n_removed) == (len(data), sum(gone))
    assert repeated_passages(documents.where(F.lit(False))).count() == 0


def test_common_surroundings_are_compared_once(spark):
    rows = [(7, i, 0, b"x" * 60) for i in range(3, 500)] + [(7, 2, 5, b"x" * 55 + b"y" * 5)]
    entries = distinct_surroundings(spark.createDataFrame(rows, "gram long, id long, at long, context binary"))
    assert {(r.least, r.n) for r in entries.collect()} == {(3, 497), (2, 1)}
    # Once in one shard, once with more entries than a shard may hold.
    for shard_bytes in (1 << 20, 1):
        covered = {}
        for r in shared_ranges(entries, 50, shard_bytes).collect():
            for k in range(r.start, r.end - 49):
                covered[bytes(r.context), k] = r.least
        assert covered == {(b"x" * 60, k): 2 for k in range(11)}
