"""Benchmark passages, URL rules and nearest vectors on small tables."""

from __future__ import annotations

import numpy as np
from conftest import prose

from stockroom.llm.decontamination import contamination, proximity_matches, without_benchmark_passages
from stockroom.llm.neighbours import nearest
from stockroom.llm.queries import benchmark_overlap
from stockroom.llm.url_rules import judge_urls


def test_benchmark_passages(spark, documents, texts):
    items = [("b1", texts[3][200:420]), ("b2", "Short!"), ("b3", None), ("b4", "no such words at all"), ("b1", texts[3][200:420])]
    items = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc: (r.n_hit, r["items"]) for r in contamination(documents, items).collect()}
    assert set(found) == {3, 4, 5, 6, 10}
    assert found[10] == (1, ["b2"]) and found[3] == found[4]
    left = without_benchmark_passages(documents, items)
    assert left.columns == documents.columns and {r.doc_id for r in left.collect()} == {1, 2, 7, 8, 9}
    assert contamination(documents, items.where("false")).count() == 0


def test_rows_without_an_id_of_their_own_are_judged_by_their_text(spark, tmp_path):
    passage, clean = prose(1, 40), prose(2, 40)
    rows = [(None, passage, 8), (None, clean, 8), (5, passage, 8), (5, clean, 8)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, Row int")
    items = spark.createDataFrame([("b", prose(1, 12))], "item_id string, text string")
    left = without_benchmark_passages(documents, items).collect()
    assert {(r.doc_id, r.text) for r in left} == {(None, clean), (5, clean)} and [r.Row for r in left] == [8, 8]
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    found = benchmark_overlap(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.contaminated) for r in found) == [(0, False), (0, True), (5, False), (5, True)]


def test_proximity(spark):
    docs = [(1, "red fox jumps over a lazy dog"), (2, "fox " + prose(1, 60) + " dog"), (3, "dog and fox")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([("i", "fox dog")], "item_id string, text string")
    rows = proximity_matches(docs, items, within=10).collect()
    assert {(r.doc, r.start) for r in rows} == {(1, 1), (3, 0)}


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("shop.net", "/en", "allow"), ("", "/tmp/", "block")]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    urls = {
        "http://A.Shop.NET/english/x?q=/": ("a.shop.net", "/english/x", "shop.net/en", "allow"),
        "http://xshop.net/en/": ("xshop.net", "/en/", "net/", "block"),
        "http://shop.net": ("shop.net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1, 2, 3) for u in [*urls, None]], "url string, rule int, best int, Address int")
    rows = judge_urls(pages, rules).collect()
    assert all((r.best, r.Address) == (2, 3) for r in rows)
    assert len(rows) == len(urls) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in rows)


def test_exact_search_equals_comparing_all(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(900, 8)).round(2)
    vectors[100:400] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(table, table.where("vec_id % 100 = 0"), k=7, shard_rows=600, block_rows=4).collect()
    got = {(r.query_id, r["rank"]): r.vec_id for r in found}
    for q in range(0, 900, 100):
        score = np.einsum("xd,d->x", vectors, vectors[q])
        score[q] = -np.inf
        want = np.lexsort((np.arange(900), -score))[:7].tolist()
        assert [got[q, k + 1] for k in range(7)] == want
