"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm.queries import vector_codes
from stockroom.llm.vector_codes import GridMemo, fit_codebooks

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def brute(rows):
    """Codes, errors and codebooks, with every distance computed."""
    x = np.floor(np.array([v for _, v, _ in rows], np.float32).astype(float) * 4096).astype(np.int64)
    x = x.reshape(len(rows), 8, -1)
    books = x[:16].transpose(1, 0, 2).copy()
    for last in [False] * 6 + [True]:
        away = ((x[:, :, None] - books[None]) ** 2).sum(3)
        codes = away.argmin(2)
        if last:
            return codes, away.min(2).sum(1), books
        for p, k in np.ndindex(books.shape[:2]):
            mine = x[codes[:, p] == k, p]
            if len(mine):
                books[p, k] = mine.sum(0) // len(mine)


@pytest.mark.parametrize("n", [700, 5])
def test_codes_equal_comparing_all(spark, tmp_path, n):
    random = np.random.default_rng(n)
    vectors = random.normal(size=(n, 32)).round(1)
    vectors[n // 3 : n // 2] = vectors[0]
    rows = [(k * 3, v.tolist(), None if k % 4 == 0 else k % 3) for k, v in enumerate(vectors)]
    odd = [None, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] * 32, [1.0] * 8, []]
    table = [(i, v, label, 7) for i, v, label in rows] + [(10_000 + k, v, 1, 7) for k, v in enumerate(odd)]
    spark.createDataFrame(table, SCHEMA).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = {r.vec_id: tuple(r)[1:] for r in vector_codes(spark, str(tmp_path)).collect()}
    codes, errors, books = brute(rows)
    totals = Counter()
    for (_, _, label), error in zip(rows, errors):
        totals[label] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert found == {
        i: (bytes(c.astype(np.uint8)).hex(), int(e), totals[label], digest)
        for (i, _, label), c, e in zip(rows, codes, errors)
    }


def test_tables_without_vectors(spark, tmp_path):
    nothing = spark.createDataFrame([(1, None, 1, 1), (2, [], None, 1)], SCHEMA)
    nothing.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_codes(spark, str(tmp_path)).count() == 0
    books = fit_codebooks(nothing)
    assert {r.c for r in nothing.select(books.encode(F.col("embedding")).alias("c")).collect()} == {None}
    with pytest.raises(ValueError):
        fit_codebooks(spark.createDataFrame([(1, [1.0] * 12, 1, 1)], SCHEMA))


def test_remembered_cells_never_change_the_nearest_entry():
    random = np.random.default_rng(3)
    memo = GridMemo(random.integers(-900, 900, (16, 3)))
    kept = 0
    for _ in range(4):
        points = random.integers(-1500, 1500, (5000, 3))
        away = ((points[:, None] - memo.entries) ** 2).sum(2)
        entry, least = memo.assign(points)
        assert (entry == away.argmin(1)).all() and (least == away.min(1)).all()
        kept = memo.candidates(points).sum(1).mean()
    assert kept < 6
    # Cells that share a hash are told apart.
    memo.factors[:] = 0
    memo.forget()
    assert (memo.assign(points)[0] == away.argmin(1)).all()
