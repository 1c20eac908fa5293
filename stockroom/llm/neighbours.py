"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors are dealt into shards of bounded size, and each shard builds a tree:
a node keeps one point and splits the rest by their distance to it.  A branch
is skipped if, by the triangle inequality, none of it can be nearer than what
a query has found already.  ``relax`` widens what is skipped; at one the
search is exact.

Inner product isn't a distance, so every vector gets one more component that
brings it to the length of the longest; the nearest by distance are then
those with the largest product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import stored

LEAF = 256


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products, each summed in the same order, so equal vectors tie exactly."""
    return np.einsum("qd,xd->qx", a, b, optimize=False)


class VantageTree:
    """Tree over one shard: ids, vectors, and the length all are brought to."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float):
        self.ids, self.vectors, self.length = ids, vectors, length
        self.extra = np.sqrt(np.clip(length**2 - (vectors**2).sum(1), 0, None))
        self.root = self.build(np.arange(len(ids)))

    def build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        point, rest = rows[0], rows[1:]
        same = self.vectors[rest] @ self.vectors[point] + self.extra[rest] * self.extra[point]
        far = np.sqrt(np.clip(2 * self.length**2 - 2 * same, 0, None))
        order = far.argsort(kind="stable")
        rest, far, half = rest[order], far[order], len(rest) // 2
        parts = [(far[0], far[half - 1], rest[:half]), (far[half], far[-1], rest[half:])]
        return point, [(lo, hi, self.build(part)) for lo, hi, part in parts]

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, relax: float):
        """The ``k`` best rows of each query but its own id: ids and scores, -1 where fewer."""
        self.own, self.queries, self.relax = own, queries, relax
        self.square = (queries**2).sum(1) + self.length**2
        self.best = np.full((len(own), k), -np.inf)
        self.found = np.full((len(own), k), np.iinfo(np.int64).max)
        self.visit(self.root, np.arange(len(own)))
        return np.where(np.isfinite(self.best), self.found, -1), self.best

    def offer(self, rows: np.ndarray, who: np.ndarray) -> np.ndarray:
        scores = products(self.queries[who], self.vectors[rows])
        ids = np.broadcast_to(self.ids[rows], scores.shape)
        scores_of_others = np.where(ids == self.own[who, None], -np.inf, scores)
        score = np.c_[self.best[who], scores_of_others]
        found = np.c_[self.found[who], ids]
        order = np.lexsort((found, -score), axis=1)[:, : self.best.shape[1]]
        self.best[who] = np.take_along_axis(score, order, 1)
        self.found[who] = np.take_along_axis(found, order, 1)
        return scores

    def visit(self, node, who: np.ndarray) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            if len(node):
                self.offer(node, who)
            return
        point, parts = node
        away = self.offer(np.array([point]), who)[:, 0]
        away = np.sqrt(np.clip(self.square[who] - 2 * away, 0, None))
        inner = away <= (parts[0][1] + parts[1][0]) / 2
        for first, second, mine in ((parts[0], parts[1], inner), (parts[1], parts[0], ~inner)):
            for low, high, child in (first, second):
                some, at = who[mine], away[mine]
                least = np.maximum(np.maximum(low - at, at - high), 0)
                worst = np.sqrt(np.clip(self.square[some] - 2 * self.best[some, -1], 0, None))
                near = least * self.relax <= worst + 1e-6 * self.length
                self.visit(child, some[near])


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    relax: float = 1.0,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each row of ``queries``: query_id, rank, id, score.

    Both have the columns ``id`` (integer) and ``vector``.  A query never
    finds its own id; ties go to the smaller id.  Vectors that are NULL, empty
    or zero, or hold NULL or non-finite components take no part, and vectors
    of another width than the query's aren't compared with it.  Shards of
    ``shard_rows`` meet the queries in blocks of ``block_rows``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.col("vector")

    def usable(df: DataFrame) -> DataFrame:
        own = df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return own.where(F.forall(values, finite) & F.exists(values, lambda x: x != 0))

    base, asked = stored(usable(vectors), "vectors"), stored(usable(queries), "query-vectors")
    square = F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x)
    total, longest = base.agg(F.count("*"), F.max(square)).first()
    longest = float(np.sqrt(longest or 0.0)) * (1 + 1e-12)
    shards, blocks = total // shard_rows + 1, asked.count() // block_rows + 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = (
        base.withColumn("shard", deal(shards)).withColumn("block", every(blocks)).withColumn("query", F.lit(False))
    ).unionByName(
        asked.withColumn("block", deal(blocks)).withColumn("shard", every(shards)).withColumn("query", F.lit(True))
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        asks, points = group[group["query"]], group[~group["query"]]
        if not len(asks) or not len(points):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        tree = VantageTree(points["id"].to_numpy(), np.stack(points["vector"]), longest)
        own = asks["id"].to_numpy()
        ids, scores = tree.search(own, np.stack(asks["vector"]), k, relax)
        out = pd.DataFrame({"query_id": np.repeat(own, k), "id": ids.ravel(), "score": scores.ravel()})
        return out[out["id"] >= 0]

    found = rows.groupBy("shard", "block", F.size("vector")).applyInPandas(
        search, "query_id long, id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")
