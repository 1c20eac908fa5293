"""Document quality by a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either is the line itself and its
neighbours: share of signs, capitals, repeated words, table bars, and length.
Forward-backward marginals give each line's probability given all lines; their
mean, weighted by length, says how much of a document is good.

Labels are per document only.  So lines start with their document's label,
and those of bad documents are judged anew in a few rounds; a last logistic
step turns the share of good text into the probability of a good document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stockroom.llm.common import stored

SIGN = re.compile(r"[^\w\s.,]")
OWN = 7
ROUNDS = 4


def line_features(line: str) -> tuple[float, ...]:
    """Shares of a line that tell prose from junk, all from 0 to about 1."""
    words = line.split()
    n = len(words) or 1
    return (
        min(2.0, len(SIGN.findall(line)) / n),
        sum(map(str.isupper, words)) / n,
        1 - len(set(words)) / n if words else 0.0,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        line.count("|") / n,
        min(1.0, n / 30),
        min(2.0, len(line) / n / 10),
    )


def document_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with both neighbours' (and a constant), and line lengths."""
    lines = [x for x in (text or "").split("\n") if x.strip()]
    own = np.array([line_features(x) for x in lines]).reshape(-1, OWN)
    edge = np.zeros((1, OWN))
    before, after = np.r_[edge, own[:-1]][: len(own)], np.r_[own[1:], edge][: len(own)]
    return np.c_[own, before, after, np.ones(len(own))], np.array([len(x) for x in lines], float)


def logistic(x: np.ndarray, target: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass(frozen=True)
class QualityModel:
    """``lines``: weights for a good line; ``moves``: log-potentials of neighbouring labels
    (bad, good); ``last``: weights of the share of good text and of one."""

    lines: np.ndarray
    moves: np.ndarray
    last: np.ndarray

    def marginals(self, features: np.ndarray) -> np.ndarray:
        """Probability of each line of one document to be good, given all of them."""
        odds = np.clip(features @ self.lines, -30, 30) / 2
        single = np.exp(np.c_[-odds, odds] - np.abs(odds)[:, None]).tolist()
        (bb, bg), (gb, gg) = np.exp(self.moves).tolist()
        ahead, bad, good = [], 1.0, 1.0
        for k, (b, g) in enumerate(single):
            if k:
                bad, good = bad * bb + good * gb, bad * bg + good * gg
            bad, good = bad * b, good * g
            total = bad + good
            bad, good = bad / total, good / total
            ahead.append((bad, good))
        out, bad, good = [0.0] * len(single), 1.0, 1.0
        for k in range(len(single) - 1, -1, -1):
            a, c = ahead[k][0] * bad, ahead[k][1] * good
            out[k] = c / (a + c)
            b, g = single[k][0] * bad, single[k][1] * good
            bad, good = bb * b + bg * g, gb * b + gg * g
            total = bad + good
            bad, good = bad / total, good / total
        return np.array(out)

    def share(self, features: np.ndarray, lengths: np.ndarray) -> float:
        """Share of good text; a document without lines has none."""
        return float(self.marginals(features) @ lengths / lengths.sum()) if len(lengths) else 0.0

    def score(self, text: str | None) -> float:
        odds = np.dot(self.last, [self.share(*document_lines(text)), 1.0])
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

    def scores(self, text: Column) -> Column:
        """Probability that each text of a column is good; NULL counts as empty."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(t) for t in texts.to_pylist()], pa.float64())

        return scored(text)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rows: int = 4000,
    most_lines: int = 400_000,
) -> QualityModel:
    """Learn from at most ``rows`` labelled documents, chosen by a hash of their ids.

    Of these, only the first that have ``most_lines`` lines between them are used,
    so what the driver gets is bounded however long documents are.
    ``labels`` has ``id`` and ``label`` (1: good); NULL labels take no part.
    Without labelled documents of both kinds every text scores one half.
    """
    sample = (
        labels.where(F.col(label).isNotNull())
        .select(F.col(id).alias("id"), (F.col(label) == 1).alias("good"))
        .orderBy(F.xxhash64("id"), "good")
        .limit(rows)
    )

    @F.arrow_udf("struct<x: array<double>, n: array<double>>")
    def lines_of(texts: pa.Array) -> pa.Array:
        parts = [document_lines(t) for t in texts.to_pylist()]
        x = pa.array([p[0].ravel() for p in parts], pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([x, pa.array([p[1] for p in parts], pa.list_(pa.float64()))], ["x", "n"])

    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id")
    found = texts.select(F.xxhash64("id").alias("turn"), "good", lines_of("text").alias("lines"))
    found = stored(found.withColumn("n", F.size("lines.n")), "labelled-lines")
    upto = found.select("turn", F.sum("n").over(Window.orderBy("turn")).alias("upto"))
    last = upto.where(F.col("upto") <= most_lines).select(F.max("turn")).scalar()
    read = found.where(F.col("turn") <= last).collect()
    good = np.array([r["good"] for r in read], bool)
    width = 3 * OWN + 1
    docs = [(np.array(r["lines"]["x"]).reshape(-1, width), np.array(r["lines"]["n"])) for r in read]
    if not len(good) or good.all() or not good.any():
        return QualityModel(np.zeros(width), np.zeros((2, 2)), np.zeros(2))
    x = np.concatenate([d[0] for d in docs])
    owner = np.repeat(np.arange(len(docs)), [len(d[0]) for d in docs])
    of_good, follows = good[owner], owner[1:] == owner[:-1]
    believed = of_good.astype(float)
    for _ in range(ROUNDS):
        lines = logistic(x, believed)
        sure = (believed > 0.5).astype(int)
        pairs = np.ones((2, 2))
        np.add.at(pairs, (sure[:-1][follows], sure[1:][follows]), 1)
        moves = np.log(pairs / pairs.sum(1, keepdims=True)) - np.log(pairs.sum(0) / pairs.sum())
        model = QualityModel(lines, moves, np.zeros(2))
        judged = np.concatenate([model.marginals(d[0]) for d in docs])
        believed = np.where(of_good, 1.0, judged)
        # A bad document keeps at least its worst line bad.
        worst = np.full(len(docs), np.inf)
        np.minimum.at(worst, owner, judged)
        believed[~of_good & (judged <= worst[owner])] = 0
    shares = np.array([[model.share(*d), 1.0] for d in docs])
    return QualityModel(lines, moves, logistic(shares, good.astype(float), 1e-3))
