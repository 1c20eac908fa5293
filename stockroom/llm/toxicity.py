"""Toxic documents by weak supervision.

Many weak voters, one classifier:

1. Voters are induced from labelled documents: a word, or a beginning of
   words, that turns up (or turns up twice) far more often in toxic ones.
2. A generative label model sees only the votes.  It estimates how often each
   voter speaks in toxic and in clean documents, and how far voters repeat
   each other; correlated voters share one vote's weight.  Expectation
   maximisation gives every document a posterior probability.
3. A linear classifier learns the posteriors from the same kind of features,
   and scores documents that no voter was made for.

Fitting reads a bounded sample of labelled documents (``rows``); scoring
reads every document whole.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (3, 4, 5, 6, 7)
# Features counted as possible voters, voters kept, and toxic documents that each must mark.
CANDIDATES = 3000
VOTERS = 300
LEAST_TOXIC = 4
ROUNDS = 8
CORRELATED = 0.3


def features(text: str | None) -> set[str]:
    """Lower-cased words (``word$``) and beginnings of words of a text.

    ``2:`` marks those that occur at least twice.
    """
    return _named(Counter(WORD.findall((text or "").lower())))


def _named(words: Counter[str]) -> set[str]:
    counts: Counter[str] = Counter()
    for word, n in words.items():
        for name in (word + "$", *(word[:k] for k in BEGINNINGS if k < len(word))):
            counts[name] += n
    return set(counts) | {"2:" + f for f, n in counts.items() if n > 1}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature; ``bias`` is the log-odds of a text without any."""

    weights: dict[str, float]
    bias: float

    @cached_property
    def heads(self) -> set[str]:
        """First letters of the words that any feature needs."""
        return {f.removeprefix("2:").removesuffix("$")[:3] for f in self.weights}

    def found(self, text: str | None) -> set[str]:
        """The model's own features that a text has."""
        heads = self.heads
        words = [w for w in WORD.findall((text or "").lower()) if w[:3] in heads]
        return _named(Counter(words)) & self.weights.keys()

    def score(self, text: str | None) -> float:
        total = self.bias + sum(map(self.weights.get, self.found(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))

    def scores(self, text: Column) -> Column:
        """Probability that each text of a column is toxic; NULL counts as empty."""

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(t) for t in texts.to_pylist()], pa.float64())

        return scored(text)


def _choose_voters(votes: np.ndarray, toxic: np.ndarray) -> list[int]:
    """Columns that tell toxic documents, each adding to what those before it cover.

    A toxic document counts half as much with every voter that speaks in it.
    """
    need, chosen = toxic.astype(float), []
    clean = votes[~toxic].sum(0)
    share = max(1, (~toxic).sum()) / max(1, toxic.sum())
    while len(chosen) < VOTERS:
        covered = need @ votes
        worth = covered * np.log((covered + 0.1) * share / (clean + 0.5))
        worth[chosen] = 0
        best = int(worth.argmax()) if len(worth) else 0
        if not len(worth) or worth[best] <= LEAST_TOXIC / 2:
            break
        chosen.append(best)
        need[votes[:, best] > 0] /= 2
    return chosen


def _posteriors(votes: np.ndarray, believed: np.ndarray) -> np.ndarray:
    """The generative label model: what the votes alone say of each document.

    ``believed`` starts the estimates; every round measures each voter's rate
    in both classes, and how far it goes along with others within a class;
    those that speak together and go along share one vote.  That no voter
    speaks counts as a vote too.
    """
    silent = votes.sum(1) == 0
    votes = np.c_[votes, silent]
    for _ in range(ROUNDS):
        rates, spread = [], np.zeros((votes.shape[1], votes.shape[1]))
        for weight in (believed, 1 - believed):
            rate = (weight @ votes + 0.01) / (weight.sum() + 0.02)
            rates.append(rate)
            rest = (votes - rate) * np.sqrt(weight)[:, None]
            spread += rest.T @ rest
        size = np.sqrt(np.diag(spread)) + 1e-9
        alike = spread / size[:, None] / size
        speaking_alike = votes @ np.where(alike > CORRELATED, alike, 0)
        prior = believed.mean().clip(1e-3, 1 - 1e-3)
        odds = (votes / speaking_alike.clip(1)) @ np.log(rates[0] / rates[1])
        believed = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
    return believed


def _linear(votes: np.ndarray, target: np.ndarray, ridge: float = 0.02) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the bias comes last."""
    x = np.c_[votes, np.ones(len(votes))]
    w, keep = np.zeros(x.shape[1]), np.r_[np.full(votes.shape[1], ridge), 1e-3]
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + keep * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    rows: int = 8000,
) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``id`` and ``label`` (1: toxic); NULL labels and documents
    without text take no part.  Without labelled documents of both kinds the
    model scores every text 0.
    """
    sample = (
        labels.where(F.col(label).isNotNull())
        .select(F.col(id).alias("id"), (F.col(label) == 1).alias("toxic"))
        .orderBy(F.xxhash64("id"), "toxic")
        .limit(rows)
    )
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    texts = stored(texts.where("text is not null").join(F.broadcast(sample), "id"), "labelled-texts")

    @F.arrow_udf("array<string>")
    def named(batch: pa.Array) -> pa.Array:
        return pa.array([list(features(t)) for t in batch.to_pylist()], pa.list_(pa.string()))

    kinds = {bool(r["toxic"]): r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(kinds) < 2:
        return ToxicityModel({}, -50.0)
    share = kinds[False] / kinds[True]
    counted = (
        texts.select("toxic", F.explode(named("text")).alias("feature"))
        .groupBy("feature")
        .agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
        .where(F.col("bad") >= LEAST_TOXIC)
        .withColumn("worth", F.col("bad") * F.log((F.col("bad") * share) / (F.col("good") + 0.5)))
    )
    names = [r["feature"] for r in counted.orderBy(F.desc("worth"), "feature").limit(CANDIDATES).collect()]
    seeker, place = ToxicityModel(dict.fromkeys(names, 0.0), 0.0), {f: k for k, f in enumerate(names)}

    @F.arrow_udf("array<int>")
    def votes_of(batch: pa.Array) -> pa.Array:
        rows = [sorted(place[f] for f in seeker.found(t)) for t in batch.to_pylist()]
        return pa.array(rows, pa.list_(pa.int32()))

    cast = texts.select("toxic", votes_of("text").alias("votes")).collect()
    votes = np.zeros((len(cast), len(names)), np.float32)
    for k, row in enumerate(cast):
        votes[k, row["votes"]] = 1
    toxic = np.array([r["toxic"] for r in cast], bool)
    chosen = _choose_voters(votes, toxic)
    votes = votes[:, chosen].astype(float)
    weights = _linear(votes, _posteriors(votes, 0.02 + 0.96 * toxic))
    return ToxicityModel(dict(zip([names[k] for k in chosen], weights.tolist())), float(weights[-1]))
