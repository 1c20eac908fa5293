"""Fingerprints that show how much two documents have in common, from their rarest byte windows.

Every window of ``WINDOW`` bytes has an entropy.  Over a whole corpus some
entropies are common and some rare; a window's rank is how often its entropy
occurs.  Sliding over a text, the rarest window of each neighbourhood gets a
vote, and windows with several votes are the text's features: they lie at the
same content wherever it stands.  Features go into a chain of small Bloom
filters, and two chains are compared by the bits their filters share beyond
what chance gives.

Ranks are fitted once and kept with the fingerprints: only fingerprints of
the same ranks can be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 16
NEIGHBOURS = 32
VOTES = 4
ENTROPIES = 1000
# Windows under a tenth of the greatest entropy, such as runs of one sign, tell nothing.
LEAST_ENTROPY = 100
FILTER_BITS = 2048
FILTER_FEATURES = 160
BITS_PER_FEATURE = 5
BLOCK = 1 << 20
FILTERS_AT_ONCE = 256

# c * log2(c) for c equal bytes in a window, as whole numbers so that sums are exact.
_COUNTS = np.arange(1, WINDOW + 1)
_WEIGHT = np.concatenate([[0], np.rint(_COUNTS * np.log2(_COUNTS) * (1 << 16)).astype(np.int64)])
_STEP = np.diff(_WEIGHT, prepend=0)


def entropies(data: np.ndarray) -> np.ndarray:
    """Entropy of every window of ``data``, from 0 to ``ENTROPIES``.

    From one window to the next one byte leaves and one enters; what that
    changes depends on how often each of them is in the window.
    """
    if len(data) < WINDOW:
        return np.empty(0, np.int64)
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for k in range(1, WINDOW):
        same = data[:-k] == data[k:]
        ahead[:-k] += same
        behind[k:] += same
    first = _WEIGHT[np.bincount(data[:WINDOW])].sum()
    change = _STEP[behind[WINDOW:]] - _STEP[ahead[:-WINDOW]]
    equal = first + np.concatenate([[0], np.cumsum(change)])
    return (_WEIGHT[WINDOW] - equal) * ENTROPIES // _WEIGHT[WINDOW]


def features(data: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Places of the windows that are rarest around them, in order; long texts go in blocks."""
    windows = len(data) - WINDOW + 1
    span = min(NEIGHBOURS, windows)
    found = [np.empty(0, np.int64)]
    for start in range(0, windows, BLOCK):
        low, high = max(start - span + 1, 0), min(start + BLOCK + span - 1, windows)
        own = rank[entropies(data[low : high + WINDOW - 1])]
        best = (own << 32) + np.arange(len(own))
        width = 1
        while 2 * width <= span:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        if width < span:
            best = np.minimum(best[: len(best) - (span - width)], best[span - width :])
        place, votes = np.unique(best & 0xFFFFFFFF, return_counts=True)
        kept = (votes >= min(VOTES, windows - span + 1)) & (own[place] <= ENTROPIES)
        place = place[kept] + low
        found.append(place[(place >= start) & (place < start + BLOCK)])
    return np.concatenate(found)


def hashes(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of bytes."""
    out = np.full(len(rows), 0x9E3779B97F4A7C15, np.uint64)
    for part in np.ascontiguousarray(rows).view("<u8").T:
        out = (out ^ part) * np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(29)
    return out


def fingerprint(text: bytes, rank: np.ndarray) -> bytes:
    """The chained filters of one text; a text without features is one feature itself."""
    if not text:
        return b""
    data = np.frombuffer(text, np.uint8)
    places = features(data, rank)
    if len(places):
        rows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[places]
    else:
        rows = np.frombuffer(text + bytes(-len(text) % 8), np.uint8)[None]
    found = hashes(rows)
    found = found[np.sort(np.unique(found, return_index=True)[1])]
    bits = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), bool)
    own = np.arange(len(found)) // FILTER_FEATURES
    for k in range(BITS_PER_FEATURE):
        bits[own, (found >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    return np.packbits(bits).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Shared bits beyond chance, from 0 to 1: the best partner of each filter of the shorter chain.

    Chains of equal length are compared both ways.  Two empty fingerprints
    are alike; an empty one and another aren't.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    chains = [np.frombuffer(x, np.uint8).reshape(-1, FILTER_BITS // 8) for x in (one, other)]
    if len(chains[0]) > len(chains[1]):
        chains.reverse()

    def best(mine: np.ndarray, theirs: np.ndarray) -> float:
        a = np.unpackbits(mine, axis=1).astype(np.float32)
        size, most = a.sum(1), np.zeros(len(a))
        for k in range(0, len(theirs), FILTERS_AT_ONCE):
            b = np.unpackbits(theirs[k : k + FILTERS_AT_ONCE], axis=1).astype(np.float32)
            chance = np.outer(size, b.sum(1)) / FILTER_BITS
            room = np.minimum.outer(size, b.sum(1)) - chance
            most = np.maximum(most, ((a @ b.T - chance) / np.maximum(room, 1e-9)).max(1))
        return float((most.clip(0, 1) * size).sum() / size.sum())

    shares = [best(*chains)]
    if len(chains[0]) == len(chains[1]):
        shares.append(best(*chains[::-1]))
    return sum(shares) / len(shares)


class Fingerprints:
    """Column functions for fingerprints of one fitted ranking of entropies."""

    def __init__(self, rank: list[int]):
        self.rank = rank

    def of(self, text: Column) -> Column:
        """Fingerprint of each text as bytes, for equal texts the same; none for NULL and empty ones."""
        rank = np.array(self.rank)

        @F.arrow_udf("binary")
        def digests(texts: pa.Array) -> pa.Array:
            return pa.array([fingerprint(t.as_buffer().to_pybytes(), rank) for t in texts], pa.binary())

        return digests(F.coalesce(text, F.lit("")))

    @staticmethod
    def likeness(one: Column, other: Column) -> Column:
        """How much two fingerprints have in common, from 0 to 1; NULL is as empty."""

        @F.arrow_udf("double")
        def shares(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array([likeness(a or b"", b or b"") for a, b in zip(left.to_pylist(), right.to_pylist())], pa.float64())

        return shares(one, other)


def fit_fingerprints(documents: DataFrame, text: str = "text") -> Fingerprints:
    """Ranks the entropies of all windows of all texts by how often they occur.

    Each task counts its own windows, so a table of any size sends at most
    ``ENTROPIES`` counts per task.
    """

    def count(batches):
        total = np.zeros(ENTROPIES + 1, np.int64)
        for batch in batches:
            for value in batch.column(0):
                data = np.frombuffer(value.as_buffer().to_pybytes(), np.uint8)
                for start in range(0, len(data), BLOCK):
                    total += np.bincount(entropies(data[start : start + BLOCK + WINDOW - 1]), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["entropy", "n"])

    texts = documents.select(F.col(text)).where(F.length(text) > 0)
    counts = texts.mapInArrow(count, "entropy bigint, n bigint").groupBy("entropy").agg(F.sum("n").alias("n"))
    order = [r.entropy for r in counts.orderBy("n", "entropy").collect() if r.entropy >= LEAST_ENTROPY]
    rank = dict(zip(order, range(len(order))))
    # Entropies that the corpus lacks are the rarest; those too low to tell anything rank last.
    return Fingerprints([rank.get(e, 0) if e >= LEAST_ENTROPY else ENTROPIES + 1 for e in range(ENTROPIES + 1)])
