"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Components are brought to whole numbers and vectors cut into equal parts, each
with a codebook of its own.  Codebooks are fitted by rounds: every part goes to
its nearest entry, and every entry moves to the mean of its parts.

Most entries can't be nearest to a given part.  Space is divided into a coarse
grid, and for a part's cell the nearest and farthest distance of each entry to
the cell's box is computed once: an entry whose nearest distance is greater
than another's farthest one is out for the whole cell.  What is left is
remembered by the hash of the cell, and only those entries are compared with
the part itself.  All arithmetic is on whole numbers, so a fit gives the same
codes however the rows are dealt.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import stored

# Whole numbers are held between these, so that sums of squares fit into 64 bits.
LIMIT = 1 << 26
KNOWN_CELLS = 1 << 18


def whole_numbers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, as one row per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).clip(-LIMIT, LIMIT).astype(np.int64).reshape(-1, width)


class GridMemo:
    """Nearest entries of one codebook, with the entries that matter remembered per grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = int((entries.max(0) - entries.min(0)).max()) if len(entries) else 0
        self.shift = max(spread.bit_length() - 4, 0)
        random = np.random.default_rng(1)
        self.factors = random.integers(1 << 62, size=entries.shape[1], dtype=np.int64) * 2 + 1
        self.forget()

    def forget(self) -> None:
        self.keys = np.empty(0, np.int64)
        self.cells = np.empty((0, self.entries.shape[1]), np.int64)
        self.open = np.empty((0, len(self.entries)), bool)

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """Per cell, the entries that may be nearest to some point of its box."""
        low = (cells << self.shift)[:, None, :]
        high = low + (1 << self.shift) - 1
        nearest = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        farthest = np.maximum(np.abs(low - self.entries), np.abs(high - self.entries))
        return (nearest**2).sum(2) <= (farthest**2).sum(2).min(1)[:, None]

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Per point, the entries left to compare; another cell of equal hash leaves all."""
        cells = points >> self.shift
        keys, first, own = np.unique((cells * self.factors).sum(1), return_index=True, return_inverse=True)
        new = first[~np.isin(keys, self.keys, assume_unique=True)]
        if len(new):
            if len(self.keys) > KNOWN_CELLS:
                self.forget()
                new = first
            found = np.concatenate([self.keys, (cells[new] * self.factors).sum(1)])
            order = found.argsort(kind="stable")
            self.keys = found[order]
            self.cells = np.concatenate([self.cells, cells[new]])[order]
            self.open = np.concatenate([self.open, self.undominated(cells[new])])[order]
        at = np.searchsorted(self.keys, keys)[own]
        return self.open[at] | (self.cells[at] != cells).any(1)[:, None]

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each point, the first of equals, and its squared distance."""
        if not len(points):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        rows, entry = np.nonzero(self.candidates(points))
        away = ((points[rows] - self.entries[entry]) ** 2).sum(1)
        least = np.minimum.reduceat(away, np.searchsorted(rows, np.arange(len(points))))
        hits = np.flatnonzero(away == least[rows])
        _, first = np.unique(rows[hits], return_index=True)
        return entry[hits[first]], least


@lru_cache(maxsize=2)
def _memos(content: bytes, shape: tuple[int, int, int]) -> list[GridMemo]:
    return [GridMemo(book) for book in np.frombuffer(content, np.int64).reshape(shape)]


class Codebooks:
    """One codebook per part: ``entries[part, entry, position]``, whole numbers."""

    def __init__(self, entries: np.ndarray, scale: int):
        self.entries, self.scale = np.ascontiguousarray(entries, np.int64), scale

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def assigner(self):
        """A function from Arrow vectors to their parts, codes and squared distances."""
        content, shape, width, scale = self.entries.tobytes(), self.entries.shape, self.width, self.scale

        def assign(vectors: pa.Array):
            parts = whole_numbers(vectors, width, scale).reshape(-1, shape[0], shape[2])
            found = [memo.assign(parts[:, k]) for k, memo in enumerate(_memos(content, shape))]
            return parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

        return assign

    def encode(self, vector: Column) -> Column:
        """``struct<code: binary, error: bigint>``: a byte per part, and the squared distances summed.

        Vectors that aren't ``usable`` or have another width get NULL.
        """
        assign = self.assigner()

        @F.arrow_udf("struct<code: binary, error: bigint>")
        def encoded(vectors: pa.Array) -> pa.Array:
            given = vectors.is_valid().to_numpy(zero_copy_only=False)
            if not given.any():
                return pa.nulls(len(vectors), pa.struct([("code", pa.binary()), ("error", pa.int64())]))
            _, codes, away = assign(vectors)
            rows = np.full(len(vectors), None, object)
            rows[given] = [{"code": c.tobytes(), "error": int(e)} for c, e in zip(codes.astype(np.uint8), away.sum(1))]
            return pa.array(rows.tolist(), pa.struct([("code", pa.binary()), ("error", pa.int64())]))

        known = F.lit(self.width > 0) & usable(vector, self.width)
        return encoded(F.when(known, vector.cast("array<double>")))

    def moved(self, vectors: DataFrame, vector: str) -> Codebooks:
        """The codebooks after one round: entries at the mean of their parts, unused ones unmoved.

        Each task sums its own parts, so what is shuffled is a codebook per task.
        """
        assign, (parts, entries, size) = self.assigner(), self.entries.shape

        def sums(batches):
            total = np.zeros((parts, entries, size + 1), np.int64)
            for batch in batches:
                own, codes, _ = assign(batch.column(0))
                for k in range(parts):
                    np.add.at(total[k, :, :size], codes[:, k], own[:, k])
                    total[k, :, size] += np.bincount(codes[:, k], minlength=entries)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"]
            )

        found = vectors.select(F.col(vector).cast("array<double>")).mapInArrow(sums, "place bigint, total bigint")
        totals = dict(found.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect())
        if not totals:
            return self
        whole = np.array([int(totals[k]) for k in range(len(totals))], object).reshape(parts, entries, size + 1)
        new = self.entries.copy()
        for k, e in np.argwhere(whole[:, :, size] > 0):
            new[k, e] = [int(x // whole[k, e, size]) for x in whole[k, e, :size]]
        return Codebooks(new, self.scale)


def usable(vector: Column, width: int | None = None) -> Column:
    """Whether a vector has components (``width`` of them, if given), all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sized = F.size(vector) > 0 if width is None else F.size(vector) == width
    return F.coalesce(vector.isNotNull() & sized & F.forall(vector, finite), F.lit(False))


def fit_codebooks(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Codebooks fitted to all usable rows of ``vectors``.

    They start as the parts of the rows with the smallest ids, ``entries`` of
    them or all if there are fewer, and move for ``rounds`` rounds.  Vectors of
    another width than the first row's take no part, nor do components behind
    the last full part.  A table without usable vectors gives empty codebooks,
    and there is nothing to encode with them.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part: entries must be between 1 and 256")
    good = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    first = good.orderBy("id", "vector").limit(entries).collect()
    if not first:
        return Codebooks(np.empty((parts, 0, 0), np.int64), scale)
    width = len(first[0].vector)
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    good = stored(good.where(usable(F.col("vector"), width)), "vectors")
    start = good.orderBy("id", "vector").limit(entries).select(F.col("vector").cast("array<double>")).toArrow()
    books = whole_numbers(start.column(0).combine_chunks(), width, scale)
    books = Codebooks(books.reshape(-1, parts, width // parts).transpose(1, 0, 2), scale)
    for _ in range(rounds):
        books = books.moved(good, "vector")
    return books
