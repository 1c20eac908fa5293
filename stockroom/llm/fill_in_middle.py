"""Fill-in-the-middle samples: a text cut at two places and put together in another order.

Places are counted in units: code points, or the matches of a pattern such as
words.  The text is divided into fixed blocks of bytes, and two Fenwick trees
hold the units and the code points that begin in each block.  Descending a
tree by halving steps finds the block of a cut in logarithmic time; only that
block is then read to find the byte where the unit begins.

A sample is written in one of three forms, each part behind its mark:
``plain`` (the text as it is), ``psm`` (prefix, suffix, middle) or ``spm``
(suffix, prefix, middle).  ``restored`` rebuilds the text from a sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SAMPLE = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: string>"


def leads(data: np.ndarray) -> np.ndarray:
    """Whether each UTF-8 byte begins a code point."""
    return (data & 0xC0) != 0x80


class Fenwick:
    """Prefix sums over blocks; ``tree[i]`` sums as many blocks as the lowest set bit of ``i``."""

    def __init__(self, counts: np.ndarray):
        upto = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        ends = np.arange(len(upto))
        self.tree = upto - upto[ends - (ends & -ends)]
        self.total = int(upto[-1])

    def descend(self, k: int) -> tuple[int, int]:
        """The block in which item ``k`` (from zero) lies, and its number in that block."""
        at, step = 0, 1 << (len(self.tree) - 1).bit_length()
        while step:
            if at + step < len(self.tree) and self.tree[at + step] <= k:
                at += step
                k -= int(self.tree[at])
            step >>= 1
        return at, k

    def before(self, block: int) -> int:
        """Items in the blocks before ``block``."""
        found = 0
        while block:
            found += int(self.tree[block])
            block &= block - 1
        return found


class UnitIndex:
    """Finds where a unit of one text begins, by blocks of ``BLOCK`` bytes.

    Without a pattern every code point is a unit.  Otherwise each match of
    ``unit`` is one, with the text up to the next match; text before the first
    match belongs to the first unit.
    """

    def __init__(self, data: bytes, unit: regex.Pattern | None = None):
        self.data = np.frombuffer(data, np.uint8)
        starts = np.arange(0, len(self.data), BLOCK)
        self.chars = Fenwick(np.add.reduceat(leads(self.data), starts, dtype=np.int64) if len(starts) else starts)
        self.begins = None
        self.units = self.chars
        if unit is not None:
            places = np.fromiter((m.start() for m in unit.finditer(data.decode())), np.int64)
            self.begins = np.flatnonzero(leads(self.data))[places] if len(places) else places
            self.units = Fenwick(np.bincount(self.begins // BLOCK, minlength=len(starts)))

    def cut(self, k: int) -> tuple[int, int]:
        """Bytes and code points before unit ``k``; the text's end behind the last unit."""
        if k <= 0:
            return 0, 0
        if k >= self.units.total:
            return len(self.data), self.chars.total
        block, k = self.units.descend(k)
        own = leads(self.data[block * BLOCK : (block + 1) * BLOCK])
        if self.begins is None:
            place = int(np.flatnonzero(own)[k])
        else:
            first = np.searchsorted(self.begins, block * BLOCK)
            place = int(self.begins[first + k]) - block * BLOCK
        return block * BLOCK + place, self.chars.before(block) + int(own[:place].sum())


def draws(key: Column, seed: int) -> Column:
    """Four numbers below 2**32 that depend on ``seed`` and the row's key alone."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("bigint") for k in range(4)])


def fill_in_middle(
    text: Column, key: Column, seed: int = 1, moved: int = 90, suffix_first: int = 20, unit: str | None = None
) -> Column:
    """A sample of each text: its units ``n``, form, sizes in code points, and ``output``.

    ``moved`` of a hundred texts are cut, and ``suffix_first`` of a hundred
    cut ones take the form ``spm``.  What is drawn depends on ``seed`` and
    ``key`` only, so equal rows give equal samples on any run.  Empty and NULL
    texts, and those that hold a mark, stay plain; a plain sample has no sizes.
    """
    pattern = regex.compile(unit) if unit is not None else None
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))

    def sample(data: bytes, h: list[int]) -> tuple:
        index = UnitIndex(data, pattern)
        n = index.units.total
        if not data or h[2] % 100 >= moved or p in data or s in data or m in data:
            return n, "plain", None, None, data
        (a, prefix), (b, upto) = (index.cut(k) for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
        parts = (p, data[:a], s, data[b:], m, data[a:b])
        form = "psm"
        if h[3] % 100 < suffix_first:
            form, parts = "spm", (*parts[2:4], *parts[:2], *parts[4:])
        return n, form, prefix, upto - prefix, b"".join(parts)

    @F.arrow_udf(SAMPLE)
    def samples(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        rows = [sample(t.as_buffer().to_pybytes(), h.as_py()) for t, h in zip(texts, numbers)]
        n, form, prefix, middle, output = zip(*rows) if rows else ((),) * 5
        whole = [pa.array(x, pa.int64()) for x in (n, prefix, middle)]
        arrays = [whole[0], pa.array(form, pa.string()), *whole[1:], pa.array(output, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(arrays, ["n", "form", "prefix_chars", "middle_chars", "output"])

    return samples(F.coalesce(text, F.lit("")), draws(key, seed))


def restored(output: Column, form: Column) -> Column:
    """The text of a sample, from its ``output`` and ``form`` alone."""
    size = len(MIDDLE)
    inner = F.greatest(F.locate(SUFFIX, output), F.locate(PREFIX, output))
    m = F.locate(MIDDLE, output)
    leading = F.substring(output, F.lit(size + 1), inner - size - 1)
    following = F.substring(output, inner + size, m - inner - size)
    middle = F.substring(output, m + size, F.length(output))
    return (
        F.when(form == "psm", F.concat(leading, middle, following))
        .when(form == "spm", F.concat(following, middle, leading))
        .otherwise(output)
    )
