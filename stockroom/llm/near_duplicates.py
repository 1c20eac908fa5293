"""Near-duplicate documents by SimHash and multi-index hashing.

A fingerprint has a bit set where over half of the document's shingle hashes
have it.  Two fingerprints that differ in at most ``distance`` bits must, in
one of ``segments`` parts, differ in at most ``distance // segments`` bits.
So every distinct fingerprint is stored under the value of each of its
segments, and looked up under every value in a small Hamming ball around it;
what meets under one value is compared in full.

Equal fingerprints are one entry from the start, so a group of copies costs
one entry, whatever its size.  Entries that meet under one value return the
links of a spanning forest, not all pairs: within a value linked entries
end in one tree, and trees joined over all values and segments give the
same components as all links would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import free_name, numbered, stored
from stockroom.operators.components import connected_components

BITS = 64
SEED = 42
HASHED_AT_ONCE = 50_000
COMPARED_AT_ONCE = 1 << 22
READ_AT_ONCE = 1 << 20
LARGE_GROUP = 1024


def simhash(text: str | None, words: int) -> int:
    """The fingerprint of one text: shingles of ``words`` words, lower-cased A-Z.

    Words are what ASCII white space separates.  A shorter text is one
    shingle; a text without words has fingerprint zero.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    first, last = np.concatenate([[0], ends[:-1]]), ends - 1
    n = max(1, len(parts) - words + 1)
    first, last = first[:n].tolist(), last[len(parts) - n :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, n, HASHED_AT_ONCE):
        spans = zip(first[k : k + HASHED_AT_ONCE], last[k : k + HASHED_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash of a text column, as a signed 64-bit integer; NULL counts as empty."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.array([simhash(t, words) for t in texts.to_pylist()], np.uint64)
        return pa.array(values.view(np.int64))

    return hashed(text)


def _segments(segments: int) -> list[tuple[int, int]]:
    """Lowest bit and width of each part."""
    edges = [round(BITS * k / segments) for k in range(segments + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _slots(segments: int, radius: int) -> Column:
    """Every value within ``radius`` bits of each segment of ``fp``.

    A slot holds the segment's number above its value.
    """
    slots = []
    for part, (low, width) in enumerate(_segments(segments)):
        masks = [
            sum(1 << b for b in bits)
            for r in range(radius + 1)
            for bits in combinations(range(width), r)
        ]
        value = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << width) - 1))
        slots += [value.bitwiseXOR(F.lit(m)) + F.lit(part << 58) for m in masks]
    return F.array(*[s.cast("long") for s in slots])


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Where two fingerprints are close; only unsigned numbers count all their bits."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= distance


def _trees(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as links ``a``-``b`` give, with one link per entry."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]


def _spread(group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of one large group.

    What an entry reaches joins its tree and is compared with the rest in
    turn, so no entry is compared with one that a tree already holds.
    """
    left, tails, heads = np.unique(group), [group[:0]], [group[:0]]
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            at_once = max(1, COMPARED_AT_ONCE // len(left))
            block, front = front[:at_once], front[at_once:]
            near = _near(block[:, None], left, distance)
            reached = near.any(0)
            tails.append(block[near.argmax(0)[reached]])
            heads.append(left[reached])
            front, left = np.concatenate([front, left[reached]]), left[~reached]
    return np.concatenate(tails), np.concatenate(heads)


def _links(slot: np.ndarray, fp: np.ndarray, segments: int, distance: int):
    """Links among entries sorted by slot: those at home there against all others."""
    low, width = map(np.array, zip(*_segments(segments)))
    part = slot >> 58
    own = (fp.view(np.uint64) >> low[part].astype(np.uint64)).view(np.int64)
    home = (own & ((1 << width[part]) - 1)) == (slot & ((1 << 58) - 1))
    starts = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
    sizes = np.diff(np.r_[starts, len(slot)])
    for k in np.flatnonzero(sizes > LARGE_GROUP):
        yield _spread(fp[starts[k] : starts[k] + sizes[k]], distance)
    start, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    seekers = np.flatnonzero(home & (size > 1) & (size <= LARGE_GROUP))
    at_once = max(1, COMPARED_AT_ONCE // LARGE_GROUP)
    for k in range(0, len(seekers), at_once):
        who = seekers[k : k + at_once]
        n = size[who]
        first = np.repeat(start[who] - (np.cumsum(n) - n), n)
        a, b = fp[np.repeat(who, n)], fp[first + np.arange(n.sum())]
        near = (a != b) & _near(a, b, distance)
        yield a[near], b[near]


def _linked(segments: int, distance: int):
    """Links of a partition sorted by slot, read batch by batch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = fp = np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            whole = len(slot)
            if batch is not None:
                slot = np.concatenate([slot, batch["slot"].to_numpy()])
                fp = np.concatenate([fp, batch["fp"].to_numpy()])
                if len(slot) < READ_AT_ONCE:
                    continue
                # The last slot may go on in the next batch.
                whole = int(np.searchsorted(slot, slot[-1]))
            if whole:
                found = list(_links(slot[:whole], fp[:whole], segments, distance))
                a, b = _trees(*map(np.concatenate, zip(*found))) if found else (fp[:0], fp[:0])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            slot, fp = slot[whole:], fp[whole:]

    return scan


def fingerprint_links(fingerprints: DataFrame, distance: int = 4, segments: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` within ``distance`` bits, transitively."""
    entries = fingerprints.select("fp", F.explode(_slots(segments, distance // segments)).alias("slot"))
    return (
        entries.repartition("slot")
        .sortWithinPartitions("slot")
        .mapInArrow(_linked(segments, distance), "a long, b long")
        .distinct()
    )


def near_duplicate_groups(
    documents: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    words: int = 4,
    distance: int = 4,
    segments: int = 3,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``group``.

    ``group`` is the smallest id that links of at most ``distance`` bits
    reach, the document's own included.  NULL and empty texts have
    fingerprint zero and link like any other; repeated rows come back as
    often as they went in; an empty table gives an empty result.  A NULL id
    names a group only if no other id is in it.
    """
    printed = stored(
        documents.select(F.col(id).alias("id"), fingerprint(F.col(text), words).alias("fp")),
        "fingerprints",
    )
    classes = stored(printed.groupBy("fp").agg(F.min("id").alias("first")), "fingerprint-classes")
    links = stored(fingerprint_links(classes, distance, segments), "fingerprint-links")
    edges = links.select(F.col("a").alias("node"), F.col("b").alias("key")).union(
        links.select("b", "b")
    )
    parts = connected_components(edges.select("node").distinct(), edges)
    joined = parts.join(classes, parts["node"] == classes["fp"]).select("fp", "component", "first")
    least = joined.groupBy("component").agg(F.min("first").alias("least"))
    groups = joined.join(least, "component").select("fp", "least")
    by_class = classes.join(groups, "fp", "left").select(
        "fp", F.coalesce("least", "first").alias("group")
    )
    return printed.join(by_class, "fp").select(
        F.col("id").alias(id), F.col("fp").alias("fingerprint"), "group"
    )


def without_near_duplicates(documents: DataFrame, id: str = "doc_id", **options) -> DataFrame:
    """The documents without all but the first of each group; options as above.

    Rows are told apart by more than their id: of rows with the same id, each
    stays or goes by its own text, and copies leave one.  The first is the
    row with the smallest id; rows with a NULL id come after all others.
    """
    rows, row = numbered(documents)
    own = free_name(rows, "own")
    key = F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id"), F.col(row).alias("row"))
    groups = near_duplicate_groups(rows.withColumn(own, key), own, **options)
    others = groups.where(F.col(own)["row"] != F.col("group.row")).select(F.col(own)["row"].alias(row))
    return rows.join(others, row, "left_anti").select(documents.columns)
