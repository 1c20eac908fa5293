"""Passages that an earlier document already has, found on Burrows-Wheeler transforms.

A passage of ``length`` bytes is removed wherever a document with a smaller id
has it too.  Every passage holds an anchor: the 16 bytes with the smallest
hash in it.  Equal passages have equal anchors, so:

1. whole copies of a text are set aside; the first stands for all;
2. anchors are dealt by hash, and those of one document only are dropped;
3. equal surroundings of the others become one entry with their smallest id;
4. the entries meet by anchor, in shards of bounded size, and what is found
   for each is joined back to all its documents.

An anchor with more entries than a shard may hold has its passages grouped by
Spark instead, one by one.  Each shard sorts its suffixes and finds common prefixes on their transform by
increasing length: extending backwards from the places where prefixes of
length l end gives those of length l + 1.  It starts at the last length that
sorting has compared by the way and stops at ``length``: suffixes that no
place separates by then share a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import stored

GRAM = 16
SHARD_BYTES = 64 << 20
CONTEXT_BYTES = 4 << 20
ANCHORS_AT_ONCE = 1 << 18


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the smallest gram of each passage of a text, and all passages' hashes."""
    n = len(data) - GRAM + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = data.astype(np.uint64)
    for step in (1, 2, 4):
        word = word[:-step] | (word[step:] << np.uint64(8 * step))
    mixed = (word[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (word[8 : 8 + n] + np.uint64(0x632BE59BD9B4E019))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    least, span, width = mixed, 1, length - GRAM + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = width - span
    least = np.minimum(least[: len(least) - rest], least[rest:])
    # The first place with the smallest hash, of each run of passages that share it.
    place = np.flatnonzero(mixed == np.minimum(mixed, _widened(least, width, n)))
    return place, mixed[place].view(np.int64), least.view(np.int64)


def anchored_range(place: np.ndarray, gram: np.ndarray, least: np.ndarray, length: int):
    """First and last passage of which each place is the anchor; they follow on one another."""
    width = length - GRAM + 1
    starts = place[:, None] - np.arange(width)[::-1]
    inside = (starts >= 0) & (starts < len(least))
    own = inside & (least[starts.clip(0, len(least) - 1)] == gram[:, None])
    return starts[:, 0] + own.argmax(1), place - own[:, ::-1].argmax(1)


def _widened(least: np.ndarray, width: int, n: int) -> np.ndarray:
    """For each gram, the largest of the smallest hashes of the passages that hold it."""
    padded = np.zeros(n + width - 1, np.uint64)
    padded[width - 1 : width - 1 + len(least)] = least
    span = 1
    while 2 * span <= width:
        padded, span = np.maximum(padded[:-span], padded[span:]), 2 * span
    rest = width - span
    return np.maximum(padded[: len(padded) - rest], padded[rest:])[:n]


def _as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and, laid end to end, bytes of some ranges of a text."""
    sizes = end - start
    before = np.cumsum(sizes) - sizes
    return sizes, data[np.arange(sizes.sum()) + np.repeat(start - before, sizes)]


def _context_rows(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """``gram, id, at, context`` rows of numbers, lengths and bytes."""
    gram, id, at, sizes, data = map(np.concatenate, zip(*found))
    ends = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    context = pa.Array.from_buffers(pa.binary(), len(gram), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays([*map(pa.array, (gram, id, at)), context], ["gram", "id", "at", "context"])


def suffix_order(codes: np.ndarray, to_end: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Suffixes in order of their first ``depth`` codes at least, by doubling the length compared.

    Also where, in this order, a suffix differs from the one before within a
    shorter length, and that length: the last one compared below ``depth``.

    ``codes`` are bytes plus one; 0 ends a text, and ``to_end`` counts the
    codes before that.  Ends differ from one another, earlier ones first.
    Only suffixes that are still tied are sorted again.
    """
    n, step = len(codes), min(7, depth)
    ahead = np.r_[codes, np.zeros(step, codes.dtype)]
    key = np.zeros(n, np.int64)
    for k in range(step):
        key = (key << 9) | ahead[k : k + n]
    beyond = 9 * (step - np.minimum(to_end, step))
    key = (key >> beyond) << beyond
    order, rank, slots = np.empty(n, np.int64), np.zeros(n, np.int64), np.arange(n)

    def sort(slots: np.ndarray, items: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Put items into these slots by key; those slots that are tied are left."""
        by = key.argsort()
        items, key = items[by], key[by]
        same = np.zeros(len(key), bool)
        same[1:] = key[1:] == key[:-1]
        order[slots] = items
        rank[items] = np.maximum.accumulate(np.where(same, 0, slots))
        same[:-1] |= same[1:]
        return slots[same]

    tied = sort(slots, slots, key)
    ended = to_end[order[tied]] < step
    items = order[tied[ended]]
    sort(tied[ended], items, rank[items] * n + items)
    tied = tied[~ended]
    parted, known = rank[order] == slots, step
    while step < depth and len(tied):
        if step > known:
            parted, known = rank[order] == slots, step
        items = order[tied]
        tied = sort(tied, items, rank[items] * n + rank[items + step])
        step *= 2
    return order, parted, known


def shared_prefixes(codes: np.ndarray, to_end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each the number of its group of equal ``length``-prefixes.

    ``codes`` and ``to_end`` are those of ``suffix_order``; the last code is 0.
    """
    order, parted, known = suffix_order(codes, to_end, length)
    before = codes[order - 1]
    by_code = before.argsort(kind="stable").astype(np.int32)
    # Two places in a row with the same code before them: extended by it, they are neighbours.
    extended = before[by_code]
    target = np.flatnonzero((extended[1:] == extended[:-1]) & (extended[1:] > 0)).astype(np.int32) + 1
    low, high = by_code[target - 1], by_code[target]
    newly = parted
    for _ in range(known, length):
        upto = np.cumsum(newly, dtype=np.int32)
        reached = upto[high] > upto[low]
        newly = np.zeros(len(order), bool)
        newly[target[reached]] = True
        newly &= ~parted
        parted = parted | newly
        low, high, target = low[~reached], high[~reached], target[~reached]
        if not len(target):
            break
    return order, np.cumsum(parted) - 1


def _least_by_place(contexts: list[bytes], least: np.ndarray, length: int) -> np.ndarray:
    """For each passage of each context in turn, the smallest id whose context has it too."""
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts)) + 1
    ends = np.cumsum(sizes)
    codes = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.uint16) + np.uint16(1)
    codes[ends - 1] = 0
    to_end = np.repeat(ends, sizes) - 1 - np.arange(len(codes))
    order, group = shared_prefixes(codes, to_end, length)
    owner = np.repeat(np.arange(len(contexts)), sizes)
    smallest = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, least[owner[order]])
    of_place = np.empty(len(codes), np.int64)
    of_place[order] = smallest[group]
    return of_place[to_end >= length]


def _least_of_passages(
    grams: np.ndarray, contexts: list[bytes], least: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each passage of each distinct context in turn, the context's number and the smallest id that has it.

    The only context of an anchor is done with its own smallest id; the others are compared.
    """
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts)) - length + 1
    owner = np.repeat(np.arange(len(contexts)), sizes)
    found = least[owner]
    _, anchor, times = np.unique(grams, return_inverse=True, return_counts=True)
    differs = times[anchor] > 1
    if differs.any():
        some = [contexts[k] for k in np.flatnonzero(differs).tolist()]
        found[differs[owner]] = _least_by_place(some, least[differs], length)
    return owner, found


def distinct_surroundings(contexts: DataFrame) -> DataFrame:
    """``gram, context`` once each, with the smallest id that has it and the number of its places."""
    return contexts.groupBy("gram", "context").agg(F.min("id").alias("least"), F.count("*").alias("n"))


def shared_ranges(entries: DataFrame, length: int, shard_bytes: int = CONTEXT_BYTES) -> DataFrame:
    """Ranges of distinct surroundings with the smallest id that has their passages.

    ``entries`` is a stored table as ``distinct_surroundings`` gives it; the
    result has ``gram, context, n, start, end, least``, without ranges that
    no later document repeats.
    """
    most = max(1, shard_bytes // (2 * length))
    parts = entries.count() // most + 1
    large = stored(entries.groupBy("gram").count().where(F.col("count") > most).select("gram"), "large-anchors")

    def compared(group: pa.Table) -> pa.Table:
        own, n = group["least"].to_numpy(), group["n"].to_numpy()
        owner, least = _least_of_passages(group["gram"].to_numpy(), group["context"].to_pylist(), own, length)
        place = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(own)))[owner]
        first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (least[1:] != least[:-1])])
        last = np.r_[first[1:], len(owner)] - 1
        repeated = (least[first] < own[owner[first]]) | (n[owner[first]] > 1)
        first, last = first[repeated], last[repeated]
        whose = group.select(["gram", "context", "n"]).take(pa.array(owner[first]))
        ranges = {"start": place[first], "end": place[last] + length, "least": least[first]}
        return pa.table({**{c: whose[c] for c in whose.column_names}, **ranges})

    schema = "gram long, context binary, n long, start long, end long, least long"
    small = entries.join(F.broadcast(large), "gram", "left_anti")
    dealt = small.withColumn("part", F.pmod("gram", F.lit(parts)))
    ranges = dealt.groupBy("part").applyInArrow(compared, schema)
    if large.isEmpty():
        return ranges
    places = F.sequence(F.lit(0).cast("long"), F.octet_length("context").cast("long") - length)
    passages = (
        entries.join(F.broadcast(large), "gram", "left_semi")
        .select("gram", "context", F.col("n").alias("times"), F.col("least").alias("own"), F.explode(places).alias("start"))
        .withColumn("passage", F.substring("context", F.col("start").cast("int") + 1, F.lit(length)))
    )
    firsts = passages.groupBy("gram", "passage").agg(F.min("own").alias("least"), F.count("*").alias("n"))
    single = (
        joined_evenly(passages, stored(firsts, "first-passages"), ["gram", "passage"])
        .where("least < own or times > 1")
        .select("gram", "context", F.col("times").alias("n"), "start", (F.col("start") + length).alias("end"), "least")
    )
    return ranges.unionByName(single)


def joined_evenly(rows: DataFrame, facts: DataFrame, on: list[str]) -> DataFrame:
    """Rows with the facts of their key, however many rows share one.

    ``facts`` is a stored table whose ``n`` says how many rows have the key.
    Facts of over a thousandth of all rows, so a thousand at most, are
    broadcast; only rows with other keys are shuffled.
    """
    bound = (facts.agg(F.sum("n")).first()[0] or 0) // 1000
    common, rare = facts.where(F.col("n") > bound), facts.where(F.col("n") <= bound)
    others = rows.join(F.broadcast(common.select(on).distinct()), on, "left_anti")
    return rows.join(F.broadcast(common), on).unionByName(others.join(rare, on))


def repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """``id, start, end`` of bytes (UTF-8) to remove: what passages of earlier documents cover.

    Ranges of one document may overlap.  NULL and short texts have none; ids
    must be unique integers.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).where(F.octet_length("text") >= length)
    sized = stored(texts.select("id", F.octet_length("text").alias("n"), F.sha2("text", 256).alias("name")), "names")
    firsts = stored(sized.groupBy("name").agg(F.min("id").alias("id"), F.first("n").alias("n")), "first-texts")
    copies = sized.join(firsts.select("name", F.col("id").alias("first")), "name").where("id > first")
    whole = copies.select("id", F.lit(0).cast("long").alias("start"), F.col("n").cast("long").alias("end"))
    own = texts.join(copies.select("id"), "id", "left_anti")
    shards = (firsts.agg(F.sum("n")).first()[0] or 0) // SHARD_BYTES + 1

    def dealt(batches):
        for batch in batches:
            ids, grams = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, t in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                found = np.unique(anchors(_as_bytes(t), length)[1])
                ids.append(np.full(len(found), i, np.int64))
                grams.append(found)
            i, g = np.concatenate(ids), np.concatenate(grams)
            shard = g % shards
            rows = [(s, i[shard == s].tobytes(), g[shard == s].tobytes()) for s in np.unique(shard).tolist()]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("shard", "ids", "grams"), r)) for r in rows],
                pa.schema([("shard", pa.int64()), ("ids", pa.binary()), ("grams", pa.binary())]),
            )

    def kept(group: pa.Table) -> pa.Table:
        i, g = (np.frombuffer(b"".join(group[c].to_pylist()), np.int64) for c in ("ids", "grams"))
        order = g.argsort(kind="stable")
        i, g = i[order], g[order]
        same = g[1:] == g[:-1]
        several = np.r_[same, False] | np.r_[False, same]
        return pa.table({"id": i[several], "gram": g[several]})

    packed = own.mapInArrow(dealt, "shard long, ids binary, grams binary")
    several = stored(packed.groupBy("shard").applyInArrow(kept, "id long, gram long"), "shared-anchors")

    def surroundings(batches):
        for batch in batches:
            found, size = [], 0
            for i, t, wanted in zip(*(batch[c].to_pylist() for c in ("id", "text", "grams"))):
                data = _as_bytes(t)
                place, gram, least = anchors(data, length)
                chosen = np.isin(gram, np.array(wanted, np.int64))
                first, last = anchored_range(place[chosen], gram[chosen], least, length)
                for k in range(0, len(first), ANCHORS_AT_ONCE):
                    start, end = first[k : k + ANCHORS_AT_ONCE], last[k : k + ANCHORS_AT_ONCE] + length
                    sizes, cut = _cut(data, start, end)
                    found.append((gram[chosen][k : k + ANCHORS_AT_ONCE], np.full(len(start), i), start, sizes, cut))
                    size += len(start)
                    if size >= ANCHORS_AT_ONCE:
                        yield _context_rows(found)
                        found, size = [], 0
            if found:
                yield _context_rows(found)

    wanted = several.groupBy("id").agg(F.collect_list("gram").alias("grams"))
    around = own.join(wanted, "id").mapInArrow(surroundings, "gram long, id long, at long, context binary")
    contexts = stored(around, "surroundings")
    entries = stored(distinct_surroundings(contexts), "distinct-surroundings")
    # Surroundings meet their ranges by two hashes of 64 bits, which take less room than the bytes.
    named = F.xxhash64("context").alias("name")
    ranges = stored(shared_ranges(entries, length).select("gram", named, "n", "start", "end", "least"), "shared-ranges")
    partial = (
        joined_evenly(contexts.select("gram", named, "id", "at"), ranges, ["gram", "name"])
        .where("least < id")
        .select("id", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))
    )
    return stored(partial.unionByName(whole), "passages").withColumnRenamed("id", id)


def without_ranges(documents: DataFrame, ranges: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` (binary) after the ranges are cut out."""
    cuts = ranges.groupBy(id).agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    joined = documents.select(id, F.col(text).alias("text")).join(cuts, id, "left")

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for t, spans in zip(texts.to_pylist(), ranges.to_pylist()):
            data, out, done, last, n = (t or "").encode(), [], 0, -1, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > last:
                    out.append(data[done:start])
                    n += 1
                done = last = max(last, end)
            kept = b"".join(out) + data[done:]
            rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": n, "kept": kept})
        fields = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
        return pa.array(rows, pa.struct(fields))

    return joined.select(id, cut("text", "cuts").alias("cut")).select(id, "cut.*")
