"""Byte-pair encoding and decoding of text columns.

The encoder is a streaming transducer with bounded lookahead.  Merges apply
in rank order, so whether a merge happens at a place depends only on merges
of lower rank that overlap it to the right, on those that overlap them, and
so on.  Such chains fall in rank, hence they end, and the longest one over
the whole merge list is the sufficient lookahead: a token with that many
bytes behind it can no longer change and is emitted.  Runs without a split
point are therefore encoded through a window of fixed size, however long
they are.  The decoder feeds token bytes to an incremental UTF-8 state
machine that keeps at most three pending bytes.

Text is first split as byte-level vocabularies of this kind expect:
contractions, letters, numbers, other signs, white space, each with the space
before it.
"""

from __future__ import annotations

import codecs
import heapq
import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern of the vocabulary.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CACHED_WORDS = 300_000
CACHED_CHARS = 48
MERGED_AT_ONCE = 8192
DECODED_AT_ONCE = 8192
NO_MERGE = np.iinfo(np.int64).max


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def sufficient_lookahead(merged: list[bytes]) -> int:
    """Bytes behind a token after which no merge can reach it any more.

    ``merged`` holds the merges' results in rank order.  ``reach[p]`` is the
    longest span, from its first byte, on which a merge whose result begins
    with ``p`` and goes on can depend.
    """
    reach: dict[bytes, int] = {}
    most = 0
    for token in merged:
        behind = 0
        for k in range(len(token)):
            suffix = token[k:]
            behind = max(behind, reach.get(suffix, 0) - len(suffix))
        span = len(token) + behind
        most = max(most, span - 1)
        for k in range(1, len(token)):
            if reach.get(token[:k], 0) < span:
                reach[token[:k]] = span
    return most


class Transducer:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, model: bytes):
        spec = json.loads(model)
        as_byte = _byte_of_char()
        to_bytes = lambda s: bytes(as_byte[c] for c in s)
        vocab = {to_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.bytes_of = {i: t for t, i in vocab.items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: t.encode() for t, i in self.specials.items()}
        self.special = regex.compile("|".join(map(regex.escape, self.specials)) or r"(?!)")
        self.single = [vocab[bytes([b])] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        results = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = map(to_bytes, pair if isinstance(pair, list) else pair.split(" "))
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
            results.append(left + right)
        self.lookahead = sufficient_lookahead(results)
        self.single_of = np.array(self.single, np.int32)
        self.merged_id = np.array([vocab[t] for t in results], np.int32)
        pairs = np.array([(a << 32) | b for a, b in self.merges], np.int64)
        order = pairs.argsort()
        self.pairs, self.rank_of_pair = pairs[order], order
        # Tokens of words that follow a space.
        self.words: dict[str, tuple[int, ...]] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each two neighbours; ``NO_MERGE`` where there is none."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.pairs, wanted).clip(max=len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank_of_pair[at], NO_MERGE)

    def merge_many(self, runs: list[bytes]) -> list[tuple[int, ...]]:
        """Tokens of many short runs at once, one row of a grid each.

        Every round applies each row's lowest-ranked merge, at its first
        place, until no row has one left.
        """
        lengths = np.fromiter(map(len, runs), np.int64, len(runs))
        grid = np.full((len(runs), lengths.max(initial=1)), -1, np.int32)
        grid[np.arange(grid.shape[1]) < lengths[:, None]] = self.single_of[
            np.frombuffer(b"".join(runs), np.uint8)
        ]
        ranks = self.ranks(grid[:, :-1], grid[:, 1:])
        rows, out = np.arange(len(runs)), [()] * len(runs)
        while len(rows):
            each = np.arange(len(rows))
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[each, at] if ranks.shape[1] else np.full(len(rows), NO_MERGE)
            ended = best == NO_MERGE
            if ended.any():
                counts = (grid[ended] >= 0).sum(1).tolist()
                for k, ids, n in zip(rows[ended].tolist(), grid[ended].tolist(), counts):
                    out[k] = tuple(ids[:n])
                going = ~ended
                rows, grid, ranks, at, best = (x[going] for x in (rows, grid, ranks, at, best))
                each = np.arange(len(rows))
                if not len(rows):
                    break
            grid[each, at] = self.merged_id[best]
            kept = np.ones(grid.shape, bool)
            kept[each, at + 1] = False
            grid = grid[kept].reshape(len(rows), -1)
            kept = np.ones(ranks.shape, bool)
            kept[each, at] = False
            ranks = ranks[kept].reshape(len(rows), -1)
            for k in (at - 1, at):
                inside = (k >= 0) & (k < ranks.shape[1])
                r, c = each[inside], k[inside]
                ranks[r, c] = self.ranks(grid[r, c], grid[r, c + 1])
        return out

    def merge_window(self, data: bytes) -> list[int]:
        """The same for a window of thousands of bytes, with a heap of candidate merges."""
        ids: list[int | None] = [self.single[b] for b in data]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [
            (m[0], k, m[1], ids[k], ids[k + 1])
            for k in range(len(ids) - 1)
            if (m := self.merges.get((ids[k], ids[k + 1])))
        ]
        heapq.heapify(heap)
        while heap:
            _, k, new, left, right = heapq.heappop(heap)
            j = after[k] if ids[k] is not None else len(ids)
            if j >= len(ids) or ids[k] != left or ids[j] != right:
                continue
            ids[k], ids[j] = new, None
            after[k] = after[j]
            if after[k] < len(ids):
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < len(ids) and (m := self.merges.get((ids[a], ids[b]))):
                    heapq.heappush(heap, (m[0], a, m[1], ids[a], ids[b]))
        return [i for i in ids if i is not None]

    def stream(self, run: str):
        """Tokens of one unsplit run of any length, emitted once they are stable."""
        step, start, data = 3 * self.lookahead, 0, b""
        while True:
            data += run[start : start + step].encode()
            start += step
            if start >= len(run):
                yield from self.merge_window(data)
                return
            done, stable = 0, len(data) - self.lookahead
            for token in self.merge_window(data):
                if done + len(self.bytes_of[token]) > stable:
                    break
                done += len(self.bytes_of[token])
                yield token
            data = data[done:]

    def split_and_merge(self, text: str):
        """Tokens of any text: split by the pattern, then merge run by run."""
        for found in PATTERN.finditer(text):
            yield from self.stream(found[0])

    def learn(self, texts: list[str | None]) -> None:
        """Look up the words of a batch of texts together, those not yet known."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        known = self.words
        runs = {
            word: PATTERN.findall(" " + word)
            for word in set().union(*(t.split(" ") for t in texts if t))
            if word not in known
            and 0 < len(word) <= CACHED_CHARS
            and not (word[0].isspace() or word[-1].isspace())
        }
        parts = sorted(set(chain.from_iterable(runs.values())), key=len)
        tokens: dict[str, tuple[int, ...]] = {}
        for k in range(0, len(parts), MERGED_AT_ONCE):
            block = parts[k : k + MERGED_AT_ONCE]
            tokens |= zip(block, self.merge_many([run.encode() for run in block]))
        for word, own in runs.items():
            self.words[word] = tuple(chain.from_iterable(tokens[run] for run in own))

    def encode_plain(self, text: str) -> list[int]:
        """Tokens of text without special tokens.

        A space between two signs that aren't white space always begins a
        new run, so texts are looked up word by word; any other spacing goes
        through the full pattern.
        """
        head, *words = text.split(" ")
        if head and head[-1].isspace():
            return list(self.split_and_merge(text))
        known = list(map(self.words.get, words))
        if None in known:
            for k, ids in enumerate(known):
                if ids is None:
                    word = words[k]
                    if not word or word[0].isspace() or word[-1].isspace():
                        return list(self.split_and_merge(text))
                    known[k] = self.split_and_merge(" " + word)
        return [*self.split_and_merge(head), *chain.from_iterable(known)]

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        out, start = [], 0
        for found in self.special.finditer(text):
            out += self.encode_plain(text[start : found.start()])
            out.append(self.specials[found[0]])
            start = found.end()
        return out + self.encode_plain(text[start:]) if out else self.encode_plain(text)

    def encode_all(self, texts: list[str | None]) -> list[list[int]]:
        self.learn(texts)
        return [self.encode(t) for t in texts]

    def decode(self, ids) -> str:
        """Text of tokens; bytes that aren't UTF-8 become U+FFFD, unknown ids nothing."""
        machine, find, out = codecs.getincrementaldecoder("utf-8")("replace"), self.bytes_of.get, []
        for k in range(0, len(ids), DECODED_AT_ONCE):
            part = ids[k : k + DECODED_AT_ONCE]
            out.append(machine.decode(b"".join([find(i, b"") for i in part])))
        return "".join(out) + machine.decode(b"", True)


@lru_cache(maxsize=2)
def _transducer(model: bytes) -> Transducer:
    return Transducer(model)


def _lists(rows: list[list[int]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    flat = np.fromiter(chain.from_iterable(rows), np.int32, int(ends[-1]))
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


class Tokenizer:
    """Column functions of one vocabulary file (tokenizers' JSON, byte-level BPE).

    The driver reads the file and sends its content, a few megabytes whatever
    the data, to the executors.  NULL and empty texts have no tokens; NULL
    lists decode to the empty text.
    """

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            self.model = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids of a text column: ``array<int>``."""
        model = self.model

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            return _lists(_transducer(model.value).encode_all(texts.to_pylist()))

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """Text of a column of token ids."""
        model = self.model

        @F.arrow_udf("string")
        def decoded(lists: pa.Array) -> pa.Array:
            coder = _transducer(model.value)
            return pa.array([coder.decode(x or []) for x in lists.to_pylist()], pa.string())

        return decoded(ids)

    def round_trip(self, text: Column) -> Column:
        """Both in one pass: ``struct<ids: array<int>, text: string>``."""
        model = self.model

        @F.arrow_udf("struct<ids: array<int>, text: string>")
        def both(texts: pa.Array) -> pa.Array:
            coder = _transducer(model.value)
            rows = coder.encode_all(texts.to_pylist())
            back = pa.array([coder.decode(ids) for ids in rows], pa.string())
            return pa.StructArray.from_arrays([_lists(rows), back], ["ids", "text"])

        return both(text)
