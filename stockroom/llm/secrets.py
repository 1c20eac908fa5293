"""Secrets in texts: known formats, and random strings found by token efficiency.

A vocabulary built from ordinary text packs words into few tokens, but a
random key falls apart into many.  A string whose characters per token stay
under ``ratio`` is therefore taken for a secret, unless it is known to be none:
a digest of known length, a UUID, or an identifier made of words.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
# Runs that are long enough; a run matches whole, so shorter ones can be skipped at once.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_ASSIGNED = 12

# Strings that may be random: longer than most words, with a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
LETTER = re.compile(r"[A-Za-z]")
# Digests: MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal.
DIGEST = re.compile(r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Words of an identifier, joined by signs, numbers or a capital letter.
WORD = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}")
# A word of the language has this many characters per token at least.
WORD_RATIO = 2.5
# Long strings are encoded in pieces, as the time for one grows faster than its length.
PIECE = 256
RATIO = 2.0
MARK = "[SECRET]"

SPANS = "array<struct<kind: string, start: int, end: int>>"


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("secrets", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _of_words(found: str, vocabulary: tiktoken.Encoding) -> bool:
    """Whether words make up at least half of a string."""
    words = (w[0] for w in WORD.finditer(found))
    known = sum(len(w) for w in words if len(w) >= WORD_RATIO * _tokens(f" {w.lower()}", vocabulary))
    return 2 * known >= len(found)


def _tokens(text: str, vocabulary: tiktoken.Encoding) -> int:
    return sum(len(vocabulary.encode_ordinary(text[k : k + PIECE])) for k in range(0, len(text), PIECE))


def _is_random(found: str, vocabulary: tiktoken.Encoding, ratio: float) -> bool:
    """Whether a string with letters has few characters per token, and isn't known to be harmless."""
    if not LETTER.search(found) or len(found) >= ratio * _tokens(found, vocabulary):
        return False
    return not (DIGEST.fullmatch(found) or UUID.fullmatch(found) or _of_words(found, vocabulary))


def find_secrets(
    text: str | None, vocabulary: tiktoken.Encoding, ratio: float = RATIO
) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by start, then kind; code points, end exclusive.

    A random string is reported where no known format covers part of it.
    """
    text = text or ""
    spans = [
        ("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED
    ]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans.sort(key=lambda s: s[1])
    ends, starts, reach = [], [s[1] for s in spans], 0
    for _, _, end in spans:
        reach = max(reach, end)
        ends.append(reach)
    for m in CANDIDATE.finditer(text):
        before = bisect_left(starts, m.end())
        if (not before or ends[before - 1] <= m.start()) and _is_random(m[0], vocabulary, ratio):
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact_secrets(text: str | None, vocabulary: tiktoken.Encoding, ratio: float = RATIO) -> str:
    """The text with every secret replaced by a mark; overlapping ones share it."""
    text, out, done = text or "", [], 0
    for _, start, end in find_secrets(text, vocabulary, ratio):
        if start >= done:
            out += [text[done:start], MARK]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


class SecretScanner:
    """Column functions over one vocabulary (tiktoken's rank file).

    The driver reads the file and sends its content, under a megabyte
    whatever the data, to the executors.  NULL and empty texts have no
    secrets; a redacted NULL stays NULL.
    """

    def __init__(self, spark: SparkSession, path: str, ratio: float = RATIO):
        with open(path, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())
        self.ratio = ratio

    def find(self, text: Column) -> Column:
        """Spans of all secrets of a text column, as ``SPANS``."""
        ranks, ratio = self.ranks, self.ratio

        @F.arrow_udf(SPANS)
        def found(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(ranks.value)
            rows = [find_secrets(t, vocabulary, ratio) for t in texts.to_pylist()]
            fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
            dicts = [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows]
            return pa.array(dicts, pa.list_(pa.struct(fields)))

        return found(text)

    def redact(self, text: Column) -> Column:
        """The text column without its secrets."""
        ranks, ratio = self.ranks, self.ratio

        @F.arrow_udf("string")
        def clean(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(ranks.value)
            rows = texts.to_pylist()
            return pa.array(
                [None if t is None else redact_secrets(t, vocabulary, ratio) for t in rows],
                pa.string(),
            )

        return clean(text)
