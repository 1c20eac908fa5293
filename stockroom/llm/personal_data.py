"""Personal data in texts: known formats, and what stands where such data stands.

Formats find the seeds: email and IP addresses, card and phone numbers.  The
words just before a seed make a lexical pattern.  Patterns and the strings
that follow them form a graph over the whole corpus; Spark scores it in
rounds: a pattern is as good as the strings it introduces, a string as good as
its best pattern.  Strings with digits that only trusted patterns introduce
are reported as ``context``.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.llm.common import stored

KINDS = ("email", "ip", "card", "phone", "context")
FOUND = "array<struct<kind: string, start: int, end: int, pattern: string, value: string>>"

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is matched from its first digit or not at all.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A whole string of letters, digits and signs with a digit in it, and groups of digits that follow it.
IDENTIFIER = re.compile(
    r"(?<![A-Za-z0-9._/-])[A-Za-z._/-]*+[0-9][A-Za-z0-9._/-]*+(?:(?<![._/-])\x20[0-9][0-9._/-]*+(?![A-Za-z]))*"
)
# Only strings with a long number count for or against a pattern; short ones are mostly quantities.
LONG_NUMBER = "[0-9]{4}"
# The last two words before a place, read from there backwards.
LAST_WORDS = re.compile(r"(\W{0,3})([^\W\d_]+)\W{1,3}([^\W\d_]+)")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Every ``@`` with the longest local part before it and a domain after it."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            out.append((start, done))
        at = text.find("@", max(at + 1, done))
    return out


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all seeds; code points, end exclusive."""
    spans = [("email", *span) for span in _emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _pattern(backwards: str, start: int) -> str | None:
    """The last two words before a place of the reversed text, with the signs between them and it."""
    found = LAST_WORDS.match(backwards, len(backwards) - start)
    return f"{found[3][::-1]} {found[2][::-1]}{found[1][::-1].strip()}".lower() if found else None


def scan(text: str | None) -> list[tuple[str, int, int, str | None, str]]:
    """Seeds and, as ``context``, other strings with digits; each with its pattern."""
    text = text or ""
    spans = known_formats(text)
    taken, backwards = sorted(s[1:] for s in spans), text[::-1]
    found = [(kind, a, b, _pattern(backwards, a), text[a:b]) for kind, a, b in spans]
    k, reach = 0, 0
    for m in IDENTIFIER.finditer(text):
        start, end = m.span()
        while k < len(taken) and taken[k][0] <= start:
            reach = max(reach, taken[k][1])
            k += 1
        if k < len(taken) and taken[k][0] < end:
            # Groups before a seed stand for themselves; a string that holds one doesn't.
            end = text.rfind(" ", start, taken[k][0])
        if reach <= start < end:
            value = text[start:end].rstrip("-._/")
            pattern = _pattern(backwards, start)
            if pattern:
                found.append(("context", start, start + len(value), pattern, value))
    return found


def _scanned(text: Column) -> Column:
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    fields += [("pattern", pa.string()), ("value", pa.string())]
    names = [f[0] for f in fields]

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(names, s)) for s in scan(t)] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return found(text)


def trusted_patterns(found: DataFrame, rounds: int = 3, trust: float = 0.8, least: int = 5) -> DataFrame:
    """Patterns whose strings are mostly personal data: ``pattern, score``.

    ``found`` has ``kind``, ``pattern`` and ``value``.  A pattern needs at
    least ``least`` different seeds.  Edges are counted once however often a
    string repeats, and summed before they are shuffled.
    """
    edges = stored(
        found.where("pattern is not null")
        .groupBy("pattern", "value")
        .agg(F.max((F.col("kind") != "context").cast("double")).alias("seed")),
        "pattern-edges",
    )
    scored = edges.withColumn("worth", F.col("seed"))
    for _ in range(rounds):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("worth") / (F.count("*") + 1)).alias("score"), F.sum("seed").alias("seeds")
        )
        patterns = patterns.where(F.col("seeds") >= least)
        values = (
            edges.join(patterns, "pattern")
            .groupBy("value")
            .agg(F.greatest(F.max("score"), F.max("seed")).alias("worth"))
        )
        scored = stored(
            edges.join(values, "value", "left").select(
                "pattern", "value", "seed", F.coalesce("worth", "seed").alias("worth")
            ),
            "pattern-scores",
        )
    return patterns.where(F.col("score") >= trust).select("pattern", "score")


def find_personal_data(documents: DataFrame, id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Each document's ``id`` and ``spans``: ``array<struct<kind, start, end>>`` by start, then kind.

    One row per row of the table, judged by its own text, also if its id is
    NULL or repeated.  NULL and empty texts have no spans.
    """
    scanned = documents.select(F.col(id).alias("id"), _scanned(F.col(text)).alias("found"))
    found = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "identifiers")
    each = found.select("row", F.inline("found"))
    telling = (F.col("kind") != "context") | F.col("value").rlike(LONG_NUMBER)
    patterns = trusted_patterns(each.where(telling), **options)
    discovered = (
        each.where("kind = 'context'")
        .join(patterns, "pattern")
        .groupBy("row")
        .agg(F.collect_set(F.struct("kind", "start", "end")).alias("more"))
    )
    seeds = F.transform(
        F.filter("found", lambda s: s["kind"] != "context"),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    order = F.array(*map(F.lit, KINDS))
    keyed = lambda s: F.struct(s["start"], F.array_position(order, s["kind"]), s["end"], s.alias("span"))
    both = F.concat(seeds, F.coalesce("more", F.array().cast("array<struct<kind: string, start: int, end: int>>")))
    return found.join(discovered, "row", "left").select(
        F.col("id").alias(id),
        F.transform(F.array_sort(F.transform(both, keyed)), lambda s: s["span"]).alias("spans"),
    )
