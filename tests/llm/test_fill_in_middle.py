"""Fill-in-the-middle samples against plain slicing; texts are made up for the tests."""

from __future__ import annotations

import hashlib

import regex
from conftest import prose
from pyspark.sql import functions as F

from stockroom.llm.fill_in_middle import UnitIndex, fill_in_middle, restored
from stockroom.llm.queries import fill_in_middle_samples


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_sample(key, text: str | None) -> tuple:
    """The sample by slicing the text itself."""
    text = text or ""
    h = digest(f"1:{'' if key is None else key}")
    h = [int(h[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_slices_and_rebuild_the_text(spark, texts):
    more = {k: "äé中🙂x"[k % 5] * (k * 97) + prose(k, k) for k in range(20, 90)}
    odd = {90: "a <S> inside", 91: "<", 92: "<P" * 50, 93: "中" * 5000, None: "no id"}
    rows = [*(texts | more | odd).items()] * 2
    documents = spark.createDataFrame([(k, t, 1, "f") for k, t in rows], "doc_id long, text string, n long, form string")
    sampled = documents.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id")).alias("s"))
    found = sampled.withColumn("back", restored(F.col("s.output"), F.col("s.form"))).collect()
    assert len(found) == len(rows) and {r.s.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r.s) == plain_sample(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_cuts_at_words():
    text = "  one twö three " * 900
    words = [m.start() for m in regex.finditer(r"\w+", text)]
    index = UnitIndex(text.encode(), regex.compile(r"\w+"))
    assert index.units.total == len(words)
    for k in [*range(1, len(words), 37), len(words) - 1]:
        assert index.cut(k) == (len(text[: words[k]].encode()), words[k])
    assert index.cut(0) == (0, 0) and index.cut(len(words)) == (len(text.encode()), len(text))
    assert UnitIndex(b"", regex.compile(r"\w+")).cut(0) == (0, 0)


def test_digests_per_document(spark, documents, texts, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    found = fill_in_middle_samples(spark, str(tmp_path))
    assert found.columns[:5] == ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
    want = {(k, *(s := plain_sample(k, t))[:4], digest(s[4]), digest(t or "")) for k, t in texts.items()}
    assert set(map(tuple, found.collect())) == want
    documents.where("false").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert fill_in_middle_samples(spark, str(tmp_path / "none")).count() == 0
