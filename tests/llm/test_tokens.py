"""Encoding equals the tokenizers library's, decoding gives the text back."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from stockroom.llm.bpe import Tokenizer, Transducer, sufficient_lookahead

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def coder():
    with open(PATH, "rb") as file:
        return Transducer(file.read())


LIBRARY = Library.from_file(PATH)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "the", " ", "\n", "\t", "é", "1", "²", "'s", "!", "中", "<|endoftext|>", "\x85"])))
def test_any_text_encodes_as_the_library_does(coder, parts):
    text = "".join(parts)
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert coder.encode(text) == coder.encode_all([text])[0] == ids
    assert coder.decode(ids) == text


@pytest.mark.parametrize("run", ["a" * 20_000, "conglomerate" * 2_000, "!?" * 9_000, " " * 9_000 + "x"])
def test_runs_longer_than_the_lookahead(coder, run):
    assert coder.encode(run) == LIBRARY.encode(run, add_special_tokens=False).ids


def test_lookahead_follows_chains_of_merges():
    # "bc" may take the b of "ab", and "cd" the c of "bc".
    assert sufficient_lookahead([b"cd", b"bc", b"ab"]) == 3
    assert sufficient_lookahead([b"ab", b"cd"]) == 1


def test_columns(spark, documents, texts):
    tokenizer = Tokenizer(spark, PATH)
    coded = documents.withColumn("ids", tokenizer.encode(F.col("text")))
    rows = coded.withColumn("back", tokenizer.decode(F.col("ids"))).collect()
    assert {r.doc_id: r.back for r in rows} == {i: t or "" for i, t in texts.items()}
    assert coded.where("doc_id < 0").count() == 0
    broken = spark.createDataFrame([([255, 99_999_999],), (None,)], "ids array<int>")
    assert [r[0] for r in broken.select(tokenizer.decode(F.col("ids"))).collect()][1] == ""
