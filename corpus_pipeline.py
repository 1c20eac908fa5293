"""Cleans a text corpus and turns it into tokens, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of
the table ``documents``, and returns what is left or made of it.  ``run``
writes every stage's result as a table and reads it again for the next one,
so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.bpe import Tokenizer
from stockroom.llm.common import bound_batches, stored, table
from stockroom.llm.decontamination import without_benchmark_passages
from stockroom.llm.near_duplicates import without_near_duplicates
from stockroom.llm.queries import held_out, tokenizer_file
from stockroom.llm.secrets import SecretScanner
from stockroom.llm.toxicity import fit_toxicity

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on labelled ones, doesn't reject."""
    bound_batches(spark)
    labels = table(spark, sf_dir, "labels").where(~held_out())
    model = fit_toxicity(docs, labels)
    return docs.where(model.scores(F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    bound_batches(spark)
    return without_near_duplicates(docs, words=4, distance=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of ten words with a benchmark item."""
    return without_benchmark_passages(docs, table(spark, sf_dir, "benchmark"), width=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    bound_batches(spark)
    scanner = SecretScanner(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    masked = docs.withColumn("text", scanner.redact(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with their number."""
    bound_batches(spark)
    coder = Tokenizer(spark, tokenizer_file("byte_bpe_50k.json"))
    tokens = docs.select("doc_id", "lang", "source", coder.encode(F.col("text")).alias("token_ids"))
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
