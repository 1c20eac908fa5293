"""The operators applied to the tables of one folder, with production settings.

Each function takes the session and the folder that holds the tables and
returns one row per document, page or query vector.  Tokenizer files lie in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.bpe import Tokenizer
from stockroom.llm.common import bound_batches, numbered, stored, table
from stockroom.llm.decontamination import contamination, words
from stockroom.llm.fill_in_middle import fill_in_middle, restored
from stockroom.llm.near_duplicates import near_duplicate_groups
from stockroom.llm.neighbours import nearest
from stockroom.llm.personal_data import find_personal_data
from stockroom.llm.quality import fit_quality
from stockroom.llm.repeated_passages import repeated_passages, without_ranges
from stockroom.llm.secrets import SecretScanner
from stockroom.llm.toxicity import fit_toxicity
from stockroom.llm.url_rules import judge_urls
from stockroom.llm.vector_codes import fit_codebooks


URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by checksum of the id."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 3 == 1


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return F.array_join(F.transform(spans, one), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of the known formats, and all spans."""
    bound_batches(spark)
    scanner = SecretScanner(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    found = table(spark, folder, "documents").select(
        "doc_id", scanner.find(F.col("text")).alias("found")
    )
    spans = F.col("found")
    return found.select(
        "doc_id",
        count_kind(spans, "assign").alias("n_assign"),
        count_kind(spans, "access").alias("n_access"),
        count_kind(spans, "hex").alias("n_hex"),
        F.sha2(spans_text(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from labels that aren't held out."""
    bound_batches(spark)
    documents = table(spark, folder, "documents")
    model = fit_toxicity(documents, table(spark, folder, "labels").where(~held_out()))
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), model.scores(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the tokens and of the decoded text, per document."""
    bound_batches(spark)
    coder = Tokenizer(spark, tokenizer_file("byte_bpe_50k.json"))
    coded = table(spark, folder, "documents").select(
        "doc_id", coder.round_trip(F.col("text")).alias("coded")
    )
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates, per document."""
    bound_batches(spark)
    groups = near_duplicate_groups(table(spark, folder, "documents"), words=4, distance=4)
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("group").alias("component_id"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that each document shares in windows of ten words.

    One row per row of the table, also if its id is NULL or repeated.
    """
    documents, row = numbered(table(spark, folder, "documents").select("doc_id", "text"))
    found = contamination(documents, table(spark, folder, "benchmark"), row, width=10)
    sizes = documents.select(row, "doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sizes.join(found.withColumnRenamed("doc", row), row, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from labels that aren't held out."""
    bound_batches(spark)
    documents = table(spark, folder, "documents")
    model = fit_quality(documents, table(spark, folder, "labels").where(~held_out()))
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), model.scores(F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: counts of the known formats, and all spans."""
    bound_batches(spark)
    spans = F.col("spans")
    return find_personal_data(table(spark, folder, "documents")).select(
        "doc_id",
        count_kind(spans, "email").alias("n_email"),
        count_kind(spans, "ip").alias("n_ip"),
        count_kind(spans, "card").alias("n_card"),
        count_kind(spans, "phone").alias("n_phone"),
        F.sha2(spans_text(F.filter(spans, lambda s: s["kind"] != "context")), 256).alias("base_sha256"),
        spans_text(spans).alias("spans"),
    )


def earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    bound_batches(spark)
    documents = table(spark, folder, "documents")
    left = without_ranges(documents, repeated_passages(documents, length=50))
    return left.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def fill_in_middle_samples(spark: SparkSession, folder: str) -> DataFrame:
    """A fill-in-the-middle sample of each document: form, sizes and digests of sample and rebuilt text."""
    bound_batches(spark)
    samples = table(spark, folder, "documents").select(
        "doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("sample")
    )
    output, form = F.col("sample.output"), F.col("sample.form")
    return samples.select(
        "doc_id",
        "sample.n",
        "sample.form",
        "sample.prefix_chars",
        "sample.middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored(output, form), 256).alias("restored_sha256"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight bytes for each vector, with its error and that of all vectors of its label."""
    vectors = table(spark, folder, "embeddings")
    books = fit_codebooks(vectors, parts=8, entries=16, rounds=6)
    coded = vectors.select("vec_id", "label", books.encode(F.col("embedding")).alias("found"))
    coded = stored(coded.where(F.col("found").isNotNull()).select("vec_id", "label", "found.*"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, books.entries.ravel()))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"),
    )
