"""Benchmark passages in training documents, by a positional inverted index.

Benchmark items are cut into windows of consecutive words.  The index holds
postings of training words: document, position, and the words around it.
Only the rarest word of each window is looked up, so the index keeps postings
of those words alone.  A posting gives the place where the window would start;
the lists of its other words, offset to the same start, must agree there.
As every posting carries its neighbourhood, that needs no second lookup.

All of it is DataFrame expressions: words are split, counted, joined and
compared inside Spark's own execution.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.common import broadcast_blocks, numbered, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Whatever is ASCII but neither a digit nor a letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text, A-Z lower-cased; NULL has none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)
    return F.array_remove(parts, "")


def item_windows(items: DataFrame, id: str, text: str, width: int) -> DataFrame:
    """Distinct windows (``phrase``) and the ids of the items that have them (``items``).

    An item of fewer words than ``width``, but not none, is one window.
    """
    own = items.select(F.col(id).cast("string").alias("item"), words(F.col(text)).alias("words"))
    last = F.greatest(F.size("words") - width, F.lit(0))
    starts = F.sequence(F.lit(1), last + 1)
    phrases = F.transform(starts, lambda k: F.slice(F.col("words"), k, width))
    return (
        own.where(F.size("words") > 0)
        .select("item", F.explode(phrases).alias("phrase"))
        .groupBy("phrase")
        .agg(F.collect_set("item").alias("items"))
    )


def term_counts(terms: DataFrame, documents: DataFrame) -> DataFrame:
    """How often each of the terms (column ``term``) occurs in ``words``: ``term, n``."""
    exploded = documents.select(F.explode("words").alias("term"))
    blocks = broadcast_blocks(stored(terms.distinct(), "terms"), "term")
    found = reduce(DataFrame.union, [exploded.join(block, "term") for block in blocks])
    return found.groupBy("term").agg(F.count("*").alias("n"))


def anchored(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Windows with their rarest word in the documents (``anchor``) and its ``offset``.

    Windows with a word that no document has are left out: they occur nowhere.
    ``documents`` has a column ``words``.
    """
    counts = term_counts(windows.select(F.explode("phrase").alias("term")), documents)
    places = windows.select("phrase", "items", F.posexplode("phrase").alias("offset", "term"))
    rarest = (
        places.join(counts, "term", "left")
        .groupBy("phrase")
        .agg(
            F.first("items").alias("items"),
            F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")).alias("least"),
        )
    )
    return rarest.where("least.n > 0").select(
        "phrase", "items", F.col("least.term").alias("anchor"), F.col("least.offset").alias("offset")
    )


def positional_index(documents: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings of the given terms: ``doc, term, position``, and the words around.

    ``around`` holds up to ``reach`` words before the term, the term itself at
    ``place`` (from 0), and up to ``reach`` words after it.  ``documents`` has
    the columns ``doc`` and ``words``; ``terms`` has the column ``term``.
    """
    first = F.greatest(F.col("position") - reach, F.lit(0))
    exploded = documents.select("doc", "words", F.posexplode("words").alias("position", "term"))
    blocks = broadcast_blocks(stored(terms.distinct(), "anchors"), "term")
    return reduce(DataFrame.union, [exploded.join(block, "term") for block in blocks]).select(
        "doc",
        "term",
        "position",
        (F.col("position") - first).alias("place"),
        F.slice("words", first + 1, F.col("position") - first + reach + 1).alias("around"),
    )


def phrase_matches(
    documents: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 10,
) -> DataFrame:
    """Every occurrence of every item window: ``doc, start, n_words, items``.

    ``start`` counts words from 0.  Texts without words, NULL ones included,
    match nothing; repeated documents or items give no other result.
    """
    own = documents.select(F.col(id).alias("doc"), words(F.col(text)).alias("words"))
    windows = item_windows(items, item_id, item_text, width)
    windows = stored(anchored(windows, own), "item-windows")
    terms = windows.select(F.col("anchor").alias("term"))
    index = stored(positional_index(own, terms, width - 1), "postings")
    begin = F.col("place") - F.col("offset")
    return (
        index.join(windows, F.col("term") == F.col("anchor"))
        .where((begin >= 0) & (F.slice("around", F.greatest(begin, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase")))
        .select("doc", (F.col("position") - F.col("offset")).alias("start"), F.size("phrase").alias("n_words"), "items")
    )


def proximity_matches(
    documents: DataFrame,
    items: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    rarest: int = 3,
    within: int = 30,
) -> DataFrame:
    """Documents that have an item's rarest words close together: ``doc, item, start``.

    An item's ``rarest`` distinct words, or all if it has fewer, must occur in
    some order within ``within`` words; ``start`` is the first such place.
    """
    own = documents.select(F.col(id).alias("doc"), words(F.col(text)).alias("words"))
    terms = items.select(
        F.col(item_id).cast("string").alias("item"),
        F.explode(F.array_distinct(words(F.col(item_text)))).alias("term"),
    ).distinct()
    counts = term_counts(terms.select("term"), own)
    order = Window.partitionBy("item").orderBy(F.coalesce("n", F.lit(0)), "term")
    chosen = terms.join(counts, "term", "left").withColumn("rank", F.row_number().over(order))
    chosen = chosen.where(F.col("rank") <= rarest).select("item", "term")
    chosen = chosen.withColumn("wanted", F.count("*").over(Window.partitionBy("item")))
    postings = (
        positional_index(own, chosen.select("term"), 0)
        .select("doc", "term", "position")
        .distinct()
        .join(chosen, "term")
    )
    ahead = Window.partitionBy("doc", "item").orderBy("position").rangeBetween(0, within - 1)
    return (
        postings.withColumn("near", F.size(F.collect_set("term").over(ahead)))
        .where(F.col("near") == F.col("wanted"))
        .groupBy("doc", "item")
        .agg(F.min("position").alias("start"))
    )


def contamination(documents: DataFrame, items: DataFrame, id: str = "doc_id", **options) -> DataFrame:
    """Contaminated documents: ``doc``, hit words (``n_hit``) and sorted ``items``.

    A word is hit if any occurrence of an item window covers it.
    """
    matches = phrase_matches(documents, items, id, **options)
    covered = lambda m: F.sequence(m["start"], m["start"] + m["n_words"] - 1)
    return (
        matches.groupBy("doc")
        .agg(
            F.collect_set(F.struct("start", "n_words")).alias("matches"),
            F.collect_set("items").alias("items"),
        )
        .select(
            "doc",
            F.size(F.array_distinct(F.flatten(F.transform("matches", covered)))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def without_benchmark_passages(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage; options as for ``phrase_matches``.

    Each row is judged by its own text, also if its id is NULL or repeated.
    """
    rows, row = numbered(documents)
    found = contamination(rows, items, row, **options).select(F.col("doc").alias(row))
    return rows.join(found, row, "left_anti").select(documents.columns)
