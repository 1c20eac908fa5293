"""The corpus pipeline as a whole, on a corpus with a few made-up documents whose fate is known."""

from __future__ import annotations

import os

import tokenizers
from conftest import prose
from pyspark.sql import functions as F

import corpus_pipeline
from stockroom.llm.queries import tokenizer_file

# Made up for the test; it was never in use.
SECRET = "q8Zt3LkV0wXy7RbN"
CLEAN, COPY, NEAR, EXAM, KEYED, EMPTY = range(10_001, 10_007)


def test_each_stage_takes_effect_on_what_the_last_one_kept(spark, data_root, tmp_path):
    source, folder = os.path.join(data_root, "odd"), str(tmp_path)
    items = spark.read.parquet(f"{source}/benchmark.parquet")
    passage = items.where(F.size(F.split("text", " ")) > 15).orderBy("item_id").first().text
    text = prose(1, 400)
    made = {
        CLEAN: text,
        COPY: text,
        NEAR: text + " tea",
        EXAM: f"{prose(2, 200)} {passage} {prose(3, 200)}",
        KEYED: f"{prose(4, 200)} password={SECRET} {prose(5, 200)}",
        EMPTY: None,
    }
    given = spark.read.parquet(f"{source}/documents.parquet")
    rows = spark.createDataFrame([(id, t, "en", "made") for id, t in made.items()], "doc_id long, text string, lang string, source string")
    given.unionByName(rows, allowMissingColumns=True).write.parquet(f"{folder}/documents.parquet")
    items.write.parquet(f"{folder}/benchmark.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{folder}/labels.parquet")

    kept = corpus_pipeline.run(spark, folder).collect()
    tokens = {r.doc_id: r.token_ids for r in kept}
    assert len(kept) == len(tokens) and all(r.n_tokens == len(r.token_ids) for r in kept)
    assert {CLEAN, KEYED} <= set(tokens) and not {COPY, NEAR, EXAM} & set(tokens)
    coder = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert coder.decode(tokens[CLEAN], skip_special_tokens=False) == text
    masked = coder.decode(tokens[KEYED], skip_special_tokens=False)
    assert SECRET not in masked and masked.startswith(made[KEYED][:500]) and masked.endswith(made[KEYED][-500:])
