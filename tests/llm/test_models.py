"""Learned scores on labelled texts that the tests make up."""

from __future__ import annotations

import pytest
from conftest import prose

from stockroom.llm.quality import fit_quality
from stockroom.llm.toxicity import fit_toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Toxic texts hold a made-up slur; bad ones have lines of repeated words and signs."""
    rows = []
    for k in range(240):
        toxic, good = k % 4 == 0, k % 3 != 0
        lines = [prose(k + j, 12) for j in range(5)]
        if toxic:
            lines[0] += f" grumbler{'s' * (k % 3)} grumblish"
        if not good:
            lines[1:] = ["### " * 9 + "sale " * 9] * 4
        rows.append((k, "\n".join(lines), int(toxic), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


@pytest.mark.parametrize("fit, label", [(fit_toxicity, "toxic"), (fit_quality, "quality")])
def test_held_out_accuracy(labelled, fit, label):
    model = fit(labelled.drop("toxic", "quality"), labelled.where("doc_id < 160").select("doc_id", label))
    rest = labelled.where("doc_id >= 160").collect()
    right = sum((model.score(r.text) >= 0.5) == bool(r[label]) for r in rest)
    assert right / len(rest) >= 0.95
    assert 0 <= model.score(None) <= 1 and model.score("") == model.score(None)


@pytest.mark.parametrize("fit, label", [(fit_toxicity, "toxic"), (fit_quality, "quality")])
def test_without_labels_every_text_scores_alike(labelled, fit, label):
    model = fit(labelled.drop("toxic", "quality"), labelled.where("false").select("doc_id", label))
    assert model.score("one text") == model.score("another")
