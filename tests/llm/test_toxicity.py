"""Toxicity scores: held-out accuracy, features of small texts, and odd rows."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from conftest import data_dir

from featureforge.llm.toxicity import STRONG, WordMarks, run_score_toxicity, score_toxicity, text_features


@pytest.mark.parametrize("scale,least_right,least_caught", [("sf0.01", 0.95, 0.5), ("sf0.1", 0.98, 0.9)])
def test_held_out_accuracy(spark, scale, least_right, least_caught):
    """The smaller table has six toxic texts that are held out."""
    found = {r["doc_id"]: r for r in run_score_toxicity(spark, data_dir(scale)).collect()}
    assert len(found) == spark.read.parquet(f"{data_dir(scale)}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for i, r in found.items())
    tested = [(r["toxic"], found[r["doc_id"]]["predicted"]) for r in spark.read.parquet(f"{data_dir(scale)}/labels.parquet").collect()
              if found[r["doc_id"]]["held_out"]]
    caught = [predicted for label, predicted in tested if label]
    print(scale, "right", np.mean([a == b for a, b in tested]), "toxic caught", np.mean(caught), len(tested))
    assert np.mean([a == b for a, b in tested]) >= least_right and np.mean(caught) >= least_caught


def test_features_of_small_texts():
    # Invented insults and sentences.
    texts = ["You are a fool!", "a f00l, a f*ool", "SILLY you", "", "nothing to see here"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    found = text_features(data, np.cumsum([0, *map(len, texts)]), WordMarks({"fool": STRONG}))
    hits, shouted, unmasked, closeness, marks = found[:, 1], found[:, 4], found[:, 6], found[:, 7], found[:, 9]
    assert hits.tolist() == [1, 2, 0, 0, 0] and shouted.tolist() == [0, 0, 0.5, 0, 0]
    assert unmasked.tolist() == [0, 0.5, 0, 0, 0] and closeness.tolist() == [0.25, 0, 0, 0, 0]
    assert marks[0] == 1 / 15 and not found[3].any()


def test_odd_rows(spark):
    # Made-up texts and labels: nulls, repeats, one long text, a column named like a result.
    rows = [(i, ("you fool " if i % 3 == 0 else "good day ") * (1 + i % 7), 0.5) for i in range(300)]
    rows += [(900, None, 0.5), (901, "", None), (902, "fool " * 50000, 0.5), (903, " \n", 0.5), (900, None, 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None), (900, 0)], "doc_id long, toxic int")
    assert score_toxicity(docs, labels).count() == len(rows)
    for none in (labels.limit(0), labels.filter("toxic = 0")):
        assert {r["score"] for r in score_toxicity(docs, none).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).collect() == []
