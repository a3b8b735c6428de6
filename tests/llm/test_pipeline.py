"""The corpus pipeline on made-up documents with one planted case per stage."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_drops_its_cases_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(200), "en", "s", 0) for i in range(40)]
    passage, long = text(30), text(3000)
    planted = [
        (100, "12 34 ...", None, "s", 0), (101, None, None, "s", 0),
        (102, docs[3][1].replace(" ", "\n"), "en", "s", 0),
        (103, long, "en", "s", 0), (104, long + " end", "en", "s", 0),
        (105, text(50) + " " + passage + " " + text(50), "en", "s", 0),
        (None, text(60), "en", None, None),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs + planted, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, str(tmp_path))
        assert kept.columns == left.columns
        gone.append({r[0] for r in left.select("doc_id").collect()} - {r[0] for r in kept.select("doc_id").collect()})
        left = kept
    assert gone == [{100, 101}, {102}, {104}, {105}]
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed == {*range(40), 103, None}


def test_mixed_short_and_unlabelled_texts_stay(spark):
    rng = random.Random(5)
    letters = {"en": "abcdef", "fr": "ghijkl", "de": "mnopqr", "es": "stuvwx"}
    text = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate(list(letters) * 20)]
    rows += [(100, "".join(text(lang, 300) + " " for lang in letters), None), (101, "a", None), (102, "12 ?", None), (103, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = lambda docs: {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept(docs) == {*range(80), 100, 101}
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {r[0] for r in rows}
