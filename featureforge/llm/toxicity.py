"""Toxicity of documents by gradient-boosted trees over a few dense features.

The lexicon comes from labelled texts: words that occur in far more toxic than clean ones, weighed by
a likelihood-ratio test, in two grades. Features are the densities of both grades, how close such a
word stands to one that addresses the reader, and rates of capitals, marks and disguised words
("id1ot", "st*pid"). Isotonic regression turns the output of the trees into a probability.

Each labelled text gets its features from a lexicon learned without its own fold, so the trees see
texts as they will later meet new ones. One fold is kept from the trees for the calibration.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.llm.storage import returning_memory, stored
from featureforge.llm.text_blocks import byte_blocks

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("""
    you your yours yourself yourselves u ur
    du dich dir dein deine deinen deiner ihr euch euer eure
    tu te toi ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros vosotras
""".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
NOT_LETTERS = re.compile(r"[\W\d_]+")
STRONG, WEAK, ADDRESS, SHOUTED, DISGUISED, UNMASKED = 1, 2, 4, 8, 16, 32
FOLDS = 5


class WordMarks(dict):
    """Marks of each written word, as bytes, worked out once."""

    def __init__(self, grades: dict[str, int]):
        super().__init__()
        self.grades = grades

    def __missing__(self, written: bytes) -> int:
        text = written.decode(errors="replace")
        word = text.lower()
        parts = [p for p in NOT_LETTERS.split(word) if p]
        found = 0
        for part in parts:
            found |= self.grades.get(part, 0) | (ADDRESS if part in SECOND_PERSON else 0)
        if len(text) > 2 and text.isupper():
            found |= SHOUTED
        if parts and len(inner := word[word.index(parts[0]):word.rindex(parts[-1]) + len(parts[-1])]) > len(parts[0]):
            found |= DISGUISED
            grade = max((self.grades.get(NOT_LETTERS.sub("", w), 0) for w in (inner, word.translate(DISGUISES))), default=0)
            if grade and not found & (STRONG | WEAK):
                found |= grade | UNMASKED
        self[written] = found
        return found


def _density(marked: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.bincount(owner[marked], minlength=len(sizes)) / np.maximum(sizes, 1)


def _byte_shares(data: np.ndarray, offsets: np.ndarray, chosen: str | range) -> np.ndarray:
    """Share of each text's bytes that are in ``chosen``."""
    table = np.zeros(256, bool)
    table[[ord(c) if isinstance(c, str) else c for c in chosen]] = True
    total = np.concatenate([[0], np.cumsum(table[data])])
    return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def text_features(data: np.ndarray, offsets: np.ndarray, marks: WordMarks) -> np.ndarray:
    """One row of features per text."""
    texts = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:])]
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    found = np.fromiter((m for t in texts for m in map(marks.__getitem__, t)), np.uint8, sizes.sum())
    hits, addresses = np.flatnonzero(found & (STRONG | WEAK)), np.flatnonzero(found & ADDRESS)
    closeness = np.zeros(len(texts))
    if len(hits) and len(addresses):
        place = np.searchsorted(addresses, hits)
        for near in (addresses[np.maximum(place - 1, 0)], addresses[np.minimum(place, len(addresses) - 1)]):
            same = owner[near] == owner[hits]
            np.maximum.at(closeness, owner[hits][same], 1 / (1 + np.abs(near - hits)[same]))
    return np.column_stack([
        np.log1p(sizes), np.bincount(owner[found & STRONG > 0], minlength=len(texts)),
        *[_density(found & kind > 0, owner, sizes) for kind in (STRONG, WEAK, SHOUTED, DISGUISED, UNMASKED)], closeness,
        _byte_shares(data, offsets, range(65, 91)), _byte_shares(data, offsets, "!?"), _byte_shares(data, offsets, "#$%&*@^~")])


def _features(rows: DataFrame, lexicons: list[dict[str, int]]) -> DataFrame:
    """``rows`` of ``(id, text, fold, ...)`` with ``features`` in place of the text; ``fold`` names the lexicon."""
    others = [c for c in rows.columns if c != "text"]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [WordMarks(grades) for grades in lexicons]
        for whole in batches:
            for fold in set(whole.column("fold").to_pylist()):
                batch = whole.filter(pa.compute.equal(whole.column("fold"), fold))
                for first, end, data, offsets in byte_blocks(batch.column("text")):
                    features = text_features(data, offsets, marks[fold])
                    values = pa.ListArray.from_arrays(np.arange(len(features) + 1, dtype=np.int32) * features.shape[1], features.ravel())
                    yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(first, end - first) for c in others), values], [*others, "features"])
                    if len(marks[fold]) > 1 << 19:
                        marks[fold].clear()

    types = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes if name != "text")
    return rows.mapInArrow(returning_memory(compute), f"{types}, features array<double>")


def _evidence(toxic: Column, clean: Column, all_toxic: Column, all_clean: Column) -> Column:
    """Likelihood ratio of a word occurring more often in toxic texts; 0 if it doesn't."""
    share = all_toxic / (all_toxic + all_clean)
    both = toxic + clean

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return F.when(toxic > both * share, 2 * (part(toxic, both * share) + part(clean, both * (1 - share)))).otherwise(0.0)


def learn_lexicons(sample: DataFrame, strong: float = 30.0, weak: float = 12.0, most_words: int = 5000) -> list[dict[str, int]]:
    """Graded words: one lexicon without each fold, then one of all folds.

    ``sample`` has ``(text, label, fold)``. A strong word has much evidence and stands nearly only in toxic
    texts, a weak one mostly; common words of a language with more toxic texts are neither. The
    ``most_words`` with the strongest evidence are kept.
    """
    labels = range(2)
    totals = {(r["fold"], r["label"]): r["count"] for r in sample.groupBy("fold", "label").count().collect()}
    counted = sample.select("fold", "label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).filter(
        "word <> ''").groupBy("word").agg(*[
            F.count_if((F.col("fold") == fold) & (F.col("label") == label)).alias(f"n{label}_{fold}") for fold in range(FOLDS) for label in labels])
    lexicons, evidence = [], None
    for left_out in [*range(FOLDS), None]:
        folds = [f for f in range(FOLDS) if f != left_out]
        clean, toxic = (sum(F.col(f"n{label}_{f}") for f in folds) for label in labels)
        evidence = _evidence(toxic, clean, *(F.lit(float(sum(totals.get((f, label), 0) for f in folds)) or 1.0) for label in (1, 0)))
        lexicons.append(F.when((evidence >= strong) & (toxic >= 19 * clean), STRONG).when((evidence >= weak) & (toxic >= clean), WEAK).otherwise(0))
    words = counted.select("word", evidence.alias("evidence"), F.array(*lexicons).alias("grades")).filter(F.array_max("grades") > 0)
    rows = words.orderBy(F.desc("evidence"), "word").limit(most_words).collect()
    return [{r["word"]: r["grades"][n] for r in rows if r["grades"][n]} for n in range(FOLDS + 1)]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_label: int) -> DataFrame:
    """``(text, label, fold, weight)`` of up to ``rows_per_label`` different texts of each label.

    The texts with the smallest hashes are taken. The weight restores the shares of the two labels.
    Only hashes are shuffled, and the bound on the sample makes it small enough to broadcast.
    """
    known = docs.select("id", F.xxhash64("text").alias("place")).join(labels, "id")
    different = stored(known.groupBy("place", "label").agg(F.min("id").alias("id")), "labelled")
    counts = {r["label"]: r["count"] for r in different.groupBy("label").count().collect()}
    parts = [different.filter(F.col("label") == label).orderBy("place").limit(rows_per_label).withColumn(
        "weight", F.lit(max(1.0, counts.get(label, 0) / rows_per_label))) for label in (0, 1)]
    chosen = parts[0].union(parts[1])
    return stored(
        docs.join(F.broadcast(chosen), "id").filter(F.xxhash64("text") == F.col("place")).dropDuplicates(["place", "label"])
        .select("text", "label", F.pmod("place", F.lit(FOLDS)).cast("int").alias("fold"), "weight"), "sample")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    threshold: float = 0.5, rows_per_label: int = 10000, trees: int = 20, depth: int = 3
) -> DataFrame:
    """``(id, held_out, score, predicted)`` per row of ``docs``; the score is the chance of label 1.

    Labels of held-out rows, a fifth chosen by a checksum of the id, are never used. Null and empty
    texts are scored like any other. If the labelled rows don't hold both labels in the folds for the
    trees and in the one for the calibration, every score is the share of label 1 among them, or 0.
    """
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    marks = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).filter(F.col("label").isin(0, 1))
    sample = labelled_sample(texts.filter(~held_out), marks.distinct(), rows_per_label)
    lexicons = learn_lexicons(sample)
    vector = array_to_vector("features").alias("features")
    seen = stored(_features(sample, lexicons[:FOLDS]), "seen").select("label", "fold", "weight", vector)
    for_trees, for_calibration = seen.filter(F.col("fold") > 0), seen.filter(F.col("fold") == 0)
    found = stored(_features(texts.withColumn("fold", F.lit(FOLDS)), lexicons), "features").select("id", vector)
    if min(part.select("label").distinct().count() for part in (for_trees, for_calibration)) == 2:
        booster = GBTClassifier(labelCol="label", weightCol="weight", maxIter=trees, maxDepth=depth, stepSize=0.3,
                                minInstancesPerNode=3, seed=1).fit(for_trees.coalesce(8))
        chance = vector_to_array("probability")[1].alias("chance")
        curve = IsotonicRegression(labelCol="label", weightCol="weight", featuresCol="chance", predictionCol="score").fit(
            booster.transform(for_calibration).select("label", "weight", chance))
        scored = curve.transform(booster.transform(found).select("id", chance))
    else:
        share = seen.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0] or 0.0
        scored = found.withColumn("score", F.lit(float(share)))
    score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return scored.select("id", held_out.alias("held_out"), score.alias("score"), (score >= threshold).cast("int").alias("predicted"))


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    ).withColumnRenamed("id", "doc_id")
