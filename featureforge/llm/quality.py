"""Document quality by regularised quadratic discriminant analysis of text statistics.

Each class is a normal distribution over transformed statistics of the whole text: its size, word
lengths, shares of capitals, digits and symbols, and how much it repeats itself. Covariances are
shrunk towards their diagonal. A score compares the two log densities, each a Mahalanobis distance
through a Cholesky factor that is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.llm.decontamination import WordHasher, mixed
from featureforge.llm.learning import held_out
from featureforge.llm.storage import stored
from featureforge.llm.text_blocks import SPACES, byte_blocks, word_bounds

STATISTICS = ["size", "word_length", "long_words", "capitals", "digits", "symbols", "marks", "line_ends",
              "new_words", "new_pairs", "repeated_next"]
KINDS = {
    "capitals": [b for b in range(256) if chr(b).isupper() and b < 128],
    "digits": list(range(48, 58)),
    "symbols": [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"!?-()"],
    "marks": [ord(c) for c in ".,;:'\"!?-()"],
    "line_ends": [10],
}


def _distinct(keys: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct keys per text; 44 bits of a key count."""
    ordered = np.sort(owner.astype(np.uint64) << np.uint64(44) | keys >> np.uint64(20))
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)]
    return np.bincount((ordered[first] >> np.uint64(44)).astype(np.int64), minlength=texts)


def text_statistics(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """One row of transformed statistics per text; shares are smoothed and put on the logit scale."""
    texts, size = len(offsets) - 1, np.diff(offsets)
    starts, ends, word_range = word_bounds(SPACES[data], offsets)
    words = np.diff(word_range)
    owner = np.repeat(np.arange(texts), words)
    hashes = hasher(data, starts, ends)

    def logit(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))

    def count(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[offsets[1:]] - total[offsets[:-1]]

    same_text = owner[1:] == owner[:-1]
    pairs = mixed(hashes[1:] * np.uint64(3) + hashes[:-1])[same_text]
    lengths = ends - starts
    shares = []
    for kind in ("capitals", "digits", "symbols", "marks", "line_ends"):
        chosen = np.zeros(256, bool)
        chosen[KINDS[kind]] = True
        shares.append(logit(count(chosen[data]), size))
    return np.column_stack([
        np.log1p(size), np.log((np.bincount(owner, lengths, texts) + 1) / (words + 1)),
        logit(np.bincount(owner[lengths > 20], minlength=texts), words), *shares,
        logit(_distinct(hashes, owner, texts), words),
        logit(_distinct(pairs, owner[1:][same_text], texts), np.maximum(words - 1, 0)),
        logit(np.bincount(owner[1:][same_text & (hashes[1:] == hashes[:-1])], minlength=texts), np.maximum(words - 1, 0)),
    ])


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and one column per statistic; null counts as empty."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, end, data, offsets in byte_blocks(batch.column(1)):
                columns = text_statistics(data, offsets, hasher).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), *(pa.array(c, pa.float64()) for c in columns)], ["id", *STATISTICS])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        compute, "id long, " + ", ".join(f"{name} double" for name in STATISTICS))


class QuadraticDiscriminant:
    """Two normal distributions with shrunken covariances and their Cholesky factors."""

    def __init__(self, counts: np.ndarray, means: np.ndarray, covariances: np.ndarray, shrinkage: float):
        self.means, self.factors, self.constants = means, [], []
        for count, covariance in zip(counts, covariances):
            shrunk = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + 1e-3 * np.eye(len(covariance))
            factor = np.linalg.cholesky(shrunk)
            self.factors.append(np.linalg.inv(factor).T)
            self.constants.append(np.log(count / counts.sum()) - np.log(np.diag(factor)).sum())

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the second class."""
        density = [constant - 0.5 * (((rows - mean) @ factor) ** 2).sum(axis=1)
                   for mean, factor, constant in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_discriminant(labelled: DataFrame, label_col: str, shrinkage: float = 0.1) -> QuadraticDiscriminant | None:
    """Class means and covariances from one aggregation; none unless both classes have two rows."""
    n = len(STATISTICS)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = {r[0]: np.array(r[1:], float) for r in labelled.filter(F.col(label_col).isin(0, 1)).groupBy(label_col).agg(
        F.count(F.lit(1)), *[F.sum(c) for c in STATISTICS],
        *[F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]).collect()}
    if any(c not in sums or sums[c][0] < 2 for c in (0, 1)):
        return None
    counts = np.array([sums[c][0] for c in (0, 1)])
    means = np.array([sums[c][1:n + 1] for c in (0, 1)]) / counts[:, None]
    covariances = np.zeros((2, n, n))
    for c in (0, 1):
        for (i, j), total in zip(pairs, sums[c][n + 1:]):
            covariances[c, i, j] = covariances[c, j, i] = total / counts[c] - means[c, i] * means[c, j]
    return QuadraticDiscriminant(counts, means, covariances, shrinkage)


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    threshold: float = 0.7
) -> DataFrame:
    """``(id, held_out, score, predicted)`` per row of ``docs``; the score is the chance of label 1.

    Only labels of rows that are not held out are used. If one of the two labels is missing among
    them, every score is 0.5. Null and empty texts are scored like any other.
    """
    statistics = stored(document_statistics(docs, id_col, text_col), "statistics")
    marks = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
    model = fit_discriminant(statistics.filter(~held_out("id")).join(marks, "id"), "label")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([c.to_numpy() for c in batch.columns[1:]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], ["id", "score"])

    scored = statistics.select("id", F.lit(0.5).alias("score")) if model is None else statistics.mapInArrow(score, "id long, score double")
    return scored.select("id", held_out("id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    ).withColumnRenamed("id", "doc_id")
