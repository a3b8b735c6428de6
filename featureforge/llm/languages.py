"""Language identification by a small convolutional network over bytes.

Texts are read as windows of fixed length. Filters of several widths slide over the bytes of a
window; each filter's largest response goes into a softmax over the languages. The input is one-hot,
so a filter of width ``w`` is ``w`` tables with one weight per byte value and a response is a sum of
look-ups. The network is trained with numpy on a bounded sample of labelled windows; prediction
covers the windows of the whole text and averages their probabilities by length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.llm.learning import held_out
from featureforge.llm.storage import returning_memory
from featureforge.llm.text_blocks import byte_blocks

UNDETERMINED = "und"
WINDOW = 256


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte windows of a block of texts (short ones end in zeros), their text and their length."""
    lengths = np.diff(offsets)
    count = np.maximum(-(-lengths // WINDOW), 1)
    text = np.repeat(np.arange(len(lengths)), count)
    start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    used = np.minimum(offsets[text + 1] - start, WINDOW)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    return np.where(np.arange(WINDOW) < used[:, None], padded[start[:, None] + np.arange(WINDOW)], 0), text, used


class ByteNetwork:
    """Filters of several widths, max pooling over the window, and a softmax layer."""

    def __init__(self, classes: int, filters: int = 16, widths: tuple[int, ...] = (2, 3, 4), seed: int = 1):
        rng = np.random.default_rng(seed)
        self.widths = widths
        self.tables = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in widths]
        self.dense = rng.normal(0, 0.1, (filters * len(widths), classes)).astype(np.float32)
        self.bias = np.zeros(classes, np.float32)

    def pooled(self, batch: np.ndarray, with_places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's largest response, not below zero, and where it stands."""
        best, places = [], []
        for width, table in zip(self.widths, self.tables):
            steps = batch.shape[1] - width + 1
            response = table[0][batch[:, :steps]]
            for k in range(1, width):
                response += table[k][batch[:, k:k + steps]]
            best.append(response.max(axis=1))
            if with_places:
                places.append(response.argmax(axis=1))
        return np.maximum(np.hstack(best), 0), places

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.dense + self.bias
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True)

    def predict(self, batch: np.ndarray) -> np.ndarray:
        return np.concatenate([self.probabilities(self.pooled(batch[i:i + 256])[0]) for i in range(0, len(batch), 256)])

    def fit(self, data: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 2) -> None:
        """Adam on the cross-entropy; a pooled response passes its gradient to the bytes it came from."""
        rng = np.random.default_rng(seed)
        weights = [*self.tables, self.dense, self.bias]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        filters = self.tables[0].shape[2]
        for _ in range(epochs):
            order = rng.permutation(len(data))
            for at in range(0, len(order), 128):
                rows = order[at:at + 128]
                batch = data[rows]
                pooled, places = self.pooled(batch, with_places=True)
                error = self.probabilities(pooled)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.dense.T) * (pooled > 0)
                gradients = []
                for number, (width, where) in enumerate(zip(self.widths, places)):
                    part = back[:, number * filters:(number + 1) * filters]
                    table = np.empty((width, 256, filters), np.float32)
                    for k in range(width):
                        cell = batch[np.arange(len(rows))[:, None], where + k].astype(np.int64) * filters + np.arange(filters)
                        table[k] = np.bincount(cell.ravel(), part.ravel(), 256 * filters).reshape(256, filters)
                    gradients.append(table)
                gradients += [pooled.T @ error, error.sum(axis=0)]
                step += 1
                for w, g, m, s in zip(weights, gradients, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def train_network(
    docs: DataFrame, text_col: str, label_col: str, rows_per_language: int = 2000, seed: int = 3
) -> tuple[ByteNetwork, list[str]] | None:
    """Fit a network on up to ``rows_per_language`` different texts of each language, a window from each.

    The texts with the smallest hashes are taken, however often each occurs, so every labelled language
    is learned. The place of the window is chosen by hash too. Half of the windows are shortened, so
    that short texts are known too. Without any labelled text there is no network.
    """
    known = docs.filter(F.col(label_col).isNotNull() & (F.length(text_col) > 0))
    chance = F.pmod(F.xxhash64(text_col, F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    counts = {r[0]: r[1] for r in known.select(label_col, chance.alias("chance")).distinct().groupBy(label_col).count().collect()}
    if not counts:
        return None
    # Ten standard deviations more than needed, so that the smallest hashes are all below the share.
    enough = rows_per_language + 10 * rows_per_language**0.5
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col(label_col) == language, F.lit(min(1.0, enough / count))).otherwise(share)
    place = F.pmod(F.xxhash64(text_col), F.greatest(F.length(text_col) - WINDOW // 2, F.lit(1))).cast("int") + 1
    part = F.substring(text_col, place, F.lit(WINDOW))
    near = known.filter(chance < share).select(chance.alias("chance"), F.col(label_col), part.alias("part")).distinct().collect()
    taken, sample = dict.fromkeys(counts, 0), []
    for _, language, text in sorted(near):
        if taken[language] < rows_per_language:
            taken[language] += 1
            sample.append((language, text))
    languages = sorted(counts)
    rng = np.random.default_rng(seed)
    data = np.zeros((len(sample), WINDOW), np.uint8)
    for row, (_, part) in zip(data, sample):
        raw = np.frombuffer(part.encode()[:WINDOW if rng.random() < 0.5 else int(rng.integers(16, WINDOW))], np.uint8)
        row[:len(raw)] = raw
    network = ByteNetwork(len(languages), seed=seed)
    network.fit(data, np.array([languages.index(r[0]) for r in sample]), epochs=max(12, min(200, 40000 // len(sample))))
    return network, languages


def identify_languages(
    docs: DataFrame, network: ByteNetwork, languages: list[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, lang_pred, score)`` per row; the score is the mean probability of the language.

    A null text, or one without any letter, is ``und`` with score 1.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNDETERMINED], object)
        for batch in batches:
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in byte_blocks(batch.column(1), 1 << 20):
                parts, text, used = windows(data, offsets)
                weight = np.maximum(used, 1) / np.bincount(text, np.maximum(used, 1))[text]
                weighted = network.predict(parts) * weight[:, None]
                mean = np.add.reduceat(weighted, np.searchsorted(text, np.arange(end - first)))
                best, ok = mean.argmax(axis=1), lettered[first:end]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first), pa.array(names[np.where(ok, best, len(languages))], pa.string()),
                    pa.array(np.where(ok, np.minimum(mean.max(axis=1), 1.0), 1.0), pa.float64())], ["id", "lang_pred", "score"])

    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered")).mapInArrow(
        returning_memory(predict), "id long, lang_pred string, score double")


def learn_and_identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """Train on the labelled rows that are not held out and identify every row.

    Returns ``(id, held_out, lang_pred, score)``. Without labelled rows every text is ``und`` with
    score 0.
    """
    trained = train_network(docs.filter(~held_out(id_col)), text_col, label_col)
    if trained is None:
        return docs.select(F.col(id_col).cast("long").alias("id"), held_out(id_col).alias("held_out"),
                           F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return identify_languages(docs, *trained, id_col, text_col).select("id", held_out("id").alias("held_out"), "lang_pred", "score")


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return learn_and_identify(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
