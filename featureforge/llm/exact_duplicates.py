"""Exact duplicates through content-defined chunk recipes.

A text is cut where a rolling hash of its last bytes hits a pattern, so equal passages are cut
alike wherever they stand. Chunks with equal 64-bit digests are compared byte by byte once, in a
grouping that drops repeated chunks before the shuffle; digests that stand for several chunks get a
variant number. From then on a text is its recipe, the ordered list of chunk identifiers, and equal
recipes mean equal texts. Long documents are thus never shuffled to be compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.llm.storage import returning_memory, stored
from featureforge.llm.text_blocks import byte_blocks, single_spaced

#: Random value of each byte for the rolling hash.
GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray, offsets: np.ndarray, mean_bytes: int, most_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """End byte of every chunk of a block of texts, and each text's range of chunks.

    A chunk ends where the hash of the last 32 bytes falls below a limit, at the end of the text,
    and after ``most_bytes`` without such a place. The hash of a text's first bytes ignores the text
    before it, so a cut depends on the text alone. An empty text has no chunk.
    """
    rolled = GEAR[data]
    width = 1
    while width < 32:
        shifted = np.zeros_like(rolled)
        shifted[width:] = rolled[:-width] << np.uint32(width)
        rolled = rolled + shifted
        width *= 2
    cut = rolled < np.uint32((1 << 32) // mean_bytes)
    filled = np.diff(offsets) > 0
    for start, end in zip(offsets[:-1][filled].tolist(), offsets[1:][filled].tolist()):
        cut[start:min(start + 31, end)] = False
    cut[offsets[1:][filled] - 1] = True
    ends = np.flatnonzero(cut) + 1
    starts = np.concatenate([[0], ends[:-1]])
    parts = -(-(ends - starts) // most_bytes)
    if len(parts) and parts.max() > 1:
        first = np.cumsum(parts) - parts
        step = np.arange(parts.sum()) - np.repeat(first, parts) + 1
        ends = np.minimum(np.repeat(starts, parts) + step * most_bytes, np.repeat(ends, parts))
    return ends, np.searchsorted(ends, offsets, side="right")


def _chunks(docs: DataFrame, id_col: str, text_col: str, mean_bytes: int, digest_bits: int, with_bytes: bool) -> DataFrame:
    """Per row its id, text digest and recipe; or, ``with_bytes``, per chunk its digest and bytes."""
    schema = "digest long, chunk binary, id long, position int" if with_bytes else \
        "id long, text_sha256 string, recipe array<long>"
    keep = (1 << digest_bits) - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in byte_blocks(batch.column(1)):
                data, offsets = single_spaced(data, offsets)
                ends, chunk_range = chunk_ends(data, offsets, mean_bytes, 32 * mean_bytes)
                raw = memoryview(data.tobytes())
                pieces = [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
                digests = np.array([xxhash.xxh3_64_intdigest(piece) & keep for piece in pieces], np.uint64).view(np.int64)
                ids = batch.column(0).slice(first, end - first)
                if with_bytes:
                    owner = np.repeat(np.arange(end - first), np.diff(chunk_range))
                    place = np.arange(len(ends)) - chunk_range[owner]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(digests), pa.array(pieces, pa.binary()), ids.take(pa.array(owner)),
                         pa.array(place.astype(np.int32))], ["digest", "chunk", "id", "position"])
                    continue
                bounds = offsets.tolist()
                shas = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])]
                recipes = pa.ListArray.from_arrays(pa.array(chunk_range.astype(np.int32)), pa.array(digests))
                yield pa.RecordBatch.from_arrays([ids, pa.array(shas), recipes], ["id", "text_sha256", "recipe"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(returning_memory(cut), schema)


def _with_variants(recipes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``variants``: empty, but for texts with a digest that stands for several chunks.

    For those it lists, chunk by chunk, which of the chunks with that digest is meant.
    """
    distinct = chunks.groupBy("digest", "chunk").agg(F.count(F.lit(1)).alias("copies"))
    shared = stored(distinct.groupBy("digest").agg(F.count(F.lit(1)).alias("chunks")).filter("chunks > 1").select("digest"),
                    "shared-digests")
    if shared.isEmpty():
        return recipes.withColumn("variants", F.array().cast("array<int>"))
    doubtful = stored(chunks.join(shared, "digest", "left_semi"), "doubtful-chunks")
    numbered = doubtful.select("digest", "chunk").distinct().withColumn(
        "variant", F.row_number().over(Window.partitionBy("digest").orderBy("chunk")))
    per_text = (
        doubtful.join(numbered, ["digest", "chunk"])
        .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("position", "variant"))).alias("list"))
        .select("id", F.transform("list", lambda x: x["variant"]).alias("variants"))
    )
    return recipes.join(per_text, "id", "left").withColumn("variants", F.coalesce("variants", F.array().cast("array<int>")))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mean_chunk_bytes: int = 2048, digest_bits: int = 64
) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` per row of ``docs``.

    Texts are equal if they are identical after each run of ASCII white space is replaced by one
    space; null counts as empty. The smallest id of a group stays. ``text_sha256`` is the digest of
    the text in that form. Rows that repeat an id with the same text are all marked alike. A row
    without an id is never kept beside one that has an id; a group without any id keeps none.
    ``digest_bits`` shortens the chunk digests, for tests of the byte comparison.
    """
    recipes = stored(_chunks(docs, id_col, text_col, mean_chunk_bytes, digest_bits, False), "recipes")
    exact = _with_variants(recipes, _chunks(docs, id_col, text_col, mean_chunk_bytes, digest_bits, True))
    groups = exact.groupBy("recipe", "variants").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return exact.join(groups, ["recipe", "variants"]).select(
        "id", "keep_id", "group_size", F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group, group size and kept row of every document's text."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
