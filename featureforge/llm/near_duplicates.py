"""SimHash near-duplicates, found through vantage-point trees over the fingerprints.

Every text becomes a 64-bit fingerprint: a bit is set if it is set in more than half of the hashes
of the text's word shingles. Texts whose fingerprints differ in at most ``max_bits`` bits are
linked, and linked texts form components.

Equal fingerprints collapse to one row first, so copies cost nothing further. The remaining
fingerprints are dealt to shards by vantage-point trees: an inner node holds a fingerprint and a
radius, and sends a row inside or outside by its Hamming distance. A row whose search ball reaches
over the radius (the triangle bound) visits both sides, so every close pair meets in some shard.

Over all 64 bits nearly every ball would reach over every radius, because distances between
unrelated fingerprints crowd around 32. The bits are therefore cut into ``blocks`` with a tree
each: two fingerprints within ``max_bits`` differ in at most ``max_bits // blocks`` bits of some
block, so that is the radius of the search in the trees. With one block more than ``max_bits`` it
is zero, and a row has exactly one shard per tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.llm.graph import connected_components
from featureforge.llm.storage import returning_memory, stored
from featureforge.llm.text_blocks import byte_blocks, single_spaced, word_bounds

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOW_BITS = np.uint64(0x0101010101010101)
HASH_SEED = 42


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per group of consecutive hashes, the bits set in more than half of them.

    ``counts`` are the group sizes, none of them zero. Eight bit counters are summed at once, one
    in each byte of a 64-bit word; runs of at most 255 hashes keep the bytes from overflowing.
    """
    runs = -(-counts // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    run_starts = np.repeat(np.cumsum(counts) - counts, runs) + within * 255
    result = np.zeros(len(counts), np.uint64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LOW_BITS, run_starts)
        for byte in range(8):
            ones = np.add.reduceat((sums >> np.uint64(8 * byte)) & np.uint64(255), first_run)
            result |= (2 * ones > counts.astype(np.uint64)).astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def simhash(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """Fingerprints of a block of texts; a text without words has fingerprint zero."""
    data, offsets = single_spaced(LOWER[data], offsets)
    starts, ends, word_range = word_bounds(data == 0x20, offsets)
    words = np.diff(word_range)
    shingles = np.where(words >= shingle_words, words - shingle_words + 1, np.minimum(words, 1))
    result = np.zeros(len(words), np.uint64)
    total = int(shingles.sum())
    if total == 0:
        return result
    first_word = np.repeat(word_range[:-1] - (np.cumsum(shingles) - shingles), shingles) + np.arange(total)
    last_word = np.minimum(first_word + shingle_words, np.repeat(word_range[1:], shingles)) - 1
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(raw[a:b], HASH_SEED) for a, b in zip(starts[first_word].tolist(), ends[last_word].tolist())),
        np.uint64, total)
    filled = shingles > 0
    result[filled] = majority_bits(hashes, shingles[filled])
    return result


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed 64-bit integer."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in byte_blocks(batch.column(1)):
                prints = simhash(data, offsets, shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        returning_memory(compute), "id long, fingerprint long")


class VantageTree:
    """Splits fingerprints into shards by their Hamming distance from chosen fingerprints.

    Built from a sample; only the bits of ``mask`` count. A node is ``(vantage, radius, inside,
    outside)``, a leaf the number of its shard.
    """

    def __init__(self, sample: np.ndarray, mask: int, shard_rows: float):
        self.mask, self.shards = np.uint64(mask), 0
        self.root = self._grow(sample & self.mask, max(shard_rows, 1.0))

    def _grow(self, values: np.ndarray, shard_rows: float):
        best = None
        if len(values) > shard_rows:
            for vantage in values[:: -(-len(values) // 8)]:
                distance = np.bitwise_count(values ^ vantage)
                for radius in {int(np.median(distance)), int(np.median(distance)) - 1}:
                    inside = int((distance <= radius).sum())
                    balance = min(inside, len(values) - inside)
                    if balance and (best is None or balance > best[0]):
                        best = balance, vantage, radius, distance <= radius
        if best is None:
            self.shards += 1
            return self.shards - 1
        _, vantage, radius, inside = best
        return vantage, radius, self._grow(values[inside], shard_rows), self._grow(values[~inside], shard_rows)

    def visits(self, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and shards of every visit: the shards that a ball of ``reach`` bits meets."""
        rows, shards, open_nodes = [], [], [(self.root, np.arange(len(values)))]
        values = values & self.mask
        while open_nodes:
            node, here = open_nodes.pop()
            if len(here) == 0:
                continue
            if not isinstance(node, tuple):
                rows.append(here)
                shards.append(np.full(len(here), node, np.int32))
                continue
            vantage, radius, inside, outside = node
            distance = np.bitwise_count(values[here] ^ vantage).astype(np.int16)
            open_nodes.append((inside, here[distance - reach <= radius]))
            open_nodes.append((outside, here[distance + reach > radius]))
        return np.concatenate(rows), np.concatenate(shards)


def linking_forest(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs within ``max_bits`` that connect all rows which such pairs connect.

    Rows are ordered by distance from one vantage fingerprint. The triangle bound leaves only a
    slice of rows to compare with, and a row once linked is not searched for again. So a dense
    group yields one pair per row instead of all its pairs.
    """
    distance = np.bitwise_count(values ^ values[0]).astype(np.int16)
    order = np.argsort(distance, kind="stable")
    values, distance = values[order], distance[order]
    low = np.searchsorted(distance, distance - max_bits, side="left").tolist()
    high = np.searchsorted(distance, distance + max_bits, side="right").tolist()
    free = np.ones(len(values), bool)
    ends, parents = [], []
    for root in range(len(values)):
        if not free[root]:
            continue
        free[root] = False
        reached = [root]
        while reached:
            row = reached.pop()
            a, b = low[row], high[row]
            near = np.flatnonzero((np.bitwise_count(values[a:b] ^ values[row]) <= max_bits) & free[a:b]) + a
            if len(near):
                free[near] = False
                ends.append(near)
                parents.append(np.full(len(near), row))
                reached.extend(near.tolist())
    if not ends:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return order[np.concatenate(ends)], order[np.concatenate(parents)]


def bit_blocks(blocks: int) -> list[int]:
    """Masks that cut 64 bits into ``blocks`` runs of nearly equal length."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _visits(trees: list[VantageTree], reach: int) -> Callable:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).to_numpy().view(np.uint64)
            for number, tree in enumerate(trees):
                rows, shards = tree.visits(values, reach)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                     pa.array(shards.astype(np.int64) * len(trees) + number)], ["node", "fingerprint", "shard"])
    return deal


def _sample(spark: SparkSession, distinct: DataFrame, rows: int, sample_rows: int) -> np.ndarray:
    """About ``sample_rows`` fingerprints, chosen by their hash."""
    share = min(1.0, sample_rows / max(rows, 1))
    chosen = distinct.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return np.array([r[0] for r in chosen.select("fingerprint").collect()], np.int64).view(np.uint64)


def fingerprint_links(
    distinct: DataFrame, max_bits: int = 4, blocks: int | None = None, shard_rows: int = 2048, sample_rows: int = 32768
) -> DataFrame:
    """Links ``(node, other)`` that connect all distinct fingerprints within ``max_bits`` bits.

    ``distinct`` holds one row ``(node, fingerprint)`` per fingerprint. The trees are grown on a
    sample of at most about ``sample_rows`` fingerprints; every fingerprint is searched. A shard
    that holds more than ``shard_rows`` rows is cut into tiles and every pair of tiles is one task
    group, so no task holds a whole dense shard.
    """
    spark = distinct.sparkSession
    blocks = blocks or min(max_bits + 1, 64)
    reach = max_bits // blocks
    rows = distinct.count()
    if rows < 2:
        return spark.createDataFrame([], "node long, other long")
    sample = _sample(spark, distinct, rows, sample_rows)
    trees = [VantageTree(sample, mask, len(sample) * shard_rows / rows) for mask in bit_blocks(blocks)]
    visits = distinct.mapInArrow(returning_memory(_visits(trees, reach)), "node long, fingerprint long, shard long")
    tiles = visits.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / (2 * shard_rows)).cast("int").alias("tiles"))
    # One row per shard, and the sample bounds the number of shards, so the table can be broadcast.
    tiled = visits.join(F.broadcast(tiles), "shard").withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint", F.lit("tile")), F.col("tiles")).cast("int"))
    other = F.when(F.col("tiles") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("tile")))
    paired = tiled.withColumn("with", F.explode(other)).select(
        "node", "fingerprint", "shard", F.least("tile", "with").alias("a"), F.greatest("tile", "with").alias("b"))

    def link(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        ends, parents = linking_forest(group["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"node": nodes[ends], "other": nodes[parents]})

    return paired.groupBy("shard", "a", "b").applyInArrow(link, "node long, other long")


def near_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    blocks: int | None = None,
    shard_rows: int = 2048,
) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``docs``.

    The component is the smallest id that can be reached over links, the row's own included; each
    of several rows with one id is judged by its own text. Null and empty texts have fingerprint zero and link
    like any other. A row without an id gets a null component unless its fingerprint belongs to a
    row that has one. Other columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(
        prints.filter("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("node")).select("node", "fingerprint"),
        "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct, max_bits, blocks, shard_rows), "node", "other")
    classes = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select("id", "fingerprint", "component_id")


def run_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = near_duplicate_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
