"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a key, and a shard is a range of keys. The borders come from exact counts: each
round measures the bytes in equal cells of the key ranges that still hold a border, keeps the cell
in which the wanted total is reached, and stops when a border meets the tolerance. Only these counts
reach the driver. Then the rows move once. Everything runs on built-in functions.

The key starts with a hash of the text and ends with a hash of the id. Equal texts are neighbours
and share a shard, unless a group is so large that shards of equal size must cut it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.llm.storage import stored

#: Bits of the key, and its low bits that tell equal texts apart.
KEY_BITS, ID_BITS = 62, 24
CELL_BITS = 8


def interval_of(key: str, borders: Sequence[int]) -> Column:
    """Number of borders at or below the key, as a binary search in nested conditions."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(key) < F.lit(borders[middle]), search(low, middle)).otherwise(search(middle + 1, high))
    return search(0, len(borders))


def find_borders(rows: DataFrame, weight: str, parts: int, tolerance: float) -> list[int]:
    """Keys that cut the rows into ``parts`` ranges of near-equal total ``weight``.

    A border off by more than ``tolerance`` of a range's weight is searched for within a group of
    equal texts too; a single row is never cut.
    """
    total = rows.agg(F.sum(weight)).first()[0] or 0
    borders: list[int] = []
    #: (first key, key bits, weight below) of each range in search, with the totals wanted in it.
    searched = {(0, KEY_BITS, 0): [total * i / parts for i in range(1, parts)]} if total else {}
    while searched:
        ranges = sorted(searched)
        edges = sorted({edge for low, bits, _ in ranges for edge in (low, low + (1 << bits))})
        numbers = {edges.index(low) + 1: (low, bits, below) for low, bits, below in ranges}
        bits = ranges[0][1]
        cell_bits = max(bits - CELL_BITS, ID_BITS if bits > ID_BITS else 0)
        cells = (
            rows.withColumn("range", interval_of("key", edges)).filter(F.col("range").isin(list(numbers)))
            .groupBy("range", F.shiftrightunsigned("key", cell_bits).alias("cell"))
            .agg(F.sum(weight), F.count(F.lit(1))).collect())
        by_range: dict[int, list] = {}
        for number, cell, size, count in sorted(cells):
            by_range.setdefault(number, []).append((cell << cell_bits, size, count))
        found: dict[tuple[int, int, int], list[float]] = {}
        for number, place in numbers.items():
            below, at = place[2], iter(by_range.get(number, []))
            low = size = count = 0
            for wanted in searched[place]:
                while below + size <= wanted and (cell := next(at, None)):
                    below, (low, size, count) = below + size, cell
                nearest = min((wanted - below, low), (below + size - wanted, low + (1 << cell_bits)))
                if count == 1 or cell_bits == 0 or cell_bits <= ID_BITS and nearest[0] <= tolerance * total / parts:
                    borders.append(nearest[1])
                else:
                    found.setdefault((low, cell_bits, below), []).append(wanted)
        searched = found
    return sorted(borders)


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: Sequence[str] = (),
    tolerance: float = 0.005,
    most_ranges: int = 1024,
) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` per row, and the columns ``carried`` along.

    ``size`` is the number of UTF-8 bytes plus one (null: one), ``slot`` the place within the shard
    in key order, without gaps. Shards differ by about ``tolerance`` at most, or by one row where
    single texts are larger than that. Rows that repeat an id and a text are placed like others.
    """
    text = F.col(text_col).cast("string")
    named = docs.select(
        F.col(id_col).cast("long").alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        (F.shiftleft(F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(1 << (KEY_BITS - ID_BITS))), ID_BITS)
         + F.pmod(F.xxhash64(id_col), F.lit(1 << ID_BITS))).alias("key"),
        *[F.col(c).alias(f"carried_{n}") for n, c in enumerate(carried)])
    keyed = stored(named.select("id", "size", "text_crc32", "key"), "shard-keys")
    borders = find_borders(keyed, "size", shards, tolerance)
    # Each shard is ordered in several tasks; these ranges hold near-equal numbers of rows.
    ranges = max(1, min(most_ranges, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    edges = sorted({*borders, *find_borders(keyed.withColumn("row", F.lit(1)), "row", ranges, 0.2)})
    placed = (named if carried else keyed).withColumn("range", interval_of("key", edges)).withColumn("shard", interval_of("key", borders))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.withColumn("range", interval_of("key", edges)).withColumn("shard", interval_of("key", borders))
        .groupBy("shard", "range").agg(F.count(F.lit(1)).alias("rows"))
        .select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    # One row per range, of which there are at most most_ranges + shards.
    order = F.row_number().over(Window.partitionBy("range").orderBy("key", "id"))
    return placed.withColumn("nth", order).join(F.broadcast(starts), "range").select(
        "id", "size", "text_crc32", "shard", (F.col("first") + F.col("nth") - 1).alias("slot"),
        *[F.col(f"carried_{n}").alias(c) for n, c in enumerate(carried)])


def run_shard_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_by_bytes(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
