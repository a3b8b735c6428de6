"""Shards: equal sizes, gapless slots and whole groups, on rows built for the tests."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from featureforge.llm.sharding import shard_by_bytes


def check(rows: list[tuple], found: list, shards: int, slack: float) -> dict[int, list]:
    assert sorted((str(r["id"]), r["size"], r["text_crc32"]) for r in found) == sorted(
        (str(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r["shard"]].append(r)
    assert set(by_shard) <= set(range(shards))
    mean = sum(r["size"] for r in found) / shards
    for members in by_shard.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - mean) <= slack
    return by_shard


@pytest.mark.parametrize("hot", [0, 3000])
def test_shards_are_near_equal_and_keep_groups(spark, hot):
    rng = random.Random(1)
    texts = ["é" * rng.randint(0, 400) for _ in range(3000)] + ["one text of a third of the rows"] * hot + [None] * 50
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = shard_by_bytes(docs, shards=8).collect()
    by_shard = check(rows, found, 8, 1300)
    if not hot:
        texts_in = defaultdict(set)
        for shard, members in by_shard.items():
            for r in members:
                texts_in[texts[r["id"]]].add(shard)
        assert sum(len(s) > 1 for s in texts_in.values()) <= 7


def test_odd_rows_and_carried_columns(spark):
    rows = [(1, "same"), (1, "same"), (None, "x"), (4, None), (5, "y" * 100000)]
    docs = spark.createDataFrame([(*r, n) for n, r in enumerate(rows)], "doc_id long, text string, shard int")
    check(rows, shard_by_bytes(docs, shards=4).collect(), 4, 100020)
    carried = shard_by_bytes(docs.withColumnRenamed("shard", "size"), shards=4, carried=["text"]).collect()
    assert sorted(str(r["text"]) for r in carried) == sorted(str(t) for _, t in rows)
    assert shard_by_bytes(docs.limit(0)).collect() == []
    assert [r["shard"] for r in shard_by_bytes(docs.limit(1), shards=1).collect()] == [0]
