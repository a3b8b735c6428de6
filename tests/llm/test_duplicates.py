"""Exact and near duplicates against brute-force versions on texts built for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from featureforge.llm.exact_duplicates import exact_duplicates
from featureforge.llm.graph import connected_components
from featureforge.llm.near_duplicates import VantageTree, bit_blocks, linking_forest, majority_bits, near_duplicate_components

SPACE = "[\x20\x09-\x0D]+"


def made_up_texts(seed: int, n: int = 120) -> list[str | None]:
    """Random words with copies, near copies, white-space variants and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdéñß", k=rng.randint(1, 7))) for _ in range(60)]
    texts: list[str | None] = [None, "", " ", "\t\n", "A b  C", "a B\tc", "one", "One", " ", "x" * 9000, "x" * 9001]
    for _ in range(n):
        base = [rng.choice(words) for _ in range(rng.randint(1, 300))]
        texts.append(" ".join(base))
        if rng.random() < 0.5:
            texts.append("\n\n".join(base))
            base[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
    return texts


def roots(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_exact_duplicates_match_grouping_by_text(spark, digest_bits):
    texts = made_up_texts(1)
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    found = {r["id"]: r for r in exact_duplicates(docs, mean_chunk_bytes=64, digest_bits=digest_bits).collect()}
    groups: dict[str, list[int]] = {}
    for i, t, _ in rows:
        groups.setdefault(re.sub(SPACE, " ", t or ""), []).append(i)
    assert len(found) == len(rows)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (min(ids), len(ids), i == min(ids))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    found = sorted(((r["id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect()), key=str)
    assert found == [(0, 1, 3, False), (0, None, 1, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert exact_duplicates(docs.limit(0)).collect() == []


def brute_fingerprint(text: str | None, width: int) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + width]).encode(), 42) for i in range(max(1, len(words) - width + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("blocks, shard_rows", [(None, 2048), (1, 16), (2, 16), (5, 8)])
def test_near_duplicates_match_all_pairs(spark, blocks, shard_rows):
    texts = made_up_texts(3)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    found = near_duplicate_components(docs, blocks=blocks, shard_rows=shard_rows).collect()
    prints = [brute_fingerprint(t, 4) for t in texts]
    assert {r["id"]: r["fingerprint"] % 2**64 for r in found} == dict(enumerate(prints))
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert {r["id"]: r["component_id"] for r in found} == roots(near, range(len(prints)))


def test_near_duplicates_of_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "lone text"), (None, "a b"), (7, "a b"), (9, "A B")], "doc_id long, text string")
    found = sorted((r["id"] or 0, r["component_id"]) for r in near_duplicate_components(docs).collect() if r["component_id"])
    assert found == [(0, 7), (7, 7), (9, 7)]
    assert near_duplicate_components(docs.limit(0)).collect() == []


def test_majority_of_long_groups():
    rng = np.random.default_rng(4)
    counts = np.array([1, 2, 255, 256, 1000, 3])
    hashes = rng.integers(0, 1 << 63, counts.sum(), dtype=np.uint64)
    expected, at = [], 0
    for n in counts:
        group = [int(h) for h in hashes[at:at + n]]
        expected.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in group) > n))
        at += n
    assert majority_bits(hashes, counts).tolist() == expected


@pytest.mark.parametrize("blocks", [1, 2, 5])
def test_close_fingerprints_meet_in_some_shard(blocks):
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    close = values.copy()
    for _ in range(4):
        close ^= np.uint64(1) << rng.integers(0, 64, len(values), dtype=np.uint64)
    both = np.concatenate([values, close])
    met = np.zeros(len(values), bool)
    for mask in bit_blocks(blocks):
        tree = VantageTree(both[::7], mask, 20)
        assert tree.shards > 4
        rows, shards = tree.visits(both, 4 // blocks)
        seen = set(zip(rows.tolist(), shards.tolist()))
        met |= [any((i, s) in seen and (i + len(values), s) in seen for s in range(tree.shards)) for i in range(len(values))]
    assert met.all()


def test_forest_of_a_dense_group_has_one_pair_per_row():
    values = np.array([0, *(1 << b for b in range(60))], np.uint64)
    ends, parents = linking_forest(values, 4)
    assert len(ends) == len(values) - 1
    assert set(roots(zip(ends.tolist(), parents.tolist()), range(len(values))).values()) == {0}


def test_components_of_a_long_chain(spark):
    nodes = list(range(300))
    random.Random(6).shuffle(nodes)
    links = [*zip(nodes, nodes[1:]), (1000, 1001), (5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000}
