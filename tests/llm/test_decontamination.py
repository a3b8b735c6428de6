"""Benchmark passages against a search of all passages, on texts built for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from featureforge.llm.decontamination import benchmark_leaks, closest_passages, edit_distances, edited_copies


def word_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_distances_match_the_textbook_table():
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 4, (2, 200, 9))
    assert edit_distances(left, right).tolist() == [word_distance(a, b) for a, b in zip(left.tolist(), right.tolist())]


def passage_distance(item: list, text: list) -> int:
    """Smallest edit distance of the item to any passage of the text."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_closest_passages_match_all_passages():
    rng = np.random.default_rng(5)
    item, texts = rng.integers(0, 4, 6), rng.integers(0, 4, (150, 11))
    for text, distance, start, length in zip(texts.tolist(), *(x.tolist() for x in closest_passages(item, texts))):
        every = {(a, b): word_distance(item.tolist(), text[a:b]) for a in range(12) for b in range(a, 12)}
        assert distance == min(every.values()) == every[start, start + length] == passage_distance(item.tolist(), text)
        assert start == min(a for (a, _), d in every.items() if d == distance)


def test_copies_with_dropped_or_added_words_are_found(spark):
    rng = random.Random(6)
    foreign = lambda n: [f"x{rng.randrange(10**9)}" for _ in range(n)]
    item = [f"w{i}" for i in range(40)]
    docs = [item[:17] + item[18:], item[1:], item[:-1]]
    for i in range(240):
        copy = list(item)
        for _ in range(rng.randint(5, 8)):
            if i % 2:
                copy.pop(rng.randrange(len(copy)))
            else:
                copy.insert(rng.randrange(1, len(copy)), foreign(1)[0])
        docs.append(copy if i % 3 == 0 else foreign(30) + copy + foreign(30))
    too_far = [item[:31], foreign(50) + item[:15] + foreign(9) + item[15:] + foreign(50)]
    found = {r["id"]: r for r in benchmark_leaks(
        spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs + too_far)], "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()}
    assert {0, 1, 2} <= set(found) <= set(range(len(docs)))
    for part in (0, 1):
        assert sum(i % 2 == part for i in found) >= 0.95 * len(docs) / 2
    for i, r in found.items():
        distance = word_distance(item, docs[i][r["first_word"]:r["first_word"] + r["words"]])
        assert distance == passage_distance(item, docs[i]) and abs(r["similarity"] - (1 - distance / 40)) < 1e-9


def test_leaks_match_a_search_of_all_passages(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 6))) for _ in range(400)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    items = [(i, " ".join(text(n))) for i, n in enumerate([1, 2, 4, 5, 8, 12, 20, 20, 33, 50, 70])]
    items += [(20, None), (21, "... !"), (None, " ".join(text(15))), (22, items[6][1])]
    docs = [(0, None), (1, ""), (2, "?!"), (3, " ".join(["same"] * 5000))]
    for i in range(4, 150):
        parts = text(rng.randint(0, 120))
        item = re.findall(r"\w+", rng.choice(items)[1] or "")
        for _ in range(rng.randint(0, 1 + len(item) // 4)):
            if item:
                item[rng.randrange(len(item))] = rng.choice(words)
        at = rng.randint(0, len(parts))
        docs.append((i, ", ".join(parts[:at] + [w.upper() for w in item] + parts[at:])))
    found = {(r["id"], r["item_id"]): r for r in benchmark_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
        items_per_pass=6).collect()}
    expected = {}
    for d, t in docs:
        doc = re.findall(r"\w+", (t or "").lower())
        for i, item in items:
            item = re.findall(r"\w+", (item or "").lower())
            n = len(item)
            near = passage_distance(item, doc) if n and d != 3 else n + 1
            if near <= int(0.2 * n + 1e-9):
                expected[d, i] = near
    assert set(found) <= set(expected)
    exact = {k for k, distance in expected.items() if distance == 0}
    assert exact <= set(found)
    assert len(found) >= 0.95 * len(expected) and len(expected) > len(exact) > 20
    for key, row in found.items():
        assert row["similarity"] >= 0.8 - 1e-9


def test_edited_copies_are_found_at_the_target_recall(spark):
    rng = np.random.default_rng(3)
    item = rng.integers(1, 1 << 40, (1, 40)).astype(np.uint64)
    copies, _ = edited_copies(item, 8, 300, seed=9)
    docs = spark.createDataFrame([(i, " ".join(f"w{w}" for w in c)) for i, c in enumerate(copies.tolist())], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(f"w{w}" for w in item[0].tolist()))], "item_id long, text string")
    assert benchmark_leaks(docs, bench).count() >= 0.95 * len(copies)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert benchmark_leaks(docs.limit(0), items).collect() == []
    assert benchmark_leaks(docs, items.limit(0)).collect() == []
    assert benchmark_leaks(docs, items).first().asDict() == dict(id=1, item_id=1, similarity=1.0, first_word=0, words=3)
