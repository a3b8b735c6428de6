"""Periodic runs against a search that tries every start and period, and on odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from featureforge.llm.periodic_runs import find_runs, periodic_runs, run_digests


def tried_runs(words: list, least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """Every start with every period, smallest period first; a stretch with a smaller period isn't counted again."""
    found = []
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(least_length, least_repeats * period) and not any(
                    words[start:end - smaller] == words[start + smaller:end] for smaller in range(1, period)):
                found.append((start, length, period))
            start = max(end - period + 1, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts(seed: int, count: int) -> list[list[str]]:
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        words = []
        while len(words) < rng.randrange(1, 120):
            piece = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 9))]
            words += (piece * rng.randrange(1, 12))[:rng.randrange(1, 60)]
        texts.append(words)
    return texts


@pytest.mark.parametrize("least_length,least_repeats", [(24, 3), (1, 3), (10, 4)])
def test_runs_equal_those_found_by_trying(least_length, least_repeats):
    texts = made_up_texts(least_length, 150)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    found = find_runs(np.array([ord(w) for t in texts for w in t]), owner, least_length, least_repeats)
    expected, first = [], 0
    for text in texts:
        expected += [(first + start, length, period) for start, length, period in tried_runs(text, least_length, least_repeats)]
        first += len(text)
    assert len(expected) > 50 and found == expected


def test_rows_of_a_table(spark):
    texts = [" ".join(t) for t in made_up_texts(5, 200)] + [None, "", " \n\t", "é é " * 30, "same " * 50000, "one two"]
    texts += texts[:20]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    found = {r["id"]: r for r in periodic_runs(docs, words_per_block=500).collect()}
    digests = {r["id"]: r for r in run_digests(periodic_runs(docs)).collect()}
    assert len(found) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = tried_runs(words, 24, 3) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        collapsed = b" ".join(w for at, w in enumerate(words) if at not in dropped)
        assert [tuple(r) for r in found[i]["runs"]] == runs and found[i]["collapsed"].encode() == collapsed
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(digests[i])[1:] == (
            len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed).hexdigest())
    assert periodic_runs(docs.limit(0)).collect() == []


def test_two_periods_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs(spark.range(1), "id", "id", least_repeats=2)
