"""Stretches of text that repeat with a fixed period of words, and texts with the repeats taken out.

A run is a longest stretch in which words one period apart are the same. Suffixes of a text are
sorted, and neighbours in that order are joined into classes by descending length of their common
prefix, as Kruskal's algorithm joins trees. A class keeps its positions in order. When two positions
become neighbours within a class and lie no further apart than their common prefix is long, they
mark a repeat: where the word before does not repeat as well, a run starts there. Since every
position with a longer common prefix was joined before, the distance is the smallest period.

Only suffixes that share a prefix of some length with another one can start a run that is long
enough, so texts without such suffixes end after one pass of rolling hashes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureforge.llm.storage import returning_memory

RUN = "struct<start:bigint,length:bigint,period:bigint>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _repeated_prefixes(words: np.ndarray, owner: np.ndarray, texts: int, length: int) -> np.ndarray:
    """Which texts may hold two suffixes with a common prefix of ``length`` words.

    Rolling hashes may name a text too many, never one too few.
    """
    codes = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    done = 1
    while done < length:
        step = min(done, length - done)
        mixed = codes ^ (codes >> np.uint64(29))
        codes = mixed[:-step] * np.uint64(0xBF58476D1CE4E5B9) + codes[step:]
        done += step
    if len(codes) < 2:
        return np.zeros(texts, bool)
    inside = owner[:len(codes)] == owner[length - 1:]
    # The upper bits hold the text, so equal keys lie in one text.
    bits = np.uint64(max(texts - 1, 1).bit_length())
    keys = np.sort((owner[:len(codes)][inside].astype(np.uint64) << (np.uint64(64) - bits)) | (codes[inside] >> bits))
    return np.bincount((keys[1:][keys[1:] == keys[:-1]] >> (np.uint64(64) - bits)).astype(np.int64), minlength=texts) > 0


def _neighbouring_suffixes(words: np.ndarray, owner: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order, with the length of their common prefix where it is ``least`` or more.

    Several texts are sorted at once by prefix doubling; suffixes of different texts share nothing.
    """
    n = len(words)
    ranks = [np.unique(owner * (int(words.max()) + 1) + words, return_inverse=True)[1] + 1]
    step = 1
    while ranks[-1].max() < n:
        later = np.zeros(n, np.int64)
        later[:n - step] = ranks[-1][step:]
        ranks.append(np.unique(ranks[-1] * (n + 1) + later, return_inverse=True)[1] + 1)
        step *= 2
    order = np.empty(n, np.int64)
    order[ranks[-1] - 1] = np.arange(n)
    first, second = order[:-1], order[1:]
    common, i, j = np.zeros(n - 1, np.int64), first.copy(), second.copy()
    for level in range(len(ranks) - 1, -1, -1):
        # The end of all texts is reached by one of the two at most, and equals nothing.
        rank = np.append(ranks[level], 0)
        same = rank[i] == rank[j]
        for position in (common, i, j):
            position[same] += 1 << level
    near = common >= least
    return first[near], second[near], common[near]


def _new_neighbours(large: list[int], small: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs of positions, one from each ordered list, that lie next to each other once both are one."""
    for at, position in enumerate(small):
        place = bisect_left(large, position)
        if place and (at == 0 or small[at - 1] < large[place - 1]):
            yield large[place - 1], position
        if place < len(large) and (at + 1 == len(small) or large[place] < small[at + 1]):
            yield position, large[place]


def find_runs(words: np.ndarray, owner: np.ndarray, least_length: int = 24, least_repeats: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, with starts counted over all texts together.

    ``least_repeats`` is at least 3: below that, a neighbour in between could hide a run.
    """
    # A run of length n and period q shares n - q words with itself one period on.
    least = least_length - least_length // least_repeats
    if len(words) < 2:
        return []
    first, second, common = _neighbouring_suffixes(words, owner, least)
    order = np.argsort(-common, kind="stable")
    classes: dict[int, list[int]] = {}
    runs = []
    for a, b, shared in zip(first[order].tolist(), second[order].tolist(), common[order].tolist()):
        large, small = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        for start, later in _new_neighbours(large, small):
            period = later - start
            length = period + shared
            if length >= least_length and length >= least_repeats * period and not (
                    start and owner[start - 1] == owner[start] and words[start - 1] == words[later - 1]):
                runs.append((start, length, period))
        for position in small:
            classes[position] = large
        if len(small) == 1:
            insort(large, small[0])
        else:
            large.extend(small)
            large.sort()
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _described(texts: list[list[bytes]], least_length: int, least_repeats: int) -> Iterator[tuple[list, tuple | None, bytes]]:
    """Runs, the strongest run and the text without repeats, for each text given as its words."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts])
    words = np.fromiter((n for t in texts for n in map(numbers.setdefault, t, count(len(numbers)))), np.int64, sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    repeating = _repeated_prefixes(words, owner, len(texts), least_length - least_length // least_repeats)
    chosen = repeating[owner]
    runs: dict[int, list] = {}
    places = np.flatnonzero(chosen)
    firsts = np.cumsum(sizes) - sizes
    for start, length, period in find_runs(words[chosen], owner[chosen], least_length, least_repeats):
        text = int(owner[places[start]])
        runs.setdefault(text, []).append((int(places[start] - firsts[text]), length, period))
    for number, text in enumerate(texts):
        strongest = None
        kept = np.ones(len(text), bool) if number in runs else None
        for run in runs.get(number, []):
            start, length, period = run
            kept[start + period:start + length] = False
            if strongest is None or length * strongest[2] > strongest[1] * period:
                strongest = run
        yield runs.get(number, []), strongest, b" ".join(text if kept is None else compress(text, kept.tolist()))


def periodic_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 24, least_repeats: int = 3,
    words_per_block: int = 1 << 18
) -> DataFrame:
    """``(id, runs, strongest, collapsed)`` per row of ``docs``.

    A run is ``(start, length, period)`` in words, which white space parts; it has ``least_length``
    words and ``least_repeats`` periods or more. Runs are ordered by start, then period. The strongest
    has the most periods, the first of several. ``collapsed`` is the text without the words that a run
    repeats, joined by single spaces. A null text counts as empty, and has no runs.
    """
    if least_repeats < 3:
        raise ValueError("runs need three periods or more")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for i, text in enumerate(batch.column(1)):
                ids.append(i)
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= words_per_block or i + 1 == batch.num_rows:
                    runs, strongest, collapsed = zip(*_described(texts, least_length, least_repeats))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(ids[0], len(ids)), pa.array(runs, pa.list_(RUN_TYPE)),
                        pa.array(strongest, RUN_TYPE), pa.array(collapsed, pa.binary()).cast(pa.string())],
                        ["id", "runs", "strongest", "collapsed"])
                    ids, texts, held = [], [], 0

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary")).mapInArrow(
        returning_memory(describe), f"id long, runs array<{RUN}>, strongest {RUN}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per text of ``periodic_runs`` that is small enough to compare: counts, the strongest run, checksums.

    ``runs_sha256`` covers a line ``start,length,period`` for every run, ``collapsed_sha256`` the text without repeats.
    """
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return found.select(
        "id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
