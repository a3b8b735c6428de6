"""Benchmark passages inside documents, allowing for edits.

Texts are compared as sequences of lower-case words without punctuation. A document is contaminated
by a benchmark item of ``n`` words if some passage, of any length, lies within an edit distance of
``1 - similarity`` times ``n`` words of the item.

Edit distance has no cheap index, Hamming distance has one. The CGK embedding reads a window with a
random walk: at each step it writes down the current word, and a random function of the word and
the step decides whether to move on. Two sequences read with the same functions fall back into step
after an edit, so few edits become few differing places. Sampling places of the embedding gives
hash keys for locality-sensitive hashing; the number of repeats is raised until simulated copies of
the items with replaced, dropped and added words are found again at the target recall. Windows have
the length of the item, and go on with empty places where a document ends. Around each window that
shares a key with an item, the whole item is aligned with the text, up to ``k`` words further on
either side, and the closest passage counts. So a copy may be shorter or longer than the item.

Windows are embedded only where the q-gram lemma leaves room for a match: a passage within ``k``
edits of an item has at least ``n - q + 1 - k * q`` of its word q-grams, within ``n + k`` words. That
excludes no match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.llm.storage import returning_memory
from featureforge.llm.text_blocks import byte_blocks, word_bounds

OUTSIDE_WORDS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    values = np.full(n + 1, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WordHasher:
    """64-bit hashes of all words of a block, from running sums of a polynomial in the bytes."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(data):
            self.powers, self.inverses = _powers(BASE, len(data)), _powers(BASE_INVERSE, len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def grams(words: np.ndarray, q: int) -> np.ndarray:
    """Hash of the ``q`` words from each position on; the last ``q - 1`` positions are left out."""
    count = max(len(words) - q + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(q):
        total = total * BASE + words[i:i + count]
    return mixed(total)


def lower_words(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first_row, word hashes, each row's range of words)`` for blocks of texts."""
    for at in range(0, len(texts), 500):
        for first, _, data, offsets in byte_blocks(pc.utf8_lower(texts.slice(at, 500))):
            starts, ends, word_range = word_bounds(OUTSIDE_WORDS[data], offsets)
            yield at + first, hasher(data, starts, ends), word_range


def _aligned(left: np.ndarray, right: np.ndarray, best: np.ndarray, edit: int) -> np.ndarray:
    """Last row of the edit distance table of each pair of rows, from its first row and the cost of an edit."""
    width = np.arange(right.shape[1] + 1, dtype=best.dtype) * edit
    for i in range(left.shape[1]):
        step = np.empty_like(best)
        step[:, 0] = best[:, 0] + edit
        step[:, 1:] = np.minimum(best[:, :-1] + (left[:, i:i + 1] != right) * best.dtype.type(edit), best[:, 1:] + edit)
        best = np.minimum.accumulate(step - width, axis=1) + width
    return best


def edit_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Edit distance of each row of ``left`` to the same row of ``right``."""
    return _aligned(left, right, np.tile(np.arange(right.shape[1] + 1, dtype=np.int32), (len(left), 1)), 1)[:, -1]


def closest_passages(item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(distance, start, length)`` of the passage closest to ``item`` in each row of ``texts``.

    Of equally close passages the first counts, and of those the one nearest to the item's length.
    """
    # A cell holds the distance in its high bits and the start of the passage in its low ones.
    places = np.arange(texts.shape[1] + 1)
    cells = _aligned(np.broadcast_to(item, (len(texts), len(item))), texts, np.tile(places, (len(texts), 1)), 1 << 32)
    best = cells.min(axis=1)
    start = best & 0xFFFFFFFF
    lengths = places - start[:, None]
    end = np.where(cells == best[:, None], np.abs(lengths - len(item)), 1 << 32).argmin(axis=1)
    return best >> 32, start, end - start


def word_rows(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """``width`` words from each start on, with zeros from the matching end on."""
    places = starts[:, None] + np.arange(width)
    return np.where(places < ends[:, None], words[np.minimum(places, len(words) - 1)], np.uint64(0))


class WindowKeys:
    """Keys of word windows of one length: sampled places of repeated CGK embeddings."""

    def __init__(self, length: int, repeats: int, samples: int, seed: int):
        rng = np.random.default_rng([seed, length])
        self.length, self.repeats = length, repeats
        self.moves = rng.integers(0, 1 << 63, (3 * length, 4096), dtype=np.uint64)[:, :repeats] * np.uint64(2) + np.uint64(1)
        places = rng.integers(0, 2 * length, (4096, samples))[:repeats]
        self.sampled = [np.flatnonzero((places == step).any(axis=1)) for step in range(2 * length)]

    def __call__(self, windows: np.ndarray) -> np.ndarray:
        """One key per window and repeat."""
        count = len(windows)
        padded = np.hstack([windows, np.zeros((count, 1), np.uint64)])
        at = np.zeros((count, self.repeats), np.int64)
        rows = np.arange(count)[:, None]
        keys = np.zeros((count, self.repeats), np.uint64)
        for step, chosen in enumerate(self.sampled):
            word = padded[rows, at]
            if len(chosen):
                keys[:, chosen] = mixed(keys[:, chosen] * BASE + word[:, chosen] + np.uint64(step))
            at = np.minimum(at + ((word * self.moves[step]) >> np.uint64(63)).astype(np.int64), self.length)
        return keys


def edited_copies(items: np.ndarray, edits: int, copies: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random copies of word sequences at ``edits`` edits, and their rows.

    A word added or dropped also moves a word over the end, which makes it two edits.
    """
    rng = np.random.default_rng(seed)
    made, rows = [], []
    for row in np.tile(np.arange(len(items)), -(-copies // len(items)))[:copies]:
        words = items[row].tolist()
        left = edits
        while left > 0:
            place, kind, word = int(rng.integers(0, len(words))), rng.integers(0, 4), int(rng.integers(1, 1 << 62))
            if kind < 2 and left >= 2:
                words.insert(place if kind else len(words), word)
                words.pop(len(words) - 1 if kind else place)
                left -= 2
            else:
                words[place] = word
                left -= 1
        made.append(words)
        rows.append(row)
    return np.array(made, np.uint64), np.array(rows)


def resized_copies(items: np.ndarray, edits: int, copies: int, added: bool, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Item-sized windows at the start of copies with ``edits`` words dropped or added, and their rows.

    Other words follow a copy that has become shorter.
    """
    rng = np.random.default_rng(seed)
    rows = np.arange(copies) % len(items)
    n = items.shape[1]
    other = rng.integers(1, 1 << 62, (copies, edits), dtype=np.uint64)
    made = np.empty((copies, n), np.uint64)
    for copy, row, words in zip(made, rows, other):
        if added:
            copy[:] = np.insert(items[row], rng.integers(0, n, edits), words)[:n]
        else:
            copy[:] = np.concatenate([np.delete(items[row], rng.permutation(n)[:edits]), words])
    return made, rows


class ItemsOfLength:
    """The benchmark items of one word count, with their gram set and window keys."""

    def __init__(self, items: np.ndarray, ids: list, similarity: float, recall: float, samples: int, seed: int):
        self.items, self.ids, n = items, ids, items.shape[1]
        self.edits = int((1 - similarity) * n + 1e-9)
        self.q = 3 if n - 2 - 3 * self.edits > 0 else 1
        self.least = n - self.q + 1 - self.q * self.edits
        self.grams = np.unique(np.concatenate([grams(item, self.q) for item in items]))
        simulated = [edited_copies(items, self.edits, 200, seed),
                     *(resized_copies(items, self.edits, 200, added, seed) for added in (False, True))]
        repeats = 4
        while True:
            self.keys = WindowKeys(n, repeats, samples, seed)
            self.item_keys = self.keys(items)
            found = min((self.keys(copies) == self.item_keys[rows]).any(axis=1).mean() for copies, rows in simulated)
            if found >= recall or repeats >= 4096:
                break
            repeats *= 2

    def matches(
        self, words: np.ndarray, starts: np.ndarray, doc_starts: np.ndarray, doc_ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """``(item row, window rows, distances, first words, lengths)`` of the passages within the allowed edits."""
        n = self.items.shape[1]
        keys = self.keys(word_rows(words, starts, doc_ends, n))
        for row, item in enumerate(self.items):
            near = np.flatnonzero((keys == self.item_keys[row]).any(axis=1))
            if len(near):
                begin = np.maximum(starts[near] - self.edits, doc_starts[near])
                distances, first, lengths = closest_passages(item, word_rows(words, begin, doc_ends[near], n + 2 * self.edits))
                close = distances <= self.edits
                if close.any():
                    first = begin + first
                    lengths = np.minimum(lengths, doc_ends[near] - first)
                    yield row, near[close], distances[close], first[close], lengths[close]


class BenchmarkIndex:
    """Finds the items of a benchmark in blocks of document words."""

    def __init__(self, items: Sequence[tuple[object, str | None]], similarity: float, recall: float, samples: int = 2, seed: int = 5):
        by_length = defaultdict(list)
        for _, words, word_range in lower_words(pa.array([text for _, text in items], pa.string()), WordHasher()):
            first = sum(len(v) for v in by_length.values())
            for row, (a, b) in enumerate(zip(word_range, word_range[1:]), first):
                by_length[int(b - a)].append((items[row][0], words[a:b]))
        by_length.pop(0, None)
        self.lengths = [
            ItemsOfLength(np.array([w for _, w in group]), [i for i, _ in group], similarity, recall, samples, seed)
            for _, group in sorted(by_length.items())]
        self.known = {}
        for q in {x.q for x in self.lengths}:
            group = [(number, x) for number, x in enumerate(self.lengths) if x.q == q]
            every = np.concatenate([x.grams for _, x in group])
            owner = np.concatenate([np.full(len(x.grams), number) for number, x in group])
            order = np.argsort(every, kind="stable")
            coarse = np.zeros(1 << 20, bool)
            coarse[every >> np.uint64(44)] = True
            self.known[q] = every[order], owner[order], coarse, min(x.least for _, x in group)

    def _windows(self, words: np.ndarray, word_range: np.ndarray) -> dict[int, list[tuple[np.ndarray, int]]]:
        """Window starts with enough known grams, by item length, each list beside its document row."""
        found = defaultdict(list)
        for q, (every, owner, coarse, least) in self.known.items():
            hashes = grams(words, q)
            places = np.flatnonzero(coarse[hashes >> np.uint64(44)])
            low = np.searchsorted(every, hashes[places])
            high = np.searchsorted(every, hashes[places], side="right")
            places, low, high = places[high > low], low[high > low], high[high > low]
            docs = np.searchsorted(word_range, places, side="right") - 1
            inside = places + q <= word_range[docs + 1]
            places, low, high, docs = places[inside], low[inside], high[inside], docs[inside]
            for doc in np.flatnonzero(np.bincount(docs, minlength=1) >= least):
                a, b = np.searchsorted(docs, [doc, doc + 1])
                count = high[a:b] - low[a:b]
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                lengths = owner[np.repeat(low[a:b], count) + nth]
                where = np.repeat(places[a:b], count)
                for number in np.flatnonzero(np.bincount(lengths) >= least):
                    size = self.lengths[number]
                    at, n = where[lengths == number], size.items.shape[1]
                    if len(at) < size.least:
                        continue
                    first, last = at[:len(at) - size.least + 1], at[size.least - 1:]
                    longest = n + size.edits
                    dense = last - first <= longest - q
                    begin = np.maximum(last[dense] - (longest - q), word_range[doc])
                    end = first[dense] + 1
                    if len(begin):
                        # Both ends ascend, so starting each range after the last one drops repeats.
                        begin = np.maximum(begin, np.concatenate([[0], end[:-1]]))
                        width = np.maximum(end - begin, 0)
                        step = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
                        found[number].append((np.repeat(begin, width) + step, doc))
        return found

    def search(self, words: np.ndarray, word_range: np.ndarray) -> Iterator[tuple[int, object, int, float, int]]:
        """``(document row, item id, first word, similarity, words)``, one row per document and item."""
        for number, parts in self._windows(words, word_range).items():
            size = self.lengths[number]
            n = size.items.shape[1]
            starts = np.concatenate([s for s, _ in parts])
            docs = np.concatenate([np.full(len(s), doc) for s, doc in parts])
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            rows_at_once = max(1, min(4096, (1 << 18) // n))
            for at in range(0, len(starts), rows_at_once):
                here, of = starts[at:at + rows_at_once], docs[at:at + rows_at_once]
                for row, rows, *passages in size.matches(words, here, word_range[of], word_range[of + 1]):
                    for doc, *passage in zip(of[rows].tolist(), *(x.tolist() for x in passages)):
                        key = doc, row
                        best[key] = min(best.get(key, (n + 1, 0, 0)), tuple(passage))
            for (doc, row), (distance, start, length) in best.items():
                yield doc, size.ids[row], start - int(word_range[doc]), 1 - distance / n, length


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = 0.8,
    recall: float = 0.98,
    items_per_pass: int = 20000,
) -> DataFrame:
    """``(id, item_id, similarity, first_word, words)`` per document and benchmark item found in it.

    The closest passage counts, the first of equally close ones; ``words`` is its length, which differs
    from the item's where words were dropped or added. ``recall`` is the share of simulated copies with
    the largest allowed number of edits that the hash keys must find, for replaced, dropped and added
    words each; exact copies are always found. The benchmark is indexed ``items_per_pass`` items at a time, and each part is
    searched for in all documents, so neither side has to fit in memory. Texts and items without a
    word (null, empty, punctuation only) match nothing. Repeated documents and items each get their
    own rows.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    passes = max(1, -(-items.count() // items_per_pass))
    found = None
    for part in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        index = BenchmarkIndex([tuple(r) for r in sorted(chosen, key=lambda r: (r[0] is None, r[0] or 0))], similarity, recall)
        rows = texts.mapInArrow(returning_memory(_searcher(index)), "id long, item_id long, similarity double, first_word long, words int")
        found = rows if found is None else found.union(rows)
    return found


def _searcher(index: BenchmarkIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, words, word_range in lower_words(batch.column(1), hasher):
                rows = list(index.search(words, word_range))
                if rows:
                    docs, items, starts, similarities, lengths = zip(*rows)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array([first + d for d in docs])), pa.array(items, pa.int64()),
                        pa.array(similarities, pa.float64()),
                        pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()),
                    ], ["id", "item_id", "similarity", "first_word", "words"])
    return search


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the similarity and place of the closest passage."""
    return benchmark_leaks(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    ).withColumnRenamed("id", "doc_id")
