"""Documents packed into token sequences of fixed length by the sum-of-squares rule.

A document's ids are cut into full sequences and a rest. Each rest goes, as it comes, to the fill
level at which the sum of the squared numbers of open sequences per level becomes smallest. That
keeps the open sequences spread over the levels, so that most later rests find one they complete.
Every Spark partition packs its own rows; when they end, the sequences still open are poured
together and cut where a sequence is full, which leaves one sequence with padding per partition.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.llm.storage import returning_memory, stored
from featureforge.llm.tokenizing import WordCachingEncoder, tokenizer_path

#: One piece: document row, first id within the document, ids, all ids of the document.
Piece = tuple[object, int, bytes, int]


class SumOfSquaresPacker:
    """Open sequences by fill level; ``add`` returns a sequence as soon as it is full."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open = [[] for _ in range(capacity)]
        self.count = np.zeros(capacity + 1, np.int64)

    def add(self, piece: Piece) -> list[Piece] | None:
        size = len(piece[2]) // 4
        if size == self.capacity:
            return [piece]
        # Moving one sequence from level h to h + size changes the sum of squares by this much.
        change = 2 * (self.count[size:] - self.count[:self.capacity - size + 1]) + 2
        change[-1] -= 1 + 2 * self.count[self.capacity]
        empty = self.count[:self.capacity - size + 1] == 0
        change[empty] = np.iinfo(np.int64).max
        change[0] = 2 * self.count[size] + 1
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        if level == 0:
            content = []
        else:
            content = self.open[level].pop()
            self.count[level] -= 1
        content.append(piece)
        if level + size == self.capacity:
            return content
        self.open[level + size].append(content)
        self.count[level + size] += 1
        return None

    def pour(self) -> Iterator[list[Piece]]:
        """Empty the open sequences, fullest first, into full ones and one last rest."""
        content, room = [], self.capacity
        for level in reversed(self.open):
            for row, start, ids, total in (piece for sequence in level for piece in sequence):
                while ids:
                    part, ids = ids[:4 * room], ids[4 * room:]
                    content.append((row, start, part, total))
                    start += len(part) // 4
                    room -= len(part) // 4
                    if room == 0:
                        yield content
                        content, room = [], self.capacity
        if content:
            yield content


def _packer(definition: str, capacity: int, end_id: int, with_ids: bool, cached_words: int):
    def rows(sequences: list[list[Piece]], first: int) -> pa.RecordBatch:
        flat = [(*piece, first + number, place) for number, pieces in enumerate(sequences)
                for piece, place in zip(pieces, np.cumsum([0, *(len(p[2]) // 4 for p in pieces)]).tolist())]
        ids, starts, parts, totals, numbers, places = zip(*flat)
        columns = {
            "id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()),
            "length": pa.array([len(p) // 4 for p in parts], pa.int64()),
            "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()), "doc_tokens": pa.array(totals, pa.int64()),
            "sequence_id": pa.array(numbers, pa.int64()), "offset": pa.array(places, pa.int64())}
        if with_ids:
            columns["ids"] = pa.array([np.frombuffer(p, "<u4").astype(np.int32) for p in parts], pa.list_(pa.int32()))
        return pa.RecordBatch.from_pydict(columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = WordCachingEncoder(definition, most_words=cached_words), SumOfSquaresPacker(capacity)
        number, full = TaskContext.get().partitionId() << 40, []
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for row, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        done = packer.add((row, start, ids[4 * start:4 * (start + capacity)], total))
                        if done:
                            full.append(done)
                if len(full) >= 256:
                    yield rows(full, number)
                    number, full = number + len(full), []
        full.extend(packer.pour())
        if full:
            yield rows(full, number)
    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
    with_ids: bool = False,
    cached_words: int = 1 << 19,
) -> DataFrame:
    """One row per piece of a document: which ids of the document stand where in which sequence.

    ``start`` and ``length`` give the piece's ids within the document, whose ``doc_tokens`` ids end
    with ``end_id``; ``sequence_id`` and ``offset`` its place. The sequences hold at most
    ``capacity`` ids without gaps. ``with_ids`` adds the ids themselves. Null and empty texts consist
    of ``end_id`` alone; rows that repeat an id, or have none, are packed like any other. The result
    is written before it is returned, so a lost executor can't change part of the packing. Each task
    remembers the ids of up to ``cached_words`` words; fewer take less memory and more time.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    schema = ("id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids array<int>" * with_ids)
    return stored(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(returning_memory(_packer(definition, capacity, end_id, with_ids, cached_words)), schema), "packed")


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 byte-level tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")
