"""Token ids in compact binary files: frequency-ranked, byte-aligned, with separate control bytes.

Frequent tokens get small numbers, their rank in the corpus, and a number takes one to four bytes.
The byte counts of four numbers share one control byte, and control bytes stand apart from the data
bytes, so a block is decoded by table lookups over whole arrays instead of a loop over numbers.

A file is a run of blocks. A block has a header of four little-endian 64-bit integers (documents,
ids, control bytes, data bytes), then the document ids (64-bit, the smallest value for none), the
ids per document (64-bit), the control bytes and the data bytes. If a document goes on in the next
block, its number of ids here is negative. The file ``ranks`` beside them lists the token of each rank (32-bit).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureforge.llm.storage import create_file, new_folder, open_file, stored
from featureforge.llm.tokenizing import WordCachingEncoder, tokenizer_path

#: Byte counts of the four numbers of each control byte.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
BLOCK_IDS = 1 << 18
NO_ID = -(1 << 63)


def encode_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit numbers; the last group is filled with zeros."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[:len(numbers)] = numbers
    sizes = 1 + (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = ((sizes - 1).reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    used = np.arange(4) < sizes[:, None]
    return control, padded.view(np.uint8).reshape(-1, 4)[used]


def decode_numbers(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` numbers behind :func:`encode_numbers`."""
    sizes = SIZES[control].reshape(-1)
    starts = np.cumsum(sizes) - sizes
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    numbers = np.zeros(len(sizes), np.uint32)
    for byte in range(4):
        numbers |= np.where(sizes > byte, padded[starts + byte], 0).astype(np.uint32) << np.uint32(8 * byte)
    return numbers[:count]


def write_block(file: BinaryIO, doc_ids: np.ndarray, lengths: np.ndarray, numbers: np.ndarray) -> None:
    control, data = encode_numbers(numbers)
    for part in (np.array([len(doc_ids), len(numbers), len(control), len(data)]), doc_ids, lengths):
        file.write(part.astype("<i8").tobytes())
    file.write(control.tobytes())
    file.write(data.tobytes())


def read_blocks(file: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(document ids, ids per document, numbers)`` of each block."""
    while header := file.read(32):
        docs, count, controls, size = np.frombuffer(header, "<i8").tolist()
        doc_ids, lengths = np.frombuffer(file.read(16 * docs), "<i8").reshape(2, docs)
        control = np.frombuffer(file.read(controls), np.uint8)
        yield doc_ids, lengths, decode_numbers(control, np.frombuffer(file.read(size), np.uint8), count)


def _tokenized(docs: DataFrame, definition: str, id_col: str, text_col: str, end_id: int, wide: bool) -> DataFrame:
    kind = "<u4" if wide else "<u2"

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = WordCachingEncoder(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [np.frombuffer(x + end, "<u4").astype(kind).tobytes() for x in encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["id", "tokens"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode_rows, "id long, tokens binary")


def _token_counts(tokens: DataFrame, kind: str) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                here = np.bincount(np.frombuffer(ids.as_buffer(), kind))
                if len(here) > len(total):
                    here, total = total, here
                total[:len(here)] += here
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "count"])

    return tokens.select("tokens").mapInArrow(count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))


def _writer(folder: str, rank: np.ndarray, kind: str):
    """Writes the rows of a partition, in their order, to one file and returns its place and size."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, total, waiting = f"{folder}/{uuid.uuid4().hex}.tokens", None, 0, []
        first, held = None, 0

        def flush() -> None:
            doc_ids, lengths, numbers = zip(*waiting)
            write_block(file, np.array(doc_ids), np.array(lengths), np.concatenate(numbers))
            waiting.clear()

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                if file is None:
                    file, first = create_file(path), doc_id
                numbers = rank[np.frombuffer(ids.as_buffer(), kind)]
                total += len(numbers)
                for at in range(0, len(numbers), BLOCK_IDS):
                    part = numbers[at:at + BLOCK_IDS]
                    length = len(part) if at + len(part) == len(numbers) else -len(part)
                    waiting.append((NO_ID if doc_id is None else doc_id, length, part))
                    held += len(part)
                    if held >= BLOCK_IDS:
                        flush()
                        held = 0
        if file is not None:
            if waiting:
                flush()
            file.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([first], pa.int64()), pa.array([total], pa.int64())], ["path", "first_id", "ids"])
    return write


def write_token_files(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 1
) -> tuple[str, DataFrame]:
    """Write the token ids of all texts in ascending id order; return the folder and its file list.

    The list ``(path, first_id, ids, start)`` has one row per file; ``start`` counts the ids in the
    files before it. Each document ends with ``end_id``; a null or empty text has no other id. Rows
    without a document id come first. The only data that reaches the driver is the count per token.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = WordCachingEncoder(definition := file.read())
    vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
    kind = "<u4" if vocabulary > 1 << 16 else "<u2"
    tokens = stored(_tokenized(docs, definition, id_col, text_col, end_id, kind == "<u4"), "tokens")
    counts = np.zeros(vocabulary, np.int64)
    for token, count in _token_counts(tokens, kind).collect():
        counts[token] = count
    by_rank = np.argsort(-counts, kind="stable").astype("<u4")
    rank = np.empty(vocabulary, np.uint32)
    rank[by_rank] = np.arange(vocabulary, dtype=np.uint32)
    folder = new_folder(spark, "token-files")
    with create_file(f"{folder}/ranks") as file:
        file.write(by_rank.tobytes())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = stored(
        tokens.repartitionByRange(parts, "id").sortWithinPartitions("id")
        .mapInArrow(_writer(folder, rank, kind), "path string, first_id long, ids long"), "token-file-list")
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so a single task can sum them.
    return folder, files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(folder: str, files: DataFrame, with_ids: bool = False) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` per document of the listed files, and ``ids`` if asked for.

    ``start`` counts the ids of all documents before it. The checksum is taken over the document's
    ids as little-endian unsigned 32-bit integers.
    """
    def row(doc_id: int, start: int, parts: list[np.ndarray]) -> tuple:
        ids = np.concatenate(parts)
        return None if doc_id == NO_ID else doc_id, start, len(ids), zlib.crc32(ids.tobytes()), ids

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        names = ["id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
        values = [pa.array(c, pa.int64()) for c in columns[:4]]
        if with_ids:
            values.append(pa.array([x.astype(np.int32) for x in columns[4]], pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(values, names)

    def documents(path: str, at: int, token_of: np.ndarray) -> Iterator[tuple]:
        parts = []
        with open_file(path) as file:
            for doc_ids, lengths, numbers in read_blocks(file):
                ends = np.cumsum(np.abs(lengths)).tolist()
                for doc_id, length, start, end in zip(doc_ids.tolist(), lengths.tolist(), [0, *ends], ends):
                    parts.append(token_of[numbers[start:end]])
                    if length > 0:
                        yield row(doc_id, at, parts)
                        at, parts = at + sum(map(len, parts)), []

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_of = None
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if token_of is None:
                    with open_file(f"{folder}/ranks") as file:
                        token_of = np.frombuffer(file.read(), "<u4")
                rows = []
                for found in documents(path, start, token_of):
                    rows.append(found if with_ids else (*found[:4], None))
                    if len(rows) >= 1000:
                        yield batch_of(rows)
                        rows = []
                if rows:
                    yield batch_of(rows)

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(parts, "path").mapInArrow(
        read, "id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as word-level token ids and return what the files hold of each."""
    folder, files = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
    return read_token_files(folder, files).withColumnRenamed("id", "doc_id")
