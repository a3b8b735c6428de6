"""Web archives (WARC): one gzip member per record, written by tasks and read front to back.

A page whose payload another page has too is stored once, as a response; the others are revisit
records that refer to it. The reader unpacks one gzip member after another in small pieces, frames
each record by its Content-Length and checks the digests of its block and payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureforge.llm.storage import create_file, new_folder, open_file, stored

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
READ_BYTES = 1 << 16


class ArchiveError(ValueError):
    """An archive that breaks the format or whose digests don't match its contents."""


def sha1_base32(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_member(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def gzip_members(file: BinaryIO) -> Iterator[bytes]:
    """The unpacked contents of each gzip member; only one is held at a time."""
    waiting = file.read(READ_BYTES)
    while waiting:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not waiting:
                raise ArchiveError("the archive ends within a record")
            try:
                parts.append(unpacker.decompress(waiting))
            except zlib.error as error:
                raise ArchiveError(f"not a gzip member: {error}") from error
            waiting = unpacker.unused_data if unpacker.eof else file.read(READ_BYTES)
        yield b"".join(parts)
        waiting = waiting or file.read(READ_BYTES)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, payload)`` of each record; header names are in lower case.

    The payload of an HTTP response is its body; a revisit record has none of its own.
    """
    for member in gzip_members(file):
        head, _, rest = member.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ArchiveError(f"not a WARC record: {version[:40]!r}")
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        length = int(headers["content-length"])
        block = rest[:length]
        if len(block) < length or rest[length:] != b"\r\n\r\n":
            raise ArchiveError(f"Content-Length does not frame {headers.get('warc-record-id')}")
        payload = block.partition(b"\r\n\r\n")[2] if headers["warc-type"] == "response" else b""
        checked = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (headers["warc-type"] == "response")
        for name, data in checked:
            if name in headers and headers[name] != sha1_base32(data):
                raise ArchiveError(f"{name} does not match {headers.get('warc-record-id')}")
        yield headers, payload


def _digest(payload_col: str) -> Column:
    return F.sha2(F.col(payload_col).cast("binary"), 256)


def revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int) -> DataFrame:
    """``(id, digest, refers_to)`` of the pages whose payload a page with a larger id has too."""
    digests = stored(
        pages.filter(F.octet_length(payload_col) >= least_bytes)
        .select(F.col(id_col).cast("long").alias("id"), _digest(payload_col).alias("digest")), "payload-digests")
    shared = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    return digests.join(shared, "digest").filter(F.col("id") < F.col("refers_to")).select("id", "digest", "refers_to").distinct()


def _writer(folder: str, file_bytes: int, date: str):
    """Writes the pages of a partition to archives of about ``file_bytes`` and returns their paths."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, written, records = "", None, 0, 0

        def listed() -> pa.RecordBatch:
            file.close()
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records], pa.int64())], ["path", "records"])

        for batch in batches:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                payload = (html or "").encode()
                revisit = refers_to is not None
                block = HTTP_HEAD if revisit else HTTP_HEAD + payload
                headers = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": " ".join((url or "").split()),
                    "WARC-Payload-Digest": sha1_base32(payload),
                    "WARC-Block-Digest": sha1_base32(block),
                    "Content-Type": "application/http; msgtype=response",
                    "Payload-Length": str(len(payload)),
                }
                if revisit:
                    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
                if file is None:
                    path, written, records = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = create_file(path)
                member = record_member(headers, block)
                file.write(member)
                written, records = written + len(member), records + 1
                if written >= file_bytes:
                    yield listed()
                    file = None
        if file is not None:
            yield listed()
    return write


def write_archives(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_revisit_bytes: int = 1000,
    file_bytes: int = 64 << 20,
) -> DataFrame:
    """Write every page as a record and return the list ``(path, records)`` of the archives.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the largest id is a
    response and the others revisit it. A null payload is empty. Pages without an id are always
    responses, and so is every row that repeats the largest id.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    folder = new_folder(pages.sparkSession, "archives")
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    known = stored(revisits(rows, "id", "html", least_revisit_bytes), "revisits")
    # Rows may repeat an id with other payloads, so a revisit is known by both.
    digest = F.when(F.octet_length("html") >= least_revisit_bytes, _digest("html"))
    linked = rows.withColumn("digest", digest).join(known, ["id", "digest"], "left").select("id", "url", "html", "refers_to")
    return stored(linked.mapInArrow(_writer(folder, file_bytes, date), "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """One row per record: ``(id, payload_bytes, payload_digest, record_type, refers_to)``.

    The digest is the SHA-1 of the full payload in lower-case hex. ``with_payload`` adds the stored
    payload, which is empty for revisits. A damaged archive raises :class:`ArchiveError`.
    """
    def page(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()] + [pa.binary()] * with_payload
            names = ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with open_file(path) as file:
                    for headers, payload in read_records(file):
                        digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                        rows.append((page(headers["warc-record-id"]), int(headers["payload-length"]), digest,
                                     headers["warc-type"], page(headers.get("warc-refers-to")), payload))
                        if len(rows) >= 200:
                            yield batch_of(rows)
                            rows = []
                if rows:
                    yield batch_of(rows)

    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(parts, "path").mapInArrow(
        read, "id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
        + ", payload binary" * with_payload)


def run_web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and return what the archives hold of each."""
    return read_archives(write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"))).withColumnRenamed("id", "page_id")
