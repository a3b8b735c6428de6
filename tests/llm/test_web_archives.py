"""Web archives: round trips of made-up pages, and damaged archives."""

from __future__ import annotations

import gzip
import hashlib
import io

import pytest

from featureforge.llm import web_archives
from featureforge.llm.web_archives import ArchiveError, read_archives, read_records, record_member, sha1_base32, write_archives


def made_up_pages() -> list[tuple]:
    long, other = "<p>ñ</p>\r\n\r\n" * 200, "x" * 1000
    html = [None, "", "short", "short", long, long, long, other, other, "x" * 999, "x" * 999, "y" * 300000]
    return [(i, f"http://example.com/{i}\n", h, 5) for i, h in enumerate(html)] + [
        (None, None, long, 5), (0, None, "again", 5), (3, None, other, 5), (3, None, long, 5), (3, None, "z" * 2000, 5)]


@pytest.mark.parametrize("file_bytes", [1, 64 << 20])
def test_pages_come_back_from_archives(spark, file_bytes):
    pages = made_up_pages()
    docs = spark.createDataFrame(pages, "page_id long, url string, html string, refers_to int").repartition(3)
    found = read_archives(write_archives(docs, file_bytes=file_bytes), with_payload=True).collect()
    largest = {}
    for i, _, html, _ in pages:
        if i is not None and len((html or "").encode()) >= 1000:
            largest[html] = max(i, largest.get(html, 0))
    expected = []
    for i, _, html, _ in pages:
        payload = (html or "").encode()
        target = largest.get(html)
        revisit = i is not None and target not in (None, i)
        expected.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
                         target if revisit else None, b"" if revisit else payload))
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((*r[:5], bytes(r[5])) for r in found), key=key) == sorted(expected, key=key)
    assert read_archives(write_archives(docs.limit(0))).collect() == []


def test_members_are_framed_and_verified(monkeypatch):
    monkeypatch.setattr(web_archives, "READ_BYTES", 7)
    block = b"HTTP/1.1 200 OK\r\n\r\nbody"
    headers = {"WARC-Type": "response", "WARC-Block-Digest": sha1_base32(block), "WARC-Payload-Digest": sha1_base32(b"body")}
    good = record_member(headers, block)
    assert [p for _, p in read_records(io.BytesIO(good * 3))] == [b"body"] * 3
    assert gzip.decompress(good * 2).count(b"WARC/1.1") == 2
    assert list(read_records(io.BytesIO(b""))) == []
    # Archives damaged on purpose: cut short, other contents, wrong length, no gzip, no record.
    for bad in (good[:-9], record_member(headers, block + b"!"), gzip.compress(gzip.decompress(good)[:-3]), b"plain text", gzip.compress(b"x")):
        with pytest.raises(ArchiveError):
            list(read_records(io.BytesIO(good + bad)))
