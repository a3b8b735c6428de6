"""Tokenizing, packing and token files: round trips over texts built for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from featureforge.llm import token_files
from featureforge.llm.packing import pack_documents
from featureforge.llm.token_files import decode_numbers, encode_numbers, read_token_files, write_token_files
from featureforge.llm.tokenizing import WordCachingEncoder, tokenizer_path


def odd_texts(n: int = 150) -> list[str | None]:
    """Random text with every kind of white space, accents, symbols and long words."""
    rng = random.Random(8)
    parts = ["the", "The", "naïve", "Straße", "don't", "!!", "x1y22", "日本語", "<|endoftext|>", "é", "\x1c", "ΟΔΟΣ", "a" * 300]
    gaps = [" "] * 12 + ["  ", "   ", "\n", " \n", "\n ", "\n\n ", "\t", " ", "  ", "\r\n", ""]
    texts = [None, "", " ", "  ", "\n", " a", "a ", "a  b", "a   b", "lone"]
    for _ in range(n):
        texts.append("".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randint(1, 80))))
    texts.append(" ".join(rng.choice(parts) for _ in range(20000)))
    return texts


def reference_ids(name: str, texts: list[str | None], end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id] for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_encode_like_whole_texts(name):
    texts = odd_texts()
    encoder = WordCachingEncoder(open(tokenizer_path(name), encoding="utf-8").read(), most_words=100)
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() + [0] for ids in encoder(texts)]
        assert found == reference_ids(name, texts, 0)


def test_packed_sequences_hold_every_id_once(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(3)
    rows = pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=64, with_ids=True).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r["ids"]) == r["length"] > 0
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        pieces.setdefault(r["id"], []).append((r["start"], r["ids"], r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, expected in enumerate(reference_ids("byte_bpe_50k.json", texts, 0)):
        ids = []
        for start, part, total in sorted(pieces[i]):
            assert start == len(ids) and total == len(expected)
            ids += part
        assert ids == expected
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    # One sequence with padding per partition at most.
    assert sum(sum(n for _, n in places) < 64 for places in sequences.values()) <= 3


def test_packing_of_empty_tables_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "a b")], "doc_id long, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    assert sorted((r["id"] or 0, r["doc_tokens"]) for r in pack_documents(docs, path).collect()) == [(0, 3), (1, 1), (1, 1)]
    assert pack_documents(docs.limit(0), path).collect() == []


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1000])
def test_numbers_of_every_width_come_back(count):
    rng = np.random.default_rng(count)
    numbers = (rng.integers(0, 1 << 32, count) >> rng.integers(0, 32, count)).astype(np.uint32)
    control, data = encode_numbers(numbers)
    assert len(control) == -(-count // 4)
    assert decode_numbers(control, data, count).tolist() == numbers.tolist()


@pytest.mark.parametrize("block_ids", [50, 1 << 18])
def test_token_files_hold_all_documents_in_order(spark, monkeypatch, block_ids):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block_ids)
    texts = odd_texts()
    rng = random.Random(1)
    rows = [(i * 7, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "clash"), (7, "again", "clash")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    folder, files = write_token_files(docs, tokenizer_path("word_bpe_49k.json"))
    found = sorted((r["start"], r["id"], r["ids"], r["n_tokens"], r["ids_crc32"]) for r in read_token_files(folder, files, True).collect())
    assert [r[1] for r in found] == sorted((i for i, _, _ in rows), key=lambda i: -1 if i is None else i)
    assert sorted(tuple(r)[1:] for r in read_token_files(folder, files).collect()) == sorted((s, n, c) for s, _, _, n, c in found)
    at = 0
    for start, _, ids, n, crc in found:
        assert (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) == (at, n, crc)
        at += n
    expected = sorted(zip([i for i, _, _ in rows], reference_ids("word_bpe_49k.json", [t for _, t, _ in rows], 1)), key=str)
    assert sorted(((i, ids) for _, i, ids, _, _ in found), key=str) == expected


def test_token_files_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_token_files(*write_token_files(docs, tokenizer_path("word_bpe_49k.json"))).collect() == []
