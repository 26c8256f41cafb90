"""Token ids, counts and records equal those of the tokenizer libraries on every text."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from starmart.llm import byte_pairs, token_counts, token_records


@pytest.mark.parametrize("frequent", [400_000, 5])
def test_byte_pairs_round_trip(docs, texts, vocabularies, frequent):
    ranks = byte_pairs.read_ranks(os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("library", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks, frequent), ranks).collect()
    assert {r.doc_id: (r.ids, bytes(r.decoded)) for r in rows} == {
        i: (library.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts.items()}


def test_long_slices_are_stored_a_few_to_a_file(spark, vocabularies, monkeypatch):
    """Made up: five texts of over a megabyte, each a slice of its own, in one partition."""
    monkeypatch.setattr(byte_pairs, "FILE_SLICES", 2, raising=False)
    table = spark.range(5).selectExpr("id as doc_id", "repeat(' word', 220000) as text").coalesce(1)
    encoded = byte_pairs.encode(table, {**{bytes([i]): i for i in range(256)}, b" word": 256})
    files = encoded.inputFiles()
    assert sorted(spark.read.parquet(f).count() for f in files) == [1, 2, 2]
    assert [r.n for r in encoded.selectExpr("size(ids) as n").collect()] == [220_000] * 5


def test_transducer_counts_like_the_library(docs, texts, vocabularies):
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = token_counts.count_tokens(docs, path, limit=100).collect()
    want = {i: len(library.encode(t or "")) for i, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in rows} == want
    assert all(r.over_limit == (want[r.doc_id] > 100) for r in rows)


def test_counts_of_odd_texts_equal_the_library(spark, vocabularies):
    """Random made-up texts of pieces that meet white space, with CR LF behind marks."""
    path = os.path.join(vocabularies, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    parts = ["Hello,\r\n", ";\r\n", "}\r\n", "\r", "\n", "\t", " ", "  ", "word", " the", "é", "日本", ".", "\x1c", "\xa0", "▁", "1", "{"]
    random = np.random.default_rng(11)
    texts = ["".join(random.choice(parts, random.integers(1, 25))) for _ in range(3000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table, path).collect()}
    assert got == {i: len(ids) for i, ids in enumerate(library.encode(texts))}


def test_transducer_starts_anew(vocabularies):
    machine = token_counts.CountingTransducer(token_counts.piece_ranks(os.path.join(vocabularies, "piece_bpe_32k.model")))
    before = machine.count("▁some▁words▁here")
    machine.forget()
    assert not machine.whole and machine.count("▁some▁words▁here") == before


def test_records_hold_all_ids_in_order(docs, texts, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    want, start = [], 0
    for i, text in sorted(texts.items()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_records.token_records(docs, path).collect()) == want


def test_checksum_is_crc32c():
    data = np.frombuffer(b"123456789", np.uint8)
    # The published check value of CRC-32C, masked as record files do.
    crc = 0xE3069283
    masked = ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF
    assert token_records.masked_crc(data, np.array([0]), np.array([9])).tolist() == [masked]


def test_empty_tables(docs, vocabularies):
    none = docs.limit(0)
    ranks = byte_pairs.read_ranks(os.path.join(vocabularies, "byte_bpe_multi_50k.tiktoken"))
    assert byte_pairs.encode(none, ranks).count() == 0
    assert token_counts.count_tokens(none, os.path.join(vocabularies, "piece_bpe_32k.model")).count() == 0
    assert token_records.token_records(none, os.path.join(vocabularies, "byte_bpe_50k.json")).count() == 0
