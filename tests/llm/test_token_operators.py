"""Packing and wavelet storage against the tokenizer's own ids."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoopcast.llm import queries, wavelet
from hoopcast.llm.packing import pack_documents, piece_lengths, write_buckets
from hoopcast.llm.tokens import TextEncoder, read_tokenizer, text_encoder
from llm.support import odd_documents, table_rows


@cache
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


def plain_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab'sé1., \n\t\r  \x1c日", max_size=30))
def test_memo_gives_the_librarys_ids(text):
    coded = text_encoder(read_tokenizer()).encode([text, text])
    assert [np.frombuffer(c, "<u4").tolist() for c in coded] == [plain_ids(text)] * 2


@pytest.mark.parametrize("text", ["one<|endoftext|>two", "<|endoftext|>", "a <|endoftext|> b\nc",
                                  "a <|endoftext|", "x\n<|endoftext|><|endoftext|>"])
def test_added_tokens_keep_their_id(text):
    coded, = text_encoder(read_tokenizer()).encode([text])
    assert np.frombuffer(coded, "<u4").tolist() == plain_ids(text)
    assert plain_ids(text).count(50256) == text.count("<|endoftext|>")


def test_a_word_is_encoded_once_whatever_marks_end_it(monkeypatch):
    encoder, encoded = TextEncoder(read_tokenizer()), []
    ids_of = encoder._ids_of
    monkeypatch.setattr(encoder, "_ids_of", lambda words: encoded.extend(words) or ids_of(words))
    texts = ["A night, night! it's 'night'. 7, é?", "Night... night;\nnight, x's. ", "(night) \"night\".\n", "... ,\n!"]
    for each in (texts, texts[::-1]):
        assert [np.frombuffer(c, "<u4").tolist() for c in encoder.encode(each)] == list(map(plain_ids, each))
    assert encoded.count("night") == 1 and "night," not in encoded and "night!" not in encoded
    assert len(encoded) == len(set(encoded))


def test_piece_lengths():
    assert piece_lengths(2500) == [1024, 1024, 256, 128, 64, 4]
    assert piece_lengths(1024) == [1024] and piece_lengths(1) == [1]


def test_pieces_restore_every_document(odd_docs, no_docs, tmp_path):
    pieces = pack_documents(odd_docs)
    rows = pieces.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length == 1 << r.bucket <= 1024 and r.offset == 0 for r in rows)
    joined = sorted((r.doc_id, r.doc_tokens, r.start, bytes(r.ids)) for r in rows)
    wanted = sorted(
        (d, len(ids), start, np.asarray(ids[start:start + n], "<u4").tobytes())
        for d, text, *_ in odd_documents() for ids in [plain_ids(text) + [0]]
        for start, n in zip(np.cumsum([0] + piece_lengths(len(ids))).tolist(), piece_lengths(len(ids))))
    assert joined == wanted
    assert pack_documents(no_docs).count() == 0
    write_buckets(pieces, str(tmp_path / "buckets"))
    assert pieces.sparkSession.read.parquet(str(tmp_path / "buckets")).count() == len(rows)
    with pytest.raises(ValueError):
        pack_documents(odd_docs, max_tokens=1000)


def test_packed_sequences_of_a_table(spark, odd_dir):
    found = defaultdict(list)
    for r in queries.packed_sequences(spark, odd_dir).collect():
        found[r.doc_id].append((r.start, r.length, r.ids_crc32))
    wanted = defaultdict(list)
    for doc_id, text in table_rows(odd_dir, "documents", "doc_id", "text"):
        ids, start = plain_ids(text) + [0], 0
        for n in piece_lengths(len(ids)):
            wanted[doc_id].append((start, n, checksum(ids[start:start + n])))
            start += n
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in wanted.items()}


def test_stored_ids_of_a_table(spark, odd_dir):
    rows = [(r.start, r.doc_id, r.n_tokens, r.ids_crc32)
            for r in queries.stored_token_ids(spark, odd_dir).collect()]
    start, wanted = 0, []
    for doc_id, text in sorted(table_rows(odd_dir, "documents", "doc_id", "text"),
                               key=lambda r: (r[0], r[1] is not None, r[1])):
        ids = plain_ids(text) + [2]
        wanted.append((start, doc_id, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(rows) == wanted


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5000])
def test_wavelet_matrix_answers_like_a_list(length):
    rng = random.Random(length)
    ids = [rng.choice([0, 2, 7, 50256, 65535, rng.randrange(65536)]) for _ in range(length)]
    matrix = wavelet.WaveletMatrix.build(np.array(ids, np.uint16))
    assert matrix.decode().tolist() == ids
    for place in rng.sample(range(length), min(length, 60)):
        token = ids[place]
        assert matrix.access(place) == token
        assert matrix.count(token, place) == ids[:place].count(token)
        assert matrix.find(token, ids[:place].count(token)) == place
    assert matrix.count(7) == ids.count(7) and matrix.count(70_000) == 0
    with pytest.raises(IndexError):
        matrix.find(7, ids.count(7))


def test_small_shards_and_empty_tables(odd_docs, no_docs, tmp_path):
    wavelet.write_index(odd_docs, str(tmp_path / "index"), shard_tokens=50)
    index = odd_docs.sparkSession.read.parquet(str(tmp_path / "index"))
    assert index.count() > 10
    stored = sorted((r.doc_id, bytes(r.ids)) for r in wavelet.read_documents(index).collect())
    assert stored == sorted((d, np.asarray(plain_ids(t) + [2], "<u4").tobytes())
                            for d, t, *_ in odd_documents())
    wavelet.write_index(no_docs, str(tmp_path / "none"))
    empty = odd_docs.sparkSession.read.schema(wavelet.INDEX).parquet(str(tmp_path / "none"))
    assert wavelet.read_documents(empty).count() == 0
    with pytest.raises(ValueError):
        wavelet.WaveletMatrix.build(np.array([300]), id_bits=8)
