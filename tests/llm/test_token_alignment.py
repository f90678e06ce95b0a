"""Token alignment against whole texts encoded and cut by their bytes alone."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
from llm.support import DOCS, odd_documents
from pyspark.sql import functions as F

from hoopcast.llm import queries, token_alignment

ODD = ["<|endoftext|> and <s> </s>", "a▁b", "tabs\tand \t\n\n  runs   ", " lead", "trail ", "\n", "é", "日本語\U0001f9ff\U0001f9ff x",
       "nul\0 \x1c \x85   　end", "éà ‍", "don't we'll 'tis 12345 3,14", "a\r\nb\r\n", "x" * 30_000,
       "العربية \U0001f468‍\U0001f469‍\U0001f467", "  ", "▁", "_ __ ___ ­", "a\n b\n  c \nd"]


def byte_of(char: str) -> int:
    """The byte that a character of the byte-level alphabet shows."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return ord(char) if ord(char) < 256 else [b for b in range(256) if b not in shown][ord(char) - 256]


@pytest.fixture(scope="module")
def plain():
    """Ids and end bytes of a text by both tokenizers, or nothing if they don't give it back."""
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def ends(parts):
        total, out = 0, []
        for part in parts:
            total += len(part)
            out.append(total)
        return out

    def tokens(text):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(map(byte_of, first.id_to_token(i))) for i in a]
        b_names = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("▁", " ").encode()
                   for i, n in zip(b, b_names)]
        whole = (" " + (text or "")).encode()
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            return {}, {}
        return dict(zip(ends(a_bytes), a)), dict(zip(ends(b_bytes), b))

    return tokens


def plain_rows(rows, tokens):
    coded = [(doc_id, *tokens(text)) for doc_id, text in rows]
    links = [[(a[e], b[e]) for e in a if e in b] for _, a, b in coded]
    counts = Counter(pair for own in links for pair in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    out = []
    for (doc_id, a, b), own in zip(coded, links):
        groups = [[], []]
        for group, ids, others in ((groups[0], a, b), (groups[1], b, a)):
            names = []
            for end, token in ids.items():
                names.append(str(token))
                if end in others:
                    group.append(",".join(names))
                    names = []
        groups = [f"{x}|{y}" for x, y in zip(*groups)]
        out.append((doc_id, len(a), len(b), len(groups), len(own), sum(counts[p] == most[p[1]] for p in own),
                    sum(counts[p] for p in own), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    return sorted(out, key=str)


def test_odd_texts(spark, plain, tmp_path):
    rows = odd_documents() + [(100 + i, t, None, None, None) for i, t in enumerate(ODD)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.aligned_tokens(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == plain_rows([r[:2] for r in rows], plain)
    assert sum(r.n_a == 0 for r in found) < 10


def test_no_texts(no_docs):
    aligned = token_alignment.align(no_docs, token_alignment.read_pair())
    assert token_alignment.rate_links(aligned).count() == 0


def test_a_full_memo_changes_nothing(plain):
    encoder = token_alignment.PairEncoder(token_alignment.read_pair())
    aligner = token_alignment.UnitAligner(encoder, memo_bytes=50_000)
    for start in range(0, 4_000, 100):
        text = " ".join(f"word{n}, nächste{n} x{n}." for n in range(start, start + 100))
        (sizes,), (groups,), _ = aligner.describe([text])
        a, b = plain(text)
        assert sizes.tolist() == [len(a), len(b), groups.count("|")]
        assert aligner.used < 200_000


def test_long_links_reach_python_in_small_batches(spark):
    links = spark.range(0, 3_000, 1, 1).select(F.repeat(F.lit("x"), 8_000).cast("binary").alias("links"))
    assert token_alignment.linked_ids(links).agg(F.sum("n_links")).first()[0] == 3_000_000

    def sizes(batches):
        yield from (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], names=["size"]) for b in batches)

    assert links.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 10_000_000
