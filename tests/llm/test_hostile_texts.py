"""Very long and odd texts pass through every text operator in bounded time."""

from __future__ import annotations

import time

import pytest

from hoopcast.llm import line_dedup, packing, pseudonyms, secret_scan, simhash, token_alignment, toxicity, wavelet
from hoopcast.llm.tokens import TextEncoder, read_tokenizer
from hoopcast.llm.word_memo import WordMemo

# Made-up runs of 100,000 characters or more that make careless patterns backtrack or recurse.
HOSTILE = ["a@b" + ".c" * 60_000, "a-b-" * 30_000, "a" + "_" * 100_000 + "bb", "x_" * 50_000, ". " * 60_000, "a " * 60_000 + "ab",
           "1 " * 60_000, "12-" * 40_000, "k=v1 " * 25_000, "=" * 100_000, "\"" * 100_000, "/" * 100_000, "(" * 100_000,
           "a" * 200_000, "https://u:" + "p" * 100_000, "AB12 " * 25_000, "\n" * 100_000, "é" * 100_000]


@pytest.fixture(scope="module")
def hostile(spark):
    rows = [(i, t, "a") for i, t in enumerate(HOSTILE)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(6).checkpoint()


def model():
    found = toxicity.ToxicityModel(["idiot", "loser", "nasty"])
    found.weights[:] = 1
    return found


OPERATORS = {
    "pseudonyms": lambda docs: pseudonyms.pseudonymize(docs, "key"),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, model()),
    "secrets": secret_scan.candidates,
    "packing": packing.pack_documents,
    "lines": lambda docs: line_dedup.dedup_lines([docs], docs),
    "copies": simhash.near_duplicates,
    "alignment": lambda docs: token_alignment.align(docs, token_alignment.read_pair()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hostile_texts_end_in_time(hostile, name):
    began = time.time()
    OPERATORS[name](hostile).write.format("noop").mode("overwrite").save()
    assert time.time() - began < 90


def test_hostile_texts_are_stored(hostile, tmp_path):
    wavelet.write_index(hostile, f"{tmp_path}/index")
    index = hostile.sparkSession.read.schema(wavelet.INDEX).parquet(f"{tmp_path}/index")
    assert wavelet.read_documents(index).count() == len(HOSTILE)


def test_memos_stay_within_their_limit_and_leave_room_for_others():
    encoder = TextEncoder(read_tokenizer(), memo_bytes=100_000)
    for start in range(0, 20_000, 200):
        encoder.encode([" ".join(f"word{i}" for i in range(start, start + 200))])
        assert encoder.memo.used < 200_000
    assert encoder.memo
    other = WordMemo(1_000)
    other.make_room()
    assert not encoder.memo and encoder.memo.used == 0
