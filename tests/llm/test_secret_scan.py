"""The secret scan's candidates, and its accuracy. All credentials here are invented for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopcast.llm import queries, secret_scan

TEXTS = {
    "password=hunter2secret": "hunter2secret", "set password=Tr0ub4dor&3, then": "Tr0ub4dor&3",
    "Secret: x9!z": "x9!z", '{"api_key": "a b#1"}': "a b#1", "token => 'q$7t'": "q$7t", "DB_PASSWORD='it": None,
    "pwd := p=q:r.": "p=q:r", "use Xy7kk2P_q as the key": "Xy7kk2P_q", "password=": None, "time: 12": None,
    "url = link://user:s3cr:et@host/x": "s3cr:et", "AWS_SECRET_ACCESS_KEY=ab/cd+ef": "ab/cd+ef"}


def found_in(spark, texts):
    return secret_scan.candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_values_and_mixed_words_are_candidates(spark):
    rows = found_in(spark, TEXTS).collect()
    assert {(r.doc_id, r.candidate) for r in rows} == {(i, v) for i, v in enumerate(TEXTS.values()) if v}
    assert all(list(TEXTS)[r.doc_id][r.position:].startswith(r.candidate) for r in rows)


def test_positions_and_surroundings_of_many_candidates(spark):
    text = " ".join(f"name{i}=value{i}" for i in range(40_000))
    rows = found_in(spark, [text, None, "", "short", text]).collect()
    assert len(rows) == 80_000 and {r.doc_id for r in rows} == {0, 4}
    assert all(text[r.position:r.position + len(r.candidate)] == r.candidate for r in rows)
    assert all(r.before == text[max(0, r.position - len(r.before)):r.position] for r in rows)


def test_a_forest_learns_from_verdicts(spark):
    rng = np.random.default_rng(2)
    secret = lambda: "".join(rng.choice(list("abcdef0123456789"), 24))
    texts = [f"some words here password={secret()} and more" for _ in range(60)]
    texts += [f"see the word=interestingthingswithwords{i} of things" for i in range(60)]
    findings = found_in(spark, texts)
    real = findings.where("doc_id < 60").select("doc_id", "candidate", F.lit(True).alias("is_real"))
    labelled = secret_scan.labelled(findings, real)
    words = secret_scan.common_words(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    model = secret_scan.train_filter(labelled.where("doc_id % 2 = 0"), words)
    judged = secret_scan.scan_secrets(findings, words, model).collect()
    assert len(judged) == 120 and all(r.is_secret == (r.doc_id < 60) for r in judged)
    assert secret_scan.train_filter(labelled.where("label = 1"), words) is None
    assert secret_scan.scan_secrets(findings, words, None).where("is_secret").count() == 120
    assert secret_scan.scan_secrets(findings.limit(0), words, model).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accuracy_on_texts_it_did_not_learn_from(spark, folder):
    row, = queries.credential_accuracy(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).collect()
    assert row.precision == row.n_correct / row.n_found and row.recall == row.n_correct / row.n_real
    assert row.n_real < 500 or min(row.precision, row.recall) >= 0.8


def test_all_documents_are_scanned(spark, odd_dir):
    found = queries.credentials_found(spark, odd_dir)
    assert found.columns == ["doc_id", "position", "length", "score", "is_secret"]
    assert found.where("is_secret").count() > 0
