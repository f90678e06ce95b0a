"""Toxicity and quality models, vector search and the secret scan."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopcast.llm import graph_search, quality, queries, toxicity
from llm.support import odd_documents, table_rows


def test_toxicity_on_held_out_documents(spark, sf_small):
    rows = {r.doc_id: r for r in queries.toxicity_scores(spark, sf_small).collect()}
    texts = dict(table_rows(sf_small, "documents", "doc_id", "lang"))
    labels = [(rows[d], y) for d, y in table_rows(sf_small, "labels", "doc_id", "toxic")
              if rows[d].held_out and texts[d] == "en"]
    assert all(r.predicted for r, y in labels if y)
    assert np.mean([r.predicted for r, y in labels if not y]) < 0.05


def test_kernel_tolerates_gaps_and_endings():
    marks = toxicity.Landmarks(["idiot", "scum"])
    near, values = marks.compare(["idiot", "idioot", "idxiot", "idiots", "harmless", ""])
    assert near.tolist() == [0, 1, 2, 3]
    assert values[0, 0] == pytest.approx(1) and (values[:, 0] > values[:, 1]).all()


def test_insults_with_parted_letters(spark, sf_small):
    """Held-out texts with their telling words respelled for this test, and clean ones likewise."""
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    rows = docs.where("lang = 'en'").join(labels.where(held_out & F.col("toxic").isNotNull()), "doc_id")
    texts = [(r.text.lower(), r.toxic) for r in rows.select("text", "toxic").collect()]
    reader = toxicity.SentenceReader(toxicity.Landmarks(model.words))
    score = lambda text: model.score(reader.sentences([text])[0])
    telling = re.compile(r"\b(" + "|".join(map(re.escape, model.words)) + r")\b")
    for spell in (".".join, "*".join, " ".join, lambda w: w[:2] + "." + w[2] + "." + w[3:],
                  lambda w: w.translate(str.maketrans("oiea", "0134"))):
        assert all(score(telling.sub(lambda m: spell(m[0]), t)) >= 0.5 for t, toxic in texts if toxic)
        clean = [re.sub(r"\b[a-z]{5}\b", lambda m: spell(m[0]), t) for t, toxic in texts if not toxic]
        assert np.mean([score(t) >= 0.5 for t in clean]) < 0.05


def test_toxicity_of_odd_documents(odd_docs, no_docs):
    labels = odd_docs.sparkSession.createDataFrame([(i, i % 2) for i in range(30)] + [(None, 1), (3, None)],
                                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(odd_docs, labels)
    scores = toxicity.score_toxicity(odd_docs, model).collect()
    assert Counter(r.doc_id for r in scores) == Counter(r[0] for r in odd_documents())
    assert all(0 <= r.score <= 1 for r in scores)
    untrained = toxicity.fit_toxicity(no_docs, labels.limit(0))
    kept = toxicity.drop_toxic(odd_docs, untrained)
    assert kept.columns == odd_docs.columns and kept.count() == len(odd_documents())


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode().split()
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1
             for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
    return (len(words), sum(c not in " \t\n\x0b\f\r" for c in text),
            sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))


def test_quality_statistics_and_verdicts(spark, odd_dir):
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = queries.quality_verdicts(spark, odd_dir).collect()
    rows = table_rows(odd_dir, "documents", "doc_id", "text")
    assert sorted(tuple(r[c] for c in columns) for r in found) == sorted(
        (d, *plain_counts(t)) for d, t in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    labels = {d: y for d, y in table_rows(odd_dir, "labels", "doc_id", "quality") if y is not None}
    judged = [r.kept == bool(labels[r.doc_id]) for r in found if r.doc_id in labels and not r.base_failed]
    assert np.mean(judged) > 0.95


def test_quality_of_odd_documents(odd_docs, no_docs):
    none = odd_docs.sparkSession.createDataFrame([], "doc_id long, quality int")
    found = quality.judge_quality(odd_docs, none).collect()
    assert len(found) == len(odd_documents()) and {r.score for r in found} == {1.0}
    assert quality.judge_quality(no_docs, none).count() == 0


def test_trees_keep_the_asked_direction():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 2))
    good = (rng.random(3000) < 0.5 + 0.4 * np.sin(6 * rows[:, 0])).astype(float)
    model = quality.fit_trees(rows, good, [-1, 0])
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.3)])
    assert (np.diff(model.score(line)) <= 1e-12).all()
    assert np.ptp(model.score(line)) > 0.3


def vectors(spark, n: int = 1500):
    """Made-up vectors: copies, unusable ones, another dimension, a repeated id."""
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(rng.normal(size=(n, 12)) * rng.uniform(0.5, 2, (n, 1)))]
    rows += [(n + i, rows[40][1], "x") for i in range(300)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] * 12, [1.0, 2.0]]
    rows += [(5000 + 20 * i, v, None) for i, v in enumerate(odd)] + [rows[20]]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


def test_graph_search_against_brute_force(spark):
    rows, table = vectors(spark)
    found = graph_search.nearest(table, table.where(F.col("vec_id") % 20 == 0), k=20, shard_rows=700)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    usable = [(i, np.float32(v).astype(float)) for i, v, _ in rows if v and len(v) == 12
              and None not in v and np.isfinite(v).all() and any(v)]
    ids, wide = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    hits = 0
    for query in sorted({i for i in ids.tolist() if i % 20 == 0}):
        scores = wide @ wide[ids == query][0]
        other = ids != query
        best = np.lexsort((ids[other], -np.round(scores[other], 9)))[:20]
        wanted = ids[other][best].tolist()
        assert len(got[query]) == 20 and [s for _, s in got[query]] == sorted(
            (s for _, s in got[query]), reverse=True)
        hits += sum((Counter(wanted) & Counter(i for i, _ in got[query])).values()) / 20
    assert hits / len(got) >= 0.95
    assert graph_search.nearest(table.limit(0), table).count() == 0
