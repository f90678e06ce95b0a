"""Line removal against a plain-Python version."""

from __future__ import annotations

import hashlib
from collections import Counter

from hoopcast.llm import queries
from hoopcast.llm.line_dedup import LineRuns, dedup_lines
from llm.support import odd_documents, table_rows

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def key(line: str) -> str:
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def plain_dedup(texts: list[str | None], min_docs: int) -> list[tuple[str, int, int]]:
    texts = [t or "" for t in texts]
    seen = Counter(k for t in texts for k in {key(line) for line in t.split("\n")})
    out = []
    for text in texts:
        lines = text.split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < min_docs]
        out.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_lines_of_odd_documents(odd_docs, no_docs):
    rows = odd_documents()
    found = dedup_lines([odd_docs], odd_docs, min_docs=3).collect()
    wanted = plain_dedup([r[1] for r in rows], 3)
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found) == sorted(
        (d[0], *w) for d, w in zip(rows, wanted))
    assert {(r.document.size, r.document.n_lines) for r in found} == {(r[3], r[4]) for r in rows}
    assert all(r.document.text == r.text for r in found)
    assert dedup_lines([no_docs], no_docs).count() == 0


def test_documents_without_an_id_lose_common_lines(spark):
    rows = [(None, "Shared\nfirst"), (None, "shared\nsecond"), (1, "SHARED\nthird"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = dedup_lines([docs], docs, min_docs=3).collect()
    assert sorted((r.text, r.n_dropped) for r in found) == [
        ("", 0), ("first", 1), ("second", 1), ("third", 1)]


def test_batches_and_compaction_count_like_one_batch(spark, odd_docs):
    rows = odd_documents()
    runs = LineRuns(spark, min_docs=3, runs_per_level=2)
    for i in range(7):
        runs.add(spark.createDataFrame(rows[i::7], odd_docs.schema))
    whole = LineRuns(spark, min_docs=3)
    whole.add(odd_docs)
    assert sorted(runs.common().collect()) == sorted(whole.common().collect())
    assert len(runs._runs()) <= 4 and len(runs.levels) > 2


def test_lines_of_a_table(spark, odd_dir):
    rows = table_rows(odd_dir, "documents", "doc_id", "text")
    wanted = sorted((d[0], n, dropped, hashlib.sha256(text.encode()).hexdigest())
                    for d, (text, n, dropped) in zip(rows, plain_dedup([r[1] for r in rows], 10)))
    assert sorted(map(tuple, queries.lines_without_boilerplate(spark, odd_dir).collect())) == wanted
    assert any(r[2] for r in wanted)
