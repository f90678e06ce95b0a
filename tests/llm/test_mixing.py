"""Source targets and the words taken from each document."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from hoopcast.llm import queries
from hoopcast.llm.mixing import mix, mixed_documents
from llm.support import odd_documents


def plain_targets(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share by weight, cut at the limit, and share the excess again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-9 and free:
        total, given = sum(weight[s] for s in free), left
        left = 0.0
        for s in list(free):
            target[s] += given * weight[s] / total
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                free.discard(s)
    return target


def check_mix(rows, sizes):
    target, taken = plain_targets(sizes), defaultdict(int)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 1


def test_budgets_of_odd_documents(odd_docs, no_docs):
    sizes = defaultdict(int)
    for _, text, source, *_ in odd_documents():
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    rows = mix(odd_docs).collect()
    assert len(rows) == len(odd_documents())
    check_mix(rows, sizes)
    assert sorted(mix(odd_docs.repartition(7)).collect(), key=str) == sorted(rows, key=str)
    assert mix(no_docs).count() == 0


def test_whole_rows_are_repeated(odd_docs):
    passes = sum(r.passes for r in mix(odd_docs).collect())
    copies = mixed_documents(odd_docs)
    assert copies.columns == odd_docs.columns and copies.count() == passes
    assert {tuple(r) for r in copies.collect()} <= set(odd_documents())


def test_mix_of_a_table(spark, odd_dir):
    rows = queries.source_mix(spark, odd_dir).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
    check_mix(rows, sizes)
