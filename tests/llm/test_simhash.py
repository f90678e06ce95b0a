"""Fingerprints and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hoopcast.llm import queries, simhash
from hoopcast.llm.work_tables import WorkTables
from llm.support import odd_documents, table_rows


def plain_fingerprint(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], max_bits: int) -> list[int]:
    """The position of each component's first member."""
    label = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if label[i] != label[j] and (a ^ b).bit_count() <= max_bits:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def check_classes(rows: list[tuple[int, int, int]], texts: list[tuple]) -> None:
    texts = sorted(texts, key=lambda r: r[0])
    prints = [plain_fingerprint(t) for _, t in texts]
    first = plain_components(prints, 4)
    assert sorted(rows) == sorted((d, p, texts[f][0]) for (d, _), p, f in zip(texts, prints, first))


def test_classes_of_odd_documents(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    check_classes([(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found],
                  [r[:2] for r in odd_documents()])
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = simhash.keep_one_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in found}


def test_one_row_stays_of_each_component(spark):
    """Texts without an id, and a load that was repeated."""
    rows = [(None, "a clean text without any id"), (None, "another quite different text of its own"),
            (7, "one text that was loaded twice"), (7, "one text that was loaded twice"),
            (None, "one text that was loaded twice"), (9, "one text that was loaded twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, simhash.keep_one_each(docs).collect()), key=str) == sorted(rows[:3], key=str)


def test_classes_of_a_table(spark, odd_dir):
    rows = queries.simhash_components(spark, odd_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in rows)
    check_classes([(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in rows],
                  table_rows(odd_dir, "documents", "doc_id", "text"))


@pytest.mark.parametrize("cell_part", [5, 8192])
def test_dense_and_sparse_fingerprints(spark, cell_part):
    """Chains of close values, uniform values and all-equal leading bits."""
    rng = random.Random(3)
    prints, last = {0, 2**64 - 1, 1 << 63}, rng.getrandbits(64)
    for _ in range(250):
        last ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 4, 5, 6])))
        prints |= {last, rng.getrandbits(64), rng.getrandbits(9)}
    prints = sorted(prints)
    first = plain_components(prints, 4)
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    links = simhash.near_links(table, 4, cell_part)
    roots = {r.node % 2**64: r.root % 2**64
             for r in simhash.components(links, WorkTables(spark, "test")).collect()}
    groups = {}
    for p, f in zip(prints, first):
        groups.setdefault(prints[f], set()).add(roots.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_trie_of_no_rows():
    a, b = simhash.trie_links(np.zeros(0, np.int64), np.zeros(0, np.uint64), 4)
    assert len(a) == len(b) == 0
