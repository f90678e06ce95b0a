"""Whitening and near-duplicate embeddings against plain NumPy versions."""

from __future__ import annotations

import numpy as np
import pytest

from hoopcast.llm import queries
from hoopcast.llm.embedding_pairs import near_duplicate_vectors
from hoopcast.llm.whitening import fit_whitening, principal_components, whiten

VECTORS = "vec_id long, embedding array<float>, label int, node string, n long"
ODD = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [1.0] * 5]


def vector_rows(seed: int = 3) -> list[tuple]:
    """Made-up vectors: groups around a centre, copies, clashing columns and unusable rows."""
    rng = np.random.default_rng(seed)
    rows = []
    for group in range(12):
        centre = rng.normal(size=6)
        for spread in np.linspace(0, 0.5, 25):
            rows.append((centre + spread * rng.normal(size=6)) * rng.uniform(0.1, 9))
    rows += [rows[0]] * 5 + [-rows[0]]
    labels = [int(x) if x < 3 else None for x in rng.integers(0, 4, len(rows))]
    found = [(1000 - i, v.astype(np.float32).tolist(), labels[i], "clash", i) for i, v in enumerate(rows)]
    return found + [(i, v, 1, None, None) for i, v in enumerate(ODD)] + [found[3], found[3], (7, [2.0, 1.0], 1, "", 0),
                                                                         (8, [4.0, 2.0], 1, "", 0)]


def is_usable(vector: list | None, zero: bool) -> bool:
    return bool(vector) and None not in vector and bool(np.isfinite(vector).all()) and (zero or any(vector))


def plain_pairs(rows: list[tuple], limit: float) -> list[tuple]:
    """Links, components and kept rows by comparing all pairs."""
    def near(a, b):
        if a[2] is None or a[2] != b[2] or not (is_usable(a[1], False) and is_usable(b[1], False)) or len(a[1]) != len(b[1]):
            return False
        x, y = np.array(a[1]), np.array(b[1])
        return x @ y / np.sqrt((x @ x) * (y @ y)) >= limit
    links = [[j for j, b in enumerate(rows) if i != j and near(a, b)] for i, a in enumerate(rows)]
    lowest = [r[0] for r in rows]
    for _ in rows:
        lowest = [min([lowest[i], *(lowest[j] for j in links[i])]) for i in range(len(rows))]
    return sorted((r[0], len(links[i]), lowest[i], r[0] == lowest[i]) for i, r in enumerate(rows))


@pytest.mark.parametrize("part", [4_096, 5])
def test_links_are_those_of_all_pairs(spark, part):
    rows = vector_rows()
    found = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), cell_part=part)
    wanted = plain_pairs(rows, 0.98)
    assert sorted(map(tuple, found.collect())) == wanted
    assert max(n for _, n, *_ in wanted) > 6 and sum(kept for *_, kept in wanted) < len(rows) - 40


def test_large_groups_lose_no_link(spark):
    rng = np.random.default_rng(8)
    centre = rng.normal(size=32)
    near = centre + rng.normal(size=(400, 32)) * rng.uniform(0.02, 0.15, (400, 1))
    rows = [(i, v.tolist(), 0, "", 0) for i, v in enumerate(np.vstack([near, rng.normal(size=(300, 32))]))]
    rows = [(i, np.float32(v).tolist(), *rest) for i, v, *rest in rows]
    found = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), cell_part=150)
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    wanted = (units @ units.T >= 0.98).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate(wanted.tolist()))
    assert 100 < wanted.max() and (wanted == 0).any()


def test_no_vectors(spark):
    nothing = spark.createDataFrame([], VECTORS)
    assert near_duplicate_vectors(nothing).count() == 0
    assert fit_whitening(nothing) == {} and whiten(nothing, {}).count() == 0


def test_components_of_a_scatter():
    rng = np.random.default_rng(1)
    for length, n in ((1, 4), (6, 40), (7, 3), (5, 1), (33, 500)):
        rows = rng.normal(size=(n, length)) * np.logspace(0, -4, length)
        rows -= rows.mean(axis=0)
        scatter = rows.T @ rows
        values, vectors = principal_components(scatter)
        assert len(values) == min(length, n - 1)
        assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1][:len(values)], rtol=1e-9)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(scatter @ vectors, vectors * values, atol=1e-12 * max(1, scatter.max()))


def test_whitened_rows(spark):
    rows = vector_rows()
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    fitted = fit_whitening(table, 3)
    found = [r for r in whiten(table, fitted).collect() if r.vec_id not in (7, 8)]
    used = [(r[0], np.floor(256 * np.array(r[1])).astype(int)) for r in rows
            if is_usable(r[1], True) and len(r[1]) == 6]
    distinct = np.unique([x for _, x in used], axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert sorted((r.vec_id, r.n, r.deviation) for r in found) == sorted(
        (i, n, int(((n * x - sums) ** 2).sum())) for i, x in used)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1][:3], vectors[:, ::-1][:, :3]
    wanted = {i: np.abs((x - sums / n) @ vectors / np.sqrt(values)) for i, x in used}
    assert all(np.allclose(np.abs(r.whitened), wanted[r.vec_id], atol=1e-8) for r in found)
    assert all(np.allclose(r.explained, values / np.cov(distinct.T, bias=True).trace()) for r in found)
    assert all(0 <= r.identity_error < 1e-9 for r in found)
    assert {len(r.whitened) for r in whiten(table, fitted).where("vec_id in (7, 8)").collect()} == {1}


def test_huge_and_equal_vectors(spark):
    huge = spark.createDataFrame([(1, [1e30, 1.0]), (2, [-1e30, 2.0]), (3, [1e30, 3.0])],
                                 "vec_id long, embedding array<double>")
    found = whiten(huge, fit_whitening(huge)).collect()
    assert len(found) == 3 and all(r.deviation is None and np.isfinite(r.whitened).all() for r in found)
    alike = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.n, r.deviation, r.whitened) for r in whiten(alike, fit_whitening(alike)).collect()] == [(1, 0, [])] * 2


def test_queries_of_a_table(spark, odd_dir):
    usable = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where("embedding is not null").count()
    components = queries.whitened_embeddings(spark, odd_dir)
    assert components.count() == 4 * usable
    assert components.agg({"identity_error": "max"}).first()[0] < 1e-4
    pairs = queries.duplicate_embeddings(spark, odd_dir).collect()
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet")
            .select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, pairs)) == plain_pairs(rows, 0.98)
