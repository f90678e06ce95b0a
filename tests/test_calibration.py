"""Corrected threshold probabilities against a brute-force fit and the laws of one."""

from __future__ import annotations

import pytest

from hoopcast import queries as q
from hoopcast.operators import calibration


def plain_isotonic(rows: list[tuple[float, int, int]]) -> list[float]:
    """Largest over starts of the smallest over ends of the mean between them."""
    def mean(a, b):
        return sum(r[2] for r in rows[a:b + 1]) / sum(r[1] for r in rows[a:b + 1])
    n = len(rows)
    return [max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


def test_curve_equals_brute_force_and_runs_straight_between(spark, tmp_path):
    rows = [(0.1, 4, 1), (0.2, 3, 0), (0.35, 5, 3), (0.5, 2, 1), (0.6, 6, 2), (0.8, 3, 3), (0.9, 1, 0), (0.95, 2, 2)]
    schema = "model_version string, threshold int, split string, p double, n bigint, hits bigint"
    train = spark.createDataFrame([("a/b", 20, "train", *r) for r in rows], schema)
    names = calibration.fit_curves(train, str(tmp_path))
    assert names == [("a/b", 20)]
    got = {r.p: r.corrected for r in calibration.corrected_outcomes(train, names, str(tmp_path)).collect()}
    expected = plain_isotonic(rows)
    assert [got[r[0]] for r in rows] == pytest.approx(expected)
    others = spark.createDataFrame([("a/b", 20, "validation", p, 1, 0) for p in (0.0, 0.275, 1.0)], schema)
    got = {r.p: r.corrected for r in calibration.corrected_outcomes(others, names, str(tmp_path)).collect()}
    assert got == pytest.approx({0.0: expected[0], 0.275: (expected[1] + expected[2]) / 2, 1.0: expected[-1]})


def test_correction_never_hurts_the_rows_it_was_fitted_on(spark, sf_small):
    rows = q.recalibrate_thresholds(spark, sf_small).collect()
    assert len({(r.model_version, r.threshold, r.split) for r in rows}) == len(rows) == 2 * 4 * 2
    for r in rows:
        assert 0 <= r.reached <= 1 and r.n_rows > 0
        if r.split == "train":
            assert r.mean_corrected == pytest.approx(r.reached, abs=1e-9)
            assert r.brier_corrected <= r.brier + 1e-12
