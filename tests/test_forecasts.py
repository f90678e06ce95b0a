"""Graded forecasts equal single days' forecasts; daily runs continue one store."""

from __future__ import annotations

import datetime as dt
import tempfile
import threading

import pytest

from hoopcast import queries as q


def test_grades_equal_one_days_forecasts(spark, sf_small):
    day = dt.date(2026, 1, 20)
    points = {(r.game_id, r.player_id): r.points for r in q.load_boxscores(spark, sf_small).collect()}
    made = [r for r in q.forecast_upcoming_games(spark, sf_small, day).collect() if r.game_date == day]
    pairs = [(r, points.get((r.game_id, r.player_id))) for r in made]
    graded = [(r, y) for r, y in pairs if r.mu_pts is not None and y is not None]
    got = q.grade_daily_forecasts(spark, sf_small, day - dt.timedelta(days=2), day).filter(
        f"as_of_date = DATE'{day}'").first()
    assert (got.n_forecasts, got.n_graded) == (len(made), len(graded)) and graded
    n = len(graded)
    assert got.mae == pytest.approx(sum(abs(y - r.mu_pts) for r, y in graded) / n)
    assert got.bias == pytest.approx(sum(r.mu_pts - y for r, y in graded) / n)
    assert got.expected_20 == pytest.approx(sum(r.p20 for r, _ in graded))
    assert got.reached_20 == sum(y >= 20 for _, y in graded)
    assert got.brier_20 == pytest.approx(sum((r.p20 - (y >= 20)) ** 2 for r, y in graded) / n)
