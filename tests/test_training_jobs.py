"""Jobs that train a model, against what must hold whatever the trained weights are."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from hoopcast import queries


@pytest.fixture(scope="module")
def feeds():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def constant_loss(y, mean, var):
    return float(np.mean(0.5 * (np.log(var) + (y - mean) ** 2 / (var + 1e-6))))


def test_training_and_its_history(spark, feeds):
    run, = queries.train_model(spark, feeds).collect()
    history = queries.early_stopping_history(spark, feeds).orderBy("epoch").collect()
    rows = queries.chronological_split(spark, feeds).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in rows} == {"train": run.train_rows, "validation": run.val_rows}
    assert run.best_epoch <= run.epochs_run <= 60
    assert [h.epoch for h in history] == list(range(1, run.epochs_run + 1))
    lowest, best = float("inf"), 0
    for h in history:
        assert h.improved == (h.val_nll < lowest - 1e-4)
        best = h.epoch if h.improved else best
        assert h.best_epoch == best and (h.epoch - best < 6 or h is history[-1])
        lowest = min(lowest, h.val_nll)
    assert best == run.best_epoch and (run.epochs_run == 60 or run.epochs_run - best == 6)
    assert run.val_nll == pytest.approx(history[best - 1].val_nll)


def test_backtest_beats_a_constant(spark, feeds):
    rows = queries.training_set(spark, feeds).select("next_game_date", "next_points").toPandas()
    found = queries.backtest_training(spark, feeds).orderBy("month").collect()
    assert [r.month for r in found] == [dt.date(2025, 12, 1), dt.date(2026, 1, 1)]
    for r in found:
        earlier = rows[rows.next_game_date < r.month].next_points.astype(float)
        tested = rows[[(d.year, d.month) == (r.month.year, r.month.month) for d in rows.next_game_date]]
        assert (r.train_rows, r.test_rows) == (len(earlier), len(tested))
        assert r.model_nll < constant_loss(tested.next_points.astype(float), earlier.mean(), earlier.var(ddof=0))
        assert r.standin_nll is not None and r.model_mae > 0
