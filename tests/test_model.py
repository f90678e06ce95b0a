"""Model pieces: cutoffs, split, scaler, network, gradients, early stopping."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hoopcast.operators import training as tr
from hoopcast.operators import training_data as td
from hoopcast.operators.network import Bundle, LAYERS, forward_numpy, with_network_outputs
from hoopcast.operators.ranking import rank_rows
from hoopcast.schemas import MODEL_INPUTS

EPOCH = dt.date(1970, 1, 1)


def label_rows(spark, offsets):
    return spark.createDataFrame([(i, EPOCH + dt.timedelta(days=o)) for i, o in enumerate(offsets)],
                                 "i int, next_game_date date")


def test_date_cutoff_interpolates_over_rows(spark):
    row = td.date_cutoff(label_rows(spark, [0, 1, 2, 3, 10])).first()
    assert row.cutoff_day == pytest.approx(4.4) and row.n_rows == 5
    split = td.chronological_split(label_rows(spark, [0, 1, 2, 3, 10]), row.cutoff_day)
    assert td.check_split(split) == (4, 1)


def test_empty_validation_side_fails(spark):
    rows = label_rows(spark, [0, 1, 2, 2, 2])
    cutoff = td.date_cutoff(rows).first().cutoff_day
    assert cutoff == 2
    with pytest.raises(td.EmptySplitError):
        td.check_split(td.chronological_split(rows, cutoff))


def test_approx_cutoff_is_a_value_within_rank_error(spark):
    offsets = [int(x) for x in np.random.default_rng(1).integers(0, 120, 5000)]
    row = td.approx_date_cutoff(label_rows(spark, offsets)).first()
    values = np.array(offsets)
    assert row.cutoff_day in set(float(v) for v in offsets)
    assert (values <= row.cutoff_day).mean() >= 0.79
    assert (values >= row.cutoff_day).mean() >= 0.19


def test_fit_scaler_population_deviation_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = td.fit_scaler(df, ["a", "b"]).orderBy("position").collect()
    assert (got[0].mean, got[0].scale) == (2.0, 1.0)
    assert (got[1].mean, got[1].scale) == (5.0, 1.0)


def test_exact_median_matches_numpy(spark):
    rng = np.random.default_rng(3)
    data = [("a", float(x)) for x in rng.normal(size=101)] + \
           [("b", float(x)) for x in rng.normal(size=40)]
    df = spark.createDataFrame(data, "g string, v double").repartition(5)
    got = {r.g: r.median for r in td.exact_median(df, "g", "v").collect()}
    assert got["a"] == pytest.approx(np.median([v for g, v in data if g == "a"]))
    assert got["b"] == pytest.approx(np.median([v for g, v in data if g == "b"]))


def test_rank_rows_numbers_in_order_across_partitions(spark):
    df = spark.range(0, 2000).select(((F.col("id") * 7919) % 2000).alias("v")).repartition(7)
    rows = rank_rows(df, [F.col("v").desc()], "r").collect()
    assert sorted(r.r for r in rows) == list(range(1, 2001))
    assert all(r.v == 2000 - r.r for r in rows)


def test_early_stopping_rule():
    losses = [3.0, 2.5] + [2.49995] * 6
    assert tr.early_stopping(losses) == (2, True)
    assert tr.early_stopping(losses[:7]) == (2, False)
    # A slow plateau: each loss is compared with the lowest one, improved or not.
    assert tr.early_stopping([2.0, 1.99992, 1.99988]) == (1, False)


def random_bundle(seed=0) -> Bundle:
    rng = np.random.default_rng(seed)
    theta = tr.unpack(rng.normal(scale=0.3, size=tr.N_PARAMS))
    weights = {n: theta[f"{n}/w"] for n, _, _ in LAYERS}
    biases = {n: theta[f"{n}/b"] for n, _, _ in LAYERS}
    return Bundle("test", list(MODEL_INPUTS), rng.normal(size=10), rng.uniform(0.5, 2, 10),
                  weights, biases)


def test_network_udf_matches_numpy_and_keeps_nulls(spark):
    bundle = random_bundle()
    rng = np.random.default_rng(5)
    x = rng.normal(size=(50, 10))
    rows = [tuple(float(v) for v in r) for r in x] + [(None,) + (1.0,) * 9]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in MODEL_INPUTS))
    got = with_network_outputs(spark, df, bundle).collect()
    z = (x - bundle.mean) / bundle.scale
    mu, lv = forward_numpy(z, bundle.as_arrays())
    for r, m, v in zip(got[:50], mu, np.clip(lv, 0, 6.44)):
        assert r.mu_pts == pytest.approx(m, rel=1e-9, abs=1e-9)
        assert r.log_var == pytest.approx(v, rel=1e-9, abs=1e-9)
    assert got[50].mu_pts is None and got[50].log_var is None


def placed_rows(spark, x, y, workers=1):
    """Training rows with their places, spread over ``workers`` partitions."""
    rows = [tuple(float(v) for v in r) + (float(t), i) for i, (r, t) in enumerate(zip(x, y))]
    columns = ", ".join(f"z{i} double" for i in range(10)) + ", y double, place long"
    return spark.createDataFrame(rows, columns).repartition(workers, "place")


def test_any_number_of_workers_trains_the_same_weights(spark):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(900, 10)), rng.normal(10, 4, size=900)
    theta = tr.initial_parameters(0, 10.0, 16.0)
    found = []
    for workers in (1, 2, 4):
        rows = placed_rows(spark, x, y, workers)
        state = {"theta": theta, "m": np.zeros_like(theta), "v": np.zeros_like(theta), "t": 0}
        for epoch in (1, 2):
            state, loss, n = tr.train_epoch(spark, rows, state, epoch, batch_size=64)
        assert n == 900 and state["t"] == 2 * 15
        found.append((state["theta"], loss))
    for weights, loss in found[1:]:
        assert np.allclose(weights, found[0][0], rtol=0, atol=1e-9)
        assert loss == pytest.approx(found[0][1], rel=1e-9)
    assert np.abs(found[0][0] - theta).max() > 1e-3


def test_moments_of_resting_units_do_not_linger_below_normal_numbers():
    """Arithmetic on numbers below the smallest normal one slows every later step."""
    rows = pd.DataFrame(np.random.default_rng(5).normal(size=(2000, 11)), columns=[f"z{i}" for i in range(10)] + ["y"])
    theta = np.zeros(tr.N_PARAMS)
    state = {"theta": theta, "m": np.full_like(theta, 1e-3), "v": np.full_like(theta, 1e-6), "t": 1}
    kernel = tr.block_kernel(SimpleNamespace(value=state), 0, len(rows), (1, 0), 1, 0.0, 10, 0.0, 6.44)
    (result,) = kernel([rows.assign(place=range(len(rows)))])
    moments = np.abs(np.concatenate([result["m"][0], result["v"][0]]))
    assert not ((moments > 0) & (moments < np.finfo(np.float32).tiny)).any()


def test_weights_travel_through_all_blocks(spark):
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(900, 10)), rng.normal(10, 4, size=900)
    theta = tr.initial_parameters(0, 10.0, 16.0)
    found = []
    for workers in (1, 3):
        state = {"theta": theta, "m": np.zeros_like(theta), "v": np.zeros_like(theta), "t": 0}
        state, loss, n = tr.train_epoch(spark, placed_rows(spark, x, y, workers), state, 1, batch_size=64,
                                        block_rows=256)
        assert n == 900 and state["t"] == 15
        found.append((state["theta"], loss))
    assert np.allclose(found[0][0], found[1][0], rtol=0, atol=1e-9)
    assert found[0][1] == pytest.approx(found[1][1], rel=1e-9)


def test_blocks_are_trained_from_the_same_weights(spark):
    """Blocks that do not wait for each other can be trained at the same time."""
    rng = np.random.default_rng(6)
    x, y = rng.normal(size=(512, 10)), rng.normal(10, 4, size=512)
    theta = tr.initial_parameters(0, 10.0, 16.0)
    state = {"theta": theta, "m": np.zeros_like(theta), "v": np.full_like(theta, 1e-4), "t": 1000}
    rows = pd.DataFrame(x, columns=[f"z{i}" for i in range(10)]).assign(y=y, place=range(512))
    alone = []
    for block in (0, 1):
        kernel = tr.block_kernel(SimpleNamespace(value=state), 256 * block, 256, tr.dealt_places(256, block, 1), 64,
                                 tr.LEARNING_RATE, 10, tr.LOG_VAR_MIN, tr.LOG_VAR_MAX)
        alone += [result["theta"][0] for result in kernel([rows[256 * block:256 * (block + 1)]])]
    new, _, _ = tr.train_epoch(spark, placed_rows(spark, x, y, 2), state, 1, batch_size=64, block_rows=256)
    assert np.allclose(new["theta"], np.mean(alone, axis=0), rtol=0, atol=1e-9)
    assert np.abs(alone[0] - alone[1]).max() > 1e-6 and new["t"] == 1008


@pytest.mark.parametrize("n", [1, 2, 7, 256, 1000])
def test_every_epoch_deals_all_places(n):
    orders = set()
    for epoch in range(5):
        factor, offset = tr.dealt_places(n, 0, epoch)
        order = tuple((np.arange(n) * factor + offset) % n)
        assert sorted(order) == list(range(n))
        orders.add(order)
    assert len(orders) > 1 or n < 7


def test_epoch_gradient_matches_finite_differences(spark):
    rng = np.random.default_rng(7)
    n = 64
    x = rng.normal(size=(n, 10))
    y = rng.normal(10, 4, size=n)
    theta = tr.initial_parameters(0, 10.0, 16.0) + rng.normal(scale=0.05, size=tr.N_PARAMS)

    def loss(t):
        mu, raw = forward_numpy(x, tr.unpack(t))
        lv = np.clip(raw, 0, 6.44)
        return np.mean(0.5 * (lv + (y - mu) ** 2 / (np.exp(lv) + 1e-6)))

    rows = placed_rows(spark, x, y)
    lr = 1e-6
    state = {"theta": theta, "m": np.zeros_like(theta), "v": np.zeros_like(theta), "t": 0}
    new, _, _ = tr.train_epoch(spark, rows, state, 1, batch_size=n, lr=lr)
    # One Adam step from zero moments moves each weight by lr * sign(gradient).
    moved = np.sign(theta - new["theta"])
    idx = rng.choice(tr.N_PARAMS, 40, replace=False)
    for i in idx:
        e = np.zeros_like(theta)
        e[i] = 1e-6
        g = (loss(theta + e) - loss(theta - e)) / 2e-6
        if abs(g) > 1e-6:
            assert moved[i] == np.sign(g)


def test_trained_model_beats_constant_gaussian(spark):
    rng = np.random.default_rng(11)
    n = 3000
    x = rng.normal(size=(n, 10))
    mean = 15 + 5 * x[:, 0]
    spread = np.exp(0.5 + 0.5 * (x[:, 1] > 0))
    y = mean + spread * rng.normal(size=n)
    rows = placed_rows(spark, x, y).persist()
    theta = tr.initial_parameters(0, float(y.mean()), float(y.var()))
    state = {"theta": theta, "m": np.zeros_like(theta), "v": np.zeros_like(theta), "t": 0}
    for epoch in range(1, 16):
        state, _, _ = tr.train_epoch(spark, rows, state, epoch)
    model = tr.evaluate(spark, rows, state["theta"])
    assert model["nll"] < tr.constant_gaussian_nll(y, y.mean(), y.var()) - 0.3
    mu, raw = forward_numpy(x, tr.unpack(state["theta"]))
    sigma = np.sqrt(np.exp(np.clip(raw, 0, 6.44)))
    assert sigma[x[:, 1] > 0].mean() > sigma[x[:, 1] <= 0].mean()
