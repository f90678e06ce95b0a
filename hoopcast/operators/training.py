"""Distributed minibatch training of the mean-and-spread network.

The rows have places in one random order and lie in blocks of this order. In an epoch
every block starts from the same weights and is trained where it is stored, by one Spark
task that holds only its rows; all blocks are trained at the same time. The epoch ends
with the mean of their weights. Every epoch takes the rows of a block in a new order. The
result does not depend on the number of workers. Rows never reach the driver; one
parameter vector per block does.

The kernels below are closures over NumPy only, so executors need nothing
of this package.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast.functions.gaussian import LOG_VAR_MAX, LOG_VAR_MIN
from hoopcast.operators.network import LAYERS

BATCH_SIZE = 256
# Rows that a task holds in memory at a time, 44 bytes each.
BLOCK_ROWS = 2 ** 21
LEARNING_RATE = 1e-3
BETA_1, BETA_2, EPSILON = 0.9, 0.999, 1e-7

SHAPES = []
for _name, _n_in, _n_out in LAYERS:
    SHAPES += [(f"{_name}/w", (_n_out, _n_in)), (f"{_name}/b", (_n_out,))]
N_PARAMS = int(sum(np.prod(s) for _, s in SHAPES))


def unpack(vector: np.ndarray) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for key, shape in SHAPES:
        size = int(np.prod(shape))
        out[key] = vector[at:at + size].reshape(shape)
        at += size
    return out


def pack(params: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([params[key].reshape(-1) for key, _ in SHAPES])


def initial_parameters(seed: int, target_mean: float, target_var: float) -> np.ndarray:
    """Glorot-uniform weights and zero biases; the heads start at the target's
    mean and log-variance so the clipped variance head begins inside its range."""
    rng = np.random.default_rng(seed)
    params = {}
    for name, n_in, n_out in LAYERS:
        limit = np.sqrt(6.0 / (n_in + n_out))
        params[f"{name}/w"] = rng.uniform(-limit, limit, size=(n_out, n_in))
        params[f"{name}/b"] = np.zeros(n_out)
    params["mu_head/b"][:] = target_mean
    log_var = float(np.clip(np.log(max(target_var, 1e-6)), LOG_VAR_MIN + 0.1, LOG_VAR_MAX - 0.1))
    params["logvar_head/b"][:] = log_var
    return pack(params)


def dealt_places(n_rows: int, seed: int, epoch: int) -> tuple[int, int]:
    """Factor and offset that permute the places 0 to ``n_rows`` - 1 for one epoch."""
    rng = np.random.default_rng([seed, epoch])
    # Small enough for exact products of 64-bit numbers.
    most = min(n_rows, 2 ** 62 // max(n_rows, 1))
    factor = int(rng.integers(1, most + 1))
    while math.gcd(factor, n_rows) > 1:
        factor = factor % most + 1
    return factor, int(rng.integers(0, n_rows))


def block_of(block_rows: int) -> Column:
    """The number of the block in which a row's ``place`` lies."""
    return F.floor(F.col("place") / F.lit(block_rows))


def block_kernel(shared, first: int, n_rows: int, places: tuple[int, int], batch_size: int,
                 lr: float, n_features: int, lv_min: float, lv_max: float):
    """The training function of one block, for ``mapInPandas``.

    The block holds the places from ``first`` on, ``n_rows`` of them. Matrix products
    and moments use single precision; losses and the weights' sums use double precision.
    """
    shapes = SHAPES
    b1, b2, eps = BETA_1, BETA_2, EPSILON

    def run(batches):
        import numpy as _np
        import pandas as _pd

        columns = [f"z{i}" for i in range(n_features)]
        held = [(b[columns].to_numpy(_np.float32), b["y"].to_numpy(_np.float32), b["place"].to_numpy(_np.int64))
                for b in batches if len(b)]
        if not held:
            return
        inputs, labels, at = (_np.concatenate(part) for part in zip(*held))
        del held
        order = _np.argsort(((at - first) * places[0] + places[1]) % n_rows)
        inputs, labels = inputs[order], labels[order]
        state = shared.value
        theta, t = state["theta"].copy(), int(state["t"])
        weights, m, v = (state[key].astype(_np.float32) for key in ("theta", "m", "v"))
        grad, move = _np.empty_like(weights), _np.empty_like(weights)

        def views(vec):
            out, at = {}, 0
            for key, shape in shapes:
                size = int(_np.prod(shape))
                out[key] = vec[at:at + size].reshape(shape)
                at += size
            return out

        p, g = views(weights), views(grad)
        names = ("dense_1", "dense_2", "dense_3")
        # Every step writes its layers and their gradients into the same memory.
        held = [_np.empty((2, batch_size, len(p[f"{name}/b"])), _np.float32) for name in names]
        loss_sum = 0.0
        for start in range(0, len(labels), batch_size):
            x, y = inputs[start:start + batch_size], labels[start:start + batch_size].astype(_np.float64)
            layers = [x]
            for name, memory in zip(names, held):
                h = _np.matmul(layers[-1], p[f"{name}/w"].T, out=memory[0, :len(y)])
                h += p[f"{name}/b"]
                layers.append(_np.maximum(h, 0, out=h))
            h3 = layers[3]
            mu = (h3 @ p["mu_head/w"][0]).astype(_np.float64) + p["mu_head/b"]
            raw = (h3 @ p["logvar_head/w"][0]).astype(_np.float64) + p["logvar_head/b"]
            lv = _np.clip(raw, lv_min, lv_max)
            spread = _np.exp(lv)
            var = spread + 1e-6
            err = y - mu
            loss_sum += float(_np.sum(0.5 * (lv + err * err / var)))
            # Gradients of the batch's mean loss.
            d_mu = (-err / var / len(y)).astype(_np.float32)
            d_raw = (0.5 * (1.0 - err * err * spread / (var * var)) * ((raw >= lv_min) & (raw <= lv_max))
                     / len(y)).astype(_np.float32)
            g["mu_head/w"][0], g["mu_head/b"][0] = d_mu @ h3, d_mu.sum()
            g["logvar_head/w"][0], g["logvar_head/b"][0] = d_raw @ h3, d_raw.sum()
            dz = _np.multiply(d_mu[:, None], p["mu_head/w"], out=held[2][1, :len(y)])
            dz += d_raw[:, None] * p["logvar_head/w"]
            for i in (2, 1, 0):
                dz *= layers[i + 1] > 0
                _np.matmul(dz.T, layers[i], out=g[f"{names[i]}/w"])
                _np.sum(dz, 0, out=g[f"{names[i]}/b"])
                if i:
                    dz = _np.matmul(dz, p[f"{names[i]}/w"], out=held[i - 1][1, :len(y)])
            t += 1
            m *= b1
            m += _np.multiply(grad, 1.0 - b1, out=move)
            v *= b2
            grad *= grad
            v += _np.multiply(grad, 1.0 - b2, out=move)
            if t % 64 == 0:
                # Moments of units at rest shrink until processors handle them slowly;
                # long before that they are too small to move a weight.
                m[_np.abs(m) < 1e-30] = 0
                v[v < 1e-30] = 0
            _np.sqrt(v, out=move)
            move += eps
            _np.divide(m, move, out=move)
            move *= lr * (1.0 - b2 ** t) ** 0.5 / (1.0 - b1 ** t)
            theta -= move
            weights[:] = theta
        yield _pd.DataFrame({"loss_sum": [loss_sum], "steps": [t], "theta": [theta],
                             "m": [m.astype(_np.float64)], "v": [v.astype(_np.float64)]})

    return run


EPOCH_RESULT = T.StructType([
    T.StructField("loss_sum", T.DoubleType()), T.StructField("steps", T.LongType()),
    T.StructField("theta", T.ArrayType(T.DoubleType())),
    T.StructField("m", T.ArrayType(T.DoubleType())),
    T.StructField("v", T.ArrayType(T.DoubleType()))])


def train_epoch(spark: SparkSession, rows: DataFrame, state: dict, epoch: int,
                seed: int = 0, batch_size: int = BATCH_SIZE, lr: float = LEARNING_RATE,
                block_rows: int = BLOCK_ROWS) -> tuple[dict, float, int]:
    """One epoch over ``rows`` (columns z0..z9, y and ``place``, 0 to n - 1 in random order).

    Returns the new state (``theta``, ``m``, ``v``, ``t``), the mean training
    loss over rows during the epoch, and the number of rows. ``block_rows`` is a
    multiple of ``batch_size``, or all rows fit in one block. Rows that are not yet
    partitioned by their block are shuffled first.
    """
    n_features = len([c for c in rows.columns if c.startswith("z")])
    n_rows, spread = rows.count(), rows.rdd.getNumPartitions() > 1
    n_blocks = math.ceil(n_rows / block_rows)
    if n_blocks > 1 and block_rows % batch_size:
        raise ValueError(f"blocks of {block_rows} rows do not hold whole batches of {batch_size}")

    def train_block(block: int, shared) -> tuple[int, Row]:
        first = block * block_rows
        size = min(block_rows, n_rows - first)
        held = rows.filter(F.col("place").between(first, first + size - 1))
        if spread:
            held = held.repartition(n_blocks, block_of(block_rows))
        kernel = block_kernel(shared, first, size, dealt_places(size, seed + block, epoch), batch_size, lr,
                              n_features, LOG_VAR_MIN, LOG_VAR_MAX)
        return size, held.mapInPandas(kernel, EPOCH_RESULT).collect()[0]

    # Weights that grew apart from random ones have no useful mean, so new ones are
    # trained on one block before the others start from them.
    blocks = list(range(n_blocks))
    together = [blocks[:1], blocks[1:]] if state["t"] == 0 else [blocks]
    loss_sum = 0.0
    for group in filter(None, together):
        shared = spark.sparkContext.broadcast(state)
        with ThreadPoolExecutor(len(group)) as pool:
            found = list(pool.map(lambda block: train_block(block, shared), group))
        shared.unpersist()
        sizes = [size for size, _ in found]
        steps = sum(result.steps - state["t"] for _, result in found)
        state = {k: np.average([result[k] for _, result in found], axis=0, weights=sizes)
                 for k in ("theta", "m", "v")} | {"t": state["t"] + steps}
        loss_sum += sum(result.loss_sum for _, result in found)
    return state, loss_sum / n_rows, n_rows


def evaluation_kernel(shared, n_features: int, lv_min: float, lv_max: float):
    """Per-batch loss, absolute error and spread sums for ``mapInPandas``."""
    shapes = SHAPES

    def run(batches):
        import numpy as _np
        import pandas as _pd
        theta = shared.value
        p, at = {}, 0
        for key, shape in shapes:
            size = int(_np.prod(shape))
            p[key] = theta[at:at + size].reshape(shape)
            at += size
        for b in batches:
            if len(b) == 0:
                continue
            h = _np.stack([b[f"z{i}"].to_numpy(_np.float64) for i in range(n_features)], 1)
            for name in ("dense_1", "dense_2", "dense_3"):
                h = _np.maximum(h @ p[f"{name}/w"].T + p[f"{name}/b"], 0.0)
            mu = (h @ p["mu_head/w"].T + p["mu_head/b"])[:, 0]
            lv = _np.clip((h @ p["logvar_head/w"].T + p["logvar_head/b"])[:, 0], lv_min, lv_max)
            y = b["y"].to_numpy(_np.float64)
            err = y - mu
            yield _pd.DataFrame({
                "n": [len(y)], "nll": [float(_np.sum(0.5 * (lv + err * err / (_np.exp(lv) + 1e-6))))],
                "abs_err": [float(_np.sum(_np.abs(err)))],
                "sigma": [float(_np.sum(_np.sqrt(_np.exp(lv))))]})

    return run


def evaluate(spark: SparkSession, rows: DataFrame, theta: np.ndarray) -> dict:
    """Mean loss, absolute error and spread of ``theta`` over ``rows``."""
    n_features = len([c for c in rows.columns if c.startswith("z")])
    shared = spark.sparkContext.broadcast(theta)
    sums = rows.mapInPandas(evaluation_kernel(shared, n_features, LOG_VAR_MIN, LOG_VAR_MAX),
                            "n long, nll double, abs_err double, sigma double").agg(
        F.sum("n").alias("n"), F.sum("nll").alias("nll"), F.sum("abs_err").alias("abs_err"),
        F.sum("sigma").alias("sigma")).first()
    shared.unpersist()
    n = int(sums.n or 0)
    if n == 0:
        return {"n": 0, "nll": float("nan"), "mae": float("nan"), "mean_sigma": float("nan")}
    return {"n": n, "nll": sums.nll / n, "mae": sums.abs_err / n, "mean_sigma": sums.sigma / n}


def parameters_frame(spark: SparkSession, theta: np.ndarray, version: str) -> DataFrame:
    """A parameter vector in the stored network table layout (one row per unit)."""
    p = unpack(np.asarray(theta))
    rows = []
    for name, _n_in, n_out in LAYERS:
        w, b = p[f"{name}/w"], p[f"{name}/b"]
        rows += [(version, name, unit, float(b[unit]), [float(x) for x in w[unit]])
                 for unit in range(n_out)]
    return spark.createDataFrame(
        rows, "model_version string, layer string, unit int, bias double, weights array<double>")


def early_stopping(losses: list[float], min_delta: float = 1e-4,
                   patience: int = 6) -> tuple[int, bool]:
    """(last improved epoch, whether to stop) after the given validation losses.

    An epoch improves if its loss is more than ``min_delta`` below the lowest
    loss of all earlier epochs, improved or not.
    """
    lowest, best_epoch, misses = float("inf"), 0, 0
    for epoch, loss in enumerate(losses, start=1):
        if loss < lowest - min_delta:
            best_epoch, misses = epoch, 0
        else:
            misses += 1
        lowest = min(lowest, loss)
    return best_epoch, misses >= patience


def constant_gaussian_nll(y: pd.Series | np.ndarray, mean: float, var: float) -> float:
    """Loss of predicting one Gaussian for every row (a baseline to beat)."""
    y = np.asarray(y, dtype=np.float64)
    return float(np.mean(0.5 * (np.log(var) + (y - mean) ** 2 / (var + 1e-6))))
