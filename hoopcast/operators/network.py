"""The mean-and-spread network: bundles, standardization and inference.

A model bundle is a version string, a scaler (mean and scale per input, in
input order) and the weights of a dense network 10 -> 128 -> 64 -> 64 with
ReLU, followed by two linear heads: ``mu`` and a log-variance clipped to
[0, 6.44]. Bundles are a few thousand numbers, so they are collected once on
the driver behind a size check and shipped to executors as a broadcast;
inference runs as an Arrow-batched pandas UDF doing NumPy matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.functions.gaussian import LOG_VAR_MAX, LOG_VAR_MIN
from hoopcast.schemas import MODEL_INPUTS

# Layer names, input and output widths of the network, in evaluation order.
LAYERS = [("dense_1", 10, 128), ("dense_2", 128, 64), ("dense_3", 64, 64),
          ("mu_head", 64, 1), ("logvar_head", 64, 1)]
HIDDEN = ["dense_1", "dense_2", "dense_3"]
# A bundle larger than this is not a model of this shape; refuse to collect it.
MAX_BUNDLE_ROWS = 10_000


@dataclass
class Bundle:
    """One model version: scaler, ordered input names and layer weights."""

    version: str
    features: list[str]
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)  # [out, in]
    biases: dict[str, np.ndarray] = field(default_factory=dict)   # [out]

    def n_params(self) -> int:
        return int(sum(w.size for w in self.weights.values())
                   + sum(b.size for b in self.biases.values()))

    def as_arrays(self) -> dict[str, np.ndarray]:
        out = {}
        for name in self.weights:
            out[f"{name}/w"] = self.weights[name]
            out[f"{name}/b"] = self.biases[name]
        return out


def _bounded_collect(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_BUNDLE_ROWS + 1).collect()
    if len(rows) > MAX_BUNDLE_ROWS:
        raise ValueError(f"{what} has more than {MAX_BUNDLE_ROWS} rows; not a model bundle")
    return rows


def load_scaler(scaler_params: DataFrame, version: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    rows = _bounded_collect(scaler_params.filter(F.col("model_version") == version)
                            .select("position", "feature_name", "mean", "scale"),
                            "scaler")
    rows = sorted({(r.position, r.feature_name, r.mean, r.scale) for r in rows})
    if not rows:
        raise ValueError(f"no scaler for model version {version!r}")
    names = [r[1] for r in rows]
    return names, np.array([r[2] for r in rows]), np.array([r[3] for r in rows])


def load_network(network_params: DataFrame, version: str) -> tuple[dict, dict]:
    rows = _bounded_collect(network_params.filter(F.col("model_version") == version)
                            .select("layer", "unit", "bias", "weights"), "network")
    weights, biases = {}, {}
    for name, n_in, n_out in LAYERS:
        units = sorted((r.unit, r.bias, r.weights) for r in rows if r.layer == name)
        if len(units) != n_out or any(len(u[2]) != n_in for u in units):
            raise ValueError(f"layer {name} of {version!r} is not {n_in} -> {n_out}")
        weights[name] = np.array([u[2] for u in units], dtype=np.float64)
        biases[name] = np.array([u[1] for u in units], dtype=np.float64)
    return weights, biases


def load_bundle(scaler_params: DataFrame, network_params: DataFrame, version: str) -> Bundle:
    """Collect one version's scaler and network, checking its shape."""
    names, mean, scale = load_scaler(scaler_params, version)
    weights, biases = load_network(network_params, version)
    return Bundle(version, names, mean, scale, weights, biases)


def standardized_columns(bundle: Bundle) -> list[Column]:
    """z_i = (x_i - mean_i) / scale_i for the bundle's inputs, in its order."""
    return [((F.col(name).cast("double") - F.lit(float(m))) / F.lit(float(s))).alias(f"z{i}")
            for i, (name, m, s) in enumerate(zip(bundle.features, bundle.mean, bundle.scale))]


def forward_numpy(z: np.ndarray, params: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Network output (mu, unclipped log-variance) for a batch of inputs."""
    h = z
    for name in HIDDEN:
        h = np.maximum(h @ params[f"{name}/w"].T + params[f"{name}/b"], 0.0)
    mu = h @ params["mu_head/w"].T + params["mu_head/b"]
    lv = h @ params["logvar_head/w"].T + params["logvar_head/b"]
    return mu[:, 0], lv[:, 0]


def network_udf(spark: SparkSession, bundle: Bundle):
    """A pandas UDF from the struct of standardized inputs to (mu, log_var).

    The body imports only NumPy and pandas and reads the weights from a
    broadcast, so executors need nothing of this package.
    """
    shared = spark.sparkContext.broadcast(bundle.as_arrays())
    lv_min, lv_max = LOG_VAR_MIN, LOG_VAR_MAX

    @F.pandas_udf("mu double, log_var double")
    def apply_network(z: pd.DataFrame) -> pd.DataFrame:
        import numpy as _np
        p = shared.value
        h = z.to_numpy(dtype=_np.float64, na_value=_np.nan)
        for name in ("dense_1", "dense_2", "dense_3"):
            h = _np.maximum(h @ p[f"{name}/w"].T + p[f"{name}/b"], 0.0)
        mu = (h @ p["mu_head/w"].T + p["mu_head/b"])[:, 0]
        lv = _np.clip((h @ p["logvar_head/w"].T + p["logvar_head/b"])[:, 0], lv_min, lv_max)
        return pd.DataFrame({"mu": mu, "log_var": lv})

    return apply_network


def with_network_outputs(spark: SparkSession, df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``mu_pts`` and clipped ``log_var``; NULL when any input is NULL."""
    z = standardized_columns(bundle)
    complete = F.lit(True)
    for name in bundle.features:
        complete = complete & F.col(name).isNotNull() & ~F.isnan(F.col(name).cast("double"))
    out = network_udf(spark, bundle)(F.struct(*z))
    return (df.withColumn("_net", out)
            .withColumn("mu_pts", F.when(complete, F.col("_net.mu")))
            .withColumn("log_var", F.when(complete, F.col("_net.log_var")))
            .drop("_net"))


def with_each_version(spark: SparkSession, df: DataFrame, bundles: list[Bundle]) -> DataFrame:
    """Each row once per bundle, with its ``model_version``, ``mu_pts`` and ``log_var``.

    All networks are applied to a batch of rows together, so ``df`` is computed once.
    """
    columns = df.columns
    for i, bundle in enumerate(bundles):
        df = with_network_outputs(spark, df, bundle).withColumn(f"_version_{i}", F.struct(
            F.lit(bundle.version).alias("model_version"), "mu_pts", "log_var")).drop("mu_pts", "log_var")
    versions = F.array(*[F.col(f"_version_{i}") for i in range(len(bundles))])
    return df.select(*columns, F.inline(versions))


def check_inputs(bundle: Bundle) -> None:
    if sorted(bundle.features) != sorted(MODEL_INPUTS):
        raise ValueError(f"bundle {bundle.version!r} inputs {bundle.features} "
                         f"are not the model inputs")
