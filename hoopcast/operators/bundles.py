"""Checks of stored model bundles before scoring uses them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.operators.network import LAYERS
from hoopcast.schemas import MODEL_INPUTS


def _finite(c) -> F.Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def validate_bundles(scaler_params: DataFrame, network_params: DataFrame) -> DataFrame:
    """One row per model version: scaler completeness, input order, shapes, finiteness."""
    inputs = F.array(*[F.lit(n) for n in MODEL_INPUTS])
    scaler = scaler_params.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_features"),
        F.array_sort(F.collect_list(F.struct("position", "feature_name"))).alias("_order"),
        F.count_distinct("position").alias("_pos_distinct"),
        F.min("position").alias("_pos_min"), F.max("position").alias("_pos_max"),
        F.count_distinct("feature_name").alias("_names_distinct"),
        F.count_if(~F.array_contains(inputs, F.col("feature_name"))).alias("_unknown"),
        F.count_if(~(_finite(F.col("mean")) & _finite(F.col("scale"))
                     & (F.col("scale") != 0))).alias("_bad_scaler"))
    n = len(MODEL_INPUTS)
    scaler = scaler.select(
        "model_version", "n_features",
        F.array_join(F.transform("_order", lambda s: s["feature_name"]), ",").alias(
            "feature_order"),
        ((F.col("n_features") == n) & (F.col("_pos_distinct") == n) & (F.col("_pos_min") == 0)
         & (F.col("_pos_max") == n - 1) & (F.col("_names_distinct") == n)
         & (F.col("_unknown") == 0)).alias("features_ok"),
        "_bad_scaler")

    expected = {name: (n_in, n_out) for name, n_in, n_out in LAYERS}
    per_layer = network_params.groupBy("model_version", "layer").agg(
        F.count(F.lit(1)).alias("_units"), F.count_distinct("unit").alias("_distinct"),
        F.min("unit").alias("_umin"), F.max("unit").alias("_umax"),
        F.min(F.size("weights")).alias("_wmin"), F.max(F.size("weights")).alias("_wmax"),
        F.sum(F.size("weights") + F.lit(1)).alias("_params"),
        F.count_if(~(_finite(F.col("bias"))
                     & F.forall("weights", lambda w: _finite(w)))).alias("_bad"))
    layer_ok = F.lit(False)
    for name, (n_in, n_out) in expected.items():
        layer_ok = layer_ok | ((F.col("layer") == name) & (F.col("_units") == n_out)
                               & (F.col("_distinct") == n_out) & (F.col("_umin") == 0)
                               & (F.col("_umax") == n_out - 1) & (F.col("_wmin") == n_in)
                               & (F.col("_wmax") == n_in))
    network = per_layer.groupBy("model_version").agg(
        F.sum("_params").cast("long").alias("n_params"),
        (F.count_if(layer_ok) == len(expected)).alias("_layers_ok"),
        F.count(F.lit(1)).alias("_n_layers"), F.sum("_bad").alias("_bad_network"))
    out = scaler.join(network, "model_version", "full_outer")
    return out.select(
        "model_version",
        F.coalesce("n_features", F.lit(0)).cast("long").alias("n_features"),
        "feature_order",
        F.coalesce("features_ok", F.lit(False)).alias("features_ok"),
        F.coalesce("n_params", F.lit(0)).cast("long").alias("n_params"),
        F.coalesce(F.col("_layers_ok") & (F.col("_n_layers") == len(expected)),
                   F.lit(False)).alias("shapes_ok"),
        ((F.coalesce("_bad_scaler", F.lit(0)) == 0)
         & (F.coalesce("_bad_network", F.lit(0)) == 0)).alias("finite_ok"))
