"""Predictions: Gaussian spread, threshold probabilities and confidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.functions.gaussian import (clamp_sigma, confidence_score, sigma_from_log_var,
                                         with_threshold_probability)
from hoopcast.operators.network import Bundle, check_inputs, with_network_outputs
from hoopcast.schemas import PREDICTIONS_DAILY

THRESHOLDS = (15, 20, 25, 30)
CONFIDENCE_THRESHOLDS = (20, 25, 30)


def with_probabilities(df: DataFrame, mu: str = "mu_pts", sigma: str = "sigma_pts") -> DataFrame:
    """Add pK = P(points >= K) and confK for the standard thresholds."""
    for k in THRESHOLDS:
        df = with_threshold_probability(df, mu, sigma, k, f"p{k}")
    return df.withColumns({f"conf{k}": confidence_score(F.col(f"p{k}"), F.col(sigma))
                           for k in CONFIDENCE_THRESHOLDS})


def score_features(spark: SparkSession, features: DataFrame, bundle: Bundle,
                   created_ts=None) -> DataFrame:
    """Score feature rows into the predictions table's columns.

    A row with a missing input keeps its key with all nine numbers NULL.
    Scoring is row-local: no shuffle happens between the features and the
    write.
    """
    check_inputs(bundle)
    scored = with_network_outputs(spark, features, bundle)
    scored = scored.withColumn("sigma_pts", sigma_from_log_var(F.col("log_var"), clamp=True))
    scored = with_probabilities(scored)
    stamp = F.current_timestamp() if created_ts is None else F.lit(created_ts)
    scored = scored.withColumn("model_version", F.lit(bundle.version)).withColumn(
        "created_ts", stamp.cast("timestamp"))
    return scored.select(*[F.col(f.name).cast(f.dataType) for f in PREDICTIONS_DAILY.fields])


def standin_predictions(features: DataFrame, version: str = "rolling_standin") -> DataFrame:
    """Rolling mean and clamped rolling spread in place of the network."""
    df = (features.filter(F.col("pts_std_10").isNotNull())
          .withColumn("mu_pts", F.col("rolling_pts_10"))
          .withColumn("sigma_pts", clamp_sigma(F.col("pts_std_10"))))
    return with_probabilities(df).withColumn("model_version", F.lit(version))
