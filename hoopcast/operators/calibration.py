"""Correcting threshold probabilities by what past games showed.

A curve per model version and threshold maps a predicted probability to the
share of such predictions that came true. It is a non-decreasing least-squares
fit (isotonic regression), kept as a Spark ML model that can be loaded again.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.gaussian import clamp_sigma, with_threshold_probability
from hoopcast.operators.scoring import THRESHOLDS

PROBABILITY_DECIMALS = 9


def outcomes_by_probability(scored: DataFrame, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """Per version, threshold, split and probability ``p``: the predictions ``n`` and their ``hits``.

    ``scored`` has ``mu_pts``, ``sigma_pts`` and the points that came (``next_points``).
    """
    scored = scored.withColumn("spread", clamp_sigma(F.col("sigma_pts")))
    for k in thresholds:
        scored = with_threshold_probability(scored, "mu_pts", "spread", k, f"p{k}")
    chances = F.array(*[F.struct(
        F.lit(k).alias("threshold"),
        F.round(f"p{k}", PROBABILITY_DECIMALS).alias("p"),
        (F.col("next_points") >= k).cast("long").alias("hit")) for k in thresholds])
    return scored.select("model_version", "split", F.inline(chances)).filter(F.col("p").isNotNull()).groupBy(
        "model_version", "threshold", "split", "p").agg(
        F.count("hit").alias("n"), F.sum("hit").alias("hits"))


def curve_path(folder: str, version: str, threshold: int) -> str:
    return f"{folder}/{quote(version, safe='')}-{threshold}"


def fit_curves(outcomes: DataFrame, folder: str) -> list[tuple[str, int]]:
    """Fit and save one curve per version and threshold; their names.

    Spark pools the sorted predictions in parallel; only the steps that remain
    of each partition meet on the driver.
    """
    rows = outcomes.withColumn("rate", F.col("hits") / F.col("n")).withColumn("weight", F.col("n").cast("double"))
    isotonic = IsotonicRegression(featuresCol="p", labelCol="rate", weightCol="weight")
    names = sorted(map(tuple, outcomes.select("model_version", "threshold").distinct().collect()))
    for version, threshold in names:
        own = rows.filter((F.col("model_version") == version) & (F.col("threshold") == threshold))
        isotonic.fit(own).write().overwrite().save(curve_path(folder, version, threshold))
    return names


def corrected_outcomes(outcomes: DataFrame, names: list[tuple[str, int]], folder: str) -> DataFrame:
    """``outcomes`` with ``corrected``, the saved curve's value at ``p``."""
    return reduce(DataFrame.unionByName, [
        IsotonicRegressionModel.load(curve_path(folder, version, threshold))
        .setFeaturesCol("p").setPredictionCol("corrected").transform(outcomes.filter(
            (F.col("model_version") == version) & (F.col("threshold") == threshold)))
        for version, threshold in names])


def correction_report(corrected: DataFrame) -> DataFrame:
    """Mean probability and squared error before and after the correction, per split."""
    total = F.sum("n")

    def brier(p: str) -> F.Column:
        missed = F.col("n") - F.col("hits")
        return F.sum(F.col("hits") * F.pow(1 - F.col(p), F.lit(2)) + missed * F.pow(F.col(p), F.lit(2))) / total

    return corrected.groupBy("model_version", "threshold", "split").agg(
        total.alias("n_rows"), (F.sum("hits") / total).alias("reached"),
        (F.sum(F.col("p") * F.col("n")) / total).alias("mean_p"),
        (F.sum(F.col("corrected") * F.col("n")) / total).alias("mean_corrected"),
        brier("p").alias("brier"), brier("corrected").alias("brier_corrected"))
