"""The training job: chronological hold-out, scaler, epochs, early stopping, bundle."""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.functions.gaussian import clamp_sigma, gaussian_nll
from hoopcast.operators import training as tr
from hoopcast.operators.network import Bundle, load_bundle, with_network_outputs
from hoopcast.operators.ranking import rank_rows
from hoopcast.operators.training_data import (SPLIT_TRAIN, SPLIT_VALIDATION, check_split,
                                              chronological_split, date_cutoff,
                                              exact_median, fit_scaler)
from hoopcast.schemas import MODEL_INPUTS
from hoopcast.sources.store import TableStore

MAX_EPOCHS = 60
PATIENCE = 6
MIN_DELTA = 1e-4


@dataclass
class TrainingRun:
    version: str
    summary: dict
    history: list[dict] = field(default_factory=list)
    bundle: Bundle | None = None


def standardized_rows(rows: DataFrame, scaler: list, label: str) -> DataFrame:
    z = [((F.col(name).cast("double") - F.lit(float(m))) / F.lit(float(s))).alias(f"z{i}")
         for i, (name, m, s) in enumerate(scaler)]
    return rows.select("game_id", "player_id", *z, F.col(label).cast("double").alias("y"))


def placed_rows(rows: DataFrame, block_rows: int = tr.BLOCK_ROWS) -> DataFrame:
    """Cache standardized rows with their ``place`` in a random order, partitioned by block.

    The order follows a hash of the keys, so a training run can be repeated. Every epoch
    reads all rows again, so they keep only what training uses, inputs in its single precision.
    """
    order = [F.xxhash64("game_id", "player_id"), F.col("game_id"), F.col("player_id")]
    inputs = [F.col(c).cast("float").alias(c) for c in rows.columns if c.startswith("z")]
    placed = rank_rows(rows, order, "place").select(*inputs, "y", (F.col("place") - 1).alias("place"))
    blocks = max(1, math.ceil(placed.count() / block_rows))
    return placed.repartition(blocks, tr.block_of(block_rows)).persist(StorageLevel.MEMORY_AND_DISK)


def train_model(spark: SparkSession, training_rows: DataFrame, store: TableStore,
                version: str = "hetero_trained", label: str = "next_points",
                date_col: str = "next_game_date", max_epochs: int = MAX_EPOCHS,
                patience: int = PATIENCE, min_delta: float = MIN_DELTA, seed: int = 0,
                block_rows: int = tr.BLOCK_ROWS) -> TrainingRun:
    """Fit the network on the earliest 80% of label dates; validate on the rest.

    Saves the bundle (scaler, ordered inputs, best weights) and the per-epoch
    history under ``version`` in ``store``.
    """
    # Read by the split, the scaler and both sides' inputs.
    training_rows = training_rows.select(
        "game_id", "player_id", *MODEL_INPUTS, label, date_col).persist(StorageLevel.MEMORY_AND_DISK)
    cutoff = date_cutoff(training_rows, date_col).first()
    split = chronological_split(training_rows, cutoff.cutoff_day, date_col)
    n_train, n_val = check_split(split)
    train = split.filter(F.col("split") == SPLIT_TRAIN)
    val = split.filter(F.col("split") == SPLIT_VALIDATION)

    scaler_df = fit_scaler(train)
    scaler = [(r.feature_name, r.mean, r.scale) for r in scaler_df.orderBy("position").collect()]
    train_z = placed_rows(standardized_rows(train, scaler, label), block_rows)
    val_z = standardized_rows(val, scaler, label).persist(StorageLevel.MEMORY_AND_DISK)
    target = train_z.agg(F.avg("y").alias("m"), F.var_pop("y").alias("v")).first()

    theta = tr.initial_parameters(seed, float(target.m), float(target.v))
    state = {"theta": theta, "m": np.zeros_like(theta), "v": np.zeros_like(theta), "t": 0}
    history, losses, best_theta = [], [], theta
    for epoch in range(1, max_epochs + 1):
        state, train_nll, _ = tr.train_epoch(spark, train_z, state, epoch, seed, block_rows=block_rows)
        val_nll = tr.evaluate(spark, val_z, state["theta"])["nll"]
        losses.append(val_nll)
        best_epoch, stop = tr.early_stopping(losses, min_delta, patience)
        if best_epoch == epoch:
            best_theta = state["theta"].copy()
        history.append({"epoch": epoch, "train_nll": train_nll, "val_nll": val_nll,
                        "improved": best_epoch == epoch, "best_epoch": best_epoch})
        if stop:
            break

    metrics = tr.evaluate(spark, val_z, best_theta)
    save_bundle(spark, store, version, scaler_df, best_theta, history)
    bundle = load_bundle(store.read("model_scaler"), store.read("model_network"), version)
    sigma = with_network_outputs(spark, val.select(*MODEL_INPUTS), bundle).select(
        F.lit(version).alias("model_version"), F.sqrt(F.exp("log_var")).alias("sigma"))
    median_sigma = exact_median(sigma, "model_version", "sigma").first()["median"]
    train_z.unpersist()
    val_z.unpersist()
    training_rows.unpersist()
    summary = {"model_version": version, "train_rows": int(n_train), "val_rows": int(n_val),
               "cutoff_day": float(cutoff.cutoff_day),
               "best_epoch": int(history[-1]["best_epoch"]), "epochs_run": len(history),
               "val_nll": float(metrics["nll"]), "val_mae": float(metrics["mae"]),
               "val_median_sigma": float(median_sigma),
               "val_mean_sigma": float(metrics["mean_sigma"])}
    return TrainingRun(version, summary, history, bundle)


def backtest_month(spark: SparkSession, rows: DataFrame, store: TableStore,
                   month: dt.date) -> DataFrame:
    """One row: a model of all dates before ``month``, measured on that month.

    Beside it stands the rolling mean and spread of the last ten games.
    """
    version = f"backtest-{month:%Y-%m}"
    earlier = rows.filter(F.col("next_game_date") < F.lit(month))
    run = train_model(spark, earlier, store, version=version)
    test = rows.filter(F.trunc("next_game_date", "month") == F.lit(month))
    y, mean = F.col("next_points"), F.col("rolling_pts_10")
    log_var = 2 * F.log(clamp_sigma(F.col("pts_std_10")))
    return with_network_outputs(spark, test, run.bundle).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(gaussian_nll(y, F.col("mu_pts"), F.col("log_var"))).alias("model_nll"),
        F.avg(F.abs(y - F.col("mu_pts"))).alias("model_mae"),
        F.avg(gaussian_nll(y, mean, log_var)).alias("standin_nll"),
        F.avg(F.abs(y - mean)).alias("standin_mae")).select(
        F.lit(month).alias("month"),
        F.lit(run.summary["train_rows"] + run.summary["val_rows"]).cast("long").alias("train_rows"),
        "test_rows", "model_nll", "model_mae", "standin_nll", "standin_mae")


def backtest_months(spark: SparkSession, rows: DataFrame, stores: list[TableStore],
                    months: list[dt.date]) -> DataFrame:
    """The rows of ``backtest_month``. The months' models are trained at the same time.

    Training on one block of rows keeps one core busy. Each month has a store of its own, since a
    table has one writer.
    """
    with ThreadPoolExecutor(len(months)) as pool:
        found = pool.map(lambda store, month: backtest_month(spark, rows, store, month), stores, months)
        return reduce(DataFrame.unionByName, found)


def save_bundle(spark: SparkSession, store: TableStore, version: str, scaler_df: DataFrame,
                theta: np.ndarray, history: list[dict]) -> None:
    """Store scaler (ordered inputs), weights and history under one version."""
    store.upsert("model_scaler", scaler_df.withColumn("model_version", F.lit(version)))
    store.upsert("model_network", tr.parameters_frame(spark, theta, version))
    hist = spark.createDataFrame(
        [(version, h["epoch"], h["train_nll"], h["val_nll"], h["improved"], h["best_epoch"])
         for h in history], store.schema("training_history"))
    store.upsert("training_history", hist)
