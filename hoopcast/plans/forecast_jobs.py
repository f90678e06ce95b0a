"""Forecasts of unplayed games, and how good they turned out to be."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.operators.network import Bundle
from hoopcast.operators.scoring import score_features
from hoopcast.operators.upcoming import next_team_games, upcoming_features
from hoopcast.sources.store import TableStore


def forecast_upcoming(spark: SparkSession, store: TableStore, schedule_feed: DataFrame,
                      games: DataFrame, lines: DataFrame, bundle: Bundle,
                      as_of_date: dt.date) -> DataFrame:
    """Store features and predictions of every player's next game; the predictions.

    ``created_ts`` is left out, and the game's date and the opponent are added.
    """
    team_games = next_team_games(schedule_feed, games, as_of_date, as_of_date)
    rows = upcoming_features(lines, games, team_games, as_of_date, as_of_date).checkpoint()
    store.upsert("player_features_daily", rows.drop("game_date"))
    stored = store.read("player_features_daily").join(
        rows.select("as_of_date", "game_id", "player_id"), ["as_of_date", "game_id", "player_id"],
        "left_semi")
    store.upsert("predictions_daily", score_features(spark, stored, bundle))
    dates = rows.select("as_of_date", "game_id", "player_id", "game_date", "opponent_team_id")
    return store.read("predictions_daily").join(dates, ["as_of_date", "game_id", "player_id"]).drop(
        "created_ts")


def grade_forecasts(spark: SparkSession, schedule_feed: DataFrame, games: DataFrame,
                    lines: DataFrame, bundle: Bundle, first: dt.date, last: dt.date) -> DataFrame:
    """Per run date, the forecasts for games of that day against the points scored."""
    today = next_team_games(schedule_feed, games, first, last).filter("game_date = as_of_date")
    rows = upcoming_features(lines, games, today, first, last)
    outcome = lines.select("game_id", "player_id", "points")
    forecasts = score_features(spark, rows, bundle).join(outcome, ["game_id", "player_id"], "left")
    graded = F.col("mu_pts").isNotNull() & F.col("points").isNotNull()
    hit = (F.col("points") >= 20).cast("double")
    when = lambda value: F.when(graded, value)
    return forecasts.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.count_if(graded).alias("n_graded"),
        F.avg(when(F.abs(F.col("points") - F.col("mu_pts")))).alias("mae"),
        F.avg(when(F.col("mu_pts") - F.col("points"))).alias("bias"),
        F.sum(when(F.col("p20"))).alias("expected_20"),
        F.count_if(graded & (F.col("points") >= 20)).alias("reached_20"),
        F.avg(when(F.pow(F.col("p20") - hit, F.lit(2)))).alias("brier_20"))
