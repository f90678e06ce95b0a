"""How many points each opponent allows, and how far each player's points spread."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast.functions.gaussian import sigma_from_log_var
from hoopcast.operators import features as feat
from hoopcast.operators.network import Bundle, with_network_outputs


def points_allowed(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Points that each team allowed in each game (``team_id``, ``game_id``, ``allowed``).

    Games without two different teams, and games in which the other team has
    no points on record, do not count.
    """
    scored = lines.groupBy("game_id", F.col("team_id").alias("other_id")).agg(
        F.sum("points").alias("allowed")).filter(F.col("allowed").isNotNull())
    sides = games.filter(F.col("home_team_id") != F.col("away_team_id")).select(
        "game_id", "game_date", F.explode(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("other_id")),
            F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("other_id"))))
        .alias("side")).select("game_id", "game_date", "side.*")
    return sides.join(scored, ["game_id", "other_id"]).select(
        "team_id", "game_date", "game_id", "allowed")


def opponent_defense(lines: DataFrame, games: DataFrame, as_of_date: str | dt.date) -> DataFrame:
    """For each player-game, what the opponent allowed in its ten games before."""
    played = feat.history_up_to(lines, games, as_of_date).select(
        "game_id", "player_id", "opponent_team_id", "game_date")
    allowed = points_allowed(lines, games.filter(F.col("game_date") <= F.lit(as_of_date)))
    by_team = Window.partitionBy("team_id").orderBy("game_date", "game_id")
    ten = by_team.rowsBetween(-9, 0)
    form = allowed.select("team_id", "game_date", "game_id", F.struct(
        F.avg("allowed").over(ten).alias("mean"), F.count("allowed").over(ten).alias("n")).alias("form"))
    # Games that do not count for the opponent still need its form before them.
    asked = played.select(F.col("opponent_team_id").alias("team_id"), "game_date", "game_id",
                          F.lit(None).cast("struct<mean: double, n: bigint>").alias("form"))
    matches = (asked.filter(F.col("team_id").isNotNull()).unionByName(form)
               .groupBy("team_id", "game_date", "game_id").agg(F.max("form").alias("form")))
    earlier = by_team.rowsBetween(Window.unboundedPreceding, -1)
    before = matches.select(F.col("team_id").alias("opponent_team_id"), "game_id",
                            F.last("form", ignorenulls=True).over(earlier).alias("form"))
    return played.join(before, ["opponent_team_id", "game_id"], "left").select(
        "game_id", "player_id", "opponent_team_id", F.col("form.mean").alias("opp_allowed_10"),
        F.coalesce("form.n", F.lit(0)).cast("int").alias("opp_games_10"))


def volatility_profile(spark: SparkSession, ungated: DataFrame, players: DataFrame,
                       bundle: Bundle) -> DataFrame:
    """Each player's spread of points beside the mean spread that the model predicts.

    ``ungated`` has all feature rows. Those without enough history lack an input
    of the network, so they have no prediction and only their points count.
    """
    scored = with_network_outputs(spark, ungated, bundle).withColumn(
        "sigma", sigma_from_log_var(F.col("log_var"), clamp=True))
    spread = scored.groupBy("player_id").agg(
        F.count("points").alias("n_games"), F.stddev_samp("points").alias("points_std"),
        F.count("sigma").alias("n_predictions"), F.avg("sigma").alias("avg_sigma"))
    return spread.join(players, "player_id", "left").select(
        "player_id", "player_name", "n_games", "points_std", "n_predictions", "avg_sigma",
        (F.col("avg_sigma") - F.col("points_std")).alias("sigma_gap"))
