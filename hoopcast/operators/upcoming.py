"""Features of games that are still to be played.

A run date sees what was fetched by its end. For each run date, a team's next
game comes from the latest announcement of each game, and a player's features
come from the games played before that date, as if the next game followed them.
Any number of run dates is computed in one plan: every player's games are
gathered once (a few dozen a season), and each date picks its last ten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.functions.dates import parse_game_date
from hoopcast.operators import features as feat


def next_team_games(schedule_feed: DataFrame, games: DataFrame, first: dt.date,
                    last: dt.date) -> DataFrame:
    """Each team's next unplayed game on every run date from ``first`` to ``last``.

    ``games`` are the stored games. Returns ``as_of_date``, ``team_id`` and the
    game's ``game_id``, ``game_date``, ``home_team_id`` and ``away_team_id``.
    """
    # The last announcement of a day holds until the next day with one.
    announced = schedule_feed.groupBy(
        F.col("GAME_ID").alias("game_id"), F.to_date("fetched_at").alias("known_on")).agg(
        F.max(F.struct("fetched_at", "GAME_DATE_EST", "HOME_TEAM_ID", "VISITOR_TEAM_ID")).alias("a"))
    by_game = Window.partitionBy("game_id").orderBy("known_on")
    held = announced.select(
        "game_id", "known_on", F.lead("known_on").over(by_game).alias("replaced_on"),
        parse_game_date("a.GAME_DATE_EST").alias("game_date"),
        F.col("a.HOME_TEAM_ID").alias("home_team_id"),
        F.col("a.VISITOR_TEAM_ID").alias("away_team_id")).dropna(
        subset=["game_date", "home_team_id", "away_team_id"])
    start = F.greatest("known_on", F.lit(first))
    end = F.least("game_date", F.date_sub("replaced_on", 1), F.lit(last))
    upcoming = held.filter(start <= end).withColumn(
        "as_of_date", F.explode(F.sequence(start, end)))
    stored = games.select("game_id", F.col("game_date").alias("stored_date"),
                          F.to_date("fetched_at").alias("stored_on"))
    played = (F.col("stored_on") <= F.col("as_of_date")) & (F.col("stored_date") < F.col("as_of_date"))
    upcoming = upcoming.join(stored, "game_id", "left").filter(~F.coalesce(played, F.lit(False)))
    game = F.struct("game_date", "game_id", "home_team_id", "away_team_id")
    teams = upcoming.select("as_of_date", game.alias("game"), F.explode(
        F.array("home_team_id", "away_team_id")).alias("team_id"))
    return teams.groupBy("as_of_date", "team_id").agg(F.min("game").alias("game")).select(
        "as_of_date", "team_id", "game.*")


def upcoming_features(lines: DataFrame, games: DataFrame, team_games: DataFrame,
                      first: dt.date, last: dt.date) -> DataFrame:
    """Gated feature rows of ``team_games`` for each player of the team.

    A player belongs to the team of the last game before the run date. Returns
    the columns of a feature snapshot and ``game_date``.
    """
    played = lines.join(games.select("game_id", "game_date", F.col("fetched_at").alias("game_known")),
                        "game_id")
    one = F.struct("game_date", "game_id", "team_id", "points", "minutes",
                   F.to_date(F.greatest("game_known", "fetched_at")).alias("known_on"))
    history = played.groupBy("player_id").agg(F.array_sort(F.collect_list(one)).alias("games"))
    dated = history.withColumn("as_of_date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    before = F.filter("games", lambda g: (g["game_date"] < F.col("as_of_date"))
                      & (g["known_on"] <= F.col("as_of_date")))
    recent = dated.select("player_id", "as_of_date", F.slice(F.reverse(before), 1, 10).alias("recent"))
    asked = recent.withColumn("team_id", F.get("recent", F.lit(0))["team_id"]).join(
        team_games, ["as_of_date", "team_id"])

    each = asked.select("as_of_date", "player_id", "team_id", "game_id", "game_date", "home_team_id",
                        "away_team_id", F.posexplode("recent").alias("place", "g"))
    points, minutes = F.col("g.points"), F.col("g.minutes")
    last_game, last_five = F.col("place") == 0, F.col("place") < 5
    # A player has one next game on a date, so the game's columns add no groups.
    rows = each.groupBy("as_of_date", "player_id", "team_id", "game_id", "game_date", "home_team_id",
                        "away_team_id").agg(
        F.datediff("game_date", F.max("g.game_date")).alias("rest_days"),
        F.avg(F.when(last_five, points)).alias("rolling_pts_5"),
        F.avg(points).alias("rolling_pts_10"), F.stddev_samp(points).alias("pts_std_10"),
        F.avg(F.when(last_five, minutes)).alias("rolling_min_5"),
        F.avg(minutes).alias("rolling_min_10"), F.stddev_samp(minutes).alias("min_std_10"),
        F.max(F.when(last_game, points)).alias("last_game_pts"),
        F.max(F.when(last_game, minutes)).alias("last_game_min"))
    flag = feat.home_flag(F.col("team_id"), F.col("home_team_id"))
    rows = feat.history_gate(rows.withColumn("home_flag", flag).withColumn(
        "opponent_team_id", feat.opponent_team(flag, F.col("home_team_id"), F.col("away_team_id"))))
    return rows.select(*feat.snapshot_fields(), "game_date")
