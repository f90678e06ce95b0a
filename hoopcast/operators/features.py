"""Leak-free rolling form features over each player's game history.

Per player, games are ordered by date and then game id (two games on one
date are ordered by id). Every frame ends at the previous game, so a game's
own points and minutes never reach its features. A NULL value still takes a
slot in a frame but is skipped by the mean and sample deviation. All frames
share one partitioning and order, so Spark plans them as a single shuffle on
``player_id``, one sort and one window pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.schemas import MODEL_INPUTS, PLAYER_FEATURES_DAILY



def player_history(by: tuple[str, ...] = ()):
    """Each player's games by date, then game id (per value of ``by`` as well)."""
    return Window.partitionBy(*by, "player_id").orderBy("game_date", "game_id")


# Columns that must be present for a row to enter the snapshot: at least two
# points values and one minutes value in the previous ten games.
GATE_COLUMNS = ["rolling_pts_10", "pts_std_10", "rolling_min_10"]

CONTEXT_COLUMNS = ["game_id", "player_id", "team_id", "game_date", "home_team_id",
                   "away_team_id", "home_flag", "opponent_team_id", "minutes", "points"]


def previous(n: int, by: tuple[str, ...] = ()):
    """The frame of the up to ``n`` games just before the current one."""
    return player_history(by).rowsBetween(-n, -1)


def home_flag(team_id: Column, home_team_id: Column) -> Column:
    """1 when the player's team is the home team, else 0 (NULLs give 0)."""
    return F.when(team_id == home_team_id, F.lit(1)).otherwise(F.lit(0))


def opponent_team(flag: Column, home_team_id: Column, away_team_id: Column) -> Column:
    """The away team for a home player, otherwise the home team."""
    return F.when(flag == 1, away_team_id).otherwise(home_team_id)


def game_context(lines: DataFrame, games: DataFrame, *extra: str) -> DataFrame:
    """Each stored line with its game's date and teams, home flag and opponent.

    ``extra`` names further columns of ``lines`` to keep. Games are few beside lines, so
    each task looks its games up in a hash table and does not sort its lines.
    """
    g = games.filter(F.col("game_date").isNotNull()).select(
        "game_id", "game_date", "home_team_id", "away_team_id").hint("shuffle_hash")
    ctx = lines.select("game_id", "player_id", "team_id", "minutes", "points", *extra).join(
        g, "game_id", "inner")
    flag = home_flag(F.col("team_id"), F.col("home_team_id"))
    return ctx.select(
        "game_id", "player_id", "team_id", "game_date", "home_team_id", "away_team_id",
        flag.cast("int").alias("home_flag"),
        opponent_team(flag, F.col("home_team_id"), F.col("away_team_id")).alias(
            "opponent_team_id"),
        F.col("minutes").cast("double"), F.col("points").cast("int"), *extra)


def with_form_windows(ctx: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add the nine look-back features and the previous game date.

    ``by`` adds partition columns, for example a run date when many
    snapshots are computed in one pass.
    """
    w = player_history(by)
    prev_date = F.lag("game_date").over(w)
    return ctx.select(
        "*",
        prev_date.alias("prev_game_date"),
        F.datediff(F.col("game_date"), prev_date).cast("int").alias("rest_days"),
        F.lag("points").over(w).cast("double").alias("last_game_pts"),
        F.lag("minutes").over(w).cast("double").alias("last_game_min"),
        F.avg("points").over(previous(5, by)).alias("rolling_pts_5"),
        F.avg("points").over(previous(10, by)).alias("rolling_pts_10"),
        F.stddev_samp("points").over(previous(10, by)).alias("pts_std_10"),
        F.avg("minutes").over(previous(5, by)).alias("rolling_min_5"),
        F.avg("minutes").over(previous(10, by)).alias("rolling_min_10"),
        F.stddev_samp("minutes").over(previous(10, by)).alias("min_std_10"))


def history_up_to(lines: DataFrame, games: DataFrame,
                  as_of_date: str | dt.date | None, *extra: str) -> DataFrame:
    """Joined lines whose game is on or before ``as_of_date`` (all if None)."""
    ctx = game_context(lines, games, *extra)
    if as_of_date is not None:
        ctx = ctx.filter(F.col("game_date") <= F.lit(_date(as_of_date)))
    return ctx


def ungated_features(lines: DataFrame, games: DataFrame,
                     as_of_date: str | dt.date) -> DataFrame:
    """Feature rows of every joined line up to the run date, before the gate."""
    return with_form_windows(history_up_to(lines, games, as_of_date)).withColumn(
        "as_of_date", F.lit(_date(as_of_date)))


def history_gate(features: DataFrame) -> DataFrame:
    """Keep rows with enough history: the three gate columns are all present."""
    cond = F.lit(True)
    for c in GATE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return features.filter(cond)


def snapshot_fields() -> list[Column]:
    """The 14 stored columns of a feature snapshot, in table order."""
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in PLAYER_FEATURES_DAILY.fields]


def snapshot_columns(features: DataFrame) -> DataFrame:
    """Feature rows with the stored columns only."""
    return features.select(*snapshot_fields())


def feature_snapshot(lines: DataFrame, games: DataFrame,
                     as_of_date: str | dt.date) -> DataFrame:
    """The gated daily snapshot for ``as_of_date``."""
    return snapshot_columns(history_gate(ungated_features(lines, games, as_of_date)))


def null_profile(ungated: DataFrame) -> DataFrame:
    """Row count, missing shares of the key and gate columns, and rows passing."""
    share = lambda c: F.avg(F.col(c).isNull().cast("double")).alias(f"null_{c}")
    passing = F.lit(True)
    for c in GATE_COLUMNS:
        passing = passing & F.col(c).isNotNull()
    return ungated.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[share(c) for c in ["game_id", "player_id", *GATE_COLUMNS]],
        F.count_if(passing).alias("n_passing"))


def player_form(ctx: DataFrame) -> DataFrame:
    """Per player and game date: 3/5/10-game means and spreads, plus activity.

    Each date's row comes from the player's first game that day; a row is
    first exactly when the previous game lies on an earlier date, which the
    same window pass already knows, so no second window is needed.
    """
    prev_date = F.lag("game_date").over(player_history())
    cols = []
    for n in (3, 5, 10):
        cols += [F.avg("points").over(previous(n)).alias(f"pts_mean_{n}"),
                 F.stddev_samp("points").over(previous(n)).alias(f"pts_std_{n}"),
                 F.avg("minutes").over(previous(n)).alias(f"min_mean_{n}")]
    played = F.count(F.when(F.col("minutes") > 0, F.lit(1))).over(previous(10))
    out = ctx.select(
        F.col("game_date").alias("feature_date"), "player_id", *cols,
        played.cast("int").alias("games_played_last_10"),
        F.datediff(F.col("game_date"), prev_date).cast("int").alias("days_since_last_game"),
        prev_date.alias("_prev_date"), "game_date")
    return out.filter(F.col("_prev_date").isNull()
                      | (F.col("_prev_date") < F.col("game_date"))).drop("_prev_date",
                                                                         "game_date")


def training_rows(ungated: DataFrame, horizon: int = 1) -> DataFrame:
    """Model inputs with a label from the game ``horizon`` games later.

    ``horizon=1`` labels a row with the player's following game (points and
    date), so features are one game stale; ``horizon=0`` uses the game's own
    points, which its features never include.
    """
    if horizon == 0:
        label = F.col("points").cast("double")
        label_date = F.col("game_date")
        names = ("target_points", "target_date")
    else:
        label = F.lead("points", horizon).over(player_history()).cast("double")
        label_date = F.lead("game_date", horizon).over(player_history())
        names = ("next_points", "next_game_date")
    rows = ungated.select("game_id", "player_id", *MODEL_INPUTS,
                          label.alias(names[0]), label_date.alias(names[1]))
    complete = F.lit(True)
    for c in [*MODEL_INPUTS, names[0]]:
        complete = complete & F.col(c).isNotNull()
    return rows.filter(complete)


def latest_per_key(snapshots: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """For each key, the row of its newest ``as_of_date`` (a map-side max)."""
    keys = keys or ["game_id", "player_id"]
    others = [c for c in snapshots.columns if c not in keys and c != "as_of_date"]
    newest = F.max(F.struct("as_of_date", *others)).alias("_newest")
    out = snapshots.groupBy(*keys).agg(newest)
    return out.select(*[F.col(f"_newest.{c}").alias(c) if c not in keys else F.col(c)
                        for c in snapshots.columns])


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
