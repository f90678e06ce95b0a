"""Feature rows kept once, with the run dates from which they hold.

A stored line never changes, but a run date sees only what was fetched before
it. So a feature row changes only on the dates on which a line of the player's
earlier games becomes known, and between them it needs no new copy.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast.operators import features as feat
from hoopcast.operators import ingest
from hoopcast.schemas import FEATURE_COLUMNS, FEATURE_VERSIONS
from hoopcast.sources.feeds import Feeds

SAME_WITHIN = 1e-9


def lines_with_first_run_date(feeds: Feeds) -> DataFrame:
    """Every storable line with ``known_from``, the first run date whose snapshot can use it."""
    games = ingest.first_valid_games(feeds.scoreboard_feed)
    lines = ingest.stored_lines(feeds.boxscore_feed, games, ingest.players_from_feed(feeds.player_feed))
    joined = lines.join(games.select("game_id", "game_date", "home_team_id", "away_team_id",
                                     F.col("fetched_at").alias("game_fetched_at")), "game_id")
    flag = feat.home_flag(F.col("team_id"), F.col("home_team_id"))
    fetched = F.to_date(F.greatest("fetched_at", "game_fetched_at"))
    return joined.select(
        "game_id", "player_id", "game_date", flag.cast("int").alias("home_flag"),
        feat.opponent_team(flag, F.col("home_team_id"), F.col("away_team_id")).alias("opponent_team_id"),
        F.col("minutes").cast("double"), F.col("points").cast("double"),
        F.greatest("game_date", F.date_add(fetched, 1)).alias("known_from"))


def _mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    return F.when(F.size(values) > 0, total / F.size(values))


def _deviation(values: Column, mean: Column) -> Column:
    squares = F.aggregate(values, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return F.when(F.size(values) > 1, F.sqrt(squares / (F.size(values) - 1)))


def _present(games: str, value: str, n: int) -> Column:
    """The non-NULL values of the first ``n`` games of an array, newest first."""
    return F.filter(F.transform(F.slice(F.col(games), 1, n), lambda g: g[value]), lambda x: x.isNotNull())


def _differs(name: str) -> Column:
    now, before = F.col(name), F.col(f"before.{name}")
    if FEATURE_VERSIONS[name].dataType != T.DoubleType():
        return ~now.eqNullSafe(before)
    return F.coalesce(F.abs(now - before) >= SAME_WITHIN, now.isNull() != before.isNull())


def feature_versions(lines: DataFrame, after: dt.date | None, last: dt.date) -> DataFrame:
    """Each change of a player-game's feature row on run dates after ``after``, up to ``last``.

    ``in_snapshot`` is false from the date on which a row leaves the snapshot,
    when late lines leave it without enough history. Each row carries its
    player's earlier games while it is computed, as many as one player can play.
    """
    if after is not None:
        # Only players with newly known lines can have changed rows.
        changed = lines.filter((F.col("known_from") > F.lit(after)) & (F.col("known_from") <= F.lit(last)))
        lines = lines.join(changed.select("player_id").distinct(), "player_id", "left_semi")
    lines = lines.filter(F.col("known_from") <= F.lit(last))
    before = feat.player_history().rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.collect_list(F.struct("known_from", "game_date", "points", "minutes")).over(before)
    late = F.filter("earlier", lambda g: g["known_from"] > F.col("known_from"))
    dates = F.array_distinct(F.concat(F.array("known_from"), F.transform(late, lambda g: g["known_from"])))
    versions = lines.withColumn("earlier", earlier).withColumn("valid_from", F.explode(dates))
    known = F.filter("earlier", lambda g: g["known_from"] <= F.col("valid_from"))
    versions = versions.withColumn("recent", F.slice(F.reverse(known), 1, 10)).drop("earlier")
    versions = versions.withColumns({
        "pts_10": _present("recent", "points", 10), "min_10": _present("recent", "minutes", 10)})
    latest = F.get("recent", F.lit(0))
    versions = versions.withColumns({
        "rest_days": F.datediff("game_date", latest["game_date"]),
        "last_game_pts": latest["points"], "last_game_min": latest["minutes"],
        "rolling_pts_5": _mean(_present("recent", "points", 5)), "rolling_pts_10": _mean(F.col("pts_10")),
        "rolling_min_5": _mean(_present("recent", "minutes", 5)), "rolling_min_10": _mean(F.col("min_10"))})
    versions = versions.withColumns({
        "pts_std_10": _deviation(F.col("pts_10"), F.col("rolling_pts_10")),
        "min_std_10": _deviation(F.col("min_10"), F.col("rolling_min_10"))})
    enough = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in feat.GATE_COLUMNS])
    versions = versions.withColumn("in_snapshot", enough)
    by_row = Window.partitionBy("player_id", "game_id").orderBy("valid_from")
    versions = versions.withColumn("before", F.lag(F.struct("in_snapshot", *FEATURE_COLUMNS)).over(by_row))
    other_values = reduce(lambda a, b: a | b, [_differs(c) for c in FEATURE_COLUMNS])
    was_in = F.coalesce("before.in_snapshot", F.lit(False))
    kept = versions.filter((F.col("in_snapshot") != was_in) | (F.col("in_snapshot") & other_values))
    if after is not None:
        kept = kept.filter(F.col("valid_from") > F.lit(after))
    return kept.select(*FEATURE_VERSIONS.fieldNames())


def validity_intervals(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Feature rows with ``valid_from`` and ``valid_to``, their first and last run date in the range."""
    by_row = Window.partitionBy("player_id", "game_id").orderBy("valid_from")
    until = F.coalesce(F.date_sub(F.lead("valid_from").over(by_row), 1), F.lit(last))
    rows = versions.filter(F.col("valid_from") <= F.lit(last)).withColumn("valid_to", until)
    return rows.filter(F.col("in_snapshot") & (F.col("valid_to") >= F.lit(first))).select(
        F.greatest("valid_from", F.lit(first)).alias("valid_from"), "valid_to", "game_id", "player_id",
        *FEATURE_COLUMNS)
