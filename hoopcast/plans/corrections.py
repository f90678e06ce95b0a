"""Bringing stored games and lines up to their latest fetches.

The loads keep the first fetch of every key, so a game first seen live keeps
its partial lines until this job runs.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.operators import features as feat
from hoopcast.operators import ingest
from hoopcast.sources.feeds import Feeds
from hoopcast.sources.store import TableStore

log = logging.getLogger(__name__)

GAME_VALUES = ["game_date", "home_team_id", "away_team_id", "status"]
LINE_VALUES = ["team_id", "minutes", "points"]


def corrected(stored: DataFrame, fetches: DataFrame, keys: list[str], values: list[str],
              sources: tuple[str, ...] = ()) -> DataFrame:
    """The ``stored`` rows whose latest fetch has other ``values``, with those values.

    ``sources`` are taken along with them, but no row changes for their sake:
    the same minutes may be written in two ways.
    """
    latest = fetches.groupBy(*keys).agg(F.max(F.struct("fetched_at", *values, *sources)).alias("latest"))
    differs: Column = reduce(lambda a, b: a | b, [
        ~F.col(c).eqNullSafe(F.col(f"latest.{c}")) for c in values])
    changed = stored.join(latest, keys).filter(differs)
    return changed.select(*[F.col(f"latest.{c}").alias(c) if c in (*values, *sources) else F.col(c)
                            for c in stored.columns])


def apply_corrections(feeds: Feeds, store: TableStore, as_of_date: dt.date) -> tuple[int, int]:
    """Correct stored games and lines and rebuild one snapshot; the numbers changed."""
    games = corrected(store.read("games"), ingest.valid_scoreboard_rows(feeds.scoreboard_feed),
                      ["game_id"], GAME_VALUES)
    n_games = store.upsert("games", games)
    lines = corrected(store.read("player_game_stats"), ingest.boxscore_rows(feeds.boxscore_feed),
                      ["game_id", "player_id"], LINE_VALUES, ("minutes_raw",))
    n_lines = store.upsert("player_game_stats", lines)
    log.info("corrected %s games and %s lines", n_games, n_lines)
    snapshot = feat.feature_snapshot(store.read("player_game_stats"), store.read("games"), as_of_date)
    store.replace_partition("player_features_daily", as_of_date, snapshot)
    return n_games, n_lines
