"""Ingest jobs: rosters, scoreboard and box-score loads, daily window, backfill.

Every load is set-based (no per-date or per-game loop) and idempotent:
games and lines are written insert-if-absent, so rerunning a job, or
restarting it after a stop at any point, leaves the same stored tables.
Rejected rows are written to a quarantine table with a reason and never stop
the load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.dates import as_date
from hoopcast.operators import ingest
from hoopcast.sources.feeds import Feeds
from hoopcast.sources.store import TableStore, first_per_key

DAILY_WINDOW_DAYS = 7
LAST_STEP = "lines"


def load_rosters(feeds: Feeds, store: TableStore, cascade: bool = False) -> None:
    """Reload teams and players in full; ``cascade`` empties player dependants.

    By default stored games, lines, features and predictions are kept. With
    ``cascade`` the lines, features and predictions are emptied (they refer to
    players) while games are kept.
    """
    store.replace("teams", ingest.teams_from_feed(feeds.team_feed))
    store.replace("players", ingest.players_from_feed(feeds.player_feed))
    if cascade:
        for name in ("player_game_stats", "player_features_daily", "predictions_daily"):
            store.empty(name)


def quarantine_new(store: TableStore, rejects: DataFrame) -> None:
    """Append rejects not quarantined before (a replay adds nothing)."""
    seen = store.read("quarantine")
    cond = F.lit(True)
    for c in ("source", "game_id", "player_id", "fetched_at", "reason"):
        cond = cond & rejects[c].eqNullSafe(seen[c])
    store.append("quarantine", rejects.join(seen, cond, "left_anti"))


def load_scoreboard(store: TableStore, scoreboard: DataFrame) -> None:
    """Store the first valid fetch of every new game; quarantine dateless rows."""
    rows = ingest.scoreboard_rows(scoreboard)
    rejects = rows.filter(F.col("game_date").isNull()).select(
        F.lit("scoreboard").alias("source"), "game_id",
        F.lit(None).cast("long").alias("player_id"), "fetched_at",
        F.lit(ingest.REJECT_BAD_DATE).alias("reason"))
    quarantine_new(store, rejects)
    valid = rows.filter(F.col("game_date").isNotNull()).select(*ingest.GAME_COLUMNS)
    store.insert_if_absent("games", valid, ["fetched_at"])


def load_lines(store: TableStore, boxscore: DataFrame, players: DataFrame) -> None:
    """Store the first fetch of every new (game, player) line with known references."""
    games = store.read("games")
    tagged = ingest.tag_boxscore_rows(boxscore, games, players)
    rejects = tagged.filter(F.col("reason").isNotNull()).select(
        F.lit("boxscore").alias("source"), "game_id", "player_id", "fetched_at", "reason")
    quarantine_new(store, rejects)
    # All columns are stored, so one selection of whole rows moves the least data.
    first = first_per_key(ingest.keyed_lines(boxscore), ingest.LINE_KEYS, ["fetched_at"])
    lines = ingest.known_lines(first, games, players)
    store.insert_if_absent("player_game_stats", lines, ["fetched_at"])


def record_progress(store: TableStore, job: str, step: str,
                    start: dt.date | None, end: dt.date | None) -> None:
    spark = store.spark
    row = spark.createDataFrame(
        [(job, step, start, end, dt.datetime.now(dt.timezone.utc))],
        store.schema("ingest_progress"))
    store.append("ingest_progress", row)


def unfinished_run(store: TableStore, job: str, start: dt.date | None,
                   end: dt.date | None) -> set[str]:
    """Steps that a stopped run of the job and range got done; none after a whole run."""
    steps = store.read("ingest_progress").filter(
        (F.col("job") == job) & F.col("range_start").eqNullSafe(F.lit(start).cast("date"))
        & F.col("range_end").eqNullSafe(F.lit(end).cast("date")))
    done = steps.groupBy("step").count().collect()
    runs = {r.step: r["count"] for r in done}
    return {step for step, count in runs.items() if count > runs.get(LAST_STEP, 0)}


def ingest_request_dates(feeds: Feeds, store: TableStore, start: dt.date | None, end: dt.date,
                         visible_before: dt.datetime | None, job: str) -> None:
    """Load games requested for dates in [start, end] and then their box scores.

    ``start`` None means from the first date on. Only fetches made before
    ``visible_before`` are seen (all when None). A run that was stopped between
    the steps resumes with its second step; after a whole run, the next one
    does both again and adds what was fetched since.
    """
    if visible_before is not None:
        feeds = feeds.fetched_before(visible_before)
    requested = feeds.scoreboard_feed.filter(F.col("request_date") <= end.isoformat())
    if start is not None:
        requested = requested.filter(F.col("request_date") >= start.isoformat())
    if "games" not in unfinished_run(store, job, start, end):
        load_scoreboard(store, requested)
        record_progress(store, job, "games", start, end)
    window_games = ingest.valid_scoreboard_rows(requested).select("game_id").distinct()
    stored_window_games = store.read("games").join(window_games, "game_id", "left_semi")
    boxscore = feeds.boxscore_feed.join(
        stored_window_games.select(F.col("game_id").alias("gameId")), "gameId", "left_semi")
    load_lines(store, boxscore, ingest.players_from_feed(feeds.player_feed))
    record_progress(store, job, LAST_STEP, start, end)


def ingest_recent_days(feeds: Feeds, store: TableStore, run_date: str | dt.date,
                       days: int = DAILY_WINDOW_DAYS) -> None:
    """Daily ingest of the ``days`` dates before ``run_date``.

    Sees fetches made before the end of the run date (UTC), and reports what it
    met in ``daily_counts`` and ``daily_gaps``.
    """
    r = as_date(run_date)
    start, end = r - dt.timedelta(days=days), r - dt.timedelta(days=1)
    visible = feeds.fetched_before(r + dt.timedelta(days=1))
    ingest_request_dates(visible, store, start, end, None, job=f"daily:{r.isoformat()}")
    report_ingest(visible, store, r, start, end)


def report_ingest(feeds: Feeds, store: TableStore, run_date: dt.date, start: dt.date,
                  end: dt.date) -> None:
    """Store what an ingest of request dates ``start`` to ``end`` met.

    ``daily_counts`` gets the new, existing and rejected rows per fetch day,
    and ``daily_gaps`` the dates without games and the games without lines.
    """
    requested = feeds.scoreboard_feed.filter(
        F.col("request_date").between(start.isoformat(), end.isoformat()))
    asked = ingest.valid_scoreboard_rows(requested).select("game_id").distinct()
    games = store.read("games").join(asked, "game_id", "left_semi")
    lines = store.read("player_game_stats")
    boxscore = feeds.boxscore_feed.join(
        games.select(F.col("game_id").alias("gameId")), "gameId", "left_semi")
    run = F.lit(run_date).alias("run_date")
    counts = ingest.ingest_counts(requested, boxscore, games, lines,
                                  ingest.players_from_feed(feeds.player_feed))
    store.replace_partition("daily_counts", run_date, counts.select(run, "*"))
    dates = store.spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end)))
                                        .alias("game_date"))
    met = requested.select(F.try_to_date("request_date", "yyyy-MM-dd").alias("game_date"))
    idle = dates.join(met, "game_date", "left_anti").withColumn("game_id", F.lit(None).cast("string"))
    empty = games.join(lines, "game_id", "left_anti").select("game_date", "game_id")
    store.replace_partition("daily_gaps", run_date, idle.unionByName(empty).select(run, "*"))


def backfill(feeds: Feeds, store: TableStore, start_date: str | dt.date,
             end_date: str | dt.date) -> None:
    """Load every requested date from ``start_date`` to ``end_date`` inclusive.

    Nothing is loaded when start is after end. All fetches are visible.
    """
    s, e = as_date(start_date), as_date(end_date)
    if s > e:
        return
    ingest_request_dates(feeds, store, s, e, None, job="backfill")


def load_all(feeds: Feeds, store: TableStore) -> None:
    """Load every fetch of both feeds (the whole-feed form of the two loads)."""
    load_scoreboard(store, feeds.scoreboard_feed)
    load_lines(store, feeds.boxscore_feed, ingest.players_from_feed(feeds.player_feed))
