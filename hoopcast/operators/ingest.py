"""From raw fetches to stored games and player-game lines.

The stats feed is re-read many times: every game appears once per fetch of
its date, and every box-score fetch repeats all lines of the game. Stored
rows follow "first write wins": per key, the earliest valid fetch is kept and
later fetches (live-to-final updates, point corrections) never replace it.

All selections here are aggregations (the least ``fetched_at`` and what came with
it), which Spark combines map-side, so a game polled thousands of times shrinks
inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.dates import parse_game_date
from hoopcast.functions.minutes import parse_minutes
from hoopcast.sources.store import first_per_key

REJECT_BAD_DATE = "bad_game_date"
REJECT_UNKNOWN_GAME = "unknown_game"
REJECT_UNKNOWN_PLAYER = "unknown_player"
REJECT_EMPTY_BOXSCORE = "empty_boxscore"


def teams_from_feed(team_feed: DataFrame) -> DataFrame:
    """Team list to the ``teams`` dimension, values copied unchanged."""
    return team_feed.select(F.col("id").alias("team_id"),
                            F.col("abbreviation").alias("team_abbr"),
                            F.col("full_name").alias("team_name"))


def players_from_feed(player_feed: DataFrame) -> DataFrame:
    """Player list to the ``players`` dimension; names are not normalized."""
    return player_feed.select(F.col("id").alias("player_id"),
                              F.col("full_name").alias("player_name"))


def scoreboard_rows(scoreboard_feed: DataFrame) -> DataFrame:
    """Scoreboard fetches mapped to game columns, with the parsed date."""
    return scoreboard_feed.select(
        F.col("GAME_ID").alias("game_id"),
        parse_game_date("GAME_DATE_EST").alias("game_date"),
        F.lit(None).cast("string").alias("season"),
        F.col("HOME_TEAM_ID").alias("home_team_id"),
        F.col("VISITOR_TEAM_ID").alias("away_team_id"),
        F.col("GAME_STATUS_TEXT").alias("status"),
        F.col("fetched_at"),
        F.col("request_date"))


def valid_scoreboard_rows(scoreboard_feed: DataFrame) -> DataFrame:
    """Scoreboard rows that can be stored: a game id and a real game date."""
    return scoreboard_rows(scoreboard_feed).filter(
        F.col("game_date").isNotNull() & F.col("game_id").isNotNull())


GAME_COLUMNS = ["game_id", "game_date", "season", "home_team_id", "away_team_id",
                "status", "fetched_at"]


def first_valid_games(scoreboard_feed: DataFrame) -> DataFrame:
    """One stored game per id: its earliest fetch with a valid date."""
    rows = valid_scoreboard_rows(scoreboard_feed).select(*GAME_COLUMNS)
    return first_per_key(rows, ["game_id"], ["fetched_at"]).select(*GAME_COLUMNS)


def boxscore_rows(boxscore_feed: DataFrame, *extra: Column) -> DataFrame:
    """Box-score fetches mapped to line columns, minutes parsed, raw text kept.

    ``extra`` adds further columns made from the feed's.
    """
    return boxscore_feed.select(
        F.col("gameId").alias("game_id"),
        F.col("personId").alias("player_id"),
        F.col("teamId").alias("team_id"),
        parse_minutes("minutes").alias("minutes"),
        F.col("points"),
        F.col("minutes").alias("minutes_raw"),
        F.col("fetched_at"), *extra)


LINE_COLUMNS = ["game_id", "player_id", "team_id", "minutes", "points",
                "minutes_raw", "fetched_at"]


LINE_KEYS = ["game_id", "player_id"]


def keyed_lines(boxscore_feed: DataFrame, *extra: Column) -> DataFrame:
    """Box-score fetches that name a game and a player."""
    return boxscore_rows(boxscore_feed, *extra).filter(
        F.col("game_id").isNotNull() & F.col("player_id").isNotNull())


def first_lines(boxscore_feed: DataFrame, *extra: Column) -> DataFrame:
    """The earliest fetch of every (game, player) key, before reference checks.

    Rejection depends on the key only, so reducing to one row per key first
    is exact and keeps the later joins free of the feed's repeated fetches.

    Each column is selected by itself: Spark leaves out those that a report does not
    read, and reduces numbers and times in a hash table, without sorting every fetch.
    Fetches of one key at one time are copies, so the columns belong together.
    """
    rows = keyed_lines(boxscore_feed, *extra)
    values = [c for c in rows.columns if c not in (*LINE_KEYS, "fetched_at")]
    return rows.groupBy(*LINE_KEYS).agg(
        F.min("fetched_at").alias("fetched_at"),
        *[F.min_by(c, "fetched_at").alias(c) for c in values]).select(*rows.columns)


def known_lines(lines: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Lines whose game is stored and whose player is listed.

    These are inner joins with distinct keys, because Spark moves a semi-join below the
    selection of first lines, where it would shuffle and sort every repeated fetch.
    The few games of a task go to a hash table, so that its many lines are not sorted.
    """
    return (lines.join(games.select("game_id").distinct().hint("shuffle_hash"), "game_id")
            .join(players.select("player_id").distinct(), "player_id")
            .select(*LINE_COLUMNS))


def stored_lines(boxscore_feed: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Player-game lines as ``load_boxscores`` stores them from empty tables."""
    return known_lines(first_lines(boxscore_feed), games, players)


def tag_boxscore_rows(boxscore_feed: DataFrame, games: DataFrame,
                      players: DataFrame) -> DataFrame:
    """Every raw box-score row with ``reason``: NULL if storable, else why not.

    Stored games and players are small beside the fetches, so Spark broadcasts
    them where their size allows and the raw rows stay where they are.
    """
    return _with_reason(boxscore_rows(boxscore_feed), games, players)


def _with_reason(rows: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """``rows`` with the reference that their (game, player) breaks, if any."""
    checked = (rows
               .join(games.select("game_id", F.lit(True).alias("_game_ok")), "game_id", "left")
               .join(players.select("player_id", F.lit(True).alias("_player_ok")),
                     "player_id", "left"))
    return checked.withColumn(
        "reason", F.when(F.col("_game_ok").isNull(), F.lit(REJECT_UNKNOWN_GAME))
        .when(F.col("_player_ok").isNull(), F.lit(REJECT_UNKNOWN_PLAYER))
    ).drop("_game_ok", "_player_ok")


def key_reference_failures(boxscore_feed: DataFrame, games: DataFrame,
                           players: DataFrame) -> DataFrame:
    """Distinct (game, player) keys that break a reference, with feed row counts."""
    per_key = (boxscore_feed.groupBy(F.col("gameId").alias("game_id"),
                                     F.col("personId").alias("player_id"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    return _with_reason(per_key, games, players).select(
        "game_id", "player_id", "reason", "n_rows").filter(F.col("reason").isNotNull())


def ingest_counts(scoreboard_feed: DataFrame, boxscore_feed: DataFrame, games: DataFrame,
                  lines: DataFrame, players: DataFrame) -> DataFrame:
    """Per UTC fetch day: new, already stored and rejected rows of both feeds.

    A row is "new" when it is the row that the stored ``games`` or ``lines``
    hold. Exact copies share the key and fetch time of the kept row, so one of
    them counts as new and the rest as existing. Raw rows are counted per key
    and day first; a kept row is its key's earliest on its day.
    """
    def per_day(rows: DataFrame, stored: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        kept = stored.select(*keys, F.col("fetched_at").alias("_kept_at"))
        return (rows.join(kept, keys, "left").groupBy("fetch_date").agg(
            F.count_if(F.col("_kept_at") == F.col("_first")).alias(f"{prefix}_new"),
            F.sum("_rejected").alias(f"{prefix}_rejected"), F.sum("_rows").alias("_rows"))
            .select("fetch_date", f"{prefix}_new", f"{prefix}_rejected",
                    (F.col("_rows") - F.col(f"{prefix}_new") - F.col(f"{prefix}_rejected"))
                    .alias(f"{prefix}_existing")))

    day = F.to_date("fetched_at").alias("fetch_date")
    dated = F.col("game_date").isNotNull()
    sb = scoreboard_rows(scoreboard_feed).groupBy("game_id", day).agg(
        F.min(F.when(dated, F.col("fetched_at"))).alias("_first"),
        F.count_if(~dated).alias("_rejected"), F.count(F.lit(1)).alias("_rows"))
    bx = boxscore_rows(boxscore_feed).groupBy("game_id", "player_id", day).agg(
        F.min("fetched_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    bx = _with_reason(bx, games, players).withColumn(
        "_rejected", F.when(F.col("reason").isNotNull(), F.col("_rows")).otherwise(F.lit(0)))
    sb_day = per_day(sb, games, ["game_id"], "games")
    bx_day = per_day(bx, lines, ["game_id", "player_id"], "lines")
    zero = F.lit(0).cast("long")
    return sb_day.join(bx_day, "fetch_date", "full_outer").select(
        "fetch_date",
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in
          ["games_new", "games_existing", "games_rejected",
           "lines_new", "lines_existing", "lines_rejected"]])


def latest_valid_games(scoreboard_feed: DataFrame) -> DataFrame:
    """Per game id, its latest fetch with a valid date."""
    rows = valid_scoreboard_rows(scoreboard_feed).select(
        "game_id", "fetched_at", "status", "game_date")
    return rows.groupBy("game_id").agg(F.max(F.struct("fetched_at", "status", "game_date"))
                                       .alias("_last")).select(
        "game_id", F.col("_last.fetched_at").alias("latest_fetched_at"),
        F.col("_last.status").alias("latest_status"),
        F.col("_last.game_date").alias("latest_date"))


def game_status_corrections(scoreboard_feed: DataFrame, games: DataFrame) -> DataFrame:
    """Stored games whose status text or date differ from their latest fetch."""
    latest = latest_valid_games(scoreboard_feed)
    joined = games.join(latest, "game_id", "inner")
    return joined.filter(~F.col("status").eqNullSafe(F.col("latest_status"))
                         | ~F.col("game_date").eqNullSafe(F.col("latest_date"))).select(
        "game_id", F.col("status").alias("stored_status"), "latest_status",
        F.col("game_date").alias("stored_date"), "latest_date",
        F.col("fetched_at").alias("stored_fetched_at"), "latest_fetched_at")


def stat_corrections(boxscore_feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored lines that their latest fetch contradicts (points or minutes text)."""
    rows = boxscore_rows(boxscore_feed)
    latest = rows.groupBy("game_id", "player_id").agg(
        F.max(F.struct("fetched_at", "points", "minutes_raw")).alias("_last"),
        F.count_distinct("fetched_at").alias("n_fetches"))
    joined = lines.join(latest, ["game_id", "player_id"], "inner")
    return joined.filter(
        ~F.col("points").eqNullSafe(F.col("_last.points"))
        | ~F.col("minutes_raw").eqNullSafe(F.col("_last.minutes_raw"))).select(
        "game_id", "player_id", F.col("points").alias("stored_points"),
        F.col("_last.points").alias("latest_points"),
        F.col("minutes_raw").alias("stored_minutes"),
        F.col("_last.minutes_raw").alias("latest_minutes"),
        F.col("n_fetches").cast("long").alias("n_fetches"))


def late_boxscores(games: DataFrame, lines: DataFrame, window_days: int = 7) -> DataFrame:
    """Games whose first stored line was fetched more than ``window_days`` late."""
    per_game = lines.groupBy("game_id").agg(
        F.to_date(F.min("fetched_at")).alias("first_fetch_date"),
        F.count(F.lit(1)).alias("n_players"))
    return (games.join(per_game, "game_id", "inner")
            .withColumn("days_late", F.datediff("first_fetch_date", "game_date"))
            .filter(F.col("days_late") > window_days)
            .select("game_id", "game_date", "first_fetch_date",
                    F.col("days_late").cast("int"), F.col("n_players").cast("long")))
