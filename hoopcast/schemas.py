"""Declared schemas of the raw feeds and of every stored table.

Nothing is inferred: feeds are read with these schemas and stored tables are
written and read back with them, so a missing folder reads as an empty table
of the right shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _I, _D = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- raw feeds
TEAM_FEED = _struct(("id", _L), ("abbreviation", _S), ("full_name", _S),
                    ("city", _S), ("year_founded", _I))

PLAYER_FEED = _struct(("id", _L), ("full_name", _S), ("first_name", _S),
                      ("last_name", _S), ("is_active", T.BooleanType()))

SCOREBOARD_FEED = _struct(
    ("GAME_ID", _S), ("GAME_DATE_EST", _S), ("GAME_SEQUENCE", _I),
    ("GAME_STATUS_ID", _I), ("GAME_STATUS_TEXT", _S), ("HOME_TEAM_ID", _L),
    ("VISITOR_TEAM_ID", _L), ("SEASON", _S), ("request_date", _S),
    ("fetched_at", T.TimestampType()))

SCHEDULE_FEED = _struct(
    ("GAME_ID", _S), ("GAME_DATE_EST", _S), ("GAME_STATUS_ID", _I),
    ("GAME_STATUS_TEXT", _S), ("HOME_TEAM_ID", _L), ("VISITOR_TEAM_ID", _L),
    ("SEASON", _S), ("fetched_at", T.TimestampType()))

BOXSCORE_FEED = _struct(
    ("gameId", _S), ("teamId", _L), ("teamTricode", _S), ("personId", _L),
    ("firstName", _S), ("familyName", _S), ("position", _S), ("jerseyNum", _S),
    ("comment", _S), ("minutes", _S), ("points", _I),
    ("fieldGoalsMade", _I), ("fieldGoalsAttempted", _I),
    ("fieldGoalsPercentage", _D), ("threePointersMade", _I),
    ("threePointersAttempted", _I), ("freeThrowsMade", _I),
    ("freeThrowsAttempted", _I), ("reboundsTotal", _I), ("assists", _I),
    ("steals", _I), ("blocks", _I), ("turnovers", _I), ("foulsPersonal", _I),
    ("plusMinusPoints", _D), ("fetched_at", T.TimestampType()))

SCALER_PARAMS = _struct(("model_version", _S), ("position", _I),
                        ("feature_name", _S), ("mean", _D), ("scale", _D))

NETWORK_PARAMS = _struct(("model_version", _S), ("layer", _S), ("unit", _I),
                         ("bias", _D), ("weights", T.ArrayType(_D)))

FEEDS = {
    "team_feed": TEAM_FEED,
    "player_feed": PLAYER_FEED,
    "scoreboard_feed": SCOREBOARD_FEED,
    "schedule_feed": SCHEDULE_FEED,
    "boxscore_feed": BOXSCORE_FEED,
    "scaler_params": SCALER_PARAMS,
    "network_params": NETWORK_PARAMS,
}

# ------------------------------------------------------------ stored tables
TEAMS = _struct(("team_id", _L), ("team_abbr", _S), ("team_name", _S))

PLAYERS = _struct(("player_id", _L), ("player_name", _S))

# ``fetched_at`` records which fetch supplied the stored row (first write
# wins); it is lineage, not part of the game's data.
GAMES = _struct(("game_id", _S), ("game_date", T.DateType()), ("season", _S),
                ("home_team_id", _L), ("away_team_id", _L), ("status", _S),
                ("fetched_at", T.TimestampType()))

# ``minutes_raw`` and ``fetched_at`` are lineage of the stored line.
PLAYER_GAME_STATS = _struct(("game_id", _S), ("player_id", _L), ("team_id", _L),
                            ("minutes", _D), ("points", _I), ("minutes_raw", _S),
                            ("fetched_at", T.TimestampType()))

FEATURE_COLUMNS = ["opponent_team_id", "home_flag", "rest_days",
                   "rolling_pts_5", "rolling_pts_10", "pts_std_10",
                   "rolling_min_5", "rolling_min_10", "min_std_10",
                   "last_game_pts", "last_game_min"]

PLAYER_FEATURES_DAILY = _struct(
    ("as_of_date", T.DateType()), ("game_id", _S), ("player_id", _L),
    ("opponent_team_id", _L), ("home_flag", _I), ("rest_days", _I),
    ("rolling_pts_5", _D), ("rolling_pts_10", _D), ("pts_std_10", _D),
    ("rolling_min_5", _D), ("rolling_min_10", _D), ("min_std_10", _D),
    ("last_game_pts", _D), ("last_game_min", _D))

# A player-game's feature row from one run date on, until its next version.
FEATURE_VERSIONS = T.StructType([
    T.StructField("valid_from", T.DateType()), *PLAYER_FEATURES_DAILY.fields[1:],
    T.StructField("in_snapshot", T.BooleanType())])

PREDICTION_VALUES = ["mu_pts", "sigma_pts", "p15", "p20", "p25", "p30",
                     "conf20", "conf25", "conf30"]

PREDICTIONS_DAILY = _struct(
    ("as_of_date", T.DateType()), ("game_id", _S), ("player_id", _L),
    *[(c, _D) for c in PREDICTION_VALUES],
    ("model_version", _S), ("created_ts", T.TimestampType()))

PLAYER_FORM_DAILY = _struct(
    ("feature_date", T.DateType()), ("player_id", _L),
    ("pts_mean_3", _D), ("pts_std_3", _D), ("min_mean_3", _D),
    ("pts_mean_5", _D), ("pts_std_5", _D), ("min_mean_5", _D),
    ("pts_mean_10", _D), ("pts_std_10", _D), ("min_mean_10", _D),
    ("games_played_last_10", _I), ("days_since_last_game", _I))

QUARANTINE = _struct(("source", _S), ("game_id", _S), ("player_id", _L),
                     ("fetched_at", T.TimestampType()), ("reason", _S))

INGEST_PROGRESS = _struct(("job", _S), ("step", _S), ("range_start", T.DateType()),
                          ("range_end", T.DateType()),
                          ("finished_at", T.TimestampType()))

# What each daily ingest met: rows per fetch day, and dates without games
# (``game_id`` NULL) or games without lines.
DAILY_COUNTS = _struct(("run_date", T.DateType()), ("fetch_date", T.DateType()),
                       *[(c, _L) for c in ["games_new", "games_existing", "games_rejected",
                                           "lines_new", "lines_existing", "lines_rejected"]])
DAILY_GAPS = _struct(("run_date", T.DateType()), ("game_date", T.DateType()), ("game_id", _S))

TRAINING_HISTORY = _struct(("model_version", _S), ("epoch", _I), ("train_nll", _D),
                          ("val_nll", _D), ("improved", T.BooleanType()),
                          ("best_epoch", _I))

# Stored tables: schema, key and the column the table is partitioned by.
TABLES = {
    "teams": (TEAMS, ["team_id"], None),
    "players": (PLAYERS, ["player_id"], None),
    "games": (GAMES, ["game_id"], None),
    "player_game_stats": (PLAYER_GAME_STATS, ["game_id", "player_id"], None),
    # Earliest fetch of every line seen so far, stored or still waiting for its game.
    "held_lines": (PLAYER_GAME_STATS, ["game_id", "player_id"], None),
    "player_features_daily": (PLAYER_FEATURES_DAILY,
                              ["as_of_date", "game_id", "player_id"], "as_of_date"),
    "feature_versions": (FEATURE_VERSIONS, ["valid_from", "game_id", "player_id"], "valid_from"),
    "predictions_daily": (PREDICTIONS_DAILY,
                          ["as_of_date", "game_id", "player_id"], "as_of_date"),
    "player_form_daily": (PLAYER_FORM_DAILY, ["feature_date", "player_id"], None),
    "quarantine": (QUARANTINE, [], None),
    "ingest_progress": (INGEST_PROGRESS, [], None),
    "daily_counts": (DAILY_COUNTS, ["run_date", "fetch_date"], "run_date"),
    "daily_gaps": (DAILY_GAPS, ["run_date", "game_date", "game_id"], "run_date"),
    "model_scaler": (SCALER_PARAMS, ["model_version", "position"], "model_version"),
    "model_network": (NETWORK_PARAMS, ["model_version", "layer", "unit"], "model_version"),
    "training_history": (TRAINING_HISTORY, ["model_version", "epoch"], "model_version"),
}

# The ten model inputs in the order of the trained feature list.
MODEL_INPUTS = ["home_flag", "rest_days", "rolling_pts_5", "rolling_pts_10",
                "pts_std_10", "rolling_min_5", "rolling_min_10", "min_std_10",
                "last_game_pts", "last_game_min"]
