"""Named reports and jobs, each a function of (spark, feed_dir) -> DataFrame.

``feed_dir`` is a folder holding the landed feeds as Parquet
(``team_feed``, ``player_feed``, ``scoreboard_feed``, ``boxscore_feed``,
``scaler_params``, ``network_params``). Jobs that write stored tables do so
in a fresh folder under the session's shared checkpoint root and return the
resulting table read back. Read-only reports compute the stored state
directly from the feeds, which equals loading them into empty tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast.functions.dates import parse_game_date
from hoopcast.functions.gaussian import (clamp_sigma, gaussian_nll, sigma_from_log_var,
                                         threshold_probability)
from hoopcast.functions.minutes import parse_minutes
from hoopcast.functions.risk import risk_label
from hoopcast.operators import features as feat
from hoopcast.operators import calibration, fetch_overlap, ingest, matchups
from hoopcast.operators import training as tr
from hoopcast.operators import training_data as td
from hoopcast.operators.bundles import validate_bundles
from hoopcast.operators.network import (Bundle, load_bundle, standardized_columns,
                                        with_each_version, with_network_outputs)
from hoopcast.operators.scoring import THRESHOLDS, score_features, standin_predictions
from hoopcast.plans import (corrections, feature_history as histories,
                            forecast_jobs, ingest_jobs, training)
from hoopcast import streaming
from hoopcast.schemas import PREDICTION_VALUES, PREDICTIONS_DAILY
from hoopcast.session import ensure_defaults, new_work_dir
from hoopcast.sources.feeds import Feeds
from hoopcast.sources.store import TableStore

DEFAULT_AS_OF = dt.date(2026, 2, 1)
DEFAULT_RUN_DATE = dt.date(2026, 1, 20)
TRAINING_SUMMARY = ("model_version string, train_rows bigint, val_rows bigint, "
                    "cutoff_day double, best_epoch int, epochs_run int, val_nll double, "
                    "val_mae double, val_median_sigma double, val_mean_sigma double")
SNAPSHOT_DATES = [dt.date(2025, 11, 15), dt.date(2025, 12, 15),
                  dt.date(2026, 1, 15), dt.date(2026, 2, 15)]


# ---------------------------------------------------------------- helpers
def _feeds(spark: SparkSession, feed_dir: str) -> Feeds:
    ensure_defaults(spark)
    return Feeds.load(spark, feed_dir)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


def stored_state(feeds: Feeds) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(games, lines, players) as the loads store them from empty tables."""
    players = ingest.players_from_feed(feeds.player_feed)
    games = ingest.first_valid_games(feeds.scoreboard_feed)
    lines = ingest.stored_lines(feeds.boxscore_feed, games, players)
    return games, lines, players


def _context(feeds: Feeds) -> DataFrame:
    games, lines, _ = stored_state(feeds)
    return feat.game_context(lines, games)


# ------------------------------------------------------------------ loads
def load_teams(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Team list to the ``teams`` table, replaced in full; the table read back."""
    feeds = _feeds(spark, feed_dir)
    store = _store(spark, "load-teams")
    store.replace("teams", ingest.teams_from_feed(feeds.team_feed))
    return store.read("teams")


def load_rosters(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roster job: teams and players replaced in full; the players table read back."""
    feeds = _feeds(spark, feed_dir)
    store = _store(spark, "load-rosters")
    ingest_jobs.load_rosters(feeds, store)
    return store.read("players")


def load_games(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All scoreboard fetches into ``games`` (first valid fetch wins), read back."""
    feeds = _feeds(spark, feed_dir)
    store = _store(spark, "load-games")
    ingest_jobs.load_scoreboard(store, feeds.scoreboard_feed)
    return store.read("games").drop("fetched_at")


def load_boxscores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """All box-score fetches into ``player_game_stats`` (first fetch wins), read back."""
    feeds = _feeds(spark, feed_dir)
    store = _store(spark, "load-boxscores")
    ingest_jobs.load_all(feeds, store)
    return store.read("player_game_stats").select(
        "game_id", "player_id", "team_id", "minutes", "points")


def parse_minutes_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct raw minutes text, its parsed value and its row count."""
    feeds = _feeds(spark, feed_dir)
    counts = feeds.boxscore_feed.groupBy(F.col("minutes").alias("minutes_raw")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.select("minutes_raw", parse_minutes("minutes_raw").alias("minutes"),
                         "n_rows")


def normalize_game_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every distinct scoreboard date text, its calendar date and its row count."""
    feeds = _feeds(spark, feed_dir)
    counts = feeds.scoreboard_feed.groupBy(F.col("GAME_DATE_EST").alias("date_raw")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    parsed = parse_game_date("date_raw")
    return counts.select("date_raw", parsed.alias("game_date"),
                         F.date_format(parsed, "yyyy-MM-dd").alias("game_date_text"),
                         "n_rows")


# -------------------------------------------------------------- validation
def quarantine_bad_payloads(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Whole-feed load that quarantines every reject; the quarantine read back."""
    feeds = _feeds(spark, feed_dir)
    store = _store(spark, "quarantine")
    ingest_jobs.load_all(feeds, store)
    games, lines = store.read("games"), store.read("player_game_stats")
    empty = games.join(lines.select("game_id"), "game_id", "left_anti").select(
        F.lit("scoreboard").alias("source"), "game_id",
        F.lit(None).cast("long").alias("player_id"), "fetched_at",
        F.lit(ingest.REJECT_EMPTY_BOXSCORE).alias("reason"))
    ingest_jobs.quarantine_new(store, empty)
    return store.read("quarantine")


def check_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw rows breaking each key rule of the target tables, before any load."""
    feeds = _feeds(spark, feed_dir)

    def id_rules(df: DataFrame, table: str) -> DataFrame:
        agg = df.agg(F.count_if(F.col("id").isNull()).alias("null_key"),
                     (F.count(F.lit(1)) - F.count_distinct("id")).alias("repeated_key"))
        return agg.select(F.lit(table).alias("table_name"), F.expr(
            "stack(2, 'null_key', null_key, 'repeated_key', repeated_key) as (rule, n_rows)"))

    sb = feeds.scoreboard_feed.agg(
        F.count_if(F.col("GAME_ID").isNull()).alias("null_key"),
        F.count_if(parse_game_date("GAME_DATE_EST").isNull()).alias("null_game_date"),
        (F.count("GAME_ID") - F.count_distinct("GAME_ID")).alias("repeated_key")).select(
        F.lit("scoreboard_feed").alias("table_name"), F.expr(
            "stack(3, 'null_key', null_key, 'null_game_date', null_game_date, "
            "'repeated_key', repeated_key) as (rule, n_rows)"))
    both = F.col("gameId").isNotNull() & F.col("personId").isNotNull()
    bx = feeds.boxscore_feed.agg(
        F.count_if(~both).alias("null_key"),
        (F.count_if(both) - F.count_distinct("gameId", "personId")).alias("repeated_key")
    ).select(F.lit("boxscore_feed").alias("table_name"), F.expr(
        "stack(2, 'null_key', null_key, 'repeated_key', repeated_key) as (rule, n_rows)"))
    out = (id_rules(feeds.team_feed, "team_feed")
           .unionByName(id_rules(feeds.player_feed, "player_feed"))
           .unionByName(sb).unionByName(bx))
    return out.select("table_name", "rule", F.col("n_rows").cast("long"))


def check_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Box-score keys whose game is not stored or whose player is not listed."""
    feeds = _feeds(spark, feed_dir)
    games, _, players = stored_state(feeds)
    return ingest.key_reference_failures(feeds.boxscore_feed, games, players)


def ingest_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per fetch day: new, existing and rejected rows of both feeds."""
    feeds = _feeds(spark, feed_dir)
    games, lines, players = stored_state(feeds)
    return ingest.ingest_counts(feeds.scoreboard_feed, feeds.boxscore_feed, games, lines, players)


def fetch_day_overlap(spark: SparkSession, feed_dir: str) -> DataFrame:
    """For every two fetch days, roughly how many player lines both fetched."""
    sketches = fetch_overlap.line_sketches(_feeds(spark, feed_dir).boxscore_feed)
    return fetch_overlap.day_overlaps(sketches.checkpoint())


def game_status_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stored games that a later fetch contradicts (status text or date)."""
    feeds = _feeds(spark, feed_dir)
    games = ingest.first_valid_games(feeds.scoreboard_feed)
    return ingest.game_status_corrections(feeds.scoreboard_feed, games)


def stat_corrections(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stored lines that a later fetch contradicts (points or minutes text)."""
    feeds = _feeds(spark, feed_dir)
    _, lines, _ = stored_state(feeds)
    return ingest.stat_corrections(feeds.boxscore_feed, lines)


def late_boxscores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Games whose box score first arrived after the seven-day daily window."""
    feeds = _feeds(spark, feed_dir)
    games, lines, _ = stored_state(feeds)
    return ingest.late_boxscores(games, lines, ingest_jobs.DAILY_WINDOW_DAYS)


# ---------------------------------------------------------------- features
def join_game_context(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each stored line with its game's date and teams, home flag and opponent."""
    return _context(_feeds(spark, feed_dir)).select(*feat.CONTEXT_COLUMNS)


def _windowed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return feat.with_form_windows(_context(_feeds(spark, feed_dir)))


def rest_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Previous game date and days of rest for every stored player-game."""
    return _windowed(spark, feed_dir).select("game_id", "player_id", "game_date",
                                             "prev_game_date", "rest_days")


def last_game_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Points and minutes of each player's previous game."""
    return _windowed(spark, feed_dir).select("game_id", "player_id", "last_game_pts",
                                             "last_game_min")


def rolling_points(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean points over the previous 5 and 10 games and their deviation over 10."""
    return _windowed(spark, feed_dir).select("game_id", "player_id", "rolling_pts_5",
                                             "rolling_pts_10", "pts_std_10")


def rolling_minutes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Mean minutes over the previous 5 and 10 games and their deviation over 10."""
    return _windowed(spark, feed_dir).select("game_id", "player_id", "rolling_min_5",
                                             "rolling_min_10", "min_std_10")


def ungated_features(spark: SparkSession, feed_dir: str,
                     as_of_date: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Feature rows of every joined line up to the run date, before the history gate."""
    feeds = _feeds(spark, feed_dir)
    games, lines, _ = stored_state(feeds)
    return feat.ungated_features(lines, games, as_of_date)


def feature_null_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row count and missing shares of the feature rows before the history gate."""
    return feat.null_profile(ungated_features(spark, feed_dir))


def player_form_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per-player daily form table, written keyed by date and player, read back."""
    feeds = _feeds(spark, feed_dir)
    store = _store(spark, "player-form")
    store.replace("player_form_daily", feat.player_form(_context(feeds)))
    return store.read("player_form_daily")


def training_set(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Model inputs labelled with the points and date of the player's next game."""
    return feat.training_rows(ungated_features(spark, feed_dir), horizon=1)


def training_set_same_game(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Model inputs labelled with the same game's points."""
    return feat.training_rows(ungated_features(spark, feed_dir), horizon=0)


# ------------------------------------------------------------ training data
def _training_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    return feat.training_rows(ungated_features(spark, feed_dir), horizon=1)


def date_cutoff(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Exact 0.8 quantile of the training rows' label dates."""
    return td.date_cutoff(_training_rows(spark, feed_dir))


def approx_date_cutoff(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate 0.8 quantile of the label dates (rank error at most 1e-4)."""
    return td.approx_date_cutoff(_training_rows(spark, feed_dir))


def _split(spark: SparkSession, feed_dir: str) -> DataFrame:
    rows = _training_rows(spark, feed_dir).persist()
    cutoff = td.date_cutoff(rows).first().cutoff_day
    split = td.chronological_split(rows, cutoff)
    td.check_split(split)
    return split


def chronological_split(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each training row labelled train or validation by its label date."""
    return _split(spark, feed_dir).select("game_id", "player_id", "next_game_date", "split")


def fit_scaler(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per-input mean and population deviation over the training side only."""
    split = _split(spark, feed_dir)
    return td.fit_scaler(split.filter(F.col("split") == td.SPLIT_TRAIN))


def _bundle(spark: SparkSession, feeds: Feeds, version: str) -> Bundle:
    return load_bundle(feeds.scaler_params, feeds.network_params, version)


def standardize_features(spark: SparkSession, feed_dir: str,
                         model_version: str = "hetero_v2") -> DataFrame:
    """The ten inputs of every training row standardized in a version's order."""
    feeds = _feeds(spark, feed_dir)
    bundle = _bundle(spark, feeds, model_version)
    rows = _training_rows(spark, feed_dir)
    return rows.select("game_id", "player_id", F.lit(model_version).alias("model_version"),
                       F.array(*standardized_columns(bundle)).alias("z"))


def _predicted(spark: SparkSession, rows: DataFrame, bundle: Bundle) -> DataFrame:
    out = with_network_outputs(spark, rows, bundle)
    return out.withColumn("model_version", F.lit(bundle.version)).withColumn(
        "sigma_pts", sigma_from_log_var(F.col("log_var"), clamp=False))


def predict_distribution(spark: SparkSession, feed_dir: str,
                         model_version: str = "hetero_v1") -> DataFrame:
    """Gaussian mean and (unclamped) spread of every training row's points."""
    feeds = _feeds(spark, feed_dir)
    rows = _training_rows(spark, feed_dir)
    return _predicted(spark, rows, _bundle(spark, feeds, model_version)).select(
        "game_id", "player_id", "model_version", "mu_pts", "log_var", "sigma_pts")


def _versions(feeds: Feeds) -> list[str]:
    rows = feeds.scaler_params.select("model_version").distinct().collect()
    return sorted(r.model_version for r in rows if r.model_version is not None)


def _all_versions_predicted(spark: SparkSession, feeds: Feeds, rows: DataFrame) -> DataFrame:
    bundles = [_bundle(spark, feeds, version) for version in _versions(feeds)]
    return with_each_version(spark, rows, bundles).withColumn(
        "sigma_pts", sigma_from_log_var(F.col("log_var"), clamp=False))


def evaluate_bundle(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Validation loss, absolute error, median and mean spread per stored version."""
    feeds = _feeds(spark, feed_dir)
    val = _split(spark, feed_dir).filter(F.col("split") == td.SPLIT_VALIDATION)
    scored = _all_versions_predicted(spark, feeds, val).persist()
    y = F.col("next_points")
    metrics = scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(gaussian_nll(y, F.col("mu_pts"), F.col("log_var"))).alias("mean_nll"),
        F.avg(F.abs(y - F.col("mu_pts"))).alias("mae"),
        F.avg("sigma_pts").alias("mean_sigma"))
    medians = td.exact_median(scored, "model_version", "sigma_pts", "median_sigma")
    return metrics.join(medians, "model_version", "left").select(
        "model_version", "n_rows", "mean_nll", "mae", "median_sigma", "mean_sigma")


def approx_median_sigma(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Approximate median validation spread per version (rank error at most 1e-4)."""
    feeds = _feeds(spark, feed_dir)
    val = _split(spark, feed_dir).filter(F.col("split") == td.SPLIT_VALIDATION)
    scored = _all_versions_predicted(spark, feeds, val)
    return scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("sigma_pts", 0.5, 10_000).alias("median_sigma"))


def prediction_ranges(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Smallest and largest predicted mean and spread per version over all rows."""
    feeds = _feeds(spark, feed_dir)
    scored = _all_versions_predicted(spark, feeds, _training_rows(spark, feed_dir))
    return scored.groupBy("model_version").agg(
        F.min("mu_pts").alias("min_mu"), F.max("mu_pts").alias("max_mu"),
        F.min("sigma_pts").alias("min_sigma"), F.max("sigma_pts").alias("max_sigma"))


def validate_model_bundle(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Completeness, input order, shapes and finiteness of every stored bundle."""
    feeds = _feeds(spark, feed_dir)
    return validate_bundles(feeds.scaler_params, feeds.network_params)


# ------------------------------------------------------------ stored jobs
def _loaded_store(spark: SparkSession, feeds: Feeds, label: str) -> TableStore:
    store = _store(spark, label)
    ingest_jobs.load_all(feeds, store)
    return store


def point_in_time_snapshot(spark: SparkSession, feeds: Feeds,
                           as_of_date: dt.date) -> DataFrame:
    """The snapshot a past run date would have built from what was fetched by then."""
    visible = feeds.fetched_before(as_of_date)
    games, lines, _ = stored_state(visible)
    return feat.feature_snapshot(lines, games, as_of_date)


def feature_history(spark: SparkSession, feed_dir: str, first: dt.date = dt.date(2025, 10, 15),
                    last: dt.date = DEFAULT_AS_OF, store_dir: str | None = None) -> DataFrame:
    """Every feature row once, with the run dates for which it held.

    A history in ``store_dir`` is extended by the run dates that it lacks.
    """
    store = TableStore(spark, store_dir or new_work_dir(spark, "feature-history"))
    histories.extend_history(_feeds(spark, feed_dir), store, last)
    return histories.read_history(store, first, last)


def _snapshots(spark: SparkSession, feeds: Feeds, dates: list[dt.date]) -> DataFrame:
    out = None
    for d in dates:
        snap = point_in_time_snapshot(spark, feeds, d)
        out = snap if out is None else out.unionByName(snap)
    return out


def latest_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Across four monthly snapshots, each player-game's row from the newest one."""
    feeds = _feeds(spark, feed_dir)
    return feat.latest_per_key(_snapshots(spark, feeds, SNAPSHOT_DATES))


def risk_labels(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lock, warning or avoid for each of the day's predictions."""
    feeds = _feeds(spark, feed_dir)
    games, lines, _ = stored_state(feeds)
    snap = feat.feature_snapshot(lines, games, DEFAULT_AS_OF)
    preds = score_features(spark, snap, _bundle(spark, feeds, "hetero_v1"))
    return preds.select("game_id", "player_id", "p20", "sigma_pts",
                        risk_label(F.col("p20"), F.col("sigma_pts")).alias("risk_label"))


def upsert_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Upsert a January batch into a table holding two older snapshots; the table."""
    feeds = _feeds(spark, feed_dir)
    store = _store(spark, "upsert-features")
    store.upsert("player_features_daily",
                 point_in_time_snapshot(spark, feeds, dt.date(2026, 1, 15)))
    relabelled = point_in_time_snapshot(spark, feeds, dt.date(2026, 1, 25)).withColumn(
        "as_of_date", F.lit(DEFAULT_AS_OF))
    store.upsert("player_features_daily", relabelled)
    games, lines, _ = stored_state(feeds)
    batch = feat.feature_snapshot(lines, games, DEFAULT_AS_OF).join(
        games.filter(F.col("game_date") >= F.lit(dt.date(2026, 1, 1))).select("game_id"),
        "game_id", "left_semi")
    store.upsert("player_features_daily", batch)
    return store.read("player_features_daily")


def ingest_recent_days(spark: SparkSession, feed_dir: str,
                       run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Daily ingest of the seven dates before the run date; stored lines read back."""
    feeds = _feeds(spark, feed_dir)
    store = _store(spark, "ingest-recent")
    ingest_jobs.ingest_recent_days(feeds, store, run_date)
    return store.read("player_game_stats").select(
        "game_id", "player_id", "team_id", "minutes", "points")


def backfill_games(spark: SparkSession, feed_dir: str,
                   start_date: dt.date = dt.date(2025, 10, 1),
                   end_date: dt.date = dt.date(2026, 1, 31)) -> DataFrame:
    """Set-based backfill of a date range; stored lines read back."""
    feeds = _feeds(spark, feed_dir)
    store = _store(spark, "backfill")
    ingest_jobs.backfill(feeds, store, start_date, end_date)
    return store.read("player_game_stats").select(
        "game_id", "player_id", "team_id", "minutes", "points")


# ---------------------------------------------------------------- training
TRAINED_VERSION = "hetero_trained"


def _train(spark: SparkSession, feed_dir: str) -> tuple[TableStore, training.TrainingRun]:
    store = _store(spark, "train")
    run = training.train_model(spark, _training_rows(spark, feed_dir), store,
                               version=TRAINED_VERSION)
    return store, run


def train_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Train the network with a chronological hold-out; one summary row."""
    _, run = _train(spark, feed_dir)
    return spark.createDataFrame([run.summary], TRAINING_SUMMARY)


def early_stopping_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per-epoch losses of a training run and where early stopping ended it."""
    store, run = _train(spark, feed_dir)
    return store.read("training_history").filter(
        F.col("model_version") == TRAINED_VERSION).drop("model_version")


def train_epoch(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One distributed epoch from fresh weights: updated weights and the epoch's loss."""
    split = _split(spark, feed_dir)
    train = split.filter(F.col("split") == td.SPLIT_TRAIN)
    scaler = [(r.feature_name, r.mean, r.scale)
              for r in td.fit_scaler(train).orderBy("position").collect()]
    rows = training.placed_rows(training.standardized_rows(train, scaler, "next_points"))
    target = rows.agg(F.avg("y").alias("m"), F.var_pop("y").alias("v")).first()
    theta = tr.initial_parameters(0, float(target.m), float(target.v))
    state = {"theta": theta, "m": np.zeros_like(theta), "v": np.zeros_like(theta), "t": 0}
    state, loss, n = tr.train_epoch(spark, rows, state, epoch=1)
    rows.unpersist()
    return spark.createDataFrame(
        [(1, n, float(loss), int(state["t"]), [float(x) for x in state["theta"]])],
        "epoch int, n_rows bigint, train_nll double, steps bigint, weights array<double>")


def backtest_training(spark: SparkSession, feed_dir: str,
                      months: tuple[str, ...] = ("2025-12", "2026-01")) -> DataFrame:
    """Per month, a model trained on earlier games only against the rolling stand-in."""
    rows = _training_rows(spark, feed_dir).checkpoint()
    return training.backtest_months(spark, rows, [_store(spark, f"backtest-{m}") for m in months],
                                    [dt.date.fromisoformat(f"{m}-01") for m in months])


# --------------------------------------------------- forecasts and matchups
def forecast_upcoming_games(spark: SparkSession, feed_dir: str,
                            as_of_date: dt.date = DEFAULT_AS_OF,
                            model_version: str = "hetero_v1") -> DataFrame:
    """Every player's next unplayed game, forecast from what the run date knows."""
    feeds = _feeds(spark, feed_dir).fetched_before(as_of_date + dt.timedelta(days=1))
    games, lines, _ = stored_state(feeds)
    return forecast_jobs.forecast_upcoming(
        spark, _store(spark, "forecast"), feeds.schedule_feed, games, lines,
        _bundle(spark, feeds, model_version), as_of_date).select(
        "as_of_date", "game_id", "player_id", "game_date", "opponent_team_id", *PREDICTION_VALUES,
        "model_version")


def grade_daily_forecasts(spark: SparkSession, feed_dir: str,
                          first: dt.date = dt.date(2026, 1, 1), last: dt.date = dt.date(2026, 1, 31),
                          model_version: str = "hetero_v1") -> DataFrame:
    """Each day's forecasts of that day's games against the points scored later."""
    feeds = _feeds(spark, feed_dir)
    games, lines, _ = stored_state(feeds)
    return forecast_jobs.grade_forecasts(spark, feeds.schedule_feed, games, lines,
                                         _bundle(spark, feeds, model_version), first, last)


def opponent_defense_features(spark: SparkSession, feed_dir: str,
                              as_of_date: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For each player-game, the points its opponent allowed in the ten games before."""
    games, lines, _ = stored_state(_feeds(spark, feed_dir))
    return matchups.opponent_defense(lines, games, as_of_date)


def player_volatility_profile(spark: SparkSession, feed_dir: str,
                              model_version: str = "hetero_v1") -> DataFrame:
    """Each player's spread of points beside the spread that the model predicts."""
    feeds = _feeds(spark, feed_dir)
    return matchups.volatility_profile(
        spark, ungated_features(spark, feed_dir), ingest.players_from_feed(feeds.player_feed),
        _bundle(spark, feeds, model_version))


# ------------------------------------------------------------- evaluation
def threshold_calibration(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calibration of threshold probabilities on the validation rows.

    For each stored model version and threshold K (15, 20, 25, 30), the
    validation rows are put in ten equal-width bins of their predicted
    P(points >= K) (sigma clamped as at scoring time); each bin reports its
    row count, mean predicted probability and the observed share of rows
    whose next game reached K. A calibrated model has the two close.
    """
    feeds = _feeds(spark, feed_dir)
    val = _split(spark, feed_dir).filter(F.col("split") == td.SPLIT_VALIDATION)
    scored = _all_versions_predicted(spark, feeds, val).withColumn(
        "sigma_pts", clamp_sigma(F.col("sigma_pts")))
    stacked = None
    for k in THRESHOLDS:
        part = scored.select(
            "model_version", F.lit(k).alias("threshold"),
            threshold_probability(F.col("mu_pts"), F.col("sigma_pts"), k).alias("p"),
            (F.col("next_points") >= k).cast("double").alias("hit"))
        stacked = part if stacked is None else stacked.unionByName(part)
    binned = stacked.withColumn("bin", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int"))
    return binned.groupBy("model_version", "threshold", "bin").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("p").alias("mean_predicted"),
        F.avg("hit").alias("observed_rate"))


def recalibrate_thresholds(spark: SparkSession, feed_dir: str, curve_dir: str | None = None) -> DataFrame:
    """Threshold probabilities corrected by past outcomes, measured on both splits.

    The curves are fitted on training rows only and saved in ``curve_dir``.
    """
    curve_dir = curve_dir or new_work_dir(spark, "threshold-curves")
    scored = _all_versions_predicted(spark, _feeds(spark, feed_dir), _split(spark, feed_dir))
    outcomes = calibration.outcomes_by_probability(scored).checkpoint()
    names = calibration.fit_curves(outcomes.filter(F.col("split") == td.SPLIT_TRAIN), curve_dir)
    return calibration.correction_report(calibration.corrected_outcomes(outcomes, names, curve_dir))
