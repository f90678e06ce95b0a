"""Write rules of the stored tables: first write wins, upserts, cascades."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from hoopcast import queries as q
from hoopcast.plans import ingest_jobs
from hoopcast.plans.corrections import LINE_VALUES, corrected
from hoopcast.sources.feeds import Feeds
from hoopcast.sources.store import TableStore

T0 = dt.datetime(2025, 11, 2, 6, 0)


def new_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def games_batch(spark, rows):
    return spark.createDataFrame(rows, "game_id string, game_date date, season string, "
                                       "home_team_id long, away_team_id long, status string, "
                                       "fetched_at timestamp")


def test_insert_if_absent_keeps_stored_and_earliest(spark):
    store = new_store(spark)
    d = dt.date(2025, 11, 1)
    store.insert_if_absent("games", games_batch(spark, [("g1", d, None, 1, 2, "Scheduled", T0)]),
                           ["fetched_at"])
    later = T0 + dt.timedelta(days=1)
    batch = games_batch(spark, [("g1", d, None, 1, 2, "Final", later),
                                ("g2", d, None, 3, 4, "Final", later),
                                ("g2", d, None, 3, 4, "3rd Qtr", T0)])
    store.insert_if_absent("games", batch, ["fetched_at"])
    store.insert_if_absent("games", batch, ["fetched_at"])
    got = {r.game_id: r.status for r in store.read("games").collect()}
    assert got == {"g1": "Scheduled", "g2": "3rd Qtr"}


def feature_rows(spark, rows):
    cols = ("as_of_date date, game_id string, player_id long, opponent_team_id long, "
            "home_flag int, rest_days int, rolling_pts_5 double, rolling_pts_10 double, "
            "pts_std_10 double, rolling_min_5 double, rolling_min_10 double, "
            "min_std_10 double, last_game_pts double, last_game_min double")
    return spark.createDataFrame([(d, g, p, 1, 1, 1, v, v, v, v, v, v, v, v)
                                  for d, g, p, v in rows], cols)


def test_upsert_replaces_keys_and_keeps_other_dates(spark):
    store = new_store(spark)
    d1, d2 = dt.date(2026, 1, 15), dt.date(2026, 2, 1)
    store.upsert("player_features_daily", feature_rows(
        spark, [(d1, "A", 1, 1.0), (d2, "A", 1, 1.0), (d2, "B", 1, 1.0)]))
    batch = feature_rows(spark, [(d2, "B", 1, 2.0), (d2, "C", 1, 3.0)])
    store.upsert("player_features_daily", batch)
    store.upsert("player_features_daily", batch)
    got = {(r.as_of_date, r.game_id): r.rolling_pts_5
           for r in store.read("player_features_daily").collect()}
    assert got == {(d1, "A"): 1.0, (d2, "A"): 1.0, (d2, "B"): 2.0, (d2, "C"): 3.0}


def test_upsert_finds_touched_partitions_without_a_shuffle(spark):
    store = new_store(spark)
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    name = "player_features_daily"
    store.upsert(name, feature_rows(spark, [(d1, "A", 1, 1.0), (d2, "A", 1, 1.0), (d2, "B", 2, 1.0)]))
    touched = store._touched_rows(name, feature_rows(spark, [(d2, "C", 3, 1.0)]))
    assert sorted(r.game_id for r in touched.collect()) == ["A", "B"]
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_rows_of_one_task_and_date_are_written_by_several(spark):
    store = TableStore(spark, tempfile.mkdtemp())
    rows = spark.range(20_000).coalesce(1).selectExpr(
        *[f"cast({'id' if f.name == 'player_id' else 'rand()' if f.name == 'rolling_pts_5' else 'null'} "
          f"as {f.dataType.simpleString()}) {f.name}" for f in store.schema("player_features_daily")
          if f.name not in ("as_of_date", "game_id")], "date'2026-01-05' as_of_date", "cast(id as string) game_id")
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    before = {key: spark.conf.get(key, None) for key in sizes}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        store.upsert("player_features_daily", rows)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    written = store.read("player_features_daily")
    assert written.count() == 20_000 and len(written.inputFiles()) > 2


def test_empty_upsert_writes_nothing(spark):
    store = new_store(spark)
    d = dt.date(2026, 2, 1)
    store.upsert("player_features_daily", feature_rows(spark, [(d, "A", 1, 1.0)]))
    store.upsert("player_features_daily", feature_rows(spark, [(d, "A", 1, 1.0)]).limit(0))
    assert store.count("player_features_daily") == 1


def test_partition_is_replaced_even_by_nothing(spark):
    store = new_store(spark)
    d1, d2 = dt.date(2026, 1, 15), dt.date(2026, 2, 1)
    name = "player_features_daily"
    store.upsert(name, feature_rows(spark, [(d1, "A", 1, 1.0), (d2, "A", 1, 1.0), (d2, "A", 2, 1.0)]))
    one = spark.createDataFrame([(1,)], "player_id long")
    store.replace_partition(name, d2, feature_rows(spark, [(d2, "B", 1, 2.0)]), only=one)
    keys = lambda: {(r.as_of_date, r.game_id, r.player_id) for r in store.read(name).collect()}
    assert keys() == {(d1, "A", 1), (d2, "B", 1), (d2, "A", 2)}
    store.replace_partition(name, d2, store.read(name).limit(0))
    assert keys() == {(d1, "A", 1)}
    store.upsert(name, feature_rows(spark, [(d2, "C", 3, 1.0)]))
    assert keys() == {(d1, "A", 1), (d2, "C", 3)}


def test_unwritten_table_reads_empty(spark):
    store = new_store(spark)
    assert store.read("predictions_daily").count() == 0
    assert "created_ts" in store.read("predictions_daily").columns


def test_cascade_empties_dependants_and_keeps_games(spark, sf_small):
    store = new_store(spark)
    feeds = Feeds.load(spark, sf_small)
    ingest_jobs.load_rosters(feeds, store)
    ingest_jobs.load_all(feeds, store)
    n_games = store.count("games")
    assert store.count("player_game_stats") > 0
    ingest_jobs.load_rosters(feeds, store, cascade=True)
    assert store.count("player_game_stats") == 0
    assert store.count("games") == n_games
    assert store.count("players") == feeds.player_feed.count()


def test_replayed_and_split_loads_change_nothing(spark, sf_small):
    feeds = Feeds.load(spark, sf_small)
    whole = new_store(spark)
    ingest_jobs.backfill(feeds, whole, "2025-10-01", "2026-01-31")
    parts = new_store(spark)
    ingest_jobs.backfill(feeds, parts, "2025-10-01", "2025-11-30")
    ingest_jobs.backfill(feeds, parts, "2025-12-01", "2026-01-31")
    ingest_jobs.backfill(feeds, parts, "2025-12-01", "2026-01-31")
    key = ["game_id", "player_id"]
    a = whole.read("player_game_stats").drop("fetched_at")
    b = parts.read("player_game_stats").drop("fetched_at")
    assert a.count() == b.count() == b.select(*key).distinct().count()
    assert a.exceptAll(b).count() == 0
    assert whole.read("games").exceptAll(parts.read("games")).count() == 0


def test_unknown_player_rejects_only_that_row(spark, sf_small):
    store = new_store(spark)
    feeds = Feeds.load(spark, sf_small)
    ingest_jobs.load_all(feeds, store)
    rejects = store.read("quarantine").filter(F.col("reason") == "unknown_player")
    bad_games = [r.game_id for r in rejects.select("game_id").distinct().limit(3).collect()]
    stored = store.read("player_game_stats").filter(F.col("game_id").isin(bad_games))
    assert rejects.count() > 0 and stored.count() > 0


def test_repeated_backfill_adds_late_fetches(spark, sf_small):
    """Repeats really insert: later fetches, and lines emptied by a cascade, come back."""
    feeds, store = Feeds.load(spark, sf_small), new_store(spark)
    span = ("2025-10-01", "2026-01-31")
    ingest_jobs.backfill(feeds.fetched_before("2025-12-15"), store, *span)
    early = store.count("player_game_stats")
    ingest_jobs.backfill(feeds, store, *span)
    whole = new_store(spark)
    ingest_jobs.backfill(feeds, whole, *span)
    keys = ["game_id", "player_id"]
    lines = whole.read("player_game_stats").select(*keys)
    assert early < lines.count() == store.count("player_game_stats")
    assert lines.exceptAll(store.read("player_game_stats").select(*keys)).count() == 0
    ingest_jobs.load_rosters(feeds, store, cascade=True)
    ingest_jobs.backfill(feeds, store, *span)
    assert store.count("player_game_stats") == lines.count()


def test_stopped_run_resumes_with_its_second_step(spark, sf_small, monkeypatch):
    feeds, store = Feeds.load(spark, sf_small), new_store(spark)
    span = ("2025-12-01", "2025-12-10")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ingest_jobs, "load_lines", stop)
        with pytest.raises(RuntimeError):
            ingest_jobs.backfill(feeds, store, *span)
    with monkeypatch.context() as patch:
        patch.setattr(ingest_jobs, "load_scoreboard", stop)
        ingest_jobs.backfill(feeds, store, *span)
        assert store.count("player_game_stats") > 0
        with pytest.raises(RuntimeError):
            ingest_jobs.backfill(feeds, store, *span)


def test_bucket_count_is_part_of_the_store(spark, sf_small):
    store = new_store(spark)
    games = q.load_games(spark, sf_small).withColumn("fetched_at", F.current_timestamp())
    assert store.upsert("games", games) == games.count()
    with pytest.raises(ValueError):
        TableStore(spark, store.root, key_buckets=store.key_buckets + 1).upsert("games", games)
    TableStore(spark, store.root).upsert("games", games)
    assert store.count("games") == games.count()


def test_minutes_written_in_another_way_are_no_correction(spark):
    """Of three made-up stored lines, only the one with other points changes."""
    keys = "game_id string, player_id bigint, "
    values = "team_id bigint, minutes double, points int, minutes_raw string, fetched_at timestamp"
    first, later = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    stored = spark.createDataFrame([("g", n, 1, 12.0, 5, "12:00", first) for n in (1, 2, 3)], keys + values)
    fetches = spark.createDataFrame(
        [("g", 1, 1, 12.0, 5, "12", later), ("g", 2, 1, 12.0, 7, "12", later), ("g", 3, 1, 12.0, 5, "12:00", later)],
        keys + values)
    changed = corrected(stored, fetches, ["game_id", "player_id"], LINE_VALUES, ("minutes_raw",)).collect()
    assert [(r.player_id, r.points, r.minutes_raw, r.fetched_at) for r in changed] == [(2, 7, "12", first)]
