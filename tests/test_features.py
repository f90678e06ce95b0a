"""Window features on small hand-built histories, including odd rows."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from hoopcast.operators import features as feat
from hoopcast.operators import ingest
from hoopcast.sources.feeds import Feeds

# One player, twelve games in November 2025: (day, points, minutes), worked by hand.
TWELVE = [(1, 10, 20.0), (3, 20, 30.0), (4, 30, 34.0), (7, 0, None), (9, 25, 32.0),
          (10, 15, 28.0), (12, 40, 38.0), (15, 12, 24.0), (16, 18, 26.0), (18, 22, 30.0),
          (21, 35, 36.0), (23, 28, 33.0)]
# rest_days, rolling_pts_5, rolling_pts_10, pts_std_10, rolling_min_5, rolling_min_10,
# min_std_10, last_game_pts, last_game_min
EXPECTED = [
    (None, None, None, None, None, None, None, None, None),
    (2, 10, 10, None, 20, 20, None, 10, 20),
    (1, 15, 15, 7.0711, 25, 25, 7.0711, 20, 30),
    (3, 20, 20, 10, 28, 28, 7.2111, 30, 34),
    (2, 15, 15, 12.9099, 28, 28, 7.2111, 0, None),
    (1, 17, 17, 12.0416, 29, 29, 6.2183, 25, 32),
    (2, 18, 16.6667, 10.8012, 31, 28.8, 5.4037, 15, 28),
    (3, 22, 20, 13.2288, 33, 30.3333, 6.121, 40, 38),
    (1, 18.4, 19, 12.5698, 30.5, 29.4286, 6.0788, 12, 24),
    (2, 22, 18.8889, 11.7627, 29.6, 29, 5.757, 18, 26),
    (3, 21.4, 19.2, 11.1335, 29.2, 29.1111, 5.3955, 22, 30),
    (2, 25.4, 21.7, 11.6338, 30.8, 30.8889, 4.5947, 35, 36),
]
COLS = ["rest_days", "rolling_pts_5", "rolling_pts_10", "pts_std_10", "rolling_min_5",
        "rolling_min_10", "min_std_10", "last_game_pts", "last_game_min"]


def twelve_games(spark, points_override=None):
    lines, games = [], []
    for i, (day, pts, mins) in enumerate(TWELVE):
        gid = f"00{i:03d}"
        if points_override and i in points_override:
            pts = points_override[i]
        lines.append((gid, 7, 100, mins, pts))
        games.append((gid, dt.date(2025, 11, day), 100 if i % 2 else 200, 200 if i % 2 else 100))
    lines = spark.createDataFrame(lines, "game_id string, player_id long, team_id long, "
                                         "minutes double, points int")
    games = spark.createDataFrame(games, "game_id string, game_date date, home_team_id long, "
                                         "away_team_id long")
    return lines, games


def test_twelve_game_history(spark):
    lines, games = twelve_games(spark)
    rows = (feat.with_form_windows(feat.game_context(lines, games))
            .orderBy("game_date").collect())
    for r, want in zip(rows, EXPECTED):
        for c, w in zip(COLS, want):
            if w is None:
                assert r[c] is None, (r.game_id, c)
            else:
                assert r[c] == pytest.approx(w, abs=1e-4), (r.game_id, c)
    gated = feat.feature_snapshot(lines, games, "2025-11-30").count()
    assert gated == 10


def test_training_rows_drop_incomplete_and_last(spark):
    lines, games = twelve_games(spark)
    ungated = feat.ungated_features(lines, games, "2025-11-30")
    rows = feat.training_rows(ungated, horizon=1).collect()
    assert len(rows) == 8
    same = feat.training_rows(ungated, horizon=0).collect()
    assert len(same) == 9


def test_changing_points_changes_only_later_rows(spark):
    base_lines, games = twelve_games(spark)
    changed_lines, _ = twelve_games(spark, points_override={5: 99})
    a = {r.game_id: r for r in feat.with_form_windows(
        feat.game_context(base_lines, games)).collect()}
    b = {r.game_id: r for r in feat.with_form_windows(
        feat.game_context(changed_lines, games)).collect()}
    for gid in sorted(a):
        if int(gid) <= 5:
            assert a[gid].asDict() | {"points": 0} == b[gid].asDict() | {"points": 0}
    assert a["00006"].last_game_pts != b["00006"].last_game_pts


def test_home_flag_and_opponent_with_missing_teams(spark):
    lines = spark.createDataFrame([("g1", 1, None, 10.0, 5), ("g1", 2, 300, 10.0, 5),
                                   ("g1", 3, 100, 10.0, 5), ("g2", 4, 100, 1.0, 1)],
                                  "game_id string, player_id long, team_id long, "
                                  "minutes double, points int")
    games = spark.createDataFrame([("g1", dt.date(2025, 11, 1), 100, 200),
                                   ("g2", dt.date(2025, 11, 2), None, 200)],
                                  "game_id string, game_date date, home_team_id long, "
                                  "away_team_id long")
    got = {r.player_id: (r.home_flag, r.opponent_team_id)
           for r in feat.game_context(lines, games).collect()}
    assert got == {1: (0, 100), 2: (0, 100), 3: (1, 200), 4: (0, None)}


def test_same_day_games_order_by_id_and_form_keeps_first(spark):
    lines = spark.createDataFrame(
        [("g2", 1, 1, 30.0, 20), ("g1", 1, 1, 10.0, 10), ("g3", 1, 1, 0.0, 4)],
        "game_id string, player_id long, team_id long, minutes double, points int")
    games = spark.createDataFrame(
        [("g1", dt.date(2025, 11, 1), 1, 2), ("g2", dt.date(2025, 11, 1), 1, 2),
         ("g3", dt.date(2025, 11, 4), 1, 2)],
        "game_id string, game_date date, home_team_id long, away_team_id long")
    ctx = feat.game_context(lines, games)
    w = {r.game_id: r for r in feat.with_form_windows(ctx).collect()}
    assert w["g2"].last_game_pts == 10 and w["g2"].rest_days == 0
    form = {r.feature_date: r for r in feat.player_form(ctx).collect()}
    assert len(form) == 2
    later = form[dt.date(2025, 11, 4)]
    assert later.pts_mean_3 == pytest.approx(15.0) and later.games_played_last_10 == 2
    assert later.days_since_last_game == 3
    assert form[dt.date(2025, 11, 1)].games_played_last_10 == 0


def test_latest_per_key_takes_newest_snapshot(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), "g", 1, 1.0),
                                (dt.date(2025, 2, 1), "g", 1, 2.0),
                                (dt.date(2025, 1, 1), "h", 1, 3.0)],
                               "as_of_date date, game_id string, player_id long, v double")
    got = {r.game_id: (r.as_of_date, r.v) for r in feat.latest_per_key(df).collect()}
    assert got == {"g": (dt.date(2025, 2, 1), 2.0), "h": (dt.date(2025, 1, 1), 3.0)}


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_fetch_cutoff_is_utc_in_any_machine_zone(spark, sf_small, monkeypatch, zone):
    feeds = Feeds.load(spark, sf_small)
    count = lambda: feeds.fetched_before("2026-01-15").scoreboard_feed.count()
    here = count()
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        assert count() == here
    finally:
        monkeypatch.undo()
        time.tzset()


def test_references_are_checked_after_repeated_fetches_are_reduced(spark):
    """Each line is kept once, and no join has to sort every fetch of it."""
    feed = spark.createDataFrame(
        [("g1", 1, 7, "PT10M", 5, dt.datetime(2026, 1, 1, hour)) for hour in range(9)]
        + [("g1", 2, 7, "10:00", 5, dt.datetime(2026, 1, 1)), ("g2", 1, 7, "10:00", 5, dt.datetime(2026, 1, 1))],
        "gameId string, personId long, teamId long, minutes string, points int, fetched_at timestamp")
    games = spark.createDataFrame([("g1",), ("g1",), (None,)], "game_id string")
    players = spark.createDataFrame([(1,), (1,), (None,)], "player_id long")
    lines = ingest.stored_lines(feed, games, players)
    assert [(r.game_id, r.player_id, r.fetched_at.hour) for r in lines.collect()] == [("g1", 1, 0)]
    assert "LeftSemi" not in lines._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_reduced_and_checked_without_sorting_them(spark, capsys):
    fetches = spark.createDataFrame(
        [("g1", 1, 7, "12:30", 9, dt.datetime(2026, 1, 2)), ("g1", 1, 7, None, None, dt.datetime(2026, 1, 1)),
         ("g2", 1, 7, "10:00", 4, dt.datetime(2026, 1, 1)), (None, 1, 7, "10:00", 4, dt.datetime(2026, 1, 1))],
        "gameId string, personId long, teamId long, minutes string, points int, fetched_at timestamp")
    games = spark.createDataFrame([("g1",), ("g3",)], "game_id string")
    players = spark.createDataFrame([(1,)], "player_id long")
    lines = ingest.stored_lines(fetches, games, players)
    assert [tuple(r) for r in lines.collect()] == [("g1", 1, 7, None, None, None, dt.datetime(2026, 1, 1))]
    lines.select("game_id", "player_id", "points", "fetched_at").explain()
    plan = capsys.readouterr().out
    assert "SortAggregate" not in plan and "ShuffledHashJoin" in plan
