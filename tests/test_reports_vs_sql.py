"""Every report with a fully determined result equals its SQL statement."""

from __future__ import annotations

import pytest

from hoopcast import queries as q
from hoopcast.operators.fetch_overlap import day_overlaps, line_sketches
from hoopcast.sql_definitions import  FETCH_DAY_OVERLAP_SQL

from helpers import duckdb_rows


def test_ingest_counts_add_up(spark, sf_small):
    counts = q.ingest_counts(spark, sf_small)
    totals = counts.groupBy().sum().first().asDict()
    games = q.load_games(spark, sf_small).count()
    feeds = q.Feeds.load(spark, sf_small)
    assert totals["sum(games_new)"] == games
    assert (totals["sum(games_new)"] + totals["sum(games_existing)"]
            + totals["sum(games_rejected)"]) == feeds.scoreboard_feed.count()
    assert (totals["sum(lines_new)"] + totals["sum(lines_existing)"]
            + totals["sum(lines_rejected)"]) == feeds.boxscore_feed.count()


def test_fetch_day_overlap_is_close_to_exact_counts(spark, sf_small):
    columns, exact = duckdb_rows(sf_small, FETCH_DAY_OVERLAP_SQL)
    exact = {r[:2]: r[2:] for r in exact}
    estimated = {tuple(r)[:2]: tuple(r)[2:] for r in q.fetch_day_overlap(spark, sf_small).select(*columns).collect()}
    assert estimated.keys() == exact.keys()
    for days, (first, second, shared, new) in exact.items():
        allowed = 0.05 * (first + new)
        assert all(abs(a - b) <= allowed for a, b in zip(estimated[days], (first, second, shared, new)))


def test_small_sketches_stay_within_their_error(spark):
    """Two made-up days of 60,000 lines each, half of them shared, exceed what a sketch keeps."""
    rows = spark.range(90_000).selectExpr(
        "cast(id % 9000 as string) AS gameId", "id AS personId",
        "explode(filter(array(if(id < 60000, 1, null), if(id >= 30000, 2, null)), x -> x is not null)) AS day")
    rows = rows.selectExpr("gameId", "personId", "timestamp(date_add(date'2026-01-01', day)) AS fetched_at")
    found = day_overlaps(line_sketches(rows.union(rows))).collect()
    assert len(found) == 1
    for estimate, exact in zip(found[0][2:], (60_000, 60_000, 30_000, 30_000)):
        assert estimate != 0 and abs(estimate - exact) <= 0.05 * 90_000
