"""Past snapshots read from the feature history equal rebuilt ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hoopcast import queries as q
from hoopcast.plans import feature_history
from hoopcast.sources.store import TableStore
from hoopcast.sql_definitions import point_in_time_sql

from helpers import assert_same_rows, normalized

FIRST, LAST = dt.date(2025, 10, 15), dt.date(2026, 2, 1)


@pytest.fixture(scope="module")
def history(spark, sf_small):
    return q.feature_history(spark, sf_small, FIRST, LAST).persist()


@pytest.mark.parametrize("day", ["2025-10-15", "2025-11-20", "2025-12-26", "2026-01-13", "2026-02-01"])
def test_rows_valid_on_a_date_are_its_snapshot(sf_small, history, day):
    held = history.filter(F.lit(day).cast("date").between(F.col("valid_from"), F.col("valid_to")))
    assert_same_rows(held.withColumn("as_of_date", F.lit(day).cast("date")), sf_small, point_in_time_sql(day))


def test_neighbouring_versions_differ_and_never_overlap(history):
    """Equal rows on adjoining dates would be one row with a longer interval."""
    rows = sorted(normalized(history.select("player_id", "game_id", "valid_from", "valid_to", *[
        c for c in history.columns if c not in ("player_id", "game_id", "valid_from", "valid_to")]).collect()),
        key=lambda r: r[:3])
    changed = 0
    for a, b in zip(rows, rows[1:]):
        if a[:2] == b[:2]:
            changed += 1
            assert a[3] < b[2]
            assert a[4:] != b[4:] or b[2] - a[3] > dt.timedelta(days=1)
    assert changed > 0


def test_history_built_in_pieces_equals_one_built_at_once(spark, sf_small, history, tmp_path):
    pieces = str(tmp_path / "pieces")
    for last in (dt.date(2025, 11, 30), dt.date(2025, 12, 1), dt.date(2026, 1, 10), LAST):
        grown = q.feature_history(spark, sf_small, FIRST, last, store_dir=pieces)
    assert normalized(grown.collect()) == normalized(history.collect())
    past = feature_history.past_snapshot(TableStore(spark, pieces), dt.date(2025, 12, 15))
    assert_same_rows(past, sf_small, point_in_time_sql("2025-12-15"))
    with pytest.raises(ValueError, match="ends at"):
        feature_history.past_snapshot(TableStore(spark, pieces), dt.date(2026, 2, 2))
