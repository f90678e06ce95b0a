"""A stored history of feature rows, extended by later run dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.operators import history
from hoopcast.plans.ingest_jobs import record_progress
from hoopcast.sources.feeds import Feeds
from hoopcast.sources.store import TableStore

JOB = "feature-history"


def covered_until(store: TableStore) -> dt.date | None:
    """The last run date that the stored history covers."""
    return store.read("ingest_progress").filter(F.col("job") == JOB).agg(F.max("range_end")).first()[0]


def extend_history(feeds: Feeds, store: TableStore, last: dt.date) -> None:
    """Bring the stored history up to the run date ``last``.

    Only changes after the covered dates are computed and written; stored rows
    stay as they are. A run that was stopped is repeated and changes nothing twice.
    """
    covered = covered_until(store)
    if covered is not None and covered >= last:
        return
    lines = history.lines_with_first_run_date(feeds)
    store.upsert("feature_versions", history.feature_versions(lines, covered, last))
    record_progress(store, JOB, "extended", covered, last)


def read_history(store: TableStore, first: dt.date, last: dt.date) -> DataFrame:
    """Each feature row once, with the run dates from ``first`` to ``last`` for which it holds."""
    covered = covered_until(store)
    if covered is None or covered < last:
        raise ValueError(f"the feature history ends at {covered}, before {last}")
    return history.validity_intervals(store.read("feature_versions"), first, last)


def past_snapshot(store: TableStore, run_date: dt.date) -> DataFrame:
    """The feature snapshot of any covered run date, read from the history."""
    return read_history(store, run_date, run_date).drop("valid_to").withColumnRenamed(
        "valid_from", "as_of_date")
