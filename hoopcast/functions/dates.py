"""Calendar-date rules: parsing feed dates, date ranges and lookback windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ISO_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_game_date(raw: Column | str) -> Column:
    """The calendar date written by the first ten characters, else NULL.

    Only ``yyyy-MM-dd`` with a real month and day counts (``2025-02-30`` is
    NULL); whatever follows the tenth character is ignored, so
    ``2025-11-03T00:00:00`` gives 2025-11-03 and ``11/03/2025`` gives NULL.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    head = F.substr(raw, F.lit(1), F.lit(10))
    return F.when(raw.rlike(ISO_PREFIX_PATTERN),
                  F.try_to_date(head, "yyyy-MM-dd"))


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_range(spark: SparkSession, start: str | dt.date, end: str | dt.date,
               name: str = "request_date") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive; no rows when start > end."""
    s, e = as_date(start), as_date(end)
    seq = F.when(F.lit(s) <= F.lit(e), F.sequence(F.lit(s), F.lit(e))).otherwise(
        F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(seq).alias(name))


def lookback_dates(spark: SparkSession, run_date: str | dt.date, days: int = 7,
                   name: str = "request_date") -> DataFrame:
    """The ``days`` dates before ``run_date`` (ending the day before), ascending."""
    r = as_date(run_date)
    return date_range(spark, r - dt.timedelta(days=days), r - dt.timedelta(days=1), name)
