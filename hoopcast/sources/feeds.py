"""Reading the landed stats-feed files with declared schemas."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hoopcast.schemas import FEEDS

CORRUPT_RECORD = "_corrupt_record"


def read_feed(spark: SparkSession, feed_dir: str, name: str, fmt: str = "parquet",
              with_corrupt_column: bool = False) -> DataFrame:
    """One landed feed, typed by its declared schema (never inferred).

    ``fmt`` is ``parquet``, ``json`` (one object per line) or ``csv`` (with a
    header). JSON and CSV are read in permissive mode; with
    ``with_corrupt_column`` the raw text of unparseable records is kept in a
    ``_corrupt_record`` column so callers can quarantine it.
    """
    schema = FEEDS[name]
    path = f"{feed_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if with_corrupt_column:
        schema = T.StructType(schema.fields + [T.StructField(CORRUPT_RECORD, T.StringType())])
    reader = (spark.read.schema(schema).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT_RECORD))
    if fmt == "json":
        return reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]").json(path)
    if fmt == "csv":
        return (reader.option("header", True).option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).csv(path))
    raise ValueError(f"unknown feed format {fmt!r}")


@dataclass(frozen=True)
class Feeds:
    """The landed inputs of one deployment, as lazy DataFrames."""

    team_feed: DataFrame
    player_feed: DataFrame
    scoreboard_feed: DataFrame
    schedule_feed: DataFrame
    boxscore_feed: DataFrame
    scaler_params: DataFrame
    network_params: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, feed_dir: str, fmt: str = "parquet") -> "Feeds":
        return cls(**{name: read_feed(spark, feed_dir, name, fmt) for name in FEEDS})

    def fetched_before(self, cutoff: dt.datetime | dt.date | str) -> "Feeds":
        """Only the fetches made strictly before ``cutoff`` (a date means 00:00 UTC).

        A time without a zone is in UTC, wherever this machine stands.
        """
        if isinstance(cutoff, str):
            cutoff = dt.date.fromisoformat(cutoff)
        if not isinstance(cutoff, dt.datetime):
            cutoff = dt.datetime(cutoff.year, cutoff.month, cutoff.day)
        if cutoff.tzinfo is None:
            cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
        limit = F.lit(cutoff).cast("timestamp")
        return replace(self, **{name: getattr(self, name).filter(F.col("fetched_at") < limit)
                                for name in ("scoreboard_feed", "schedule_feed", "boxscore_feed")})
