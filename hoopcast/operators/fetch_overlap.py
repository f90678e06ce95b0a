"""How many player lines two fetch days share, estimated from one small sketch a day.

Sketches of further days can be added to stored ones; no fetched row is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches keep 2 ** 14 hashes (128 KB a day). The standard error of a count is
# then 0.8% of the lines of both days together, and a day below that many lines
# is counted exactly.
SKETCH_LOG_SIZE = 14


def line_sketches(boxscore_feed: DataFrame, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Per UTC fetch date, a sketch of the distinct (game, player) lines fetched."""
    line = F.xxhash64("gameId", "personId")
    return boxscore_feed.filter(F.col("fetched_at").isNotNull()).groupBy(
        F.to_date("fetched_at").alias("fetch_date")).agg(
        F.theta_sketch_agg(line, log_size).alias("lines"))


def day_overlaps(sketches: DataFrame) -> DataFrame:
    """Estimated counts for every two days, the earlier one first.

    The result has a row for each pair of days, so the days are paired whole;
    there is one row a day, whatever the number of fetched lines.
    """
    first = sketches.select(F.col("fetch_date").alias("first_date"), F.col("lines").alias("a"))
    second = sketches.select(F.col("fetch_date").alias("second_date"), F.col("lines").alias("b"))
    pairs = first.join(second, F.col("first_date") < F.col("second_date"))
    size = F.theta_sketch_estimate
    return pairs.select(
        "first_date", "second_date", size("a").alias("lines_first"), size("b").alias("lines_second"),
        size(F.theta_intersection("a", "b")).alias("lines_shared"),
        size(F.theta_difference("b", "a")).alias("lines_new"))
