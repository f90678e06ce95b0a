"""Training-set preparation: label-date cutoff, chronological split, scaler.

The label dates are day numbers, of which there are only as many distinct
values as calendar days, so Spark's exact ``percentile`` (a map of value to
count) stays small at any row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.operators.ranking import rank_rows
from hoopcast.schemas import MODEL_INPUTS

TRAIN_SHARE = 0.8
SPLIT_TRAIN, SPLIT_VALIDATION = "train", "validation"


class EmptySplitError(ValueError):
    """A chronological split left the training or the validation side empty."""


def day_number(d) -> F.Column:
    return F.unix_date(d).cast("double")


def date_cutoff(rows: DataFrame, date_col: str = "next_game_date",
                q: float = TRAIN_SHARE) -> DataFrame:
    """Exact, linearly interpolated ``q`` quantile of the label dates, over rows."""
    out = rows.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.percentile(day_number(F.col(date_col)), F.lit(q)).alias("cutoff_day"))
    return out.select("n_rows", "cutoff_day",
                      F.date_from_unix_date(F.floor("cutoff_day").cast("int")).alias(
                          "cutoff_date"))


def approx_date_cutoff(rows: DataFrame, date_col: str = "next_game_date",
                       q: float = TRAIN_SHARE, accuracy: int = 10_000) -> DataFrame:
    """A label date whose rank is within 1/accuracy of ``q`` (a mergeable sketch)."""
    out = rows.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.percentile_approx(day_number(F.col(date_col)), q, accuracy).alias(
                       "cutoff_day"))
    return out.select("n_rows", "cutoff_day",
                      F.date_from_unix_date(F.floor("cutoff_day").cast("int")).alias(
                          "cutoff_date"))


def chronological_split(rows: DataFrame, cutoff_day: float,
                        date_col: str = "next_game_date") -> DataFrame:
    """Label rows train (label day at most the cutoff) or validation."""
    return rows.withColumn("split", F.when(day_number(F.col(date_col)) <= F.lit(cutoff_day),
                                           F.lit(SPLIT_TRAIN)).otherwise(F.lit(SPLIT_VALIDATION)))


def check_split(split_rows: DataFrame) -> tuple[int, int]:
    """(train, validation) row counts; raises ``EmptySplitError`` if one is 0."""
    counts = split_rows.agg(F.count_if(F.col("split") == SPLIT_TRAIN).alias("t"),
                            F.count_if(F.col("split") == SPLIT_VALIDATION).alias("v")).first()
    if counts.t == 0 or counts.v == 0:
        raise EmptySplitError(f"chronological split is empty on one side: "
                              f"{counts.t} train rows, {counts.v} validation rows")
    return counts.t, counts.v


def fit_scaler(train_rows: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Mean and population deviation of each input (deviation 0 becomes 1)."""
    features = features or MODEL_INPUTS
    aggs = []
    for i, name in enumerate(features):
        x = F.col(name).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    stats = train_rows.agg(*aggs)
    entries = ", ".join(f"{i}, '{name}', m{i}, s{i}" for i, name in enumerate(features))
    long = stats.select(F.expr(f"stack({len(features)}, {entries}) as "
                               "(position, feature_name, mean, scale)"))
    return long.select(F.col("position").cast("int"), "feature_name", "mean",
                       F.when(F.col("scale") == 0, F.lit(1.0)).otherwise(F.col("scale"))
                       .alias("scale"))


def exact_median(df: DataFrame, group: str, value: str, name: str = "median") -> DataFrame:
    """Exact per-group median (mean of the two middle values for even counts).

    Values are numbered in a distributed sort rather than gathered per group,
    so a group of any size never has to fit in one task.
    """
    values = df.select(group, value).filter(F.col(value).isNotNull())
    counts = sorted((r[group], r["count"]) for r in values.groupBy(group).count().collect())
    wanted, offset = [], 0
    for g, n in counts:
        lo, hi = (n - 1) // 2, n // 2
        wanted += [(g, offset + lo + 1), (g, offset + hi + 1)]
        offset += n
    ranked = rank_rows(values, [F.col(group).asc(), F.col(value).asc()], "_rank")
    ranks = sorted({r for _, r in wanted})
    middle = ranked.filter(F.col("_rank").isin(ranks))
    return middle.groupBy(group).agg(F.avg(value).alias(name))
