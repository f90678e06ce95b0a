"""Mixing the documents of several sources to target weights.

Sizes are words. Every source gets a share of the whole by weight, limited to
a number of passes over its documents; what a limited source leaves is shared
again by weight. Within a source, documents stand in the order of a hash of
their id. The running sum of sizes in that order is cut at the source's exact
budget, after as many full passes as the budget holds.

The order is cut into fixed ranges of the hash, so a source of any size is
sorted and summed in parallel; only the ranges' totals are summed per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.llm.text import word_count
from hoopcast.llm.work_tables import WorkTables

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """``sizes`` (one row per ``source`` with ``source_size``) with its ``target``.

    Sources take the weights in turn, by code point with NULL last. Targets
    are ``min(max_passes * source_size, level * weight)`` with the one level at
    which they add up to the sum of all sizes. With sources in the order in
    which a rising level limits them, that level is the highest of those found
    by taking each source as the first that is not limited.
    """
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sizes.withColumn("turn", turn)
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.col("turn") % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * float(max_passes)))
    before = Window.orderBy(F.col("most") / F.col("weight"), "turn").rowsBetween(
        Window.unboundedPreceding, -1)
    limited = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ((F.sum("source_size").over(everyone) - limited)
             / (F.sum("weight").over(everyone) - used))
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least("most", F.max("level").over(everyone) * F.col("weight")))
            .select("source", "source_size", "target"))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Source, size and place in the source's random order of each document."""
    place = F.xxhash64(F.lit(seed), "doc_id")
    return docs.select("*", word_count(F.col("text")).alias("size"), place.alias("place"),
                       F.shiftrightunsigned(place, 64 - RANGE_BITS).alias("range"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
        seed: int = 0, payload: Column | None = None) -> DataFrame:
    """Words that the mix takes from each document (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``taken`` (words over all passes; the document at the cut gives a part)
    and ``passes`` (how often a mix of whole documents has it: the document at
    the cut counts if at least half of it fits). ``payload`` adds a column
    made from the input row. The same input gives the same result.

    NULL text has size 0 and NULL is a source like any other. A document of
    size 0 is taken as often as its neighbours in the order. Repeated rows are
    separate documents. Other columns are not read, so their names don't matter.
    """
    own = [F.col("doc_id").alias("doc_id"), F.col("source").cast("string").alias("source"),
           F.col("text").alias("text")]
    rows = docs.select(*own, *([payload.alias("payload")] if payload is not None else []))
    tables = WorkTables(docs.sparkSession, "mix")
    ranges = tables.write(
        _sized(docs.select(*own), seed).groupBy("source", "range").agg(F.sum("size").alias("words")),
        "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, max_passes)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("range_start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .withColumnsRenamed({"source": "of_source", "range": "of_range"}).drop("words"))
    starts = starts.join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")

    placed = _sized(rows, seed).drop("text").join(
        starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")))
    so_far = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(so_far), F.lit(0))
    budget = F.round("target").cast("long")
    full = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - F.col("full") * F.col("source_size") - F.col("start")
    part = F.least(F.greatest(F.col("left"), F.lit(0)), F.col("size"))
    return (placed.withColumn("start", start).withColumn("full", full.cast("long"))
            .withColumn("left", left)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("full") * F.col("size") + part).alias("taken"),
                    (F.col("full") + ((F.col("left") > 0) & (2 * F.col("left") >= F.col("size")))
                     .cast("long")).alias("passes"),
                    *(["payload"] if payload is not None else [])))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                    max_passes: int = MAX_PASSES, seed: int = 0) -> DataFrame:
    """``docs`` as the mix has them: whole rows, each as often as it is taken."""
    taken = mix(docs, weights, max_passes, seed, payload=F.struct("*"))
    return (taken.where("passes > 0")
            .select("payload", F.explode(F.sequence(F.lit(1).cast("long"), "passes")).alias("pass"))
            .select("payload.*"))
