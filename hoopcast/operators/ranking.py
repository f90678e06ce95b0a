"""Dense 1..n numbering of a whole table in a total order, without one task.

A window with no partition would pull every row into a single task. Instead
the table is range-partitioned and sorted by the order (a distributed sort),
cut from its lineage with a reliable checkpoint so partitions are stable,
and each partition adds its rows' offsets: the counts of all earlier
partitions, which is one small number per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.session import checkpoint_root


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with the long ``name`` = 1..n following ``order``, which must be total."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    # The id holds the partition's number above its 33 low bits and the row's
    # place in the partition in them.
    place = F.monotonically_increasing_id()
    numbered = ordered.select("*", F.shiftright(place, 33).cast("int").alias("_part"),
                              place.bitwiseAND(2 ** 33 - 1).alias("_place"))
    sizes = numbered.groupBy("_part").count().orderBy("_part").collect()
    starts, before = [], 0
    for part, size in sizes:
        starts.append((part, before))
        before += size
    offsets = spark.createDataFrame(starts, "_part int, _before long")
    # One row per partition of the sort.
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_before") + F.col("_place") + 1)
            .drop("_part", "_place", "_before"))
