"""Settings that jobs make in a session."""

from __future__ import annotations

from pyspark.sql import functions as F

from hoopcast.session import PARTITION_SIZE, ensure_defaults


def test_larger_tables_make_more_tasks_than_the_sessions_partitions(spark):
    ensure_defaults(spark)
    before = spark.conf.get(PARTITION_SIZE)
    spark.conf.set(PARTITION_SIZE, "1m")
    try:
        rows = spark.range(300_000).select("id", F.sha2(F.col("id").cast("string"), 512).alias("text"))
        dealt = rows.repartition("id").select(F.spark_partition_id().alias("task"), F.crc32("text").alias("read"))
        tasks = dealt.agg(F.count_distinct("task"), F.max("read")).first()[0]
        assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) == 8
    finally:
        spark.conf.set(PARTITION_SIZE, before)
