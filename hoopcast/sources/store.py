"""Keyed Parquet tables with the write rules of the workload.

Every stored table is a Parquet folder under one root. The write rules are:

- ``replace``: full refresh of a dimension.
- ``insert_if_absent``: the stored row wins; within a batch the earliest row
  (by an explicit order) wins. Appends only new keys, so replays add nothing.
- ``upsert``: a batch key replaces the stored row; other rows stay. Tables
  are partitioned (by snapshot date, or by a hash bucket of the key), and an
  upsert rewrites only the partitions the batch touches, using Spark's
  dynamic partition overwrite.

There is one writer per table; there is no multi-table transaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from hoopcast.schemas import TABLES

# Keyed tables without a natural partition column are spread over this many
# hash buckets of their first key column, so an upsert rewrites only the
# buckets it touches. Raise it with the data size (a few hundred MB per
# bucket is a good target) before a store is first written.
DEFAULT_KEY_BUCKETS = 16
BUCKET_COLUMN = "key_bucket"
# A write deals the rows of one snapshot date over up to this many tasks.
SNAPSHOT_COLUMN = "as_of_date"
SNAPSHOT_SHARES = 32
BUCKETED = {"games": "game_id", "player_game_stats": "game_id", "held_lines": "game_id"}


def first_per_key(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The earliest row of each key by ``order``; exact ties are identical rows.

    Written as a min over a struct so Spark combines map-side: a key polled
    thousands of times is reduced inside each task before the shuffle.
    """
    others = [c for c in batch.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order + others])).alias("_first")
    return batch.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in order + others])


class TableStore:
    """A folder of stored tables, read and written with declared schemas."""

    def __init__(self, spark: SparkSession, root: str,
                 key_buckets: int | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._wanted_buckets = key_buckets
        self._stored_buckets: int | None = None
        # Jobs on stored tables cut lineage with reliable checkpoints; keep them
        # beside the tables unless the session already names a folder.
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{self.root}/_checkpoints")

    @property
    def key_buckets(self) -> int:
        """The bucket count that the folder's tables were first written with.

        It is stored beside them, because a row found by another count would be
        looked for in the wrong bucket. A store opened with a different count
        is refused; without one, the stored count holds.
        """
        if self._stored_buckets is None:
            path, schema = f"{self.root}/table_layout", "key_buckets int"
            try:
                stored = self.spark.read.schema(schema).parquet(path).first().key_buckets
            except AnalysisException:
                stored = self._wanted_buckets or DEFAULT_KEY_BUCKETS
                self.spark.createDataFrame([(stored,)], schema).write.parquet(path)
            if self._wanted_buckets not in (None, stored):
                raise ValueError(f"{self.root} has {stored} key buckets, not {self._wanted_buckets}")
            self._stored_buckets = stored
        return self._stored_buckets

    # -------------------------------------------------------------- reading
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def schema(self, name: str):
        return TABLES[name][0]

    def keys(self, name: str) -> list[str]:
        return TABLES[name][1]

    def partition_column(self, name: str) -> str | None:
        if name in BUCKETED:
            return BUCKET_COLUMN
        return TABLES[name][2]

    def read(self, name: str) -> DataFrame:
        """The stored table; a table never written reads as empty."""
        schema = self.schema(name)
        try:
            df = self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)
        return df.select(*schema.fieldNames())

    def read_touched(self, name: str, keys: DataFrame) -> DataFrame:
        """Stored rows in the hash buckets of ``keys`` only (partition pruning).

        ``keys`` holds the bucketing column; the distinct bucket numbers (at
        most ``key_buckets`` of them) become a partition filter, so a small
        batch reads a small part of a large table.
        """
        if name not in BUCKETED:
            return self.read(name)
        column = BUCKETED[name]
        buckets = [r[0] for r in keys.select(
            F.pmod(F.xxhash64(F.col(column)), F.lit(self.key_buckets)).cast("int"))
            .distinct().collect()]
        if not buckets:
            return self.read(name).limit(0)
        try:
            df = (self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))
                  .filter(F.col(BUCKET_COLUMN).isin(buckets)))
        except AnalysisException:
            return self.read(name)
        return df.select(*self.schema(name).fieldNames())

    def count(self, name: str) -> int:
        return self.read(name).count()

    # -------------------------------------------------------------- writing
    def _stored_schema(self, name: str):
        schema = self.schema(name)
        if name in BUCKETED:
            schema = T.StructType(schema.fields + [T.StructField(BUCKET_COLUMN, T.IntegerType())])
        return schema

    def _bucket(self, name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(BUCKETED[name])), F.lit(self.key_buckets)).cast("int")

    def _prepared(self, name: str, df: DataFrame) -> DataFrame:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                         for f in self.schema(name).fields])
        if name in BUCKETED:
            df = df.withColumn(BUCKET_COLUMN, self._bucket(name))
        return df

    def _write(self, name: str, df: DataFrame, mode: str, dynamic: bool = False) -> None:
        df, part = self._prepared(name, df), self.partition_column(name)
        writer = (self._gathered(name, df) if part else df).write.mode(mode)
        if part:
            writer = writer.partitionBy(part)
            if dynamic:
                writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name))

    def _gathered(self, name: str, df: DataFrame) -> DataFrame:
        """Rows of one partition together, so that few files are written.

        Spark can split a partition between the tasks that its rows come from, but not
        what one of them sends. A snapshot has a whole table's rows under one date, so
        they are dealt into shares by key; Spark joins small shares again.
        """
        part = self.partition_column(name)
        if part != SNAPSHOT_COLUMN:
            return df.hint("rebalance", part)
        share = F.pmod(F.xxhash64(*self.keys(name)), F.lit(SNAPSHOT_SHARES))
        return df.withColumn("_share", share).hint("rebalance", part, "_share").drop("_share")

    def replace(self, name: str, df: DataFrame) -> None:
        """Full refresh: the table afterwards holds exactly ``df``."""
        self._write(name, df, "overwrite")

    def empty(self, name: str) -> None:
        """Leave the table present and empty."""
        self.replace(name, self.spark.createDataFrame([], self.schema(name)))

    def append(self, name: str, df: DataFrame) -> None:
        self._write(name, df, "append")

    def insert_if_absent(self, name: str, batch: DataFrame, order: list[str]) -> DataFrame:
        """Store the batch's earliest row of each key not stored yet.

        Returns the rows that were new (a lazy frame over the batch; count it
        before the next write to the same table if the figure is needed).
        """
        keys = self.keys(name)
        first = first_per_key(batch, keys, order)
        new = first.join(self.read(name).select(*keys), keys, "left_anti")
        self.append(name, new)
        return new

    def replace_partition(self, name: str, value: object, rows: DataFrame,
                          only: DataFrame | None = None) -> None:
        """Make ``rows`` the table's whole partition ``value``, even if there are none.

        With ``only`` (a frame of some key columns, such as player ids), stored
        rows of other entities stay.
        """
        part = self.partition_column(name)
        rows = self._prepared(name, rows)
        if only is not None:
            stored = self.read(name).filter(F.col(part) == F.lit(value))
            rows = rows.unionByName(stored.join(only, only.columns, "left_anti"))
        rows = rows.persist()
        if rows.isEmpty():
            # A dynamic overwrite would leave the old partition as it is.
            none = self.spark.createDataFrame([], rows.drop(part).schema)
            none.write.mode("overwrite").parquet(f"{self.path(name)}/{part}={value}")
        else:
            (self._gathered(name, rows).write.mode("overwrite").partitionBy(part)
             .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))
        rows.unpersist()

    def write_partitions(self, name: str, rows: DataFrame) -> None:
        """Make ``rows`` the whole of every partition that they touch.

        Each task writes its rows as they are, without a shuffle, so the tasks
        should be few and large. A partition appears complete or not at all.
        """
        (self._prepared(name, rows).write.mode("overwrite").partitionBy(self.partition_column(name))
         .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))

    def upsert(self, name: str, batch: DataFrame) -> int:
        """Replace stored rows by key and add new keys; the number of rows written.

        Only the partitions that the batch touches are rewritten.
        """
        keys, part = self.keys(name), self.partition_column(name)
        batch = self._prepared(name, batch).persist()
        rows = batch.count()
        merged = batch
        if self._exists(name):
            merged = self._touched_rows(name, batch).join(
                batch.select(*keys), keys, "left_anti").unionByName(batch)
        (self._gathered(name, merged).write.mode("overwrite").partitionBy(part)
         .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))
        batch.unpersist()
        return rows

    def _touched_rows(self, name: str, batch: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``batch`` has rows for.

        The partitions' values are few and become a filter on folders. A join on them
        would send all rows of a partition to one task.
        """
        part = self.partition_column(name)
        values = [r[0] for r in batch.select(part).distinct().collect() if r[0] is not None]
        stored = self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))
        return stored.filter(F.col(part).isin(values))

    def _exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False
