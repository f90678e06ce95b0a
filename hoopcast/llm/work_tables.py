"""Intermediate tables of one run, in the session's shared folder.

A written table cuts lineage and survives lost executors, since every machine
reads the same files again. Only tables written through the object are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.session import new_work_dir


class WorkTables:
    """Named Parquet tables in a fresh folder of their own."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.root = new_work_dir(spark, label)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` and return the stored table."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        if name not in self._written:
            raise KeyError(name)
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path.getFileSystem(conf).delete(path, True)
        self._written.remove(name)
