"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job here relies on. They are applied to a session only
# when the caller has not chosen a value of their own.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
# The memory of a task follows from the rows that a shuffle sends to it. Shuffles start
# with many partitions, and Spark joins small ones again up to a size, so larger feeds
# make more tasks instead of larger ones. Beyond 200 partitions, Spark sorts what it sends.
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
LEAST_PARTITIONS = 200
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
DEFAULT_PARTITION_SIZE = "16m"


def build_session(master: str = "local[*]", app_name: str = "hoopcast",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_defaults(spark: SparkSession) -> None:
    """Pin the time zone to UTC, as dates in the feeds are UTC calendar dates, and bound shuffled partitions.

    The caller's own size of partitions and larger numbers of them stay.
    """
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone", None) != "UTC":
        conf.set("spark.sql.session.timeZone", "UTC")
    least = max(LEAST_PARTITIONS, int(conf.get("spark.sql.shuffle.partitions")))
    if int(conf.get(INITIAL_PARTITIONS, None) or 0) < least:
        conf.set(INITIAL_PARTITIONS, str(least))
    if conf.get(PARTITION_SIZE, None) is None:
        conf.set(PARTITION_SIZE, DEFAULT_PARTITION_SIZE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that holds stored tables and checkpoints.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its
    own under the system temporary directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="hoopcast-")
    sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
