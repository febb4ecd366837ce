"""Session settings and small planning helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A lookup table is broadcast only while it has at most this many rows (the
# lookups are narrow: name -> login, a login, title -> number; half a million
# rows stay within tens of MB per executor).  Beyond it the join shuffles and
# adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 500_000
# Python workers hold a batch of whole texts several times over while they convert it.
TEXTS_PER_BATCH = 200


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on: UTC instants, adaptive plans and small batches of texts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # an object that repeats a key is valid JSON
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``.  A local session that names
    none gets a fresh folder of this machine; on a cluster that would be out of
    the executors' reach, so there the setting is required.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackerflow-"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system that its scheme names."""
    system, target = file_system(spark, path)
    return system.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder of the file system that its scheme names."""
    system, target = file_system(spark, path)
    return system.exists(target) and system.getFileStatus(target).isDirectory()


def file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Later plans start from the files: they read only the columns they use, and
    a lost executor costs no more than rereading them.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only behind a checked row bound; otherwise let Spark shuffle."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
