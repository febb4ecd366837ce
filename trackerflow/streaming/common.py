"""Shared pieces of the streaming jobs: file-stream sources and keyed change tables.

A streaming job keeps its running result per key in Spark's state store (so
late and repeated lines are folded in by value, not by arrival) and emits the
keys a micro-batch changed.  Those rows are appended to a change table,
partitioned by micro-batch id; the current table is the newest row of every
key.  Appending never removes a file, so a micro-batch replayed after a
failure only appends rows equal to the ones it wrote before, and the
checkpoint folder lets a restarted job continue where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackerflow.session import is_folder

BATCH = "batch_id"


def file_stream(spark: SparkSession, source: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream of ``source``: a folder of files, or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not any(ch in source for ch in "*?[{") and not is_folder(spark, source):
        # a single file: address it as a one-name glob under its folder, which
        # then serves as the base path of the (unpartitioned) source
        folder, name = os.path.split(source.rstrip("/"))
        reader = reader.option("basePath", folder)
        source = os.path.join(folder, "{" + name + "}")
    return reader.parquet(source)


def append_changes(table: str):
    """A foreachBatch function appending each micro-batch's rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(
            BATCH).parquet(table)

    return write


def current(spark: SparkSession, table: str, key: str, columns: list) -> DataFrame:
    """The newest row of every key in a change table."""
    rows = spark.read.parquet(table)
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*columns), F.col(BATCH)).alias("r"))
    return newest.select(key, *[F.col(f"r.{c}").alias(c) for c in columns])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
