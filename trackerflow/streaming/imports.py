"""Streaming monitor of the uploader's log: the running import outcome per issue.

Log lines arrive in any order and batching.  Exact repeats are dropped by a
streaming de-duplication, and the outcome of each issue is the same
aggregation as the batch reconciliation (first settled attempt, last poll,
lowest readable row, row count), kept in the state store.  Every micro-batch
appends the issues it changed to the status change table; the status is the
newest row per issue.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackerflow.operators.imports import outcomes
from trackerflow.session import new_output_dir, prepare
from trackerflow.streaming.common import append_changes, current, file_stream, run_until_caught_up

COLUMNS = ["outcome", "decided_attempt", "import_id", "n_rows"]


def import_status(spark: SparkSession, log_source: str, out: str, files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Start the monitor over ``log_source`` (a folder of import-log Parquet files or one file)."""
    prepare(spark)
    schema = spark.read.parquet(log_source).schema
    lines = file_stream(spark, log_source, schema, files_per_trigger)
    status = outcomes(lines).select("issue_no", *COLUMNS)
    writer = (status.writeStream.outputMode("update").foreachBatch(append_changes(os.path.join(out, "status")))
              .option("checkpointLocation", os.path.join(out, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_import_status(spark: SparkSession, folder: str, out: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Run the monitor over the folder's import log until caught up; return the status table."""
    out = out or new_output_dir(spark, "import-stream")
    q = import_status(spark, os.path.join(folder, "import_log.parquet"), out, files_per_trigger)
    run_until_caught_up(q)
    return current_status(spark, out)


def current_status(spark: SparkSession, out: str) -> DataFrame:
    return current(spark, os.path.join(out, "status"), "issue_no", COLUMNS).select("issue_no", *COLUMNS)
