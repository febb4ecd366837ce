"""Streaming snapshot ingest: download-log lines arrive continuously and are
folded into the snapshot by requested key.

A line can only matter if it is the earliest usable download of its key, or the
latest one, among all lines seen so far.  The state of a key holds the instants
of these two and a checksum of each, never their responses, so its size doesn't
depend on theirs.  Lines that pass are appended with their responses to a table
of candidates; the rest are dropped.  The snapshot is read by applying the batch
job's rule to the stored responses and the candidates, which makes late and
repeated lines harmless.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from trackerflow.config import DEFAULT_CONFIG, MigrationConfig
from trackerflow.operators.snapshot import best_downloads, choose, judged_downloads, stored_side
from trackerflow.session import new_output_dir, path_exists, prepare
from trackerflow.streaming.common import append_changes, file_stream, run_until_caught_up

CANDIDATES = "request_key string, attempt int, fetched_at timestamp, usable boolean, payload string"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


class Contenders(StatefulProcessor):
    """Passes on the lines that are the earliest usable or the latest download of their key so far.

    Lines at the same instant and attempt all pass, unless their responses are
    equal; the reader's rule settles such ties.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        mark = "at long, attempt int, checksum long"
        self.first_usable = handle.getValueState("first_usable", mark)
        self.latest = handle.getValueState("latest", mark)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = self.first_usable.get() if self.first_usable.exists() else None
        latest = self.latest.get() if self.latest.exists() else None
        old = (first, latest)
        for batch in rows:
            passing = []
            for line in zip(batch["micros"].tolist(), batch["attempt"].tolist(), batch["checksum"].tolist(), batch["usable"].tolist()):
                mark, usable = line[:3], line[3]
                wins_first = usable and (first is None or (mark[:2] <= tuple(first[:2]) and mark != tuple(first)))
                wins_latest = latest is None or (mark[:2] >= tuple(latest[:2]) and mark != tuple(latest))
                first, latest = mark if wins_first else first, mark if wins_latest else latest
                passing.append(bool(wins_first or wins_latest))
            yield batch.loc[passing, ["request_key", "attempt", "fetched_at", "usable", "payload"]]
        for state, before, after in ((self.first_usable, old[0], first), (self.latest, old[1], latest)):
            if after is not before:
                state.update(after)

    def close(self) -> None:
        pass


def snapshot_ingest(spark: SparkSession, stored: DataFrame, log_source: str, out: str,
                    cfg: MigrationConfig = DEFAULT_CONFIG, files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Start the ingest stream of ``log_source`` (a folder of fetch-log Parquet files or one file).

    ``out`` holds the stored side (``stored``), the candidates (``candidates``)
    and the stream checkpoint (``checkpoint``); restarting with the same
    ``out`` resumes after the last committed micro-batch.  The state lies in
    RocksDB, outside the executors' heap.
    """
    prepare(spark)
    spark.conf.set(STATE_PROVIDER, ROCKS_DB)
    stored_path = os.path.join(out, "stored")
    if not path_exists(spark, stored_path):
        stored_side(stored, cfg).write.parquet(stored_path)
    lines = judged_downloads(file_stream(spark, log_source, spark.read.parquet(log_source).schema, files_per_trigger), cfg)
    marked = lines.withColumn("micros", F.unix_micros("fetched_at")).withColumn("checksum", F.xxhash64("payload"))
    contenders = marked.groupBy("request_key").transformWithStateInPandas(
        Contenders(), outputStructType=CANDIDATES, outputMode="Append", timeMode="None")
    writer = (contenders.writeStream.outputMode("append").foreachBatch(append_changes(os.path.join(out, "candidates")))
              .option("checkpointLocation", os.path.join(out, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_snapshot_ingest(spark: SparkSession, folder: str, out: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest over the folder's fetch log until caught up; return the snapshot."""
    out = out or new_output_dir(spark, "snapshot-stream")
    stored = spark.read.parquet(os.path.join(folder, "issue_snapshot.parquet"))
    q = snapshot_ingest(spark, stored, os.path.join(folder, "fetch_log.parquet"), out,
                        files_per_trigger=files_per_trigger)
    run_until_caught_up(q)
    return current_snapshot(spark, out)


def current_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The snapshot as of the last committed micro-batch: one row per requested key."""
    candidates = os.path.join(out, "candidates")
    seen = spark.read.schema(CANDIDATES).parquet(candidates) if path_exists(spark, candidates) else spark.createDataFrame([], CANDIDATES)
    return choose(spark.read.parquet(os.path.join(out, "stored")), best_downloads(seen))
