"""The streaming jobs end where the batch jobs start from the whole log, whatever
the order and batching of the lines, and resume after a stop."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from trackerflow.operators.imports import outcomes
from trackerflow.operators.snapshot import snapshot_merge
from trackerflow.streaming.imports import current_status, import_status
from trackerflow.streaming.snapshot import current_snapshot, snapshot_ingest

T0 = dt.datetime(2020, 1, 1)
LOG_SCHEMA = "issue_no bigint, attempt int, logged_at timestamp, payload string, headers map<string,string>"
FETCH_SCHEMA = "request_key string, attempt int, fetched_at timestamp, payload string"


def status(s, i=1):
    return json.dumps({"id": i, "status": s, "url": f"https://t.example/i/{i}"})


def log_lines():
    """Made-up uploader log lines, with a repeat, an unreadable submission and 41 pending polls."""
    h = {"X-RateLimit-Limit": "10"}
    rows = [(1, 0, T0, status("pending"), h), (1, 1, T0 + dt.timedelta(seconds=1), status("imported"), h),
            (1, 1, T0 + dt.timedelta(seconds=1), status("imported"), h),
            (2, 0, T0, "<html>bad gateway</html>", h),
            (3, 0, T0, status("pending", 3), h), (3, 2, T0, status("failed", 3), h),
            (3, 1, T0, status("imported", 3), h)]
    rows += [(4, a, T0 + dt.timedelta(seconds=a), status("pending", 4), h) for a in range(0, 42)]
    return rows


def write_in_pieces(spark, rows, schema, folder, pieces):
    """Write rows as several files, last rows first, so later files hold earlier lines."""
    os.makedirs(folder, exist_ok=True)
    chunk = max(1, len(rows) // pieces)
    parts = [rows[i:i + chunk] for i in range(0, len(rows), chunk)]
    for k, part in enumerate(reversed(parts)):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(folder, f"part-{k:03d}"))
    return [os.path.join(folder, f"part-{k:03d}") for k in range(len(parts))]


def test_import_status_stream_equals_batch(spark, scratch):
    rows = log_lines()
    src = os.path.join(scratch, "log")
    write_in_pieces(spark, rows, LOG_SCHEMA, src, 5)
    q = import_status(spark, src + "/*", os.path.join(scratch, "out"), files_per_trigger=1)
    q.awaitTermination()
    got = {tuple(r) for r in current_status(spark, os.path.join(scratch, "out")).collect()}
    batch = outcomes(spark.createDataFrame(rows, LOG_SCHEMA)).select(
        "issue_no", "outcome", F.col("decided_attempt").cast("int"), "import_id", "n_rows")
    assert got == {tuple(r) for r in batch.collect()}
    by_issue = {r[0]: r for r in got}
    assert by_issue[1][1:] == ("imported", 1, 1, 2)
    assert by_issue[2][1] == "failed" and by_issue[3][1:3] == ("imported", 1) and by_issue[4][1] == "timed_out"


def fetch_lines():
    """Made-up download attempts: a late usable line, a repeat and a key only in the log."""
    ok = json.dumps({"key": "SI-2", "fields": {}})
    return [("SI-1", 0, T0 + dt.timedelta(hours=2), "<html>oops</html>"),
            ("SI-1", 1, T0 + dt.timedelta(hours=3), json.dumps({"errorMessages": ["Issue Does Not Exist"]})),
            ("SI-1", 1, T0 + dt.timedelta(hours=3), json.dumps({"errorMessages": ["Issue Does Not Exist"]})),
            ("SI-2", 0, T0 + dt.timedelta(hours=5), ok),
            ("SI-3", 0, T0 + dt.timedelta(hours=1), ""),
            ("SI-1", 0, T0 + dt.timedelta(hours=1), json.dumps({"errorMessages": ["Login Required"]}))]


def test_snapshot_stream_equals_batch_and_resumes(spark, scratch):
    stored = spark.createDataFrame([("SI-1", 1, "{trunc"), ("SI-2", 2, "")],
                                   "request_key string, issue_no bigint, payload string")
    lines = fetch_lines()
    src = os.path.join(scratch, "fetch")
    files = write_in_pieces(spark, lines, FETCH_SCHEMA, src, 3)
    out = os.path.join(scratch, "snap")
    # first run sees only the first piece, then stops
    q = snapshot_ingest(spark, stored, files[0], out)
    q.awaitTermination()
    # restart over the whole folder with the same checkpoint: resumes from where it stopped
    q = snapshot_ingest(spark, stored, src + "/*", out)
    q.awaitTermination()
    got = {tuple(r) for r in current_snapshot(spark, out).collect()}
    want = {tuple(r) for r in snapshot_merge(stored, spark.createDataFrame(lines, FETCH_SCHEMA)).collect()}
    assert got == want
    by_key = {r[0]: r for r in got}
    assert by_key["SI-1"][3:] == ("fetched", True)
    assert by_key["SI-2"][3:] == ("stored", True)
    assert by_key["SI-3"][2] == ""


def test_state_does_not_grow_with_the_responses(spark, scratch):
    stored = spark.createDataFrame([], "request_key string, issue_no bigint, payload string")
    sizes = []
    for letters in (1, 400_000):
        lines = [(f"SI-{k}", 0, T0, "<" + random.Random(k).randbytes(letters // 2 + 1).hex()) for k in range(20)]
        out = os.path.join(scratch, f"out-{letters}")
        [source] = write_in_pieces(spark, lines, FETCH_SCHEMA, os.path.join(scratch, f"log-{letters}"), 1)
        snapshot_ingest(spark, stored, source, out).awaitTermination()
        assert {r["payload"] for r in current_snapshot(spark, out).collect()} == {line[3] for line in lines}
        sizes.append(sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(os.path.join(out, "checkpoint", "state")) for f in files))
    assert 0 < sizes[1] < 1.2 * sizes[0] + 10_000
