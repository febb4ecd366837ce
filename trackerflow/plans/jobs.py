"""End-to-end jobs: each reads the input folder, writes its outputs under a
folder it is given (by default a new folder under the session's shared
checkpoint folder) and returns the rows it wrote.

Writes go to new locations only; a job never deletes or overwrites a path it
did not create in the same run.  The returned DataFrame is read back from
what was written, so it reflects the files the next step will read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerflow.operators import corpus as C
from trackerflow.operators import export as X
from trackerflow.operators import imports as I
from trackerflow.operators import ingest as G
from trackerflow.operators import labels as L
from trackerflow.operators.snapshot import snapshot_history
from trackerflow.operators.snapshot import snapshot_merge as merge_snapshots
from trackerflow.plans import queries as Q
from trackerflow.plans.store import StoredTables, store_snapshot
from trackerflow.plans.tables import Tables
from trackerflow.session import new_output_dir

UnresolvedRange = X.UnresolvedRange


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out else new_output_dir(spark, name)


# ---------------------------------------------------------------- migration
def label_census(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum end-to-end job: raw responses to the count of issues per final label."""
    t = Tables(spark, folder)
    return L.label_frequency(t.labels)


def payload_sink(spark: SparkSession, folder: str, start: int = 0, stop: int | None = None,
                 out: str | None = None, store: str | None = None) -> DataFrame:
    """Write the payloads of numbers start < n <= stop (default: the whole range) as ordered
    JSON lines.  Refuses a range holding an unresolved number, writing nothing.

    ``store`` is a decoded snapshot from :func:`store_snapshot`.  With it, only
    the range's own blocks are read and converted, so many small exports cost
    one decode.
    """
    if store is None:
        checked = Tables(spark, folder)
        X.refuse_unresolved(checked.gaps, start, (checked.bounds[1] or 0) if stop is None else stop)
        store = store_snapshot(spark, folder)
    t = StoredTables(spark, folder, store, start, stop)
    stop = (t.bounds[1] or 0) if stop is None else stop
    return X.payload_sink(spark, t.payloads, t.gaps, start, stop, _out(spark, out, "payloads"))


def migrate_issues(spark: SparkSession, folder: str, start: int = 0, stop: int | None = None,
                   out: str | None = None) -> DataFrame:
    """End-to-end migration of a range: classify, decode and quarantine, fill gaps with
    tombstones, refuse ranges with unresolved numbers, write ordered payload files.

    The rejects stand in ``<out>-quarantine``.  A refused range leaves nothing behind.
    """
    t = Tables(spark, folder)
    X.refuse_unresolved(t.gaps, start, (t.bounds[1] or 0) if stop is None else stop)
    out = _out(spark, out, "payloads")
    G.issue_rejects(t.snapshot, t.cfg).write.mode("errorifexists").parquet(out.rstrip("/") + "-quarantine")
    return payload_sink(spark, folder, start, stop, out, store_snapshot(spark, folder))


def complete_migration(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole migration: both rounds of downloads are folded into the snapshot, and every number gets its payload.

    Under ``out`` stand the merged ``snapshot``, the ``quarantine`` of rejected
    responses with their reasons, and the ordered ``payloads``.  A number
    without a usable response stops the job before any payload is written.
    """
    out = _out(spark, out, "migration").rstrip("/")
    t = Tables(spark, folder)
    merge_snapshots(t.snapshot, t.inputs.fetch_log.unionByName(t.inputs.refetch_log), t.cfg).write.parquet(f"{out}/snapshot")
    merged = spark.read.parquet(f"{out}/snapshot")
    issues = StoredTables(spark, folder, store_snapshot(spark, folder, snapshot=merged.select("request_key", "issue_no", "payload")))
    _rejects(issues).write.parquet(f"{out}/quarantine")
    low, high = issues.bounds
    written = X.payload_sink(spark, issues.payloads, issues.gaps, (low or 1) - 1, high or 0, f"{out}/payloads", extra=("n_comments",))
    return (written.join(issues.gaps.select("issue_no", "status"), "issue_no").join(merged.select("issue_no", "source"), "issue_no")
            .select("issue_no", "seq", "status", "source", "n_comments", "payload"))


def issue_export_range(spark: SparkSession, folder: str, start: int = 0, stop: int | None = None,
                       out: str | None = None) -> DataFrame:
    """Payload files for every stretch of a range without unresolved numbers, ready for upload.

    Each stretch has its own folder of ordered JSON lines; unresolved numbers
    separate stretches and don't stop the job.
    """
    t = Tables(spark, folder, materialize=True)
    stop = (t.bounds[1] or 0) if stop is None else stop
    return X.range_sink(t.payloads, X.clean_ranges(t.gaps, start, stop), _out(spark, out, "ranges"))


def catalog_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Milestone and allowed-label creation records, written as JSON text partitioned by kind."""
    t = Tables(spark, folder)
    records = X.catalog_records(t.milestone_catalog, spark, t.cfg)
    return X.catalog_sink(records, _out(spark, out, "catalog"))


def build_milestone_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Catalogue job run before a migration: the records the uploader creates first."""
    return catalog_sink(spark, folder, out)


# ---------------------------------------------------------------- corpus audit
def translate_bodies(spark: SparkSession, folder: str, keep: str = "markdown",
                     out: str | None = None, conversions: str | None = None) -> DataFrame:
    """Convert every body and store the changed ones for review.

    ``conversions`` is a folder of earlier conversions: only texts that it
    lacks are converted, and added to it.

    The written review records hold ``keep`` ('original' or 'markdown') with
    seq and the body key; the returned rows carry both texts.
    """
    if keep not in ("original", "markdown"):
        raise ValueError(f"keep must be 'original' or 'markdown', not {keep!r}")
    t = Tables(spark, folder, materialize=True)
    path = _out(spark, out, "review")
    table = path.rstrip("/") + "-pairs"
    converted = C.stored_conversions(t.corpus, t.user_map, conversions, t.cfg) if conversions else t.converted
    C.conversion_audit(converted).write.mode("errorifexists").parquet(table)
    pairs = spark.read.parquet(table)
    (pairs.select("seq", "issue_no", "kind", "pos", F.col(keep).alias("text"))
     .repartitionByRange("seq").sortWithinPartitions("seq")
     .write.mode("errorifexists").parquet(path))
    return pairs


# ---------------------------------------------------------------- snapshot upkeep
def snapshot_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fold the download log into the stored snapshot and write the result to a new place."""
    t = Tables(spark, folder)
    path = _out(spark, out, "snapshot")
    merged = merge_snapshots(t.snapshot, t.inputs.fetch_log, t.cfg)
    merged.repartitionByRange("issue_no").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def snapshot_as_of(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The periods during which each response held, written as a table.

    :func:`trackerflow.operators.snapshot.snapshot_at` reads the snapshot of any instant from it.
    """
    t = Tables(spark, folder)
    path = _out(spark, out, "history")
    snapshot_history(t.snapshot, t.inputs.fetch_log, t.cfg).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def refresh_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the merged snapshot, then list (and write) the numbers still to fetch.

    The worklist covers the number range of the original snapshot.
    """
    path = _out(spark, out, "refresh")
    merged = snapshot_merge(spark, folder, os.path.join(path, "snapshot"))
    original = Tables(spark, folder)
    lo, hi = original.bounds
    t = Tables(spark, folder, snapshot=merged.select("request_key", "issue_no", "payload"))
    t.__dict__["bounds"] = (lo, hi)
    work = Q.worklist(t)
    work.write.mode("errorifexists").parquet(os.path.join(path, "worklist"))
    return spark.read.parquet(os.path.join(path, "worklist"))


NORMALISED = ("issues", "users", "versions", "comments", "attachments", "links", "rejects", "gaps")


def normalize_tracker_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Decode the snapshot once and write the eight normalised tables; return their row counts."""
    t = Tables(spark, folder, materialize=True)
    path = _out(spark, out, "normalised")
    frames = {
        "issues": G.issue_core(t.decoded, t.cfg),
        "users": t.user_dim,
        "versions": t.version_dim.select("self", "name", "title", "description", "release_date",
                                         "archived", "released", "n_issues"),
        "comments": t.comments,
        "attachments": t.attachments,
        "links": t.edges,
        "rejects": _rejects(t),
        "gaps": t.gaps.select("issue_no", "request_key", "status", "is_moved"),
    }
    for name in NORMALISED:
        frames[name].write.mode("errorifexists").parquet(os.path.join(path, name))
    counted = None
    for name in NORMALISED:
        c = spark.read.parquet(os.path.join(path, name)).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows")
        counted = c if counted is None else counted.unionByName(c)
    return counted


def _rejects(t: Tables) -> DataFrame:
    return (t.status.where(F.size("reasons") > 0)
            .select("issue_no", "request_key", F.explode("reasons").alias("r"))
            .select("issue_no", "request_key", "r.field", "r.reason").distinct())


def validate_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Disposition of every stored response; quarantined ones are written with their reasons."""
    t = Tables(spark, folder)
    path = _out(spark, out, "validation")
    reasons = F.array_sort(F.array_distinct("reasons"))
    disposition = (F.when(F.col("status") == "live", "decoded")
                   .when(F.col("state") == "deleted", "tombstone").otherwise("quarantined"))
    first = F.get(reasons, 0)
    out_df = t.status.select(
        "request_key", "issue_no", "state", F.size(reasons).cast("bigint").alias("n_reasons"),
        disposition.alias("disposition"),
        F.when(first.isNotNull(), F.concat(first["field"], F.lit(":"), first["reason"])).alias("first_reason"),
        reasons.alias("reasons"))
    out_df.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    (written.where(F.col("disposition") == "quarantined")
     .join(t.snapshot.select("request_key", "payload"), "request_key")
     .write.mode("errorifexists").parquet(path.rstrip("/") + "-quarantine"))
    return written.drop("reasons")


# ---------------------------------------------------------------- upload upkeep
def resume_export(spark: SparkSession, folder: str) -> DataFrame:
    """The next export range after a stopped upload."""
    t = Tables(spark, folder)
    lo, hi = t.bounds
    return I.resume_point(t.reconciled, lo or 1, hi or 0)


def payload_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the payloads re-exported after a snapshot refresh into the payload table.

    The payload table (issue_no, payload) is written from the stored snapshot,
    then updated by issue number with the payloads of the merged snapshot;
    every number of either side gets its change: inserted, updated, unchanged
    or kept.
    """
    path = _out(spark, out, "upsert")
    old = Tables(spark, folder, materialize=True).payloads.select("issue_no", "payload")
    merged = snapshot_merge(spark, folder, os.path.join(path, "snapshot"))
    new = (Tables(spark, folder, materialize=True, snapshot=merged.select("request_key", "issue_no", "payload"))
           .payloads.select("issue_no", "payload"))
    table = os.path.join(path, "payloads")
    X.write_payload_table(old, table)
    return X.upsert_payloads_in_place(spark, table, new)
