"""Laws that hold on the real tables whatever their content."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.fixtures import CFG, write_tables
from trackerflow.config import ALLOWED_LABELS
from trackerflow.operators.export import (
    UnresolvedRange, export_slice, payload_sink, upsert_payloads_in_place, write_payload_table)
from trackerflow.operators.labels import label_frequency
from trackerflow.operators.snapshot import snapshot_merge
from trackerflow.plans import jobs, queries
from trackerflow.plans.tables import Tables


def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_gap_fill_has_one_row_per_number(spark, data_dir):
    t = Tables(spark, small(data_dir))
    lo, hi = t.bounds
    gaps = t.gaps
    assert gaps.count() == hi - lo + 1
    assert gaps.select("issue_no").distinct().count() == hi - lo + 1
    assert {r[0] for r in gaps.select("status").distinct().collect()} <= {"live", "deleted", "unresolved"}


def test_every_final_label_is_allowed(spark, data_dir):
    labels = Tables(spark, small(data_dir)).labels
    found = {r[0] for r in labels.select(F.explode("labels")).distinct().collect()}
    assert found <= set(ALLOWED_LABELS)


def test_label_counts_do_not_depend_on_partitioning(spark, data_dir):
    labels = Tables(spark, small(data_dir)).labels
    one = {tuple(r) for r in label_frequency(labels.coalesce(1)).collect()}
    many = {tuple(r) for r in label_frequency(labels.repartition(7, "issue_no")).collect()}
    assert one == many


def test_merge_is_idempotent(spark, data_dir):
    folder = small(data_dir)
    stored = spark.read.parquet(os.path.join(folder, "issue_snapshot.parquet"))
    fetched = spark.read.parquet(os.path.join(folder, "fetch_log.parquet"))
    once = snapshot_merge(stored, fetched).select("request_key", "issue_no", "payload")
    twice = snapshot_merge(once, fetched)
    a = {tuple(r) for r in once.collect()}
    b = {tuple(r) for r in twice.select("request_key", "issue_no", "payload").collect()}
    assert a == b


def test_export_slice_is_dense(spark, data_dir):
    t = Tables(spark, small(data_dir))
    rows = export_slice(t.gaps, 3, 11).orderBy("issue_no").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["issue_no"] for r in rows] == list(range(4, 12))


def test_payload_sink_refuses_unresolved_and_writes_ordered_lines(spark, data_dir, scratch):
    t = Tables(spark, small(data_dir))
    gaps = {r["issue_no"]: r["status"] for r in t.gaps.collect()}
    bad = min(n for n, s in gaps.items() if s == "unresolved")
    try:
        payload_sink(spark, t.payloads, t.gaps, 0, max(gaps), os.path.join(scratch, "refused"))
        raise AssertionError("an unresolved number must stop the sink")
    except UnresolvedRange as e:
        assert str(bad) in str(e)
    assert not os.path.exists(os.path.join(scratch, "refused"))
    # the longest clean range from the first unresolved number onwards
    start = bad
    stop = min([n for n, s in gaps.items() if s == "unresolved" and n > start], default=max(gaps) + 1) - 1
    out = os.path.join(scratch, "payloads")
    written = payload_sink(spark, t.payloads, t.gaps, start, stop, out, partitions=3)
    rows = written.orderBy("seq").collect()
    assert [r["issue_no"] for r in rows] == list(range(start + 1, stop + 1))
    assert [r["seq"] for r in rows] == list(range(1, stop - start + 1))
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = [line for f in files for line in open(os.path.join(out, f), encoding="utf-8").read().splitlines()]
    assert lines == [r["payload"] for r in rows]


def test_flagship_plan_has_no_cartesian_product_and_one_python_step(spark, data_dir):
    plan = queries.issue_export(spark, small(data_dir))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_empty_snapshot_gives_empty_results(spark, scratch):
    t = Tables(spark, write_tables(spark, scratch, []), cfg=CFG)
    assert t.gaps.count() == 0
    assert t.payloads.count() == 0
    assert label_frequency(t.labels).count() == 0


def test_refresh_is_repeatable_and_skips_deletions(spark, data_dir, scratch):
    folder = small(data_dir)
    first = {tuple(r) for r in jobs.refresh_snapshot(spark, folder, os.path.join(scratch, "a")).collect()}
    second = {tuple(r) for r in jobs.refresh_snapshot(spark, folder, os.path.join(scratch, "b")).collect()}
    assert first == second
    merged = spark.read.parquet(os.path.join(scratch, "a", "snapshot"))
    deleted = {r["issue_no"] for r in Tables(spark, folder, snapshot=merged.select(
        "request_key", "issue_no", "payload")).deleted.collect()}
    assert not deleted & {r[0] for r in first}
    assert {r[2] for r in first} <= {"missing", "error", "malformed", "rejected"}


def test_upsert_law(spark, scratch):
    table = os.path.join(scratch, "payloads")
    old = spark.createDataFrame([(1, '{"a":1}'), (2, '{"a":2}'), (150001, '{"a":3}')], "issue_no bigint, payload string")
    new = spark.createDataFrame([(2, '{"a":20}'), (3, '{"a":30}'), (1, '{"a":1}')], "issue_no bigint, payload string")
    write_payload_table(old, table)
    first = {r["issue_no"]: (r["payload"], r["change"]) for r in upsert_payloads_in_place(spark, table, new).collect()}
    assert first == {1: ('{"a":1}', "unchanged"), 2: ('{"a":20}', "updated"), 3: ('{"a":30}', "inserted"),
                     150001: ('{"a":3}', "kept")}
    again = {r["issue_no"]: r["change"] for r in upsert_payloads_in_place(spark, table, new).collect()}
    assert set(again.values()) <= {"unchanged", "kept"} and again[150001] == "kept"
