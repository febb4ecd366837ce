"""Bounds of the similarity searches, circles of blocking issues, histories and the whole migration."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from trackerflow.functions import ordering
from trackerflow.operators import similarity
from trackerflow.operators.imports import upload_pacing
from trackerflow.operators.snapshot import snapshot_at, snapshot_merge
from trackerflow.plans import jobs
from trackerflow.plans.tables import Tables


def test_common_words_are_skipped_without_loss(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"), materialize=True)
    plain = sorted(similarity.duplicate_candidates(t.decoded, t.edges).collect())
    for common in (0, 3, 20):
        assert sorted(similarity.duplicate_candidates(t.decoded, t.edges, common=common).collect()) == plain
    assert plain


def test_pairs_of_issues_are_not_written(spark, monkeypatch):
    """Made-up issues of which a third share each first word and a seventh each second one."""
    decoded = spark.createDataFrame([(i, f"a{i % 3} b{i % 7}", None, "Duplicate") for i in range(300)],
                                    "issue_no long, summary string, description string, resolution string")
    written = []

    def counted(df, name, stored=similarity.stored):
        kept = stored(df, name)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(similarity, "stored", counted)
    rows = similarity.duplicate_candidates(decoded, spark.createDataFrame([], "issue_no long, kind string")).collect()
    assert max(written) <= 600  # the words of all issues
    assert {(r["issue_no"], r["rank"]): (r["original_no"], r["score"]) for r in rows} == {
        (i, rank): (j, 1.0) for i in range(300) for rank, j in enumerate([j for j in range(i % 21, 300, 21) if j != i][:5], 1)}


def test_texts_with_a_common_piece_are_spread_over_tasks(spark):
    left, right = (spark.createDataFrame([(f"same{k}",) for k in range(n)], "letters string") for n in (20, 4000))
    tasks = similarity.similar_texts(left, right, 0.5).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1


def test_case_and_punctuation_do_not_part_names(spark):
    people = spark.createDataFrame([("u/1", "x@y", "Ann Lee", None), ("u/2", "b", None, None), ("u/3", "mapped", "m", "m-gh")],
                                   "self string, name string, display_name string, login string")
    logins = spark.createDataFrame([("ann-lee",), ("annleigh",), ("bo",), (None,)], "login string")
    got = similarity.login_suggestions(people, logins).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [("u/1", "ann-lee", "x@y", 1.0, 1), ("u/1", "annleigh", "x@y", 0.5, 2)]


def test_similar_texts_match_brute_force(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 7))) for _ in range(150)]
    left, right = set(texts[:75]), set(texts[75:])

    def pieces(text):
        return {text[k:k + 2] for k in range(len(text) - 1)}

    expected = {(a, b) for a in left for b in right if pieces(a) and 2 * len(pieces(a) & pieces(b)) >= len(pieces(a) | pieces(b))}
    table = [spark.createDataFrame([(t,) for t in side], "letters string") for side in (left, right)]
    assert {(r["left"], r["right"]) for r in similarity.similar_texts(*table, 0.5).collect()} == expected


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_pacing_crosses_partitions(spark, partitions):
    """Made-up log: one submission a minute with a pause, and every third answer tells the allowance."""
    start, before = dt.datetime(2020, 1, 1), spark.conf.get("spark.sql.shuffle.partitions")
    at = [start + dt.timedelta(minutes=k + (30 if k >= 60 else 0)) for k in range(100)]
    rows = [(k, 0, t, "", {"X-RateLimit-Remaining": str(500 - k)} if k % 3 == 0 else {}) for k, t in enumerate(at)]
    log = spark.createDataFrame((rows + rows[::7])[::-1], "issue_no long, attempt int, logged_at timestamp, payload string, headers map<string,string>")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r["issue_no"]: r for r in upload_pacing(log).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(got) == 100 and got[0]["known_at"] is None
    for k in range(1, 100):
        last = (k - 1) // 3 * 3
        assert (got[k]["known_at"], got[k]["remaining"]) == (at[last], 500 - last)
        assert (got[k]["session_no"], got[k]["session_start"]) == ((2, at[60]) if k >= 60 else (1, at[0]))


def test_values_carry_over_empty_ranges(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id").isin(3, 500), F.col("id")).alias("mark"))
    got = {r["id"]: r["last"] for r in ordering.carried_forward(rows, "id", {"last": F.col("mark")}).collect()}
    assert got == {k: None if k <= 3 else 3 if k <= 500 else 500 for k in range(1000)}


def test_history_gives_back_every_snapshot(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    history = jobs.snapshot_as_of(spark, folder, f"{scratch}/history")
    stored, log = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("issue_snapshot", "fetch_log"))
    times = [r[0] for r in log.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    for instant in (times[0] - dt.timedelta(days=1), times[len(times) // 2], times[-1]):
        want = snapshot_merge(stored, log.where(F.col("fetched_at") <= F.lit(instant)))
        assert sorted(map(tuple, snapshot_at(history, instant).collect())) == sorted(map(tuple, want.collect()))


def test_complete_migration_has_every_number(spark, data_dir, scratch):
    rows = jobs.complete_migration(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/out").orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
    assert [r["issue_no"] - rows[0]["issue_no"] + 1 for r in rows] == [r["seq"] for r in rows]
    files = sorted(f for f in os.listdir(f"{scratch}/out/payloads") if f.startswith("part-"))
    lines = [line for f in files for line in open(f"{scratch}/out/payloads/{f}", encoding="utf-8").read().splitlines()]
    assert lines == [r["payload"] for r in rows]
    assert all(len(json.loads(r["payload"])["comments"]) == r["n_comments"] for r in rows)
    assert {r["status"] for r in rows} == {"live", "deleted"} and {r["source"] for r in rows} == {"stored", "fetched"}
