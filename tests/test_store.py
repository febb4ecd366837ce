"""Exports of a range from the decoded store, directory scans and stored conversions."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import CFG, issue_json, write_tables
from trackerflow.operators import corpus, export
from trackerflow.plans import jobs
from trackerflow.session import shared_dir
from trackerflow.sources.dump import dump_scan, split_count


@pytest.fixture(scope="module")
def tracker(spark, tmp_path_factory):
    """Sixty copies of the golden issue under numbers of their own; number 25 isn't readable."""
    rows = [(f"SI-{n}", n, issue_json(f"SI-{n}", summary=f"Issue {n}") if n != 25 else "<html>") for n in range(1, 61)]
    return write_tables(spark, str(tmp_path_factory.mktemp("tracker")), rows)


def test_refused_migration_writes_nothing(spark, data_dir, scratch):
    with pytest.raises(export.UnresolvedRange):
        jobs.migrate_issues(spark, os.path.join(data_dir, "sf0.001"), out=f"{scratch}/out")
    assert os.listdir(scratch) == []


def test_dump_scan_packs_files_by_bytes(spark, scratch):
    texts = {f"KX-{n}": "" if n % 9 == 0 else json.dumps({"n": n, "text": "é\r\n" * 2000}, ensure_ascii=False) for n in range(40)}
    for key, text in texts.items():
        with open(f"{scratch}/{key}.json", "wb") as file:
            file.write(text.encode())
    open(f"{scratch}/notes.txt", "w").close()
    small, large = dump_scan(spark, scratch, 1 << 16), dump_scan(spark, scratch)
    assert {r["request_key"]: r["payload"] for r in small.collect()} == texts
    parts = [df.select(F.spark_partition_id()).distinct().count() for df in (small, large)]
    assert parts[0] >= 5 and parts[1] <= 2 and split_count(spark, scratch, 1 << 16) > split_count(spark, scratch, 1 << 18)


def test_dump_scan_of_an_empty_folder(spark, scratch):
    assert dump_scan(spark, scratch).isEmpty() and dump_scan(spark, scratch).columns == ["request_key", "issue_no", "payload"]
    with pytest.raises(FileNotFoundError):
        dump_scan(spark, f"{scratch}/missing")


def test_only_new_texts_are_converted(spark, scratch):
    def bodies(*texts):
        return spark.createDataFrame([(k, "comment", 0, t) for k, t in enumerate(texts)], "issue_no long, kind string, pos int, body string")

    users = spark.createDataFrame([("ann", "ann-gh")], "name string, login string")
    table = f"{scratch}/conversions"
    for texts, known in ((("h1. A", "h1. A", "[~ann] *b*"), 2), (("h1. A", "new *one*", "[~ann] *b*"), 3)):
        got = corpus.stored_conversions(bodies(*texts), users, table, CFG)
        assert sorted(got.collect()) == sorted(corpus.corpus_to_markdown(bodies(*texts), users, CFG).collect())
        assert spark.read.parquet(table).count() == known
    corpus.stored_conversions(bodies("[~ann] *b*"), users.withColumn("login", F.lit("ann2")), table, CFG)
    assert spark.read.parquet(table).count() == 4  # the same text mentions another login now


def test_upsert_writes_less_than_its_payloads_hold(spark, scratch):
    table, folder = f"{scratch}/payloads", shared_dir(spark)
    payloads = spark.range(200).select(F.col("id").alias("issue_no"), F.expr("concat(id, repeat(' a line of a payload', 1000))").alias("payload"))

    def size() -> int:
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder.removeprefix("file:")) for name in names)

    export.write_payload_table(payloads, table)
    before = size()
    assert {r["change"] for r in export.upsert_payloads_in_place(spark, table, payloads).collect()} == {"unchanged"}
    assert size() - before < 200 * 20_000 / 4
