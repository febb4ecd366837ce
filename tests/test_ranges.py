"""Row numbers, unresolved ranges and strict JSON on small tables made for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from trackerflow.functions.ordering import number_rows
from trackerflow.operators.export import UnresolvedRange, clean_ranges, range_sink, refuse_unresolved
from trackerflow.operators.ingest import classify, parse_responses
from trackerflow.session import prepare


def test_numbers_are_unique_over_all_columns(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("key"), F.md5(F.col("id").cast("string")).alias("text"))
    got = number_rows(rows, ["key"], "seq").toPandas().sort_values("key")
    assert got["seq"].tolist() == list(range(1, 300_001))


def gaps(spark, bad):
    status = F.when(F.col("id").isin(bad), "unresolved").otherwise("live")
    return spark.range(1, 5001).select(F.col("id").alias("issue_no"), status.alias("status"))


def test_every_unresolved_number_is_named(spark):
    bad = [5, 6, 7, *range(100, 4000, 2)]
    with pytest.raises(UnresolvedRange) as refused:
        refuse_unresolved(gaps(spark, bad), 0, 5000)
    named = str(refused.value).rsplit(": ", 1)[1].split(", ")
    assert named == ["5-7", *map(str, range(100, 4000, 2))]


def test_clean_ranges_have_ordered_files(spark, scratch):
    table = gaps(spark, [3, 4, 10])
    payloads = spark.range(1, 5001).select(F.col("id").alias("issue_no"), F.concat(F.lit('{"n":'), "id", F.lit("}")).alias("payload"))
    rows = range_sink(payloads, clean_ranges(table, 0, 300), f"{scratch}/out").toPandas()
    assert sorted(rows["range_from"].unique()) == [1, 5, 11]
    assert (rows["seq"] == rows["issue_no"] - rows["range_from"] + 1).all() and len(rows) == 297
    lines = [r["value"] for r in spark.read.text(f"{scratch}/out/range_from=11").select("value").collect()]
    assert [json.loads(line)["n"] for line in lines] == list(range(11, 301))


def test_only_one_whole_json_value_is_valid(spark):
    prepare(spark)
    # made-up payloads: text after the value, brackets that close a list early, repeated keys
    cases = {'{"key":"K","fields":{}} garbage': "malformed", '{"key":"K"}{"key":"K"}': "malformed", '{"key":"K"}] x': "malformed",
             '{"key":"K"},{"key":"K"}': "malformed", '{"key":"K","key":"L","fields":{}}': "ok", ' {"key":"K","fields":{}}\n': "ok",
             "": "deleted", "[1": "malformed"}
    rows = spark.createDataFrame(list(cases.items()), "payload string, expected string")
    assert {r["payload"]: r["state"] for r in classify(parse_responses(rows)).collect()} == cases
