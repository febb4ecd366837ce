"""Odd responses that must not count as what they begin with; all of them are made up for the tests."""

from __future__ import annotations

import json

from tests.fixtures import CFG, issue_json, write_tables
from trackerflow.operators.imports import import_failures, outcomes
from trackerflow.operators.mapping import _side_lists
from trackerflow.plans.tables import Tables
from trackerflow.session import prepare
from trackerflow.sources.milestones import milestone_scan

LOG = "issue_no bigint, attempt int, logged_at timestamp, payload string, headers map<string,string>"


def test_issue_without_creator_names_no_user(spark, scratch):
    rows = [("SI-7", 7, issue_json(creator={"self": "u/9", "name": "dan", "displayName": "Dan"})), ("SI-8", 8, issue_json("SI-8"))]
    users = Tables(spark, write_tables(spark, scratch, rows), CFG).users.where("role = 'creator'").collect()
    assert [(r["issue_no"], r["self"]) for r in users] == [(7, "u/9")]


def test_text_after_the_json_makes_a_response_unreadable(spark):
    prepare(spark)
    good = json.dumps({"id": 1, "status": "imported", "url": "u"})
    failed = json.dumps({"id": 1, "status": "failed", "url": "u", "errors": [{"code": "bad"}]})
    lines = [(1, good), (2, good + " garbage"), (3, failed), (4, failed + "<html>"), (5, json.dumps({"errors": [{"code": "x"}]})),
             (6, json.dumps({"id": 1, "status": "failed", "url": "u"}))]
    log = spark.createDataFrame([(n, 0, None, p, {}) for n, p in lines], LOG)
    found = outcomes(log)
    assert {r["issue_no"]: r["outcome"] for r in found.collect()} == {1: "imported"} | dict.fromkeys(range(2, 7), "failed")
    rows = {r["issue_no"]: (r["pos"], r["code"], r["raw"]) for r in import_failures(found).collect()}
    assert rows == {n: (0, None, p[:200]) for n, p in lines[1:] if n != 3} | {3: (0, "bad", None)}

    pages = spark.createDataFrame([(1, '[{"number": 1, "title": "A"}] <html>'), (2, '[{"number": 2, "title": "B"}]'), (3, "{}")], "page int, payload string")
    assert [r["number"] for r in milestone_scan(pages).collect()] == [2]
    groups = json.dumps({"groups": {"items": [{"name": "devs"}]}})
    lists = _side_lists(spark.createDataFrame([("a", groups + "}"), ("b", groups)], "url string, payload string")).collect()
    assert {r["url"]: r["groups"] is not None for r in lists} == {"a": False, "b": True}
