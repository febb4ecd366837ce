"""Fields without a place in the target, their losses, and redirects, against rows written by hand."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import CFG, issue_json
from trackerflow.operators.imports import redirect_map
from trackerflow.operators.ingest import export_losses, extra_fields, validated
from trackerflow.session import prepare


def snapshot(spark, payloads):
    rows = [(f"SI-{n}", n, payload) for n, payload in payloads.items()]
    return validated(spark.createDataFrame(rows, "request_key string, issue_no long, payload string"), CFG)


def test_extra_fields_and_losses(spark):
    prepare(spark)
    # made-up responses: one with every field, one with values of other types, a deletion and a cut-off response
    valid = snapshot(spark, {
        7: issue_json(lastViewed="2011-05-18T15:37:07.250+0200", duedate="2011-05-18T15:37:07+0200", workratio=50,
                      customfield_10101=["b", "a", "b"], customfield_10106=" X ", votes={"self": "v", "votes": 3}),
        8: issue_json("SI-8", duedate="2013-05-01", customfield_10101=["a", 1], customfield_10200=5, customfield_10201=None,
                      customfield_10202=""),
        9: "", 10: '{"key'})
    rows = {r["issue_no"]: r.asDict() for r in extra_fields(valid).collect()}
    nothing = dict.fromkeys(["last_viewed", "due_date", "customfield_10101", "customfield_10106", "customfield_10200",
                             "customfield_10201", "customfield_10202"])
    noon = valid.sparkSession.sql("SELECT timestamp'2011-05-18 13:37:07 UTC' AS t").first()["t"]
    assert rows == {
        7: {"issue_no": 7, "project": "SI", "subtasks": [], "workratio": 50.0} | nothing | {
            "last_viewed": noon + dt.timedelta(milliseconds=250), "due_date": noon,
            "customfield_10101": ["b", "a", "b"], "customfield_10106": " X "},
        8: {"issue_no": 8, "project": "SI", "subtasks": [], "workratio": -1.0} | nothing | {"customfield_10202": ""}}
    lost = {r["field"]: tuple(r)[1:] for r in export_losses(valid).collect()}
    assert lost == {
        "creator": (0, 0, None), "votes": (1, 3, 7), "watches": (0, 0, None), "attachment": (2, 2, 7),
        "customfield_10005": (0, 0, None), "customfield_10101": (2, 5, 7), "workratio": (1, 1, 7), "lastViewed": (1, 1, 7),
        "duedate": (2, 2, 7), "customfield_10106": (1, 1, 7), "customfield_10200": (1, 1, 8), "customfield_10201": (0, 0, None),
        "customfield_10202": (1, 1, 8)}
    assert {tuple(r)[1:] for r in export_losses(valid.where("false")).collect()} == {(0, 0, None)}


def test_redirects(spark):
    # made-up log payloads
    rows = [(1, "imported", '{"issue_url":"https://x/issues/1"}'), (2, "imported", '{"issue_url":"https://x/issues/9"}'),
            (3, "imported", '{"issue_url":"https://x/issues/3a"}'), (4, "imported", '{"issue_url":4}'),
            (5, "imported", "{}"), (6, "failed", '{"issue_url":"https://x/issues/6"}')]
    got = redirect_map(spark.createDataFrame(rows, "issue_no long, outcome string, deciding_payload string"), CFG)
    assert sorted(map(tuple, got.collect())) == [
        (1, "https://t.example/browse/SI-1", "https://x/issues/1", 1, True),
        (2, "https://t.example/browse/SI-2", "https://x/issues/9", 9, False),
        (3, "https://t.example/browse/SI-3", "https://x/issues/3a", None, None),
        (4, "https://t.example/browse/SI-4", None, None, None), (5, "https://t.example/browse/SI-5", None, None, None)]
