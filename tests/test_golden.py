"""The golden issue and its variations, traced by hand from the migration rules."""

from __future__ import annotations

import json

import pytest

from tests.fixtures import CFG, GOLDEN_PAYLOAD, TOMBSTONE_PAYLOAD, golden_fields, issue_json, write_tables
from trackerflow.plans.tables import Tables


STATE_CASES = {
    101: ("", "deleted"),
    102: (json.dumps({"errorMessages": ["Issue Does Not Exist"]}), "deleted"),
    103: (json.dumps({"errorMessages": ["Login Required"]}), "error"),
    104: (json.dumps({"errorMessages": []}), "error"),
    105: ('{"key": "SI-7", "fields": {"summary": "cut', "malformed"),
    106: ("<html>502</html>", "malformed"),
    107: ("  " + issue_json() + "\n", "ok"),
}

REJECT_CASES = {
    201: (issue_json(customfield_1="x"), {("customfield_1", "unknown_field")}),
    202: (issue_json(subtasks=["SI-9"]), {("subtasks", "subtasks_not_empty")}),
    203: (issue_json(summary=12), {("summary", "wrong_type")}),
    204: (issue_json(drop=["labels"]), {("labels", "missing")}),
    205: (issue_json(drop=["created"]), {("created", "missing")}),
    206: (issue_json(created="18/May/11"), {("created", "wrong_type")}),
    207: (issue_json(comment={"comments": [{"author": {"self": "u/1", "name": "a", "displayName": "A"},
                                          "body": "x", "created": "2011-05-19T10:00:00.000+0200",
                                          "updated": "2011-05-19T10:00:00.000+0200"}]}),
          {("comment", "incomplete_record")}),
    208: (issue_json(issuelinks=[{"type": {"name": "Relates", "inward": "relates to", "outward": "relates to"},
                                  "inwardIssue": {"key": "SI-1"}, "outwardIssue": {"key": "SI-2"}}]),
          {("issuelinks", "link_ends")}),
    209: (issue_json(issuelinks=[{"type": {"name": "Fixes", "inward": "is fixed by", "outward": "fixes"},
                                  "outwardIssue": {"key": "SI-2"}}]),
          {("issuelinks", "unknown_link_type")}),
    210: (issue_json(reporter={"self": "u/3", "name": "carol"}), {("reporter", "incomplete_record")}),
    # an incomplete assignee is not a reject: the issue counts as unassigned
    211: (issue_json(assignee={"self": "u/2"}), set()),
    212: (issue_json(description=None, environment=None, resolution=None, resolutiondate=None), set()),
    213: (issue_json(description=5), {("description", "wrong_type")}),
}

PAYLOAD_CASES = {
    7: issue_json(),
    8: "",
    301: issue_json(description=None),
    302: issue_json(drop=["description"]),
    303: issue_json(key="OTHER-2"),
    304: issue_json(status={"name": "Closed"}),
    305: issue_json(assignee={"self": "u/1", "name": "alice", "displayName": "Alice A"}),
    306: issue_json(fixVersions=list(reversed(golden_fields()["fixVersions"]))),
    307: issue_json(environment="regression, Crash"),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = [(f"SI-{n}", n, p) for n, (p, _) in {**STATE_CASES, **REJECT_CASES}.items()]
    rows += [(f"SI-{n}", n, p) for n, p in PAYLOAD_CASES.items()]
    t = Tables(spark, write_tables(spark, str(tmp_path_factory.mktemp("golden")), rows), cfg=CFG,
               materialize=True)
    status = {r["issue_no"]: r for r in t.status.collect()}
    payloads = {r["issue_no"]: (json.loads(r["payload"]), r["n_comments"]) for r in t.payloads.collect()}
    header = {r["issue_no"]: r for r in t.header.collect()}
    gaps = {r["issue_no"]: r for r in t.gaps.collect()}
    return status, payloads, header, gaps


def test_golden_payload_and_tombstone(results):
    payloads = results[1]
    assert payloads[7] == (GOLDEN_PAYLOAD, 2)
    assert payloads[8] == (TOMBSTONE_PAYLOAD, 0)


def test_golden_header(results):
    h = results[2][7]
    assert h["assignee"] is None and h["milestone"] == 31 and h["closed"] is True
    assert h["labels"] == GOLDEN_PAYLOAD["issue"]["labels"]


@pytest.mark.parametrize("n", sorted(STATE_CASES))
def test_response_states(results, n):
    assert results[0][n]["state"] == STATE_CASES[n][1]


@pytest.mark.parametrize("n", sorted(REJECT_CASES))
def test_reject_reasons(results, n):
    got = {(r["field"], r["reason"]) for r in results[0][n]["reasons"]}
    assert got == REJECT_CASES[n][1]


def test_gap_fill_covers_the_range_once(results):
    gaps = results[3]
    assert sorted(gaps) == list(range(7, 308))
    assert gaps[8]["status"] == "deleted" and gaps[103]["status"] == "unresolved"
    assert gaps[9]["status"] == "unresolved" and gaps[9]["reason"] == "missing"
    assert gaps[201]["reason"] == "rejected" and gaps[303]["is_moved"] is True


def test_null_and_absent_description(results):
    assert results[1][301][0]["issue"]["body"] == "(No description for SI-7.)"
    assert results[1][302][0]["issue"]["body"] == ":wastebasket:"


def test_moved_issue_keeps_its_number(results):
    body = results[1][303][0]["comments"][0]["body"]
    assert body.startswith("\nImported From: https://t.example/browse/OTHER-2?orig=1\n")


def test_status_closed_is_not_closed(results):
    p = results[1][304][0]
    assert p["issue"]["closed"] is False and p["issue"]["closed_at"] == "2011-05-21T07:00:00Z"


def test_team_assignee_is_kept(results):
    p = results[1][305][0]
    assert p["issue"]["assignee"] == "alice-gh"
    assert "\nAssignee:" not in p["comments"][0]["body"]


def test_swapped_fix_versions(results):
    p = results[1][306][0]
    assert "milestone" not in p["issue"]
    assert "\nOther Milestones: 2.10.0\n" in p["comments"][0]["body"]


def test_environment_words_keep_punctuation(results):
    assert "regression" not in results[1][307][0]["issue"]["labels"]


def test_live_payload_has_one_more_comment_than_its_source(results):
    gaps = results[3]
    for n, (payload, count) in results[1].items():
        if gaps[n]["status"] == "live":
            assert count == 2 and len(payload["comments"]) == 2
        else:
            assert payload == TOMBSTONE_PAYLOAD
