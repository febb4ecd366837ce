"""Small hand-made input tables for the golden tests.

Everything here is made up for the tests: people, addresses and texts are
invented, and the base URL is a reserved example domain.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession

from trackerflow.config import MigrationConfig

CFG = MigrationConfig(key_prefix="SI-", base_url="https://t.example", version_prefix="Scala ")


def golden_fields() -> dict:
    """Fields of the golden issue SI-7."""
    return {
        "project": {"key": "SI"}, "summary": "Crash in *inliner*",
        "reporter": {"self": "u/3", "name": "carol@example.org", "displayName": "Carol C", "emailAddress": ""},
        "assignee": {"self": "u/2", "name": "bob", "displayName": "Bob B"},
        "created": "2011-05-18T15:37:07.000+0200", "updated": "2011-05-21T10:00:00.000+0200",
        "resolutiondate": "2011-05-21T09:00:00+0200",
        "issuetype": {"name": "Improvement"}, "priority": {"name": "Minor"},
        "status": {"name": "CLOSED"}, "resolution": {"name": "Won't Fix"},
        "description": "h2. Steps\n* run {{foo}}", "environment": "regression JDK8",
        "labels": ["low-hanging-fruit", "unlisted"],
        "components": [{"name": "Optimizer"}, {"name": "Unknown"}],
        "versions": [{"self": "v/1", "name": "Scala 2.9.2", "archived": False, "released": True}],
        "fixVersions": [
            {"self": "v/2", "name": "Scala 2.10.0", "userReleaseDate": "4/Jan/13", "archived": False,
             "released": True},
            {"self": "v/3", "name": "macro-paradise", "archived": False, "released": False}],
        "issuelinks": [
            {"type": {"name": "Relates", "inward": "relates to", "outward": "relates to"},
             "outwardIssue": {"key": "SI-3"}},
            {"type": {"name": "Mention", "inward": "is mentioned by", "outward": "mentions"},
             "outwardIssue": {"key": "SI-4"}},
            {"type": {"name": "Blocks", "inward": "is blocked by", "outward": "blocks"},
             "inwardIssue": {"key": "SI-5"}},
            {"type": {"name": "Duplicate", "inward": "is duplicated by", "outward": "duplicates"},
             "outwardIssue": {"key": "OTHER-9"}}],
        "comment": {"comments": [{
            "author": {"self": "u/1", "name": "alice", "displayName": "Alice A"},
            "updateAuthor": {"self": "u/2", "name": "bob", "displayName": "Bob B"},
            "body": "see SI-3", "created": "2011-05-19T10:00:00.000+0200",
            "updated": "2011-05-20T10:00:00.000+0200"}]},
        "attachment": [{"filename": "t.txt", "author": {"self": "u/1", "name": "alice", "displayName": "Alice A"},
                        "created": "2011-05-18T15:40:00.000+0200", "size": 12, "mimeType": "text/plain",
                        "content": "https://t.example/a/1"}],
        "votes": {"self": "i/7/votes", "votes": 0}, "watches": {"self": "i/7/watchers", "watchCount": 0},
        "subtasks": [], "workratio": -1}


def issue_json(key: str = "SI-7", fields: dict | None = None, drop=(), **changes) -> str:
    f = dict(golden_fields() if fields is None else fields)
    for name in drop:
        f.pop(name, None)
    f.update(changes)
    return json.dumps({"key": key, "fields": f})


GOLDEN_PAYLOAD = {
    "issue": {"title": "Crash in *inliner*", "body": "## Steps\n- run `foo`",
              "created_at": "2011-05-18T13:37:07Z", "closed_at": "2011-05-21T07:00:00Z",
              "updated_at": "2011-05-21T08:00:00Z", "milestone": 31, "closed": True,
              "labels": ["improvement", "quickfix", "wontfix", "optimizer", "macro-paradise", "quickfix",
                         "regression"]},
    "comments": [
        {"body": "\nImported From: https://t.example/browse/SI-7?orig=1\nReporter: Carol C (carol-at-example.org)"
                 "\nAssignee: @bob-gh\nAffected Versions: 2.9.2\nOther Milestones: macro-paradise\nSee #3, #4"
                 "\nAttachments:\n - [t.txt](https://t.example/a/1) (created on May 18, 2011 1:40:00 PM UTC,"
                 " 12 bytes)",
         "created_at": "2011-05-18T13:37:07Z"},
        {"body": "@alice-gh said (edited by @bob-gh on May 20, 2011 8:00:00 AM UTC):\nsee #3",
         "created_at": "2011-05-19T08:00:00Z"}]}

TOMBSTONE_PAYLOAD = {
    "issue": {"title": "(Issue was deleted)", "body": ":wastebasket:",
              "created_at": "1970-01-01T00:00:00Z", "closed_at": "1970-01-01T00:00:00Z",
              "updated_at": "1970-01-01T00:00:00Z", "closed": True, "labels": []},
    "comments": []}


def write_tables(spark: SparkSession, folder: str, snapshot_rows: list) -> str:
    """Write a complete input folder around ``snapshot_rows`` of (request_key, issue_no, payload)."""
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))

    save("issue_snapshot", snapshot_rows, "request_key string, issue_no bigint, payload string")
    save("user_map", [("alice", "alice-gh"), ("bob", "bob-gh")], "name string, login string")
    save("team_members", [("alice-gh",)], "login string")
    save("milestone_titles", [(1, "2.10.0")], "pos int, title string")
    save("milestone_pages", [(1, json.dumps([{"number": 31, "title": "2.10.0", "state": "open"}]))],
         "page int, payload string")
    save("fetch_log", [], "request_key string, attempt int, fetched_at timestamp, payload string")
    save("side_responses", [], "url string, payload string")
    save("import_log", [], "issue_no bigint, attempt int, logged_at timestamp, payload string, "
                           "headers map<string,string>")
    return folder
