"""Child tables of decoded issues (users, versions, comments, attachments, links)
and the dimensions built from them.

Unnesting is a narrow ``inline``/``posexplode``: rows stay in the partition of
their issue.  Dimensions aggregate by the entity's ``self`` URL with partial
(map-side) aggregation, so a user appearing on a third of all issues still
sends at most one row per map task to the reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerflow.config import DEFAULT_CONFIG, MigrationConfig, USER_ROLES
from trackerflow.functions.columns import (
    issue_ref, lookup, medium_utc, parse_instant, release_date, version_title)
from trackerflow.functions.ordering import number_rows

ROLE_RANK = {r: i for i, r in enumerate(USER_ROLES)}


def _role_rank(c: Column) -> Column:
    return lookup({k: str(v) for k, v in ROLE_RANK.items()}, c).cast("int")


def _tag(arr: Column, role: str) -> Column:
    """Array of users -> array of (role, pos, user)."""
    return F.transform(arr, lambda u, i: F.struct(F.lit(role).alias("role"), i.alias("pos"), u.alias("u")))


def _one(u: Column, role: str) -> Column:
    return F.when(u.isNotNull(), F.array(F.struct(F.lit(role).alias("role"), F.lit(0).alias("pos"), u.alias("u")))
                  ).otherwise(F.array().cast("array<struct<role:string,pos:int,u:struct<self:string,name:string,"
                                             "displayName:string,emailAddress:string>>>"))


def user_rows(decoded: DataFrame) -> DataFrame:
    """One row per user occurrence: issue_no, role, pos, self, name, display_name, email."""
    occ = F.concat(
        _one(F.col("reporter"), "reporter"), _one(F.col("creator"), "creator"),
        _one(F.col("assignee"), "assignee"),
        _tag(F.coalesce("cc", F.array().cast("array<struct<self:string,name:string,displayName:string,"
                                             "emailAddress:string>>")), "cc"),
        _tag(F.transform("comments", lambda c: c["author"]), "comment_author"),
        _tag(F.transform("comments", lambda c: c["updateAuthor"]), "comment_editor"),
        _tag(F.transform("attachments", lambda a: a["author"]), "attachment_author"),
    )
    return (decoded.select("issue_no", F.explode(occ).alias("o"))
            .select("issue_no", F.col("o.role").alias("role"), F.col("o.pos").alias("pos"),
                    F.col("o.u.self").alias("self"), F.col("o.u.name").alias("name"),
                    F.col("o.u.displayName").alias("display_name"), F.col("o.u.emailAddress").alias("email")))


def user_dim(users: DataFrame) -> DataFrame:
    """One row per distinct self; the first occurrence (issue_no, role order, pos) wins."""
    order = F.struct("issue_no", _role_rank(F.col("role")).alias("r"), "pos")
    winner = F.struct("name", "display_name", "email", "issue_no")
    return (users.groupBy("self")
            .agg(F.min_by(winner, order).alias("w"), F.count(F.lit(1)).alias("n_occurrences"))
            .select("self", F.col("w.name").alias("name"), F.col("w.display_name").alias("display_name"),
                    F.col("w.email").alias("email"), F.col("w.issue_no").alias("first_issue_no"),
                    "n_occurrences"))


def version_rows(decoded: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per fix (kind 'fix') or affected ('affected') version occurrence."""
    tagged = F.concat(
        F.transform("fix_versions", lambda v, i: F.struct(F.lit("fix").alias("kind"), i.alias("pos"), v.alias("v"))),
        F.transform("versions", lambda v, i: F.struct(F.lit("affected").alias("kind"), i.alias("pos"), v.alias("v"))),
    )
    return (decoded.select("issue_no", F.explode(tagged).alias("o"))
            .select("issue_no", F.col("o.kind").alias("kind"), F.col("o.pos").alias("pos"),
                    F.col("o.v.self").alias("self"), F.col("o.v.name").alias("name"),
                    version_title(F.col("o.v.name"), cfg.version_prefix).alias("title"),
                    F.col("o.v.description").alias("description"),
                    release_date(F.col("o.v.releaseDate"), F.col("o.v.userReleaseDate")).alias("release_date"),
                    F.col("o.v.archived").alias("archived"), F.col("o.v.released").alias("released"),
                    F.col("o.v.releaseDate").alias("release_text"),
                    F.col("o.v.userReleaseDate").alias("user_release_text")))


VERSION_COLUMNS = ["issue_no", "kind", "pos", "self", "name", "title", "description", "release_date",
                   "archived", "released"]


def version_dim(versions: DataFrame) -> DataFrame:
    """One row per distinct version self; the first occurrence (issue_no, fix before affected, pos) wins."""
    order = F.struct("issue_no", (F.col("kind") != "fix").alias("k"), "pos")
    winner = F.struct("name", "title", "description", "release_date", "archived", "released",
                      "release_text", "user_release_text")
    per_issue = versions.groupBy("self", "issue_no").agg(F.min_by(winner, order).alias("w"),
                                                         F.min(order).alias("o"))
    return (per_issue.groupBy("self")
            .agg(F.min_by("w", "o").alias("w"), F.count(F.lit(1)).alias("n_issues"))
            .select("self", "w.name", "w.title", "w.description", "w.release_date", "w.archived",
                    "w.released", "n_issues", "w.release_text", "w.user_release_text"))


def versions_in_use(versions: DataFrame) -> DataFrame:
    """Distinct versions by value (self ignored), numbered in first-seen order."""
    order = F.struct("issue_no", (F.col("kind") != "fix").alias("k"), "pos")
    keys = ["name", "description", "release_date", "archived", "released"]
    # null-safe grouping: struct equality treats null as equal in grouping
    first = (versions.groupBy(*keys)
             .agg(F.min(order).alias("o"), F.min_by("self", order).alias("first_self"),
                  F.first("title").alias("title")))
    seq = number_rows(first.select("*", F.col("o.issue_no").alias("_i"), F.col("o.k").alias("_k"),
                                   F.col("o.pos").alias("_p")), ["_i", "_k", "_p"], "seq")
    return seq.select(F.col("seq").cast("int").alias("seq"), "name", "title", "description", "release_date",
                      "archived", "released", "first_self")


def comment_rows(decoded: DataFrame) -> DataFrame:
    """One row per comment in source order, with instants in UTC and the edited flag."""
    return (decoded.select("issue_no", F.posexplode("comments").alias("pos", "c"))
            .select("issue_no", "pos", F.col("c.author").alias("author"),
                    F.col("c.updateAuthor").alias("update_author"), F.col("c.body").alias("body"),
                    parse_instant("c.created").alias("created"), parse_instant("c.updated").alias("updated"))
            .withColumn("edited", F.col("created") != F.col("updated")))


def attachment_line(filename, url, created, size) -> Column:
    return F.format_string("[%s](%s) (created on %s, %d bytes)", filename, url, medium_utc(created), size)


def attachment_rows(decoded: DataFrame) -> DataFrame:
    """One row per attachment record; the file itself is never fetched."""
    return (decoded.select("issue_no", F.posexplode("attachments").alias("pos", "a"))
            .select("issue_no", "pos", F.col("a.filename").alias("filename"), F.col("a.author").alias("author"),
                    parse_instant("a.created").alias("created"), F.col("a.size").alias("size"),
                    F.col("a.mimeType").alias("mime_type"), F.col("a.content").alias("url"),
                    F.col("a.properties").alias("properties"))
            .withColumn("line", attachment_line(F.col("filename"), F.col("url"), F.col("created"), F.col("size"))))


def link_array(cfg: MigrationConfig = DEFAULT_CONFIG) -> Column:
    """The issue's links as typed edges: pos, kind, target_key, reversed, display, target_ref, text."""
    displays = {name: d for name, (_i, _o, d) in cfg.link_types.items()}

    def edge(link: Column, i: Column) -> Column:
        target = F.coalesce(link["outwardIssue"]["key"], link["inwardIssue"]["key"])
        reversed_ = link["inwardIssue"]["key"].isNotNull()
        display = lookup(displays, link["type"]["name"])
        ref = issue_ref(target, cfg.key_prefix)
        text = F.when(reversed_, F.lit("")).otherwise(F.concat(display, F.lit(" "), F.coalesce(ref, target)))
        return F.struct(i.alias("pos"), link["type"]["name"].alias("kind"), target.alias("target_key"),
                        reversed_.alias("reversed"), display.alias("display"), ref.alias("target_ref"),
                        text.alias("text"))

    return F.transform(F.coalesce("issuelinks", F.array()), edge)


def link_edges(decoded: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """One typed, directed edge per issue link."""
    return decoded.select("issue_no", F.inline(link_array(cfg)))


def cross_ref_lines(edges: Column) -> Column:
    """Per issue: array of (display, line) for forward links to this project, by display name."""
    fwd = F.filter(edges, lambda e: ~e["reversed"] & e["target_ref"].isNotNull())
    names = F.array_sort(F.array_distinct(F.transform(fwd, lambda e: e["display"])))
    return F.transform(names, lambda d: F.struct(
        d.alias("display"),
        F.concat(d, F.lit(" "), F.array_join(F.transform(F.filter(fwd, lambda e: e["display"] == d),
                                                         lambda e: e["target_ref"]), ", ")).alias("line")))


def cross_refs(decoded: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per issue one line per link display name, such as 'See #3, #4', numbered by display."""
    lines = cross_ref_lines(link_array(cfg))
    return (decoded.select("issue_no", F.posexplode(lines).alias("i", "l"))
            .select("issue_no", F.col("l.display").alias("display"), (F.col("i") + 1).alias("line_pos"),
                    F.col("l.line").alias("line")))


def assignee_rows(decoded: DataFrame) -> DataFrame:
    """The assignee of each assigned issue; the same user repeats once per issue."""
    return (decoded.where(F.col("assignee").isNotNull())
            .select("issue_no", F.col("assignee.self").alias("self"), F.col("assignee.name").alias("name"),
                    F.col("assignee.displayName").alias("display_name"),
                    F.col("assignee.emailAddress").alias("email")))
