"""Audit reports over the decoded snapshot: data-quality checks and the
figures that guide the user map, label rules and milestone set-up.

All of them are aggregations keyed by the audited entity (user self, login,
title, field name, month), with partial aggregation before the shuffle, so a
user who owns a third of all rows costs one row per map task.  The one
iterative job, duplicate clusters, checkpoints its labels every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerflow.config import DEFAULT_CONFIG, MigrationConfig
from trackerflow.functions.ordering import number_rows
from trackerflow.session import shared_dir


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def user_conflicts(users: DataFrame, dim: DataFrame) -> DataFrame:
    """Users whose copies disagree in name, display name or email, with the winning values."""
    variants = users.groupBy("self", "name", "display_name", "email").agg(F.count(F.lit(1)).alias("n"))
    per_self = (variants.groupBy("self")
                .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("n").alias("n_occurrences"))
                .where(F.col("n_variants") > 1))
    return per_self.join(dim.select("self", "name", "display_name", "email"), "self").select(
        "self", "n_variants", F.col("n_occurrences").cast("bigint").alias("n_occurrences"),
        "name", "display_name", "email")


def role_counts(users: DataFrame) -> DataFrame:
    """Per self: occurrences as reporter, creator, assignee, comment author, and in total."""
    r = F.col("role")
    return users.groupBy("self").agg(
        _count_if(r == "reporter").alias("n_reported"), _count_if(r == "creator").alias("n_created"),
        _count_if(r == "assignee").alias("n_assigned"), _count_if(r == "comment_author").alias("n_comments"),
        F.count(F.lit(1)).alias("n_occurrences"))


def unmapped_users(identity: DataFrame, users: DataFrame) -> DataFrame:
    """Source users without a login, ranked by how much content they own."""
    counts = role_counts(users)
    unmapped = identity.where(F.col("login").isNull()).select("self", "name", "display_name").join(
        counts, "self")
    ranked = number_rows(unmapped, [F.col("n_occurrences").desc(), F.col("self")], "rank")
    return ranked.select("self", "name", "display_name", "n_reported", "n_comments", "n_assigned",
                         "n_occurrences", F.col("rank").cast("int").alias("rank"))


def team_gaps(decoded: DataFrame, identity: DataFrame, team: DataFrame) -> DataFrame:
    """Mapped assignees dropped because their login is not in the team."""
    mapped = identity.where(F.col("login").isNotNull()).join(team.select("login"), "login", "left_anti").select(
        F.col("self").alias("a_self"), "login", "name")
    assigned = decoded.where(F.col("assignee").isNotNull()).select(
        "issue_no", F.col("assignee.self").alias("a_self"))
    return (assigned.join(mapped, "a_self")
            .groupBy("login")
            .agg(F.count(F.lit(1)).alias("n_issues"), F.array_sort(F.collect_set("name")).alias("names")))


def user_activity(users: DataFrame, comments: DataFrame) -> DataFrame:
    """Per distinct user: issues reported, created and assigned, comments written and edited,
    and the first and last comment instants."""
    r = F.col("role")
    occ = users.select("self", "role", F.lit(None).cast("timestamp").alias("at"))
    written = comments.select(F.col("author.self").alias("self"), F.lit("written").alias("role"),
                              F.col("created").alias("at"))
    edits = comments.where(F.col("edited")).select(F.col("update_author.self").alias("self"),
                                                   F.lit("edit").alias("role"), F.lit(None).cast("timestamp"))
    tagged = occ.unionByName(written).unionByName(edits.toDF("self", "role", "at"))
    agg = tagged.groupBy("self").agg(
        _count_if(r == "reporter").alias("n_reported"), _count_if(r == "creator").alias("n_created"),
        _count_if(r == "assignee").alias("n_assigned"), _count_if(r == "comment_author").alias("n_comments"),
        _count_if(r == "edit").alias("n_edits"), F.min("at").alias("first_at"), F.max("at").alias("last_at"),
        _count_if(r.isin("reporter", "creator", "assignee", "cc", "comment_author", "comment_editor",
                         "attachment_author")).alias("_n"))
    # every user of the dimension has at least one occurrence
    return agg.where(F.col("_n") > 0).drop("_n")


def milestone_coverage(assigned: DataFrame, titles: DataFrame, scan: DataFrame) -> DataFrame:
    """Per first-fix-version title: issues, whether configured, milestone number, target numbers."""
    per_title = (assigned.where(F.col("first_title").isNotNull())
                 .groupBy(F.col("first_title").alias("title"))
                 .agg(F.count(F.lit(1)).alias("n_issues"), F.min("milestone").alias("milestone")))
    configured = titles.select("title").distinct().withColumn("configured", F.lit(True))
    numbers = scan.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n_numbers"))
    return (per_title.join(configured, "title", "left").join(numbers, "title", "left")
            .select("title", "n_issues", F.coalesce("configured", F.lit(False)).alias("configured"),
                    "milestone", F.coalesce("n_numbers", F.lit(0)).cast("bigint").alias("n_numbers")))


def unknown_field_census(rejects: DataFrame) -> DataFrame:
    """Issues per unknown top-level field name."""
    return (rejects.where(F.col("reason") == "unknown_field")
            .groupBy("field")
            .agg(F.count_distinct("issue_no").alias("n_issues"), F.min("issue_no").alias("first_issue_no")))


def _seconds(later, earlier) -> F.Column:
    return F.expr(f"(unix_micros({later}) - unix_micros({earlier})) div 1000000")


def timestamp_anomalies(decoded: DataFrame, comments: DataFrame) -> DataFrame:
    """Issues and comments whose instants are out of order, with the (negative) gap in seconds."""
    issues = decoded.select("issue_no", "created", "updated", "resolution_date")
    upd = issues.where(F.col("updated") < F.col("created")).select(
        "issue_no", F.lit("updated_before_created").alias("kind"), F.lit(0).alias("pos"),
        _seconds("updated", "created").alias("delta_seconds"))
    res = issues.where(F.col("resolution_date") < F.col("created")).select(
        "issue_no", F.lit("resolved_before_created").alias("kind"), F.lit(0).alias("pos"),
        _seconds("resolution_date", "created").alias("delta_seconds"))
    with_issue = comments.join(issues.select("issue_no", F.col("created").alias("issue_created")), "issue_no")
    before = with_issue.where(F.col("created") < F.col("issue_created")).select(
        "issue_no", F.lit("comment_before_issue").alias("kind"), "pos",
        _seconds("created", "issue_created").alias("delta_seconds"))
    edit = comments.where(F.col("updated") < F.col("created")).select(
        "issue_no", F.lit("comment_edit_before_created").alias("kind"), "pos",
        _seconds("updated", "created").alias("delta_seconds"))
    return upd.unionByName(res).unionByName(before).unionByName(edit)


def version_date_audit(dim: DataFrame) -> DataFrame:
    """Versions whose date text does not parse, or whose two date fields name different days."""
    rel = F.try_to_date(F.col("release_text"), "yyyy-MM-dd")
    user = F.coalesce(F.try_to_date(F.col("user_release_text"), "d/MMM/yy"),
                      F.try_to_date(F.col("user_release_text"), "d/MMM/yyyy"))
    bad = ((F.col("release_text").isNotNull() & rel.isNull())
           | (F.col("user_release_text").isNotNull() & user.isNull()))
    problem = F.when(bad, "unparsable").when(rel.isNotNull() & user.isNotNull() & (rel != user), "mismatch")
    return (dim.select("self", "name", problem.alias("problem"), "release_date")
            .where(F.col("problem").isNotNull()))


def duplicate_clusters(edges: DataFrame, gaps: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Connected components of live issues joined by Duplicate links (either direction).

    Every node starts with its own number as label; each round a node takes
    the smallest label among itself and its neighbours, and then its label's
    own label, until no label changes; rounds grow with the logarithm of the
    longest chain.  The labels are checkpointed every round, so the lineage stays
    one round long and a lost executor recomputes one round.
    """
    spark = edges.sparkSession
    prefix = cfg.key_prefix
    live = gaps.where(F.col("status") == "live").select(F.col("issue_no").alias("node"))
    target = F.substring("target_key", len(prefix) + 1, 1 << 30).try_cast("bigint")
    links = (edges.where((F.col("kind") == "Duplicate") & F.col("target_key").startswith(prefix)
                         & F.substring("target_key", len(prefix) + 1, 1 << 30).rlike("^[0-9]+$"))
             .select(F.col("issue_no").alias("a"), target.alias("b"))
             .where(F.col("a") != F.col("b")))
    links = (links.join(live.withColumnRenamed("node", "a"), "a", "left_semi")
             .join(live.withColumnRenamed("node", "b"), "b", "left_semi"))
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    shared_dir(spark)
    both = both.checkpoint(eager=True)
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint(eager=True)
    while True:
        offers = both.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        nxt = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        jump = nxt.select(F.col("node").alias("label"), F.col("label").alias("further"))
        nxt = nxt.join(jump, "label").select("node", F.col("further").alias("label")).checkpoint(eager=True)
        changed = nxt.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") < F.col("old")).limit(1).count()
        labels = nxt
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("issue_no"), F.col("label").alias("cluster_id"),
                                              "size")


def link_reciprocity(edges: DataFrame, decoded: DataFrame, gaps: DataFrame,
                     cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forward links to live issues whose target lacks the matching reverse link."""
    prefix = cfg.key_prefix
    digits = F.substring("target_key", len(prefix) + 1, 1 << 30)
    live = gaps.where(F.col("status") == "live").select(F.col("issue_no").alias("target_no"))
    fwd = (edges.where(~F.col("reversed") & F.col("target_key").startswith(prefix) & digits.rlike("^[0-9]+$"))
           .select("issue_no", "pos", "kind", digits.try_cast("bigint").alias("target_no"))
           .join(live, "target_no", "left_semi")
           .join(decoded.select("issue_no", F.col("issue_key").alias("source_key")), "issue_no"))
    back = edges.where(F.col("reversed")).select(
        F.col("issue_no").alias("target_no"), "kind", F.col("target_key").alias("source_key"))
    return fwd.join(back, ["target_no", "kind", "source_key"], "left_anti").select(
        "issue_no", "pos", "kind", "target_no")


def monthly_commenters(comments: DataFrame) -> DataFrame:
    """Per UTC calendar month: comments, and distinct comment authors.

    The author count is exact: distinct (month, author) pairs are aggregated
    map-side first, so the shuffle carries at most one row per pair and map
    task; an exact count is within any approximation bound.
    """
    month = F.trunc(F.col("created"), "month").alias("month")
    pairs = comments.where(F.col("created").isNotNull()).groupBy(month, F.col("author.self").alias("self")).agg(
        F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("month").agg(F.sum("n").cast("bigint").alias("n_comments"),
                                      F.count("self").alias("n_authors"))
