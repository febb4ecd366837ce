"""Lookups from source entities to the target tracker: logins, assignees,
milestones, and the recorded voter, watcher and group responses.

The lookup tables (user map, team, first milestone per title) come in
already prepared by the caller: :class:`trackerflow.plans.tables.Tables`
hints a broadcast only behind a row-count check and otherwise leaves them to a
shuffle join.  Joins with derived tables carry no hint: adaptive execution
measures them at run time and broadcasts only what it measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerflow.config import DEFAULT_CONFIG, MigrationConfig
from trackerflow.functions.columns import parse_json, user_display, version_title

USER_FIELDS = ("self", "name", "displayName")


def user_identity(users: DataFrame, user_map: DataFrame) -> DataFrame:
    """Per distinct user: the target login (exact name match) and the display text of payloads."""
    return (users.join(user_map.select("name", "login"), "name", "left")
            .select("self", "name", "display_name", "login",
                    user_display(F.col("name"), F.col("display_name"), F.col("login")).alias("display")))


def assignee_logins(identity: DataFrame, team: DataFrame) -> DataFrame:
    """Per user self: login, display text and the login again when it is in the team."""
    members = team.select(F.col("login").alias("team_login"))
    ident = identity.select(F.col("self").alias("a_self"), "login", "display")
    return ident.join(members, ident["login"] == members["team_login"], "left")


def assignee_resolve(decoded: DataFrame, logins: DataFrame) -> DataFrame:
    """Assignee login when mapped and in the team; otherwise a provenance line naming them.

    ``logins`` is :func:`assignee_logins`.
    """
    resolved = (decoded.select("issue_no", F.col("assignee.self").alias("a_self"))
                .join(logins, "a_self", "left"))
    assignee = F.when(F.col("team_login").isNotNull(), F.col("login"))
    return resolved.select(
        "issue_no", assignee.alias("assignee"),
        F.when(F.col("a_self").isNotNull() & assignee.isNull(),
               F.concat(F.lit("Assignee: "), F.col("display"))).alias("fallback_line"))


def first_milestones(scan: DataFrame) -> DataFrame:
    """Per title on the target, the number listed first (page, then position)."""
    return (scan.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.min_by("number", F.struct("page", "pos")).alias("milestone"),
                 F.count(F.lit(1)).alias("n_numbers")))


def milestone_assign(decoded: DataFrame, first_ms: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Milestone number of each issue from the title of its first fix version.

    ``first_ms`` is :func:`first_milestones` of the target's listing.
    """
    first = decoded.select("issue_no", version_title(F.get("fix_versions", 0)["name"], cfg.version_prefix)
                           .alias("first_title"))
    ms = first_ms.select(F.col("title").alias("first_title"), "milestone")
    return first.join(ms, "first_title", "left").select("issue_no", "first_title", "milestone")


def milestone_catalog(titles: DataFrame, in_use: DataFrame) -> DataFrame:
    """One record per configured title, filled from the first version in use with that title."""
    first = (in_use.groupBy("title")
             .agg(F.min_by(F.struct("description", "release_date", "released"), "seq").alias("v")))
    return (titles.join(first, "title", "left")
            .select("pos", "title", F.col("v.description").alias("description"),
                    F.to_timestamp(F.col("v.release_date")).alias("due_on"),
                    F.when(F.col("v").isNotNull(),
                           F.when(F.col("v.released"), "closed").otherwise("open")).alias("state")))


def _decoded_users(items: str) -> str:
    ok = " AND ".join(f"coalesce(schema_of_variant(variant_get(u, '$.{m}')) = 'STRING', false)"
                      for m in USER_FIELDS)
    return (f"CASE WHEN coalesce(forall({items}, u -> {ok}), false) THEN transform({items}, u -> named_struct("
            f"'self', variant_get(u, '$.self', 'string'), 'name', variant_get(u, '$.name', 'string'), "
            f"'display_name', variant_get(u, '$.displayName', 'string'))) END")


def _side_lists(side: DataFrame) -> DataFrame:
    """Per recorded URL, the first decodable voter and watcher lists and group items, in payload order."""
    parsed = parse_json(side.select("url", "payload"), "payload", "v")
    lists = parsed.select(
        "url", "payload",
        F.expr(_decoded_users("try_variant_get(v, '$.voters', 'array<variant>')")).alias("voters"),
        F.expr(_decoded_users("try_variant_get(v, '$.watchers', 'array<variant>')")).alias("watchers"),
        F.expr("try_variant_get(v, '$.groups.items', 'array<variant>')").alias("groups"))

    def first(c):
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("payload"))).alias(c)

    return lists.groupBy("url").agg(first("voters"), first("watchers"), first("groups"))


def voters_watchers(decoded: DataFrame, side: DataFrame) -> DataFrame:
    """Voters and watchers of each issue, resolved from the recorded list responses."""
    wanted = decoded.select("issue_no", F.explode(F.array(
        F.struct(F.lit("voter").alias("kind"), F.col("votes.self").alias("url"), F.col("votes.votes").alias("n")),
        F.struct(F.lit("watcher").alias("kind"), F.col("watches.self").alias("url"),
                 F.col("watches.watchCount").alias("n")))).alias("w")).select("issue_no", "w.*")
    wanted = wanted.where(F.col("url").isNotNull() & F.col("n").isNotNull() & (F.col("n") != 0))
    lists = _side_lists(side)
    joined = wanted.join(lists, "url")
    users = F.when(F.col("kind") == "voter", F.col("voters")).otherwise(F.col("watchers"))
    return (joined.select("issue_no", "kind", F.posexplode(users).alias("pos", "u"))
            .select("issue_no", "kind", "pos", "u.self", "u.name", "u.display_name"))


def user_groups(users: DataFrame, side: DataFrame) -> DataFrame:
    """Group names of each distinct user from its recorded '&expand=groups' response."""
    lists = _side_lists(side).where(F.col("groups").isNotNull()).select("url", "groups")
    wanted = users.select("self", F.concat(F.col("self"), F.lit("&expand=groups")).alias("url"))
    return (wanted.join(lists, "url")
            .select("self", F.posexplode("groups").alias("pos", "g"))
            .select("self", "pos", F.expr("try_variant_get(g, '$.name', 'string')").alias("group_name"),
                    F.expr("schema_of_variant(variant_get(g, '$.name'))").alias("_t"))
            .where(F.col("_t") == "STRING").drop("_t"))
