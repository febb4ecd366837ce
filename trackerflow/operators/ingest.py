"""Classify stored responses, decode issues and report why a response is rejected.

Each payload is parsed once into a VARIANT.  Classification, validation and
decoding all read that variant, so absent members and JSON nulls stay
distinguishable and nothing is re-parsed.  Everything here is narrow: no
shuffle until a later operator groups or joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerflow.config import DEFAULT_CONFIG, MigrationConfig, REQUIRED_FIELDS
from trackerflow.functions.columns import SOURCE_TS_FORMAT, clean_email, once, parse_instant, parse_json

USER_T = "struct<self:string,name:string,displayName:string,emailAddress:string>"
VERSION_T = ("struct<self:string,name:string,description:string,userReleaseDate:string,"
             "releaseDate:string,archived:boolean,released:boolean>")
COMMENT_T = f"struct<author:{USER_T},body:string,updateAuthor:{USER_T},created:string,updated:string>"
ATTACHMENT_T = (f"struct<filename:string,author:{USER_T},created:string,size:bigint,"
                "mimeType:string,properties:map<string,variant>,content:string>")
LINK_T = ("struct<type:struct<name:string,inward:string,outward:string>,"
          "inwardIssue:struct<key:string>,outwardIssue:struct<key:string>>")
FIELDS_T = (
    "struct<summary:string,reporter:" + USER_T + ",creator:" + USER_T + ","
    "created:string,updated:string,issuetype:struct<name:string>,priority:struct<name:string>,"
    "status:struct<name:string>,assignee:" + USER_T + ",description:string,environment:string,"
    "resolutiondate:string,versions:array<" + VERSION_T + ">,fixVersions:array<" + VERSION_T + ">,"
    "labels:array<string>,issuelinks:array<" + LINK_T + ">,components:array<struct<name:string>>,"
    "comment:struct<comments:array<" + COMMENT_T + ">>,attachment:array<" + ATTACHMENT_T + ">,"
    "votes:struct<self:string,votes:bigint>,watches:struct<self:string,watchCount:bigint>,"
    "customfield_10005:array<" + USER_T + ">>"
)

NO_SUMMARY = "(This issues was deleted.)"  # stands for an absent summary
STATES = ("ok", "deleted", "error", "malformed")


# ---------------------------------------------------------------- SQL snippets
def _get(base: str, path: str) -> str:
    return f"variant_get({base}, '{path}')"


def _field(name: str) -> str:
    # a lookup in the fields map, which holds each member once; a path lookup
    # on the whole response would copy the member's subtree on every call
    return f"try_element_at(fmap, '{name}')"


def _kind(x: str) -> str:
    return f"schema_of_variant({x})"


def _is_str(x: str) -> str:
    return f"coalesce({_kind(x)} = 'STRING', false)"


def _is_bool(x: str) -> str:
    return f"coalesce({_kind(x)} = 'BOOLEAN', false)"


def _is_int(x: str) -> str:
    return f"coalesce({_kind(x)} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT'), false)"


def _ts_ok(x: str) -> str:
    return (f"({_is_str(x)} AND try_to_timestamp(variant_get({x}, '$', 'string'), "
            f"\"{SOURCE_TS_FORMAT}\") IS NOT NULL)")


def _user_ok(u: str) -> str:
    return " AND ".join(_is_str(_get(u, f"$.{m}")) for m in ("self", "name", "displayName"))


def _is_object(x: str) -> str:
    return f"coalesce(startswith({_kind(x)}, 'OBJECT'), false)"


def _array(x: str) -> str:
    return f"try_variant_get({x}, '$', 'array<variant>')"


def _version_ok(e: str) -> str:
    return " AND ".join([_is_str(_get(e, "$.self")), _is_str(_get(e, "$.name")),
                         _is_bool(_get(e, "$.archived")), _is_bool(_get(e, "$.released"))])


def _comment_ok(e: str) -> str:
    return " AND ".join([_user_ok(_get(e, "$.author")), _is_str(_get(e, "$.body")),
                         _user_ok(_get(e, "$.updateAuthor")), _ts_ok(_get(e, "$.created")),
                         _ts_ok(_get(e, "$.updated"))])


def _attachment_ok(e: str) -> str:
    return " AND ".join([_is_str(_get(e, "$.filename")), _user_ok(_get(e, "$.author")),
                         _ts_ok(_get(e, "$.created")), _is_int(_get(e, "$.size")),
                         _is_str(_get(e, "$.mimeType")), _is_str(_get(e, "$.content"))])


def _link_type_ok(e: str, cfg: MigrationConfig) -> str:
    triple = (f"named_struct('n', variant_get({e}, '$.type.name', 'string'), "
              f"'i', variant_get({e}, '$.type.inward', 'string'), "
              f"'o', variant_get({e}, '$.type.outward', 'string'))")
    known = ", ".join(f"named_struct('n', '{n}', 'i', '{i}', 'o', '{o}')"
                      for n, (i, o, _d) in cfg.link_types.items())
    strs = " AND ".join(_is_str(_get(e, f"$.type.{m}")) for m in ("name", "inward", "outward"))
    return f"({strs} AND {triple} IN ({known}))"


def _has_end(e: str, end: str) -> str:
    return _is_str(_get(e, f"$.{end}.key"))


def _reason(cond: str, field: str, reason: str) -> str:
    return f"IF({cond}, named_struct('field', '{field}', 'reason', '{reason}'), NULL)"


def _present(name: str) -> str:
    return f"({_field(name)} IS NOT NULL)"


def _reasons_sql(cfg: MigrationConfig) -> str:
    """Every reason the decoder would refuse an 'ok' response, as array<struct<field, reason>>."""
    known = ", ".join(f"'{k}'" for k in cfg.known_fields)
    checks = []
    for name in REQUIRED_FIELDS:
        checks.append(_reason(f"NOT {_present(name)}", name, "missing"))
    f = _field
    checks += [
        _reason(f"{_present('project')} AND NOT {_is_str(_get(f('project'), '$.key'))}", "project", "wrong_type"),
        _reason(f"{_present('issuekey')} AND NOT {_is_str(f('issuekey'))}", "issuekey", "wrong_type"),
        _reason(f"{_present('summary')} AND NOT {_is_str(f('summary'))}", "summary", "wrong_type"),
        _reason(f"{_present('created')} AND NOT {_ts_ok(f('created'))}", "created", "wrong_type"),
        _reason(f"{_present('updated')} AND NOT {_ts_ok(f('updated'))}", "updated", "wrong_type"),
    ]
    for name in ("reporter", "creator"):
        checks.append(_reason(f"{_present(name)} AND NOT {_is_object(f(name))}", name, "wrong_type"))
        checks.append(_reason(f"{_is_object(f(name))} AND NOT ({_user_ok(f(name))})", name, "incomplete_record"))
    for name in ("issuetype", "priority", "status"):
        checks.append(_reason(f"{_present(name)} AND NOT {_is_str(_get(f(name), '$.name'))}", name, "wrong_type"))
    for name in ("description", "environment"):
        checks.append(_reason(f"{_present(name)} AND NOT is_variant_null({f(name)}) AND NOT {_is_str(f(name))}",
                              name, "wrong_type"))
    checks.append(_reason(
        f"{_present('resolutiondate')} AND NOT is_variant_null({f('resolutiondate')}) "
        f"AND NOT {_ts_ok(f('resolutiondate'))}", "resolutiondate", "wrong_type"))
    res_name = _get(f("resolution"), "$.name")
    checks.append(_reason(f"{res_name} IS NOT NULL AND NOT {_is_str(res_name)}", "resolution", "wrong_type"))
    for name in ("versions", "fixVersions"):
        arr = _array(f(name))
        checks.append(_reason(f"{_present(name)} AND {arr} IS NULL", name, "wrong_type"))
        checks.append(_reason(f"coalesce(exists({arr}, e -> NOT ({_version_ok('e')})), false)", name, "incomplete_record"))
    labels = f"try_variant_get({f('labels')}, '$', 'array<variant>')"
    checks.append(_reason(
        f"{_present('labels')} AND NOT coalesce(forall({labels}, e -> {_is_str('e')}), false)", "labels", "wrong_type"))
    links = _array(f("issuelinks"))
    checks += [
        _reason(f"{_present('issuelinks')} AND {links} IS NULL", "issuelinks", "wrong_type"),
        _reason(f"coalesce(exists({links}, e -> NOT {_link_type_ok('e', cfg)}), false)", "issuelinks", "unknown_link_type"),
        _reason(f"coalesce(exists({links}, e -> {_has_end('e', 'inwardIssue')} = {_has_end('e', 'outwardIssue')}), false)",
                "issuelinks", "link_ends"),
    ]
    comps = _array(f("components"))
    checks.append(_reason(
        f"{_present('components')} AND NOT coalesce(forall({comps}, e -> {_is_str(_get('e', '$.name'))}), false)",
        "components", "wrong_type"))
    comments = _array(_get(f("comment"), "$.comments"))
    checks += [
        _reason(f"{_present('comment')} AND {comments} IS NULL", "comment", "wrong_type"),
        _reason(f"coalesce(exists({comments}, e -> NOT ({_comment_ok('e')})), false)", "comment", "incomplete_record"),
    ]
    atts = _array(f("attachment"))
    checks += [
        _reason(f"{_present('attachment')} AND {atts} IS NULL", "attachment", "wrong_type"),
        _reason(f"coalesce(exists({atts}, e -> NOT ({_attachment_ok('e')})), false)", "attachment", "incomplete_record"),
    ]
    for name, count in (("votes", "votes"), ("watches", "watchCount")):
        cnt = _get(f(name), f"$.{count}")
        bad = (f"NOT {_is_int(cnt)} OR (variant_get({cnt}, '$', 'bigint') <> 0 "
               f"AND NOT {_is_str(_get(f(name), '$.self'))})")
        checks.append(_reason(f"{_present(name)} AND ({bad})", name, "wrong_type"))
    subtasks = _array(f("subtasks"))
    checks += [
        _reason(f"{_present('subtasks')} AND {subtasks} IS NULL", "subtasks", "wrong_type"),
        _reason(f"coalesce(size({subtasks}) > 0, false)", "subtasks", "subtasks_not_empty"),
    ]
    field_checks = f"array_compact(array({', '.join(checks)}))"
    unknown = (f"transform(filter(map_keys(fmap), k -> NOT array_contains(array({known}), k)), "
               f"k -> named_struct('field', k, 'reason', 'unknown_field'))")
    top = [
        _reason("variant_get(v, '$.key') IS NULL", "key", "missing"),
        _reason(f"variant_get(v, '$.key') IS NOT NULL AND NOT {_is_str(_get('v', '$.key'))}", "key", "wrong_type"),
        _reason("variant_get(v, '$.fields') IS NULL", "fields", "missing"),
        _reason("variant_get(v, '$.fields') IS NOT NULL AND fmap IS NULL", "fields", "wrong_type"),
    ]
    return (f"array_distinct(concat(array_compact(array({', '.join(top)})), "
            f"CASE WHEN fmap IS NULL THEN array() ELSE concat({unknown}, {field_checks}) END))")


# ---------------------------------------------------------------- operators
def parse_responses(snapshot: DataFrame) -> DataFrame:
    """Add ``v``, the payload parsed once as VARIANT (null when it is not one JSON value)."""
    return parse_json(snapshot, "payload", "v")


def _state(cfg: MigrationConfig) -> Column:
    em = "variant_get(v, '$.errorMessages')"
    arr = f"try_variant_get({em}, '$', 'array<variant>')"
    marker = cfg.deleted_marker.replace("'", "\\'")
    confirms = (f"coalesce(exists({arr}, e -> {_is_str('e')} AND "
                f"variant_get(e, '$', 'string') = '{marker}'), false)")
    return F.expr(
        f"CASE WHEN payload = '' THEN 'deleted' WHEN v IS NULL THEN 'malformed' "
        f"WHEN {em} IS NOT NULL AND {confirms} THEN 'deleted' "
        f"WHEN {em} IS NOT NULL THEN 'error' ELSE 'ok' END")


def _error_text() -> Column:
    em = "variant_get(v, '$.errorMessages')"
    arr = f"try_variant_get({em}, '$', 'array<variant>')"
    return F.expr(
        f"CASE WHEN state IN ('deleted', 'error') AND coalesce(forall({arr}, e -> {_is_str('e')}), false) "
        f"THEN array_join(try_variant_get({em}, '$', 'array<string>'), '\\n') END")


def classify(parsed: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``state`` (ok, deleted, error, malformed) and ``error_text``."""
    return parsed.withColumn("state", _state(cfg)).withColumn("error_text", _error_text())


def with_reasons(classified: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add ``fmap`` (the fields object as a map, for 'ok' responses) and ``reasons``:
    every decoding failure of an 'ok' response (empty otherwise)."""
    fmap = F.expr("try_variant_get(v, '$.fields', 'map<string,variant>')")
    with_map = once(classified, "fmap", F.when(F.col("state") == "ok", fmap))
    reasons = (F.when(F.col("state") == "ok", F.expr(_reasons_sql(cfg)))
               .otherwise(F.expr("array()").cast("array<struct<field:string,reason:string>>")))
    return once(with_map, "reasons", reasons)


def validated(snapshot: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Snapshot rows with ``v``, ``state``, ``error_text``, ``reasons`` and ``usable``.

    A response is usable when it confirms a deletion or decodes without a reason.
    """
    out = with_reasons(classify(parse_responses(snapshot), cfg), cfg)
    return out.withColumn(
        "usable", (F.col("state") == "deleted") | ((F.col("state") == "ok") & (F.size("reasons") == 0)))


def response_classify(snapshot: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per stored response: request_key, issue_no, state, error_text."""
    return classify(parse_responses(snapshot), cfg).select("request_key", "issue_no", "state", "error_text")


def issue_rejects(snapshot: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per (issue_no, field, reason) that stops an 'ok' response from decoding."""
    return (validated(snapshot, cfg).where(F.size("reasons") > 0)
            .select("issue_no", "request_key", F.explode("reasons").alias("r"))
            .select("issue_no", "request_key", "r.field", "r.reason"))


def _user(u: Column) -> Column:
    return F.struct(u["self"].alias("self"), u["name"].alias("name"),
                    u["displayName"].alias("displayName"), clean_email(u["emailAddress"]).alias("emailAddress"))


def _users(arr: Column) -> Column:
    return F.transform(arr, _user)


STATUS_COLUMNS = ("state", "error_text", "reasons", "usable")


def decode_fields(valid: DataFrame) -> DataFrame:
    """Typed columns of every response that decodes (state 'ok', no reasons).

    Defaults follow the export: absent version, comment and attachment lists
    are empty; an incomplete assignee counts as unassigned.
    """
    return decode_columns(valid).where(F.col("decodes")).drop(*STATUS_COLUMNS, "decodes")


def decode_columns(valid: DataFrame) -> DataFrame:
    """Every stored response with its status columns and, where it decodes, its typed fields.

    One pass over the parsed payloads gives both the status of every number
    and the decoded issues, so a plan that needs both parses each payload once.
    """
    ok = valid.withColumn("decodes", (F.col("state") == "ok") & (F.size("reasons") == 0))
    fx = F.expr(f"try_variant_get(v, '$.fields', '{FIELDS_T}')")
    desc = F.expr(_field("description"))
    assignee_ok = F.expr(f"{_is_object(_field('assignee'))} AND {_user_ok(_field('assignee'))}")
    props = ("transform_values(coalesce(a.properties, map()), (k, x) -> CASE WHEN "
             "schema_of_variant(x) = 'STRING' THEN variant_get(x, '$', 'string') ELSE to_json(x) END)")
    cc_ok = F.expr(f"coalesce(forall({_array(_field('customfield_10005'))}, e -> {_user_ok('e')}), false)")
    res = F.expr(f"try_variant_get(v, '$.fields.resolution.name', 'string')")
    return ok.select(
        "request_key", "issue_no", *STATUS_COLUMNS, "decodes",
        F.expr("try_variant_get(v, '$.key', 'string')").alias("issue_key"),
        F.expr(f"{_field('summary')} IS NOT NULL").alias("has_summary"),
        F.when(desc.isNull(), "absent").when(F.expr(f"is_variant_null({_field('description')})"), "null")
        .otherwise("text").alias("description_state"),
        fx.alias("f"), assignee_ok.alias("assignee_ok"), res.alias("resolution"), cc_ok.alias("cc_ok"),
        F.expr(f"{_is_str(_field('description'))}").alias("description_is_text"),
        F.expr(f"{_is_str(_field('environment'))}").alias("environment_is_text"),
    ).select(
        "request_key", "issue_no", *STATUS_COLUMNS, "decodes", "issue_key",
        F.when(F.col("has_summary"), F.col("f.summary")).otherwise(F.lit(NO_SUMMARY)).alias("summary"),
        F.when(F.col("description_is_text"), F.col("f.description")).alias("description"),
        "description_state",
        F.when(F.col("f.reporter").isNotNull(), _user(F.col("f.reporter"))).alias("reporter"),
        F.when(F.col("f.creator").isNotNull(), _user(F.col("f.creator"))).alias("creator"),
        F.when(F.col("assignee_ok"), _user(F.col("f.assignee"))).alias("assignee"),
        parse_instant("f.created").alias("created"),
        parse_instant("f.updated").alias("updated"),
        parse_instant("f.resolutiondate").alias("resolution_date"),
        F.col("f.issuetype.name").alias("issue_type"),
        F.col("f.priority.name").alias("priority"),
        F.col("f.status.name").alias("status"),
        "resolution",
        F.when(F.col("environment_is_text"), F.col("f.environment")).alias("environment"),
        F.coalesce("f.versions", F.array().cast(f"array<{VERSION_T}>")).alias("versions"),
        F.coalesce("f.fixVersions", F.array().cast(f"array<{VERSION_T}>")).alias("fix_versions"),
        F.col("f.labels").alias("labels"),
        F.col("f.issuelinks").alias("issuelinks"),
        F.transform("f.components", lambda c: c["name"]).alias("components"),
        F.transform(F.coalesce("f.comment.comments", F.array().cast(f"array<{COMMENT_T}>")),
                    lambda c: F.struct(_user(c["author"]).alias("author"), c["body"].alias("body"),
                                       _user(c["updateAuthor"]).alias("updateAuthor"),
                                       c["created"].alias("created"), c["updated"].alias("updated"))
                    ).alias("comments"),
        F.expr(f"transform(coalesce(f.attachment, array()), a -> named_struct("
               f"'filename', a.filename, 'author', a.author, 'created', a.created, 'size', a.size, "
               f"'mimeType', a.mimeType, 'properties', {props}, 'content', a.content))").alias("attachments_raw"),
        F.col("f.votes").alias("votes"),
        F.col("f.watches").alias("watches"),
        F.when(F.col("cc_ok"), _users(F.col("f.customfield_10005"))).alias("cc"),
    ).withColumn("attachments", F.transform(
        "attachments_raw", lambda a: a.withField("author", _user(a["author"])))).drop("attachments_raw")


WASTEBASKET = ":wastebasket:"


def issue_core(decoded: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flat issue table: documented defaults, the closed flag and the list sizes."""
    description = F.when(F.col("description_state") == "absent", F.lit(WASTEBASKET)).otherwise(
        F.col("description"))
    return decoded.select(
        "issue_no", "issue_key", "summary", description.alias("description"), "created", "updated",
        "resolution_date", "issue_type", "priority", "status", "resolution",
        (F.col("status") == cfg.closed_status).alias("closed"),
        F.col("reporter.self").alias("reporter_self"), F.col("assignee.self").alias("assignee_self"),
        F.size("comments").alias("n_comments"), F.size("attachments").alias("n_attachments"),
        F.size(F.coalesce("issuelinks", F.array())).alias("n_links"),
        F.size("fix_versions").alias("n_fix_versions"))


# ---------------------------------------------------------------- fields without a place in the target
PLAIN_TEXTS = ("customfield_10106", "customfield_10200", "customfield_10201", "customfield_10202")


def _text(name: str) -> Column:
    """A field's text; null for any other JSON value."""
    return F.expr(f"CASE WHEN {_is_str(_field(name))} THEN variant_get({_field(name)}, '$', 'string') END")


def _number(name: str) -> Column:
    """A field's JSON number; null for any other JSON value."""
    is_number = f"coalesce({_kind(_field(name))} rlike '^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)', false)"
    return F.expr(f"CASE WHEN {is_number} THEN try_variant_get({_field(name)}, '$', 'double') END")


def _decodable(valid: DataFrame) -> DataFrame:
    return valid.where((F.col("state") == "ok") & (F.size("reasons") == 0))


def extra_fields(valid: DataFrame) -> DataFrame:
    """The known source fields that no other table shows, typed, one row per issue that decodes.

    A member that is absent, JSON null or of another type is null.  ``subtasks``
    is always empty, since issues with subtasks don't decode.
    """
    texts = _array(_field("customfield_10101"))
    return _decodable(valid).select(
        "issue_no", F.expr(f"try_variant_get({_field('project')}, '$.key', 'string')").alias("project"),
        parse_instant(_text("lastViewed")).alias("last_viewed"), parse_instant(_text("duedate")).alias("due_date"),
        F.expr(f"CASE WHEN forall({texts}, e -> {_is_str('e')}) THEN "
               f"transform({texts}, e -> variant_get(e, '$', 'string')) END").alias("customfield_10101"),
        *[_text(name).alias(name) for name in PLAIN_TEXTS],
        F.array().cast("array<string>").alias("subtasks"), _number("workratio").cast("float").alias("workratio"))


def export_losses(valid: DataFrame) -> DataFrame:
    """Per source field that the payloads leave out: how many issues and values would be lost.

    Always one row per field, also when nothing is lost.  All counts come from
    one pass over the issues.
    """
    def member(name: str, path: str, kind: str) -> str:
        return f"try_variant_get({_field(name)}, '{path}', '{kind}')"

    creator, reporter = (member(name, "$.self", "string") for name in ("creator", "reporter"))
    work = _number("workratio")
    values = {
        "creator": F.expr(f"int({creator} IS NOT NULL AND NOT {creator} <=> {reporter})"),
        "votes": F.expr(member("votes", "$.votes", "bigint")),
        "watches": F.expr(member("watches", "$.watchCount", "bigint")),
        **{name: F.expr(f"array_size({_array(_field(name))})")
           for name in ("attachment", "customfield_10005", "customfield_10101")},
        "workratio": (work != -1).cast("int"),
        **{name: F.expr(f"int({_field(name)} IS NOT NULL AND NOT is_variant_null({_field(name)}))")
           for name in ("lastViewed", "duedate", *PLAIN_TEXTS)},
    }
    lost = _decodable(valid).select("issue_no", *[F.coalesce(v, F.lit(0)).cast("bigint").alias(n) for n, v in values.items()])
    sums = lost.agg(*[F.struct(F.lit(name).alias("field"), F.count_if(F.col(name) > 0).alias("n_issues"),
                               F.coalesce(F.sum(name), F.lit(0)).alias("n_values"),
                               F.min(F.when(F.col(name) > 0, F.col("issue_no"))).alias("first_issue_no")).alias(name)
                      for name in values])
    return sums.select(F.inline(F.array(*values)))


# ---------------------------------------------------------------- numbering
def number_range(spark: SparkSession, snapshot: DataFrame, lo=None, hi=None) -> tuple:
    """LO..HI of the issue numbers: given bounds, else the smallest and largest stored number."""
    if lo is None or hi is None:
        row = snapshot.agg(F.min("issue_no").alias("lo"), F.max("issue_no").alias("hi")).first()
        lo = row["lo"] if lo is None else lo
        hi = row["hi"] if hi is None else hi
    return lo, hi


def statuses(columns: DataFrame) -> DataFrame:
    """Per stored number (from :func:`decode_columns`): status (live, deleted, unresolved),
    the unresolved reason and the key the response names."""
    return columns.select(
        "request_key", "issue_no", "state", "error_text", "reasons",
        F.when(F.col("decodes"), "live").when(F.col("state") == "deleted", "deleted")
        .otherwise("unresolved").alias("status"),
        F.when(F.col("state") == "ok", F.when(F.size("reasons") > 0, "rejected"))
        .otherwise(F.when(F.col("state") != "deleted", F.col("state"))).alias("unresolved_reason"),
        F.col("issue_key").alias("response_key"),
    )
