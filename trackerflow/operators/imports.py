"""The uploader's log: import outcome per issue, failure details and rate limits.

The log is aggregated per issue number with partial aggregation, so an issue
with many polls (or a hot number written many times) costs one row per map
task after the combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerflow.config import DEFAULT_CONFIG, MigrationConfig
from trackerflow.functions.columns import parse_json
from trackerflow.functions.ordering import carried_forward, running_total

MAX_POLL = 40
SETTLED = ("imported", "failed")
HEADERS = {"retry_after": "Retry-After", "rate_limit": "X-RateLimit-Limit",
           "remaining": "X-RateLimit-Remaining", "reset": "X-RateLimit-Reset"}


def distinct_log(log: DataFrame) -> DataFrame:
    """Log lines with exact repeats removed (headers compared as sorted entries)."""
    return (log.withColumn("_h", F.to_json(F.array_sort(F.map_entries("headers"))))
            .dropDuplicates(["issue_no", "attempt", "logged_at", "payload", "_h"]).drop("_h"))


# a response is readable when it is a JSON object with a text status and address
READABLE = ("coalesce(schema_of_variant(variant_get(v, '$.status')) = 'STRING' AND "
            "schema_of_variant(variant_get(v, '$.url')) = 'STRING', false)")


def _readable(log: DataFrame) -> DataFrame:
    return parse_json(log, "payload", "v").select(
        "*", F.expr(READABLE).alias("readable"),
        F.expr("try_variant_get(v, '$.status', 'string')").alias("status"),
        F.expr("try_variant_get(v, '$.id', 'bigint')").alias("import_id")).drop("v")


def outcomes(log: DataFrame) -> DataFrame:
    """Per issue number in the log: outcome, decided attempt, import id, distinct rows and
    the payload of the deciding row."""
    rows = _readable(distinct_log(log).where((F.col("attempt") >= 0) & (F.col("attempt") <= MAX_POLL)))
    bad_submission = (F.col("attempt") == 0) & ~F.col("readable")
    settled = F.col("readable") & F.col("status").isin(*SETTLED)
    order = F.struct("attempt", "logged_at", "payload")
    agg = rows.groupBy("issue_no").agg(
        F.max(bad_submission).alias("bad"),
        F.min_by("payload", F.when(bad_submission, order)).alias("bad_payload"),
        F.min_by(F.struct("attempt", "status", "payload"), F.when(settled, order)).alias("settle"),
        F.max(F.col("attempt") == MAX_POLL).alias("has_last"),
        F.min_by("import_id", F.when(F.col("readable"), order)).alias("import_id"),
        F.count(F.lit(1)).alias("n_rows"))
    return agg.select(
        "issue_no",
        F.when(F.col("bad"), "failed").when(F.col("settle").isNotNull(), F.col("settle.status"))
        .when(F.col("has_last"), "timed_out").otherwise("pending").alias("outcome"),
        F.when(F.col("bad"), F.lit(0)).otherwise(F.col("settle.attempt")).alias("decided_attempt"),
        "import_id", "n_rows",
        F.when(F.col("bad"), F.col("bad_payload")).otherwise(F.col("settle.payload")).alias("deciding_payload"))


def import_reconcile(exported: DataFrame, log: DataFrame) -> DataFrame:
    """Outcome for every exported number (live or tombstone); numbers with no log rows are 'not_sent'."""
    o = outcomes(log)
    return (exported.select("issue_no").join(o, "issue_no", "left")
            .select("issue_no", F.coalesce("outcome", F.lit("not_sent")).alias("outcome"),
                    F.col("decided_attempt").cast("int").alias("decided_attempt"), "import_id",
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "deciding_payload"))


def redirect_map(reconciled: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The old and the new address of every imported issue.

    ``in_place`` tells whether the issue kept its number, so that short
    references such as '#12' still point at it; it is null when the new address
    doesn't end in a number.
    """
    url = "variant_get(v, '$.issue_url')"
    return (parse_json(reconciled.where(F.col("outcome") == "imported"), "deciding_payload", "v")
            .select("issue_no", F.concat(F.lit(f"{cfg.base_url}/browse/{cfg.key_prefix}"), F.col("issue_no")).alias("source_url"),
                    F.expr(f"CASE WHEN schema_of_variant({url}) = 'STRING' THEN string({url}) END").alias("target_url"))
            .withColumn("target_no", F.regexp_extract("target_url", r"/([0-9]+)\z", 1).try_cast("bigint"))
            .withColumn("in_place", F.col("target_no") == F.col("issue_no")))


def import_failures(reconciled: DataFrame) -> DataFrame:
    """One row per error of each failed import; unreadable or error-less failures keep raw text."""
    failed = parse_json(reconciled.where(F.col("outcome") == "failed"), "deciding_payload", "v").select(
        "issue_no", "deciding_payload",
        F.expr(f"CASE WHEN {READABLE} THEN try_variant_get(v, '$.errors', 'array<variant>') END").alias("errs"))

    def member(m: str):
        return F.expr(f"try_variant_get(e, '$.{m}', 'string')")

    with_errors = failed.where(F.size("errs") > 0).select(
        "issue_no", F.posexplode("errs").alias("pos", "e")).select(
        "issue_no", "pos", member("resource").alias("resource"), member("field").alias("field"),
        member("code").alias("code"), member("location").alias("location"),
        F.lit(None).cast("string").alias("raw"))
    without = failed.where(F.coalesce(F.size("errs"), F.lit(0)) <= 0).select(
        "issue_no", F.lit(0).alias("pos"), *[F.lit(None).cast("string").alias(c) for c in
                                             ("resource", "field", "code", "location")],
        F.substring("deciding_payload", 1, 200).alias("raw"))
    return with_errors.unionByName(without)


def rate_limit_rows(log: DataFrame) -> DataFrame:
    """Typed rate-limit headers of every submission; one bad value voids all four."""
    subs = distinct_log(log).where(F.col("attempt") == 0)
    subs = subs.groupBy("issue_no", "logged_at").agg(
        F.min_by("headers", F.to_json(F.array_sort(F.map_entries("headers")))).alias("headers"))
    return typed_limits(subs)


def typed_limits(lines: DataFrame) -> DataFrame:
    """The rate-limit headers of log lines as numbers; one bad value voids all four of a line."""
    raw = {k: F.try_element_at("headers", F.lit(h)) for k, h in HEADERS.items()}
    bad = F.lit(False)
    for c in raw.values():
        bad = bad | (c.isNotNull() & (~c.rlike(r"^-?[0-9]+$") | c.try_cast("bigint").isNull()))
    ok = ~bad
    retry = raw["retry_after"].try_cast("bigint") * 1000
    retry_ok = retry.between(-(1 << 31), (1 << 31) - 1)
    return lines.select(
        "issue_no", "logged_at",
        F.when(ok & retry_ok, retry.cast("int")).alias("retry_after_ms"),
        F.when(ok, raw["rate_limit"].try_cast("int")).alias("rate_limit"),
        F.when(ok, raw["remaining"].try_cast("int")).alias("remaining"),
        F.when(ok, F.timestamp_seconds(raw["reset"].try_cast("bigint"))).alias("reset_at"),
        ok.alias("parse_ok"))


def upload_pacing(log: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """The request allowance known before each submission, and the upload session it belongs to.

    Every instant of the log is put into one order that is spread over tasks by
    ranges of time; what a range knows at its end is carried into the next
    one.  A pause of more than ``gap_seconds`` begins a new session.
    """
    limits = typed_limits(log).withColumn("known", F.when(
        F.col("parse_ok") & F.col("remaining").isNotNull(), F.struct(F.col("logged_at").alias("known_at"), "remaining", "reset_at")))
    latest_reset = -F.coalesce(F.unix_micros("reset_at"), F.lit(-(1 << 62)))
    instants = limits.groupBy("logged_at").agg(
        F.min_by("known", F.when(F.col("known").isNotNull(), F.struct("remaining", latest_reset))).alias("known"))
    before = carried_forward(instants, "logged_at", {"previous": F.col("logged_at"), "known_before": F.col("known")})
    pause = F.unix_micros("logged_at") - F.unix_micros("previous")
    begins = F.coalesce((pause > gap_seconds * 1_000_000).cast("bigint"), F.lit(1))
    numbered = running_total(before.withColumn("begins", begins), ["logged_at"], F.col("begins"), "session_no")
    sessions = numbered.where("begins = 1").select("session_no", F.col("logged_at").alias("session_start"))
    return (log.where("attempt = 0").select("issue_no", "logged_at").distinct()
            .join(numbered, "logged_at").join(sessions, "session_no")
            .select("issue_no", "logged_at", "known_before.known_at", "known_before.remaining", "known_before.reset_at",
                    "session_no", "session_start"))


def rate_limit_windows(rates: DataFrame) -> DataFrame:
    """Submissions, lowest remaining allowance and retry pressure per reset window."""
    return (rates.where(F.col("parse_ok") & F.col("reset_at").isNotNull())
            .groupBy("reset_at")
            .agg(F.count(F.lit(1)).alias("n_submissions"), F.min("remaining").alias("min_remaining"),
                 F.count("retry_after_ms").alias("n_retry_after"), F.max("retry_after_ms").alias("max_retry_after_ms"),
                 F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at")))


def resume_point(reconciled: DataFrame, lo: int, hi: int) -> DataFrame:
    """The next export range after a stopped upload (one row).

    resume_from is the smallest number not confirmed imported; n_done counts
    the exported numbers below it (all imported, as the upload runs in order).
    """
    first = reconciled.agg(F.min(F.when(F.col("outcome") != "imported", F.col("issue_no")))).first()[0]
    done = F.col("issue_no") < F.lit(first) if first is not None else F.lit(True)
    agg = reconciled.agg(
        F.count(F.when(done, F.lit(1))).alias("n_done"),
        F.min(F.when(F.col("outcome").isin("failed", "timed_out"), F.col("issue_no"))).alias("failed_at"))
    r = F.lit(first).cast("bigint")
    return agg.select(
        r.alias("resume_from"), (r - 1).alias("from_pos"), F.col("n_done").cast("bigint").alias("n_done"),
        F.coalesce(F.lit(hi) - r + 1, F.lit(0)).cast("bigint").alias("n_left"), "failed_at")
