"""Fold new download attempts into the stored snapshot.

One shuffle by ``request_key``: every candidate response of a key meets in one
aggregation.  The stored response wins if it is usable, else the earliest
usable download, else the latest download, else the stored one.  The
download side is a pair of order-independent ``min_by`` aggregates, so the
same rule folds a log in one batch, or line by line in a stream where late
and repeated lines arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerflow.config import DEFAULT_CONFIG, MigrationConfig
from trackerflow.operators.ingest import validated

PICK = "struct<payload:string,usable:boolean,source:string>"


def number_of(key) -> Column:
    """The decimal number after the last '-' of a requested key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substring_index(k, "-", -1).try_cast("bigint")


def _pick(source: str) -> Column:
    return F.struct("payload", "usable", F.lit(source).alias("source"))


def stored_side(stored: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per stored key: the stored response and, when usable, the same as the winning one."""
    v = validated(stored.select("request_key", F.col("payload")).withColumn("issue_no", number_of("request_key")),
                  cfg)
    return v.select("request_key", F.when(F.col("usable"), _pick("stored")).alias("stored_usable"),
                    _pick("stored").alias("stored_any"))


def fetched_side(fetched: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per downloaded key: the earliest usable download and the latest download.

    Ties on (fetched_at, attempt) go to the smallest payload text; an exact
    repeat of a line changes neither aggregate.
    """
    return best_downloads(judged_downloads(fetched, cfg))


def judged_downloads(fetched: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """The lines of a download log, each with whether its response is ``usable``."""
    lines = fetched.select("request_key", "attempt", "fetched_at", "payload").withColumn("issue_no", number_of("request_key"))
    return validated(lines, cfg).select("request_key", "attempt", "fetched_at", "usable", "payload")


def best_downloads(v: DataFrame) -> DataFrame:
    """The earliest usable and the latest of the judged downloads of each key."""
    earliest = F.struct("fetched_at", "attempt", "payload")
    latest_first = F.struct((-F.unix_micros("fetched_at")).alias("t"), (-F.col("attempt")).alias("a"), "payload")
    return v.groupBy("request_key").agg(
        F.min_by(_pick("fetched"), F.when(F.col("usable"), earliest)).alias("first_usable"),
        F.min_by(_pick("fetched"), latest_first).alias("latest"))


def choose(stored: DataFrame, fetched: DataFrame, how: str = "full") -> DataFrame:
    """Join the two sides by key and keep the winning response of each key."""
    joined = stored.join(fetched, "request_key", how)
    chosen = F.coalesce(*[F.col(c).cast(PICK) for c in ("stored_usable", "first_usable", "latest", "stored_any")])
    return joined.select("request_key", number_of("request_key").alias("issue_no"),
                         chosen["payload"].alias("payload"), chosen["source"].alias("source"),
                         chosen["usable"].alias("usable"))


def snapshot_merge(stored: DataFrame, fetched: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """One response per requested key: request_key, issue_no, payload, source, usable."""
    return choose(stored_side(stored, cfg), fetched_side(fetched, cfg))


def snapshot_history(stored: DataFrame, fetched: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which response the merged snapshot held for each key during which period.

    Returns ``request_key, seq, issue_no, valid_from, valid_to, source, usable,
    payload``.  ``valid_from`` is null for what held before the first download,
    and ``valid_to`` for what still holds.  A key's usable stored response holds
    for good; otherwise every download replaces the one before it, until a
    usable one settles the key.
    """
    at = judged_downloads(fetched, cfg).groupBy("request_key", "fetched_at").agg(
        F.min_by(_pick("fetched"), F.when(F.col("usable"), F.struct("attempt", "payload"))).alias("first_usable"),
        F.min_by(_pick("fetched"), F.struct(-F.col("attempt"), "payload")).alias("latest"))
    settled = at.groupBy("request_key").agg(F.min(F.when(F.col("first_usable").isNotNull(), F.col("fetched_at"))).alias("settled"))
    base = stored_side(stored, cfg)
    downloads = (at.join(settled, "request_key").where("settled IS NULL OR fetched_at <= settled")
                 .join(base.where("stored_usable IS NOT NULL"), "request_key", "left_anti")
                 .select("request_key", F.col("fetched_at").alias("valid_from"), F.coalesce("first_usable", "latest").cast(PICK).alias("r")))
    states = downloads.unionByName(base.select("request_key", F.lit(None).cast("timestamp").alias("valid_from"),
                                               F.col("stored_any").cast(PICK).alias("r")))
    order = Window.partitionBy("request_key").orderBy("valid_from")
    return (states.withColumn("before", F.lag("r").over(order)).where(~F.col("r").eqNullSafe(F.col("before")))
            .select("request_key", F.row_number().over(order).alias("seq"), number_of("request_key").alias("issue_no"), "valid_from",
                    F.lead("valid_from").over(order).alias("valid_to"), "r.source", "r.usable", "r.payload"))


def snapshot_at(history: DataFrame, instant) -> DataFrame:
    """The merged snapshot as it stood at ``instant``."""
    t = F.lit(instant).cast("timestamp")
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return history.where(held).select("request_key", "issue_no", "payload", "source", "usable")
