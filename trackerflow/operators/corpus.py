"""The body corpus (comment bodies and descriptions) and its Markdown conversion.

Normalisation is one JVM-side ``regexp_replace`` (Java regex semantics, which
the rule is defined in).  The conversion itself is the per-row scan of
:mod:`trackerflow.functions.markup`, run in one Arrow-batched pandas UDF with
no shuffle around it.  Mentions need the target login of each mentioned name:
only bodies that contain ``[~`` are joined with their own small name -> login
map, so the bulk of the corpus is never shuffled for it.
"""

from __future__ import annotations

import hashlib
import inspect

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

from trackerflow.config import DEFAULT_CONFIG, MigrationConfig
from trackerflow.functions import markup
from trackerflow.functions.markup import MarkupConverter
from trackerflow.functions.ordering import number_rows
from trackerflow.operators.ingest import WASTEBASKET
from trackerflow.session import path_exists, stored

KEY = ["issue_no", "kind", "pos"]
# A line holding only '{{' or '}}' (with surrounding blank space) is meant as a code fence.
LONE_BRACES = r"(?m)^\s*(\{\{|\}\})\s*$"
# Names that may be mentioned as [~name]: everything up to white space or ']'.
MENTION_NAME = r"\[~[\p{javaWhitespace}&&[^\n]]*([^\p{javaWhitespace}\]]+)"
# A mention as counted by the audit: '[~', spaces or tabs, a name, spaces or tabs, ']'.
MENTION = r"\[~[ \t]*([^ \t\n\x0B\f\r\]]+)[ \t]*\]"


def body_corpus(decoded: DataFrame, valid: DataFrame) -> DataFrame:
    """All bodies to convert: every comment, then every description; tombstones give ':wastebasket:'.

    ``valid`` is the classified snapshot (for tombstones); ``decoded`` the decoded issues.
    """
    comments = decoded.select("issue_no", F.lit("comment").alias("kind"),
                              F.posexplode("comments").alias("pos", "c")).select(*KEY, F.col("c.body").alias("body"))
    live = decoded.select(
        "issue_no", F.lit("description").alias("kind"), F.lit(0).alias("pos"),
        F.when(F.col("description_state") == "absent", F.lit(WASTEBASKET))
        .otherwise(F.col("description")).alias("body")).where(F.col("body").isNotNull())
    tombstones = valid.where(F.col("state") == "deleted").select(
        "issue_no", F.lit("description").alias("kind"), F.lit(0).alias("pos"), F.lit(WASTEBASKET).alias("body"))
    return comments.unionByName(live).unionByName(tombstones)


def normalized(body) -> F.Column:
    """Body ending in a newline, with lone '{{' / '}}' lines turned into '{code}'."""
    b = F.col(body) if isinstance(body, str) else body
    ended = F.when(b.endswith("\n"), b).otherwise(F.concat(b, F.lit("\n")))
    return F.regexp_replace(ended, LONE_BRACES, "{code}")


def corpus_normalize(corpus: DataFrame) -> DataFrame:
    return corpus.select(*KEY, normalized("body").alias("normalized"))


def markdown_udf(cfg: MigrationConfig = DEFAULT_CONFIG):
    """Arrow-batched conversion of (normalised text, name -> login map) to Markdown or null.

    The converter module travels with the function (pickled by value), so the
    Python workers need no installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(markup)
    key_prefix, browse, language = cfg.key_prefix, cfg.browse_url, cfg.default_code_language

    @pandas_udf("string")
    def to_markdown(texts: pd.Series, logins: pd.Series) -> pd.Series:
        conv = MarkupConverter(key_prefix, browse, language)
        out = [conv.convert(t, dict(m) if m is not None else None) for t, m in zip(texts, logins)]
        return pd.Series(out, dtype=object)

    # one evaluation per row even when a filter reads the result
    return to_markdown.asNondeterministic()


def mention_logins(bodies: DataFrame, user_map: DataFrame, key: list) -> DataFrame:
    """Per body (by ``key``) that mentions mapped users: map of mentioned name -> login."""
    names = bodies.select(*key, F.explode(F.array_distinct(
        F.regexp_extract_all("body", F.lit(MENTION_NAME), 1))).alias("name"))
    return (names.join(user_map.select("name", "login"), "name")
            .groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("name", "login"))).alias("logins")))


def with_logins(bodies: DataFrame, user_map: DataFrame, key: list) -> DataFrame:
    """Add ``logins``, the map of mentioned names; only bodies that mention someone are joined."""
    empty = F.lit(None).cast("map<string,string>")
    mentioning = bodies.where(F.col("body").contains("[~"))
    plain = bodies.where(~F.col("body").contains("[~") | F.col("body").isNull()).withColumn("logins", empty)
    return plain.unionByName(mentioning.join(mention_logins(mentioning, user_map, key), key, "left"))


def with_markdown(bodies: DataFrame, user_map: DataFrame, key: list,
                  cfg: MigrationConfig = DEFAULT_CONFIG, out: str = "markdown") -> DataFrame:
    """Add the Markdown of ``body``; a body that does not convert is kept as it was."""
    convert = markdown_udf(cfg)
    return with_logins(bodies, user_map, key).withColumn(
        out, F.coalesce(convert(normalized("body"), F.col("logins")), F.col("body"))).drop("logins")


def corpus_to_markdown(corpus: DataFrame, user_map: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    return with_markdown(corpus, user_map, KEY, cfg).select(*KEY, "body", "markdown")


def stored_conversions(corpus: DataFrame, user_map: DataFrame, path: str, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Like :func:`corpus_to_markdown`, but converts only texts that the table at ``path`` lacks, and adds them to it.

    The table holds one row per content digest.  The digest covers the text,
    the logins of the people it mentions, the settings and the code of the
    conversion, so a change to any of them converts anew.
    """
    spark = corpus.sparkSession
    converter = hashlib.sha256(inspect.getsource(markup).encode()).hexdigest()
    settings = "\x1f".join([converter, cfg.key_prefix, cfg.browse_url, cfg.default_code_language])
    logins = F.to_json(F.array_sort(F.map_entries("logins")))
    digest = F.sha2(F.concat_ws("\x1f", F.lit(settings), F.coalesce(logins, F.lit("")), "body"), 256)
    marked = stored(with_logins(corpus, user_map, KEY).withColumn("digest", digest), "bodies")
    new = marked.select("digest", "body", "logins")
    if path_exists(spark, path):
        new = new.join(spark.read.parquet(path).select("digest"), "digest", "left_anti")
    (new.dropDuplicates(["digest"]).select("digest", markdown_udf(cfg)(normalized("body"), F.col("logins")).alias("markdown"))
     .write.mode("append").parquet(path))
    known = spark.read.parquet(path).dropDuplicates(["digest"])  # two jobs may have added the same text
    return marked.join(known, "digest").select(*KEY, "body", F.coalesce("markdown", "body").alias("markdown"))


def conversion_audit(converted: DataFrame) -> DataFrame:
    """Bodies whose Markdown differs from the original, numbered comments first then descriptions.

    The pairs are written before they are numbered, so each body is converted once.
    """
    changed = stored(converted.where(F.col("markdown") != F.col("body")).withColumn(
        "_k", (F.col("kind") == "description").cast("int")), "changed")
    seq = number_rows(changed, ["_k", "issue_no", "pos"], "seq")
    return seq.select("seq", *KEY, F.col("body").alias("original"), "markdown")


def mention_audit(corpus: DataFrame, user_map: DataFrame) -> DataFrame:
    """Every [~name] mention with counts and whether the name has a target login."""
    occ = corpus.select(*KEY, F.explode(F.regexp_extract_all("body", F.lit(MENTION), 1)).alias("name"))
    per_body = occ.groupBy("name", *KEY).agg(F.count(F.lit(1)).alias("n"))
    counts = per_body.groupBy("name").agg(F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_bodies"))
    return (counts.join(user_map.select("name", "login"), "name", "left")
            .select("name", "n_mentions", "n_bodies", F.col("login").isNotNull().alias("mapped"), "login"))


def dangling_refs(corpus: DataFrame, edges: DataFrame, gaps: DataFrame,
                  cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """References to numbers that will not exist as live issues after import."""
    prefix = cfg.key_prefix.replace("\\", "\\\\")
    pattern = r"(?<![\p{L}\p{Nd}])\Q" + prefix + r"\E([0-9]+)"
    body_refs = corpus.select("issue_no", F.lit("body").alias("origin"),
                              F.explode(F.regexp_extract_all("body", F.lit(pattern), 1)).alias("digits"))
    link_refs = edges.where(F.col("target_key").rlike(r"^\Q" + prefix + r"\E[0-9]+$")).select(
        "issue_no", F.lit("link").alias("origin"),
        F.substring("target_key", len(cfg.key_prefix) + 1, 1 << 30).alias("digits"))
    refs = body_refs.unionByName(link_refs).select(
        "issue_no", "origin", F.col("digits").try_cast("bigint").alias("target_no")).where("target_no IS NOT NULL")
    per_issue = refs.groupBy("target_no", "origin", "issue_no").agg(F.count(F.lit(1)).alias("n"))
    counts = per_issue.groupBy("target_no", "origin").agg(F.sum("n").alias("n_refs"),
                                                          F.count(F.lit(1)).alias("n_issues"))
    status = gaps.select(F.col("issue_no").alias("target_no"), F.col("status"))
    return (counts.join(status, "target_no", "left")
            .where(F.col("status").isNull() | (F.col("status") != "live"))
            .select("target_no", "origin", F.coalesce("status", F.lit("out_of_range")).alias("target_status"),
                    "n_refs", "n_issues"))


def body_length_quantiles(corpus: DataFrame) -> DataFrame:
    """Per kind: exact count and maximum, and approximate 50/90/99th length percentiles."""
    length = F.char_length("body").cast("bigint")
    return (corpus.groupBy("kind")
            .agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("max_len"),
                 F.percentile_approx(length, [0.5, 0.9, 0.99], 10000).alias("q"))
            .select("kind", "n", "max_len", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
