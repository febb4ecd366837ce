"""Label rules: recode issue fields into candidate labels, rewrite synonyms once,
keep the allowed ones, and count them.

All recoding is per row with literal maps and higher-order functions, so the
only shuffle is the final count by label.  Order and repeats survive, which
is why the allow-list is applied with ``filter`` and not ``array_intersect``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerflow.config import DEFAULT_CONFIG, MigrationConfig
from trackerflow.functions.columns import lookup, lookup_or_keep
from trackerflow.functions.ordering import number_rows

SOURCES = ("type", "priority", "resolution", "component", "fix_version", "label", "environment")


def _opt(c: Column) -> Column:
    return F.when(c.isNotNull(), F.array(c)).otherwise(F.array().cast("array<string>"))


def field_labels(cfg: MigrationConfig = DEFAULT_CONFIG) -> dict:
    return {
        "type_label": lookup(cfg.type_labels, F.col("issue_type")),
        "priority_label": lookup(cfg.priority_labels, F.col("priority")),
        "resolution_label": lookup(cfg.resolution_labels, F.col("resolution")),
    }


def component_labels(cfg: MigrationConfig = DEFAULT_CONFIG) -> Column:
    return F.array_compact(F.transform("components", lambda c: lookup(cfg.component_labels, c)))


def fix_version_labels(cfg: MigrationConfig = DEFAULT_CONFIG) -> Column:
    return F.array_compact(F.transform("fix_versions", lambda v: lookup(cfg.fix_version_labels, v["name"])))


def text_candidates() -> Column:
    env = F.coalesce(F.split(F.col("environment"), " ", -1), F.array().cast("array<string>"))
    return F.concat(F.coalesce("labels", F.array().cast("array<string>")), env)


def tagged_candidates(cfg: MigrationConfig = DEFAULT_CONFIG) -> Column:
    """All raw candidates of an issue in rule order, each tagged with its source."""
    f = field_labels(cfg)

    def tag(arr: Column, src: str) -> Column:
        return F.transform(arr, lambda x: F.struct(x.alias("candidate"), F.lit(src).alias("source")))

    env = F.coalesce(F.split(F.col("environment"), " ", -1), F.array().cast("array<string>"))
    return F.concat(
        tag(_opt(f["type_label"]), "type"), tag(_opt(f["priority_label"]), "priority"),
        tag(_opt(f["resolution_label"]), "resolution"), tag(component_labels(cfg), "component"),
        tag(fix_version_labels(cfg), "fix_version"),
        tag(F.coalesce("labels", F.array().cast("array<string>")), "label"), tag(env, "environment"))


def final_labels(cfg: MigrationConfig = DEFAULT_CONFIG) -> Column:
    """Candidates rewritten once, then filtered to the allow-list; order and repeats kept."""
    allowed = F.array(*[F.lit(x) for x in cfg.allowed_labels])
    rewritten = F.transform(tagged_candidates(cfg), lambda t: lookup_or_keep(cfg.label_rewrites, t["candidate"]))
    return F.filter(rewritten, lambda x: F.array_contains(allowed, x))


def labels_from_fields(decoded: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    f = field_labels(cfg)
    return decoded.select("issue_no", *[c.alias(n) for n, c in f.items()]).withColumn(
        "labels", F.array_compact(F.array("type_label", "priority_label", "resolution_label")))


def labels_from_lists(decoded: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    return decoded.select("issue_no", component_labels(cfg).alias("component_labels"),
                          fix_version_labels(cfg).alias("fix_version_labels"))


def labels_from_text(decoded: DataFrame) -> DataFrame:
    return decoded.select("issue_no", text_candidates().alias("candidates"))


def issue_labels(decoded: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    return decoded.select("issue_no", final_labels(cfg).alias("labels"))


def label_frequency(labels: DataFrame) -> DataFrame:
    """Issues per label (a repeat within one issue counts once), ranked most frequent first."""
    counts = (labels.select("issue_no", F.explode(F.array_distinct("labels")).alias("label"))
              .groupBy("label").agg(F.count(F.lit(1)).alias("n_issues")))
    ranked = number_rows(counts, [F.col("n_issues").desc(), F.col("label")], "rank")
    return ranked.select("label", "n_issues", F.col("rank").cast("int").alias("rank"))


def label_census_by_year(decoded: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Issues per label and UTC year of creation; a repeat within one issue counts once."""
    return (decoded.select(F.year("created").alias("year"), F.explode(F.array_distinct(final_labels(cfg))).alias("label"))
            .groupBy("label", "year").agg(F.count(F.lit(1)).alias("n_issues")))


def label_drops(decoded: DataFrame, cfg: MigrationConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rewritten candidates that the allow-list removes, per (candidate, source)."""
    allowed = F.array(*[F.lit(x) for x in cfg.allowed_labels])
    return (decoded.select("issue_no", F.explode(tagged_candidates(cfg)).alias("t"))
            .select("issue_no", lookup_or_keep(cfg.label_rewrites, F.col("t.candidate")).alias("candidate"),
                    F.col("t.source").alias("source"))
            .where(~F.array_contains(allowed, F.col("candidate")))
            .groupBy("candidate", "source")
            .agg(F.count(F.lit(1)).alias("n_occurrences"), F.count_distinct("issue_no").alias("n_issues")))
