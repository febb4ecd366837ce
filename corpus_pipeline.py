"""From raw documents to training sequences: filter, deduplicate, mix and pack a corpus.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go
on; the last one returns training sequences.  Stages are written as Parquet in
between, so a stage starts from files whatever happens to the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerflow.llm import exact_dedup, jobs, mixing, near_dedup, packing, quality
from trackerflow.session import stored


def keep(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents whose decision is ``kept``.

    Rows that repeat an id become one.  Rows without an id can't be traced and are left out.
    """
    return docs.join(decisions.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = jobs.quality_weights(docs, jobs.table(spark, folder, "labels"))
    return quality.scored(docs, weights, name="_quality").where(F.col("_quality") >= jobs.ACCEPTED).select(*docs.columns)


def drop_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep(docs, exact_dedup.exact_groups(docs))


def drop_near(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each component of near-duplicates."""
    return keep(docs, near_dedup.near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix; one that the mix takes several times has as many rows."""
    mixed = mixing.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of power-of-two lengths."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("quality", accept_quality),
    ("exact duplicates", drop_equal),
    ("near duplicates", drop_near),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
