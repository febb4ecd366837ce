"""Corpus jobs: each reads its whole table from a folder and returns one row per record."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerflow.llm import embedding_dedup, exact_dedup, html_text, language_model, mixing, near_dedup, packing
from trackerflow.llm import phrase_index, private_data, quality, sharding, whitening
from trackerflow.session import new_output_dir, stored

ACCEPTED = 0.3  # lowest quality score of an accepted document


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(folds: int) -> Column:
    """The fold of a document: its id's checksum modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each document."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def quality_weights(docs: DataFrame, labels: DataFrame):
    """Weights learnt from labelled documents outside the held-out fold."""
    known = labels.select("doc_id", "quality").where("quality is not null").dropDuplicates(["doc_id"])
    return quality.fit(docs.select("doc_id", "text").where(id_remainder(5) != 0).join(known, "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, with one fold in five held out from training."""
    docs = table(spark, folder, "documents")
    scored = quality.scored(docs.select("doc_id", "text"), quality_weights(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each embedding."""
    return embedding_dedup.near_vectors(table(spark, folder, "embeddings"))


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with surrogates for personal data and secrets."""
    return private_data.replace_private_data(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each training sequence, described by its place in its document and the checksum of its ids."""
    packed = packing.pack(table(spark, folder, "documents"), tokenizer_file())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a model of the documents outside the held-out fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scores = language_model.score_texts(docs, docs.where(id_remainder(7) != 2))
    return scores.select("doc_id", (id_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    mix = mixing.mix_sources(table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, and its place there; shards hold nearly equal bytes.

    ``next_shard`` is the document's shard after one more is added: the second
    version of the slot map, which moves few documents.
    """
    path = new_output_dir(spark, "slot-map")
    placed = sharding.shard_documents(table(spark, folder, "documents"), path, shards=40)
    grown = sharding.rebalance(spark, path, shards=41).select("virtual_slot", F.col("shard").alias("next_shard"))
    return placed.join(F.broadcast(grown), "virtual_slot").select(  # one row per virtual slot
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "next_shard")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each document that stand in passages of the benchmark, and the items these belong to."""
    found = phrase_index.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened coordinates of each embedding, one row each.

    Embeddings are whitened as integers in steps of 1/1024, so that their sums
    and each row's ``deviation`` from the mean are exact.  A deviation beyond
    64 bits is null.
    """
    usable = whitening.usable_vectors(table(spark, folder, "embeddings"))
    whole = usable.withColumn("whole", F.transform("vector", lambda c: F.floor(c * 1024).cast("long") + 100_000))
    model = whitening.fit(whole.select(F.col("whole").alias("vector")))
    points = stored(whitening.whitened(whole.withColumn("vector", F.col("whole")), model), "whitened")
    error = whitening.identity_error(points, model.n, len(model.variances))
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<long>")
    apart = F.zip_with("whole", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("long")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    share = F.array(*[F.lit(float(v / model.trace)) for v in model.variances]).cast("array<double>")
    return (points.select("vec_id", deviation.alias("deviation"), F.posexplode("vector").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
