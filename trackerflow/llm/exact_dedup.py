"""Exact deduplication of texts, safe when one text makes up much of the corpus.

Texts are equal when they are identical after all ASCII white space is deleted.
Groups are combined in three steps that all compare the digest and the whole
content: inside each map task, then per salt, then over the salts.  A text with
any number of copies sends at most one row per map task and salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row.  Of equal texts the row with the most code points stays, then
    the one with the smallest integer id; a null id comes last.  A null text
    counts as empty, and empty texts equal each other.  Rows that repeat an id
    count one by one in ``group_size``.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("size"),
                        F.translate(text, SPACE, "").alias("content"))
            .withColumn("text_sha256", F.sha2("content", 256)))
    best = F.max(F.struct("size", (-F.col("doc_id")).alias("order"))).alias("best")
    salted = (rows.groupBy("text_sha256", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(best, F.count(F.lit(1)).alias("n")))
    groups = (salted.groupBy("text_sha256", "content").agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
              .select("text_sha256", (-F.col("best.order")).alias("keep_id"), "group_size"))
    return (rows.select("doc_id", "text_sha256").join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))
