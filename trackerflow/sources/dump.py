"""Directories of per-issue response files (``<request key>.json``).

Zero-byte files mean a confirmed deletion, and Spark's file sources skip empty
files, so the directory is read through Hadoop's reader of whole files.  It
packs files into splits by their bytes, and the texts go from there to the
DataFrame without passing through Python.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackerflow.operators.snapshot import number_of
from trackerflow.session import file_system, is_folder

OPENING = 16 << 10  # bytes that opening a file counts as


def split_count(spark: SparkSession, folder: str, split_bytes: int) -> int:
    """How many splits of about ``split_bytes`` a folder of files makes."""
    system, path = file_system(spark, folder)
    found = system.getContentSummary(path)
    return max(1, math.ceil((found.getLength() + OPENING * found.getFileCount()) / split_bytes))


def dump_scan(spark: SparkSession, folder: str, split_bytes: int = 64 << 20) -> DataFrame:
    """One row per ``*.json`` file: request_key (file name), issue_no and the full UTF-8 text.

    Tasks read about ``split_bytes`` each, so their number grows with the dump.
    A folder without such files gives no rows, and a missing folder is an error.
    """
    if not is_folder(spark, folder):
        raise FileNotFoundError(folder)
    pattern = folder.rstrip("/") + "/*.json"
    system, path = file_system(spark, pattern)
    if not len(system.globStatus(path)):
        return spark.createDataFrame([], "request_key string, issue_no bigint, payload string")
    jvm = spark._jvm
    files = spark.sparkContext._jsc.wholeTextFiles(pattern, split_count(spark, folder, split_bytes))
    text = jvm.org.apache.spark.sql.Encoders.STRING()
    pairs = spark._jsparkSession.createDataset(files.rdd(), jvm.org.apache.spark.sql.Encoders.tuple(text, text))
    key = F.regexp_extract("_1", r"([^/]+)\.json$", 1)
    return DataFrame(pairs.toDF(), spark).select(key.alias("request_key"), number_of(key).alias("issue_no"), F.col("_2").alias("payload"))
