"""Access to the input tables of one migration, stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "issue_snapshot", "fetch_log", "refetch_log", "side_responses", "user_map", "team_members",
    "milestone_titles", "milestone_pages", "import_log",
)


class Inputs:
    """Lazily opened input tables of a folder holding ``<name>.parquet`` files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
