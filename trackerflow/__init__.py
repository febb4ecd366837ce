"""trackerflow: issue-tracker migration and audit jobs on Spark DataFrames.

The package turns recorded source-tracker responses (one JSON document per
issue number) into normalised tables, audit reports and ordered import
payloads for a target tracker.  Every operator is a DataFrame -> DataFrame
transformation; network calls stay outside and are represented by the tables
that record their responses.
"""

from trackerflow.config import MigrationConfig, DEFAULT_CONFIG

__all__ = ["MigrationConfig", "DEFAULT_CONFIG"]
