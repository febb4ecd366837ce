"""Recorded pages of the target tracker's milestone listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerflow.functions.columns import parse_json


def _member(name: str, typ: str) -> F.Column:
    return F.expr(f"try_variant_get(m, '$.{name}', '{typ}')")


def milestone_scan(pages: DataFrame) -> DataFrame:
    """One row per listed milestone: page, pos and its members; a page that isn't one JSON array has none."""
    items = F.expr("try_variant_get(v, '$', 'array<variant>')")
    return (parse_json(pages, "payload", "v").select("page", F.posexplode(items).alias("pos", "m"))
            .select("page", "pos", _member("number", "int").alias("number"),
                    _member("title", "string").alias("title"), _member("state", "string").alias("state"),
                    _member("description", "string").alias("description"),
                    *[F.try_to_timestamp(_member(c, "string")).alias(c)
                      for c in ("created_at", "updated_at", "closed_at", "due_on")]))
