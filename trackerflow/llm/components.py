"""Connected components of links: union-find inside tasks, star contraction across them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerflow.session import stored


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]`` for all ``i``; ``labels[x]`` is the smallest member of x's set."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` of every id in ``links`` (``a, b``); the component's id is its smallest member.

    Every round hangs each neighbourhood under its smallest member, first from
    the larger neighbours' side and then from the smaller ones', until each
    member hangs under one root; rounds grow with the logarithm of the longest chain.  Each round
    is written to the shared folder.  A member with very many links is
    aggregated before it is shuffled.
    """
    edges = _distinct(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = _distinct(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        edges = stored(_distinct(wide.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                                 .unionByName(least.withColumnRenamed("m", "v"))), "links")
        ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("up")).unionByName(edges.select(F.col("v").alias("id"), F.lit(0).alias("up")))
        parents = ends.groupBy("id").agg(F.sum("up").alias("parents"), F.min("up").alias("least"))
        if parents.where("parents > 1 or parents > least").isEmpty():  # no one has two parents, or is a parent with one
            break
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("u <> v").distinct()
