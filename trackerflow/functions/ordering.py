"""Distributed running totals, row numbers and last known values in a total order.

A window without partitions moves every row into one task.  Here the rows are
range-partitioned on the order keys and written once together with the number
of their partition; sums per partition (one small row each) then give every
partition its starting point.  Both uses read the written table: planned twice,
the range partitioning could draw other bounds each time.  The order keys must
be unique for a repeatable result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerflow.session import stored

_PART, _VALUE, _OFFSET = "_range_part", "_range_value", "_range_offset"


def running_total(df: DataFrame, order_cols: list, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one."""
    ranged = (df.withColumn(_VALUE, value).repartitionByRange(*order_cols)
              .withColumn(_PART, F.spark_partition_id()))
    ranged = stored(ranged, "ranged")
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = (ranged.groupBy(_PART).agg(F.sum(_VALUE).alias("_sum"))
               .select(_PART, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias(_OFFSET)))
    inside = Window.partitionBy(_PART).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn(_VALUE, F.sum(_VALUE).over(inside)).join(F.broadcast(offsets), _PART)
            .withColumn(name, F.col(_OFFSET) + F.col(_VALUE)).drop(_PART, _VALUE, _OFFSET))


def number_rows(df: DataFrame, order_cols: list, name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the order of ``order_cols``."""
    return running_total(df, order_cols, F.lit(1).cast("bigint"), name)


def carried_forward(df: DataFrame, order_col: str, values: dict[str, Column]) -> DataFrame:
    """Add, under each name in ``values``, the last value that isn't null among all rows before this one."""
    ranged = df.select("*", *[v.alias(f"_{name}") for name, v in values.items()]).repartitionByRange(order_col)
    ranged = stored(ranged.withColumn(_PART, F.spark_partition_id()), "ranged")
    inside = Window.partitionBy(_PART).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    ends = ranged.groupBy(_PART).agg(*[F.max_by(f"_{n}", F.when(F.col(f"_{n}").isNotNull(), F.col(order_col))).alias(f"_{n}") for n in values])
    ends = ends.select(_PART, *[F.last(f"_{n}", True).over(across).alias(f"_{n}_before") for n in values])
    seen = ranged.select("*", *[F.last(f"_{n}", True).over(inside).alias(n) for n in values]).join(F.broadcast(ends), _PART)
    return seen.select(*df.columns, *[F.coalesce(n, f"_{n}_before").alias(n) for n in values])
