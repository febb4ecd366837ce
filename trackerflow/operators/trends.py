"""How work on issues develops: the backlog by component and month, and the time until issues are resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackerflow.functions.ordering import running_total
from trackerflow.session import stored

DAY = 86_400_000_000  # microseconds


def backlog_by_month(decoded: DataFrame) -> DataFrame:
    """Issues opened, resolved and still open per component and month; months without changes are included.

    An issue counts once under each of its components, and under null if it has
    none.  Issues are summed by month first, so what follows is as small as the
    calendar.
    """
    names = F.when(F.size("components") > 0, F.array_distinct("components")).otherwise(F.array(F.lit(None).cast("string")))
    issues = decoded.select(F.explode(names).alias("component"), "created", "resolution_date")

    def monthly(instant: str, name: str) -> DataFrame:
        counts = {n: F.lit(int(n == name)).cast("bigint").alias(n) for n in ("n_opened", "n_resolved")}
        return issues.where(F.col(instant).isNotNull()).select("component", F.trunc(instant, "month").alias("month"), *counts.values())

    changes = stored(monthly("created", "n_opened").unionByName(monthly("resolution_date", "n_resolved"))
                     .groupBy("component", "month").agg(F.sum("n_opened").alias("n_opened"), F.sum("n_resolved").alias("n_resolved")), "changes")
    last = changes.agg(F.max("month")).first()[0]
    months = F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month"))
    calendar = changes.groupBy("component").agg(F.min("month").alias("first")).select("component", F.explode(months).alias("month"))
    nothing = F.lit(0).cast("bigint")
    whole = (changes.unionByName(calendar.select("*", nothing.alias("n_opened"), nothing.alias("n_resolved")))
             .groupBy("component", "month").agg(F.sum("n_opened").alias("n_opened"), F.sum("n_resolved").alias("n_resolved")))
    so_far = Window.partitionBy("component").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return whole.withColumn("n_open", F.sum(F.col("n_opened") - F.col("n_resolved")).over(so_far))


def time_to_resolve(decoded: DataFrame) -> DataFrame:
    """Quartiles of the days until issues of a priority are resolved, by the Kaplan-Meier estimate.

    Open issues count as long as they were seen.  The estimate is a running
    product over all durations in order; it is taken as a running sum of
    logarithms, which is spread over tasks by ranges however many issues have
    one priority.
    """
    seen = decoded.agg(F.max("updated")).first()[0]
    took = F.unix_micros(F.coalesce("resolution_date", F.lit(seen).cast("timestamp"))) - F.unix_micros("created")
    spans = decoded.select("priority", took.alias("took"), F.col("resolution_date").isNotNull().cast("bigint").alias("resolved"))
    ends = spans.where("took >= 0").groupBy("priority", "took").agg(F.count(F.lit(1)).alias("n"), F.sum("resolved").alias("r"))
    counted = running_total(ends, ["priority", "took"], F.col("n"), "through")
    totals = counted.groupBy("priority").agg(F.sum("n").alias("n_issues"), F.sum("r").alias("n_resolved"), F.min(F.col("through") - F.col("n")).alias("before"))
    left = counted.join(totals, "priority").withColumn("left", F.col("n_issues") - (F.col("through") - F.col("n") - F.col("before")))
    factor = F.when(F.col("r") < F.col("left"), F.log(1 - F.col("r") / F.col("left"))).otherwise(F.lit(0.0))
    summed = running_total(left.withColumn("factor", factor), ["priority", "took"], F.col("factor"), "logs")
    start = summed.groupBy("priority").agg(F.min_by(F.col("logs") - F.col("factor"), "took").alias("start"))
    share = F.when(F.col("r") == F.col("left"), 0.0).otherwise(F.exp(F.col("logs") - F.col("start")))
    quartiles = {"p25_days": 0.75, "median_days": 0.5, "p75_days": 0.25}
    return (summed.join(start, "priority").withColumn("share", share).groupBy("priority", "n_issues", "n_resolved")
            .agg(*[(F.min(F.when((F.col("r") > 0) & (F.col("share") <= q + 1e-9), F.col("took"))) / DAY).alias(name)
                   for name, q in quartiles.items()]))
