"""Mixing sources to target weights by exact word budgets.

Every source gets a budget of words from its weight.  Its documents are put in
a random but repeatable order by a keyed hash of their ids, running totals of
words are taken over that order, and the source is cut exactly where its budget
ends.  A budget beyond the source's own words repeats whole passes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerflow.functions.ordering import number_rows, running_total
from trackerflow.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of runs of characters outside ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` with ``weight``: the given weights dealt in turn over the sources by code point, null last."""
    order = [F.col("source").isNull().cast("int").alias("_last"), F.col("source")]
    ranked = number_rows(sources.select("*", order[0]), ["_last", "source"], "_rank")
    turn = F.pmod(F.col("_rank") - 1, F.lit(len(weights))).cast("int")
    return ranked.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn]).drop("_rank", "_last")


def budgets(sources: DataFrame, max_epochs: float = 3) -> DataFrame:
    """``sources`` (``source, source_size, weight``) with ``target``, the words each one is to give.

    The targets share the total of all sizes by weight.  A target stops at
    ``max_epochs`` times its source's size; what is cut goes to the others by
    weight, until no target is above.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    share = None  # words per unit of weight
    while True:
        full = F.lit(False) if share is None else F.col("weight") * F.lit(share) >= limit
        total, taken, weight, n_full = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))),
            F.count(F.when(full, 1))).first()
        if not weight:  # no source, or each one at its limit
            break
        after = (total - (taken or 0.0)) / weight
        if share is not None and n_full == known:
            break
        share, known = after, n_full
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(share or 0.0), limit))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (1, 2, 3), max_epochs: float = 3, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken, epochs, part``:
    the mix holds ``epochs`` whole copies of the document and the first
    ``part`` words of one more (``taken = epochs * size + part``).  At most one
    document of a source is cut.  A null source is a source of its own; a null
    or empty text has size 0 and is never taken.  Rows that repeat an id are
    taken independently.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    key = F.xxhash64(F.lit(seed), "doc_id")
    last = F.col("source").isNull().cast("int")
    ordered = running_total(rows.select("*", last.alias("_last"), key.alias("_key")),
                            ["_last", "source", "_key", "doc_id", "size"], F.col("size"), "_until")
    sizes = ordered.groupBy("source").agg(F.sum("size").alias("source_size"), F.max("_until").alias("_end"))
    plan = budgets(stored(cycled_weights(sizes, weights), "mix-sources"), max_epochs)
    plan = plan.select(F.col("source").alias("_source"), "source_size", "target", "_end")
    whole = F.floor(F.try_divide("target", "source_size"))
    rest = F.floor(F.col("target")) - whole * F.col("source_size")
    before = F.col("_until") - F.col("size") - (F.col("_end") - F.col("source_size"))
    taken_once = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - before))
    return (ordered.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_whole", F.coalesce(whole, F.lit(0))).withColumn("_rest", F.coalesce(rest, F.lit(0)))
            .withColumn("_once", taken_once)
            .withColumn("epochs", F.col("_whole") + ((F.col("_once") == F.col("size")) & (F.col("size") > 0)).cast("int"))
            .withColumn("part", F.when(F.col("_once") < F.col("size"), F.col("_once")).otherwise(0))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("part")).cast("bigint").alias("taken"),
                    F.when(F.col("size") > 0, F.col("epochs")).otherwise(0).cast("int").alias("epochs"),
                    F.col("part").cast("bigint").alias("part")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The documents of the mix with all their columns; a document taken n times has n rows.

    The one document of a source that the budget cuts keeps its first words.
    Rows that repeat an id share one decision.  Documents that the mix doesn't
    take have no row.
    """
    taken = (mix_sources(docs, id_col, text_col, source_col, **options)
             .groupBy(F.col("doc_id").alias("_id")).agg(F.max("epochs").alias("_epochs"), F.max("part").alias("_part")))
    copies = F.col("_epochs") + (F.col("_part") > 0).cast("int")
    first_words = F.array_join(F.slice(F.regexp_extract_all(text_col, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)),
                                       1, F.col("_part").cast("int")), "")
    return (docs.join(taken, F.col(id_col).eqNullSafe(F.col("_id"))).where(copies > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
            .withColumn(text_col, F.when(F.col("_copy") > F.col("_epochs"), first_words).otherwise(F.col(text_col)))
            .select(*docs.columns))
