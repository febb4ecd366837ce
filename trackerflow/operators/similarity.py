"""Issues and people that resemble one another: likely originals of duplicates, likely logins of users.

Both searches are exact.  Every word or piece of a text has a list of the texts
that hold it, and the lists are added up block by block.  The commonest words
have the longest lists and say least, so they are left for last, and looked up
only where the ones before them haven't decided the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackerflow.functions.postings import Postings, block_by_block
from trackerflow.operators.ingest import NO_SUMMARY
from trackerflow.session import stored

COMMON = 1000  # issues with a word from which on it is looked up only where it can change the result
ROUNDING = 1e-8  # keeps bounds from excluding what rounding would let in


def issue_words(decoded: DataFrame) -> DataFrame:
    """``issue_no, word``: the distinct runs of letters and digits in an issue's summary and description."""
    text = F.lower(F.concat_ws(" ", F.when(F.col("summary") != NO_SUMMARY, F.col("summary")), "description"))
    return decoded.select("issue_no", F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))).alias("word"))


def duplicate_candidates(decoded: DataFrame, edges: DataFrame, k: int = 5, common: int = COMMON) -> DataFrame:
    """The ``k`` most similar issues for each issue that was closed as a duplicate without naming its original.

    Returns ``issue_no, rank, original_no, score``.  The score is the cosine of
    the issues' words, weighted by rarity.
    """
    n_issues = decoded.count()
    words = stored(issue_words(decoded), "words")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weight = F.pow(F.log(F.lit(float(n_issues)) / F.col("n")), F.lit(2))
    issues = stored(words.join(counts, "word").withColumn("weight", weight).groupBy("issue_no")
                    .agg(F.sort_array(F.collect_list(F.struct("weight", "word")), asc=False).alias("w"), F.sqrt(F.sum("weight")).alias("length"))
                    .select("issue_no", "length", F.col("w.word").alias("words"), F.col("w.weight").alias("weights")).where("length > 0"), "issues")
    named = edges.where(F.col("kind") == "Duplicate").select("issue_no")
    asking = decoded.where(F.col("resolution") == "Duplicate").select("issue_no").join(named, "issue_no", "left_anti")
    asked = stored(issues.join(asking, "issue_no", "left_semi"), "asked")
    lightest = math.log(max(n_issues, 1) / common) ** 2 if 0 < common < n_issues else math.inf if common < n_issues else 0.0
    found = block_by_block(asked, issues.drop("weights"), "issue_no", _closest(k, lightest), "issue_no long, original_no long, score double")
    best = Window.partitionBy("issue_no").orderBy(F.desc("score"), "original_no")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("issue_no", "rank", "original_no", "score")


def _closest(k: int, lightest: float):
    """The function that finds the ``k`` best issues of a block for each asking issue.

    Words of at least the weight ``lightest`` are looked up first.  Their k-th
    best score is a bound: issues that share only an issue's commonest words
    can't reach it as long as these weigh too little together.
    """

    def least_of_best(scores: np.ndarray) -> float:
        return np.partition(scores, -k)[-k] if len(scores) >= k else 0.0

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and block.num_rows:
            lists, numbers, lengths = Postings(block["words"]), block["issue_no"].to_numpy(), block["length"].to_numpy()
            for row, words in enumerate(lists.look_up(asked["words"])):
                issue, own = asked["issue_no"][row].as_py(), asked["length"][row].as_py()
                weights = asked["weights"][row].values.to_numpy()
                scale = np.where(numbers == issue, 0.0, 1 / (own * lengths))
                often = weights < lightest
                shared = lists.sums(words[~often], weights[~often])
                bound = least_of_best(shared * scale) - ROUNDING
                rest = np.sqrt(np.cumsum(weights[::-1])[::-1]) / own  # the most that a word and all lighter ones can add
                idle = often & (rest < bound)
                shared += lists.sums(words[often & ~idle], weights[often & ~idle])
                near = np.flatnonzero(shared * scale + rest[idle].max(initial=0.0) >= bound)
                for word, weight in zip(words[idle], weights[idle]):
                    shared[near] += weight * np.isin(near, lists.holding(word), assume_unique=True)
                scores = np.round(shared[near] * scale[near], 9)
                best = np.flatnonzero((scores >= least_of_best(scores)) & (scores > 0))
                best = best[np.lexsort((numbers[near[best]], -scores[best]))[:k]]
                found.append((np.full(len(best), issue), numbers[near[best]], scores[best]))
        return pa.table(dict(zip(("issue_no", "original_no", "score"), map(np.concatenate, zip(*found)))))

    return search


def letters_of(text: Column) -> Column:
    """``text`` in lower case without anything but letters and digits."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", "")


def pieces_of(letters: Column) -> Column:
    """The distinct pairs of neighbouring characters."""
    pairs = F.transform(F.sequence(F.lit(1), F.length(letters) - 1), lambda k: F.substring(letters, k, F.lit(2)))
    return F.when(F.length(letters) > 1, F.array_distinct(pairs)).otherwise(F.array().cast("array<string>"))


def similar_texts(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """``left, right, similarity`` of all texts of the two tables (``letters``) that share ``least`` of their pieces."""

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and block.num_rows:
            lists, sizes = Postings(block["pieces"]), pc.list_value_length(block["pieces"]).to_numpy()
            for row, pieces in enumerate(lists.look_up(asked["pieces"])):
                shared = lists.sums(pieces, np.ones(len(pieces)))
                similarity = shared / (len(pieces) + sizes - shared)
                near = np.flatnonzero(similarity >= least)
                found.append((np.full(len(near), row), near, similarity[near]))
        rows, near, similarity = map(np.concatenate, zip(*found))
        return pa.table({"left": asked["letters"].take(pa.array(rows)), "right": block["letters"].take(pa.array(near)), "similarity": similarity})

    def side(table: DataFrame) -> DataFrame:
        return table.select("letters").distinct().withColumn("pieces", pieces_of(F.col("letters"))).where(F.size("pieces") > 0)

    return block_by_block(side(left), side(right), "letters", search, "left string, right string, similarity double")


def login_suggestions(identity: DataFrame, logins: DataFrame, least: float = 0.5) -> DataFrame:
    """Target logins that resemble the name or the display name of a user without one, most similar first."""
    unmapped = identity.where("login IS NULL").select("self", "name", "display_name")
    texts = unmapped.select("self", "name", F.explode(F.array(F.substring_index("name", "@", 1), "display_name")).alias("text"))
    texts = texts.select("self", "name", letters_of(F.col("text")).alias("letters")).where("letters IS NOT NULL")
    known = logins.select("login").distinct().withColumn("letters", letters_of(F.col("login")))
    similar = similar_texts(texts.select("letters"), known.select("letters"), least)
    order = Window.partitionBy("self").orderBy(F.desc("similarity"), "login")
    return (texts.withColumnRenamed("letters", "left").join(similar, "left").join(known.withColumnRenamed("letters", "right"), "right")
            .groupBy("self", "login").agg(F.first("name").alias("name"), F.max("similarity").alias("similarity"))
            .withColumn("rank", F.row_number().over(order)))
