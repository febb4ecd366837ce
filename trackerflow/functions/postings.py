"""Texts that share words, found block by block.

Both tables of a search are dealt into blocks, and each pair of blocks meets in
one task.  There the texts of one block are listed by word, and the lists of a
text's words are added up.  The pairs of texts that share a word are thus never
written down: what is shuffled are the texts, and what comes out are the results.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST = 50_000  # texts in a block
LEAST = 1_000  # texts that are worth a block of their own
SPREAD = 32  # blocks over which a search is spread before they grow


class Postings:
    """For each word of a block of texts, the places of the texts that hold it."""

    def __init__(self, texts: pa.ChunkedArray):
        lists = texts.combine_chunks()
        words = lists.flatten().dictionary_encode()
        order = np.argsort(words.indices.to_numpy(), kind="stable")
        self.size = len(lists)
        self.words = words.dictionary
        self.texts = pc.list_parent_indices(lists).to_numpy()[order]
        counts = np.bincount(words.indices.to_numpy(), minlength=len(self.words) + 1)  # the last list is that of unknown words
        self.edges = np.append(0, np.cumsum(counts))

    def look_up(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        """For each of ``texts``, which list each of its words has."""
        lists = texts.combine_chunks()
        found = pc.index_in(lists.flatten(), value_set=self.words).fill_null(len(self.words)).to_numpy()
        return np.split(found, np.cumsum(pc.list_value_length(lists).to_numpy())[:-1])

    def holding(self, word: int) -> np.ndarray:
        return self.texts[self.edges[word]:self.edges[word + 1]]

    def sums(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The weight that each text of the block shares with ``words``."""
        if not len(words):
            return np.zeros(self.size)
        places = np.concatenate([self.holding(word) for word in words])
        return np.bincount(places, np.repeat(weights, self.edges[words + 1] - self.edges[words]), minlength=self.size).astype(float)


def block_by_block(left: DataFrame, right: DataFrame, key: str, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """The rows that ``search`` returns for each block of ``left`` with each block of ``right``; both have the column ``key``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # so that workers need no installed copy of this package
    n_left, n_right = left.count(), right.count()
    rows = 1 + n_left // MOST
    columns = 1 + max(n_right // MOST, min(n_right // LEAST, SPREAD - 1))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        placed = table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).repartition(rows * columns, "row", "column")

    return (dealt(left, "row", rows, "column", columns).groupBy("row", "column")
            .cogroup(dealt(right, "column", columns, "row", rows).groupBy("row", "column")).applyInArrow(search, schema))
