"""Quality scores from hashed word n-grams and logistic regression.

A text's features are its words, its pairs of neighbouring words, and the pairs
of their shapes: which kinds of characters a word holds, how it ends, and
whether it repeats the word before it.  All are hashed into one sparse vector
of relative frequencies.  The weights are trained with follow-the-regularised-
leader updates, and a score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerflow.llm.words import mix, multipliers, sequence_hashes, small_batches, split_words

BITS = 18  # features are hashed into 2^BITS weights; one more weight is the bias
BATCH_BYTES = 1 << 20  # text whose features are held at a time
_KINDS = np.full(256, 32, dtype=np.uint8)  # bytes of other scripts
_KINDS[:128] = 16  # symbols
_KINDS[ord("a"):ord("z") + 1] = 1
_KINDS[ord("A"):ord("Z") + 1] = 2
_KINDS[ord("0"):ord("9") + 1] = 4
_KINDS[[ord(c) for c in ".,;:'\"!?()-"]] = 8


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight index and value of every feature occurrence, and the text that it belongs to, in order of the texts."""
    words = split_words(texts)
    if not len(words.hashes):
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    text = words.text_of
    kinds = np.bitwise_or.reduceat(_KINDS[words.data], words.start).astype(np.uint64)
    shape = kinds << np.uint64(8) | words.data[words.end - 1]
    shape[1:][words.hashes[1:] == words.hashes[:-1]] |= np.uint64(1 << 16)
    together = text[1:] == text[:-1]
    views = [(words.hashes, text), (sequence_hashes(words.hashes, 2)[together], text[1:][together]),
             (sequence_hashes(mix(shape), 2)[together], text[1:][together])]
    index = np.concatenate([mix(h + salt) >> np.uint64(64 - BITS) for (h, _), salt in zip(views, multipliers(np.arange(3)))])
    owner = np.concatenate([t for _, t in views])
    value = np.concatenate([1 / np.bincount(t, minlength=len(texts))[t] for _, t in views])
    order = np.argsort(owner, kind="stable")
    return index[order].astype(np.int64), value[order], owner[order]


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 4, alpha: float = 1.0, beta: float = 0.02,
          l1: float = 1e-5, l2: float = 1e-4) -> np.ndarray:
    """Weights after ``epochs`` passes of follow-the-regularised-leader over (indices, values, label)."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        pull = z[at]
        return -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, value, label in examples:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-w @ value)) - label) * value
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - step * w
            n[at] += gradient ** 2
    return weights(slice(None)).astype(np.float32)


def fit(labelled: DataFrame, max_rows: int = 8000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> np.ndarray:
    """Weights learnt in one task from a hash sample of about ``max_rows`` labelled texts.

    Rows without a label are left out.  Without any labelled row all weights
    are 0, and every text scores one half.
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    share = min(1.0, max_rows / max(1, rows.count()))
    key = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1 << 30))
    sample = (rows.where(key < int(share * (1 << 30))).repartition(1)
              .select(F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
              .sortWithinPartitions("key", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in small_batches(batches, "text", BATCH_BYTES):
            index, value, owner = features(batch.column("text"))
            edges = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            for row, label in enumerate(batch.column("label").to_pylist()):
                own = slice(edges[row], edges[row + 1])
                at, place = np.unique(index[own], return_inverse=True)
                examples.append((np.append(at, 1 << BITS).astype(np.int32),
                                 np.append(np.bincount(place, value[own], minlength=len(at)), 1.0), label))
        if examples:
            yield pa.record_batch([pa.array([train(examples).tobytes()], pa.binary())], names=["weights"])

    found = sample.mapInArrow(run, "weights binary").first()
    return np.frombuffer(found["weights"], dtype=np.float32) if found else np.zeros((1 << BITS) + 1, np.float32)


def scored(docs: DataFrame, weights: np.ndarray, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the quality of each text from 0 to 1; a null or empty text gets the bias alone.

    ``weights`` have a fixed size and are broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = shared.value
        for column in texts:
            parts = [np.zeros(0)]
            for batch in small_batches([pa.record_batch([column], names=["text"])], "text", BATCH_BYTES):
                index, value, owner = features(batch.column("text"))
                parts.append(np.bincount(owner, w[index] * value, minlength=batch.num_rows))
            yield pa.array(1 / (1 + np.exp(-np.concatenate(parts) - w[-1])))

    return docs.withColumn(name, score(F.col(text_col)))
