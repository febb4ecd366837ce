"""Bigram language model in a log-frequency Bloom filter.

Counts are quantised on a logarithmic scale, and an n-gram of level q is
inserted once for each level up to q.  A count is read back by probing level
after level until one is missing.  The filter has a fixed number of segments.
The tasks that sum the counts make them, each a range of neighbouring ones, a
bucket.  Which pairs the filter confuses, and so the scores, doesn't depend on
the number of buckets.

A token's probability mixes the pair's relative frequency with that of the
word; the more often the word before it was seen, the more the pair weighs.
Words that the training texts lack share one event, whose probability is the
share of words seen once (Good-Turing).

No word pair is left out and nothing is broadcast.  Every part of the texts asks
the segments for its own words and pairs, and gets the counts back in the order
in which it asked, so the work grows in proportion to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerflow.llm.words import mix, multipliers, small_batches, split_words
from trackerflow.session import stored

BASE = 1.3  # ratio between neighbouring levels of the counts
SEGMENTS = 1 << 15  # of the filter
PROBES = 6  # hash functions; about 1 in 60 absent n-grams is taken for one of the lowest level
BITS_PER_KEY = 9
BUCKET_BYTES = 8 << 20  # text behind one bucket of n-grams
PART_BYTES = 4 << 20  # text that asks for its counts at a time
BATCH_BYTES = 8 << 20  # text whose n-grams are counted at a time
PRIOR = 100.0  # occurrences of a word from which on its pairs weigh more than single words
END = multipliers(np.arange(1))[0]  # the token that closes every text, and comes before its first word
_LEVELS = 90
_SALT = multipliers(np.arange(PROBES * _LEVELS)).reshape(_LEVELS, PROBES)


def level(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log(counts) / np.log(BASE) + 1e-9, _LEVELS - 1).astype(np.int64)


def level_values() -> np.ndarray:
    """The count that each level stands for: the middle of the integers that it covers."""
    low = np.ceil(BASE ** np.arange(_LEVELS) - 1e-9)
    high = np.maximum(np.ceil(BASE ** (np.arange(_LEVELS) + 1) - 1e-9) - 1, low)
    return (low + high) / 2


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every token, of the token before it, of both as a pair, and the text it belongs to.

    A pair's lower 32 bits tell it apart from others of its segment, whose number stands above them.
    """
    words = split_words(texts)
    hashes = np.insert(words.hashes, np.cumsum(words.counts), END)
    before = np.append(END, hashes[:-1])
    pairs = mix(mix(before) * END + hashes) % np.uint64(SEGMENTS << 32)
    return hashes, before, pairs, np.repeat(np.arange(len(words.counts)), words.counts + 1)


def segments(keys: np.ndarray, levels: np.ndarray, segment_of: np.ndarray, n: int, lowest: int = 0) -> list[bytes]:
    """``n`` filters that hold every key at each level from ``lowest`` to its own; ``segment_of`` names each key's filter."""
    entries = np.bincount(segment_of, np.maximum(levels - lowest + 1, 0), minlength=n).astype(np.int64)
    sizes = -(-entries * BITS_PER_KEY // 8) * 8
    edges = np.append(0, np.cumsum(sizes))
    table = np.zeros(edges[-1], dtype=bool)
    for q in range(lowest, int(levels.max(initial=-1)) + 1):
        held = levels >= q
        keys, levels, segment_of = keys[held], levels[held], segment_of[held]
        for salt in _SALT[q]:
            table[edges[segment_of] + (mix(keys ^ salt) % sizes[segment_of].astype(np.uint64)).astype(np.int64)] = True
    packed = np.packbits(table, bitorder="little").tobytes()
    return [packed[a:b] for a, b in zip((edges // 8).tolist(), (edges[1:] // 8).tolist())]


def segment(keys: np.ndarray, levels: np.ndarray, lowest: int) -> bytes:
    """A single filter of all keys."""
    return segments(keys, levels, np.zeros(len(keys), dtype=np.int64), 1, lowest)[0]


class CountFilter:
    """Quantised counts of n-grams, read by repeated membership probes."""

    def __init__(self, segments: list[bytes], lowest: int):
        self.lowest = lowest
        self.bits = np.array([len(s) * 8 for s in segments], dtype=np.uint64)
        self.starts = (np.cumsum(self.bits) - self.bits).astype(np.uint64)
        self.table = np.frombuffer(b"".join(segments), dtype=np.uint8)
        self.values = np.append(0.0, level_values())

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, or 0."""
        return self.values[self.levels(keys)]

    def levels(self, keys: np.ndarray, segment_of: np.ndarray | int = 0) -> np.ndarray:
        """One more than the level of each key in its segment, or 0; an index of ``values``."""
        bucket = np.broadcast_to(segment_of, len(keys))
        found, alive = np.zeros(len(keys), dtype=np.int64), np.flatnonzero(self.bits[bucket] > 0)
        for q in range(self.lowest, _LEVELS):
            for salt in _SALT[q]:
                place = self.starts[bucket[alive]] + mix(keys[alive] ^ salt) % self.bits[bucket[alive]]
                alive = alive[(self.table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1) > 0]
            if not len(alive):
                break
            found[alive] = q + 1
        return found


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts keys by bucket, and where each bucket begins and the last ends."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def packed_pairs(pairs: np.ndarray, buckets: int) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Sorted pairs by bucket: how many each segment has, what tells them apart there, and where each bucket begins."""
    sizes = np.bincount((pairs >> np.uint64(32)).astype(np.int64), minlength=SEGMENTS)
    first = np.arange(buckets + 1) * SEGMENTS // buckets
    edges = np.append(0, np.cumsum(sizes))[first]
    return slices(sizes.astype(np.uint32), first), slices(pairs.astype(np.uint32), edges), edges


def unpacked_pairs(table: pa.Table) -> tuple[np.ndarray, int]:
    """All pairs in the rows of one bucket, whose segments are numbered from 0, and the number of segments."""
    sizes = joined(table["sizes"], np.uint32)
    n = len(sizes) // max(table.num_rows, 1)
    segment_of = np.repeat(np.tile(np.arange(n, dtype=np.uint64), table.num_rows), sizes)
    return segment_of << np.uint64(32) | joined(table["pairs"], np.uint32), n


def halves(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What tells each pair apart in its segment, and the segment."""
    return pairs & np.uint64(0xFFFFFFFF), (pairs >> np.uint64(32)).astype(np.int64)


def slices(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's counts."""
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, counts, minlength=len(keys)).astype(np.int64)


def fit(texts: DataFrame, buckets: int) -> DataFrame:
    """``bucket, words, counts, bits, n, total, once``: exact counts of the words and a filter of the pairs, by bucket."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            hashes, _, pairs, _ = tokens(batch.column("text"))
            words, n_words = np.unique(hashes, return_counts=True)
            pairs, n_pairs = np.unique(pairs, return_counts=True)
            order, edges = by_bucket(words, buckets)
            sizes, packed, pair_edges = packed_pairs(pairs, buckets)
            yield pa.record_batch([
                pa.array(np.arange(buckets)), slices(words[order], edges), slices(n_words[order].astype(np.uint32), edges),
                sizes, packed, slices(n_pairs.astype(np.uint32), pair_edges)],
                names=["bucket", "words", "counts", "sizes", "pairs", "pair_counts"])

    def merged(group: pa.Table) -> pa.Table:
        words, counts = summed(joined(group["words"], np.uint64), joined(group["counts"], np.uint32))
        pairs, n_segments = unpacked_pairs(group)
        pairs, pair_counts = summed(pairs, joined(group["pair_counts"], np.uint32))
        keys, segment_of = halves(pairs)
        return pa.table({
            "bucket": group["bucket"][:1], "words": pa.array([words.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary()),
            "bits": pa.array([segments(keys, level(pair_counts), segment_of, n_segments)], pa.list_(pa.binary())),
            "n": [len(words)], "total": [int(counts.sum())], "once": [int((counts == 1).sum())]})

    return (texts.select("text").mapInArrow(local, "bucket long, words binary, counts binary, sizes binary, pairs binary, pair_counts binary")
            .groupBy("bucket").applyInArrow(merged, "bucket long, words binary, counts binary, bits array<binary>, n long, total long, once long"))


def look_up(texts: DataFrame, model: DataFrame, buckets: int) -> DataFrame:
    """``part, bucket, counts, levels``: what the model says about the distinct words and pairs of each part of the texts."""

    def ask(group: pa.Table) -> pa.Table:
        hashes, _, pairs, _ = tokens(group["text"].combine_chunks())
        words, pairs = (np.unique(keys, return_counts=True)[0] for keys in (hashes, pairs))  # sorts, which is faster than numpy's hash table
        order, edges = by_bucket(words, buckets)
        sizes, packed, _ = packed_pairs(pairs, buckets)
        return pa.table({"part": pa.array([group["part"][0].as_py()] * buckets, pa.int64()),
                         "bucket": np.arange(buckets), "words": slices(words[order], edges),
                         "sizes": sizes, "pairs": packed})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys, counts = joined(known["words"], np.uint64), joined(known["counts"], np.int64)
        words, (pairs, n_segments) = joined(asked["words"], np.uint64), unpacked_pairs(asked)
        found = np.zeros(len(words), dtype=np.int64)
        if len(keys):
            at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
            found = np.where(keys[at] == words, counts[at], 0)
        bits = known["bits"][0].as_py() if known.num_rows else [b""] * n_segments
        levels = CountFilter(bits, 0).levels(*halves(pairs)).astype(np.uint8)

        def edges(column: str, width: int) -> np.ndarray:
            """Where the keys of each part begin."""
            return np.cumsum([0, *(len(packed) // width for packed in asked[column].to_pylist())])

        return pa.table({"part": asked["part"], "bucket": asked["bucket"], "counts": slices(found, edges("words", 8)),
                         "levels": slices(levels, edges("pairs", 4))})

    asked = texts.groupBy("part").applyInArrow(ask, "part long, bucket long, words binary, sizes binary, pairs binary")
    return (asked.groupBy("bucket").cogroup(model.select("bucket", "words", "counts", "bits").groupBy("bucket"))
            .applyInArrow(answer, "part long, bucket long, counts binary, levels binary"))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of each text of ``docs`` under a model of ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    ``base_score`` comes from exact word counts with one added to each, and
    ``score`` from the pair model.  A null text is empty and has the closing
    token alone.  Rows that repeat an id are added up.  Other columns are
    ignored, and the training texts may be none.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def size(df: DataFrame) -> int:
        """The bytes of all texts, with a few more for each closing token."""
        return rows(df).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0] or 0

    asking = size(docs)
    buckets = min(1 + max(asking, size(training)) // BUCKET_BYTES, SEGMENTS)
    model = stored(fit(rows(training), buckets), "model")
    distinct, total, once = (n or 0 for n in model.agg(F.sum("n"), F.sum("total"), F.sum("once")).first())
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + asking // PART_BYTES))
    texts = rows(docs).withColumn("part", part)
    scores = (texts.groupBy("part").cogroup(look_up(texts, model, buckets).groupBy("part"))
              .applyInArrow(_scorer(buckets, total, (once + 0.5) / (total + 1)),
                            "doc_id long, n_tokens long, n_known long, base double, score double"))
    spread = float(np.log10(total + distinct + 1))
    return (scores.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * spread).alias("base_score"), "score"))


def _scorer(buckets: int, total: int, unknown: float):
    """The function that scores one part of the texts with the counts that it asked for."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        hashes, before, pairs, text = tokens(texts["text"].combine_chunks())
        words, place = np.unique(hashes, return_inverse=True)
        count = np.empty(len(words), dtype=np.int64)
        count[by_bucket(words, buckets)[0]] = joined(answers["counts"], np.int64)
        pairs, pair_place = np.unique(pairs, return_inverse=True)
        levels = joined(answers["levels"], np.uint8)

        pair = np.append(0.0, level_values())[levels][pair_place]
        history = count[np.searchsorted(words, before)]
        one = np.where(count > 0, (1 - unknown) * count / max(total, 1), unknown)[place]
        weight = history / (history + PRIOR)
        mixed = weight * pair / np.maximum(np.maximum(history, pair), 1) + (1 - weight) * one
        n = texts.num_rows
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": np.bincount(text, minlength=n),
            "n_known": np.bincount(text, (count > 0)[place], minlength=n).astype(np.int64),
            "base": np.bincount(text, np.log10(count + 1.0)[place], minlength=n),
            "score": np.bincount(text, np.log10(mixed), minlength=n)})

    return run
