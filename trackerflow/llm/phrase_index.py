"""Finding passages of benchmark items in a corpus through a positional inverted index.

The index is made of segments, one per batch of documents.  A segment lists its
distinct words and the positions of each, and is written once for any number of
searches.  A window of words is searched by its rarest word in the segment: the
postings of that word give places where the window could begin, and the lists
of the other words, shifted by their offsets, leave only places where all
words stand.  With some slack the same intersection finds near matches.

Windows are sent to the segments in blocks of bounded size, so no documents are
shuffled, and a common word costs no more than its own postings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackerflow.llm.words import small_batches, split_words
from trackerflow.session import stored

PUNCTUATION = np.zeros(256, dtype=bool)  # ASCII other than letters and digits; bytes of other characters belong to words
PUNCTUATION[:128] = [not chr(k).isalnum() for k in range(128)]
SEGMENT_BYTES = 1 << 20  # text behind a segment, unless one document is longer
BLOCK_BYTES = 8 << 20  # benchmark text that is searched at a time
GAP = 64  # unused positions between documents, so that no match reaches from one into the next
CANDIDATES = 1 << 20  # places that are checked at a time
SEGMENTS = ("segment long, ids array<long>, starts array<long>, counts array<long>, words binary, uses binary, places binary")
MATCHES = "segment long, row int, item string, first long, last long, exact boolean"


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all words of ``docs``, written to the shared folder.

    Each row is a segment: the ids, first positions and word counts of its
    documents, its distinct words as sorted hashes, and the sorted positions of
    each word.  A null or empty text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, "text", SEGMENT_BYTES):
            words = split_words(batch.column("text"), PUNCTUATION)
            starts = GAP + words.first + GAP * np.arange(len(words.counts))
            order = np.argsort(words.hashes, kind="stable")
            distinct, uses = np.unique(words.hashes, return_counts=True)
            places = (np.arange(len(order)) + np.repeat(starts - words.first, words.counts))[order]
            packed = [distinct.tobytes(), uses.astype(np.uint32).tobytes(), places.astype(np.uint32).tobytes()]
            yield pa.record_batch([
                pa.array([segment]), pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                pa.array([starts], pa.list_(pa.int64())), pa.array([words.counts], pa.list_(pa.int64())),
                *[pa.array([p], pa.binary()) for p in packed]],
                names=["segment", "ids", "starts", "counts", "words", "uses", "places"])
            segment += 1

    return stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, SEGMENTS), "segments")


class Windows:
    """The distinct word windows of some benchmark items.

    ``terms`` holds a row of word numbers per window, -1 behind the end of a
    short one, and ``vocabulary`` the hash of each word number.  Window ``w``
    belongs to the items ``owners[bounds[w]:bounds[w + 1]]``.
    """

    def __init__(self, items: list[str], texts: list[str | None], width: int):
        words = split_words(pa.array(texts, pa.string()), PUNCTUATION)
        self.items = items
        self.vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        padded = np.append(numbers, np.full(width, -1))
        windows = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        owner = np.repeat(np.arange(len(texts)), windows)
        first = np.repeat(words.first, windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        terms = padded[first[:, None] + np.arange(width)]
        terms[np.arange(width) >= words.counts[owner][:, None]] = -1
        self.terms, place = np.unique(terms, axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack([place.ravel(), owner]), axis=0)
        self.owners, self.bounds = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.terms) + 1))


class Postings:
    """The positions in one segment of the words of some windows, as sorted keys of word number and position."""

    def __init__(self, words: np.ndarray, uses: np.ndarray, places: np.ndarray, vocabulary: np.ndarray):
        at = np.minimum(np.searchsorted(words, vocabulary), max(len(words) - 1, 0))
        self.uses = np.where(words[at] == vocabulary, uses[at], 0).astype(np.int64) if len(words) else np.zeros(len(vocabulary), np.int64)
        begin = (np.cumsum(uses, dtype=np.int64) - uses)[at] if len(words) else self.uses
        self.first = np.cumsum(self.uses) - self.uses
        number = np.repeat(np.arange(len(vocabulary)), self.uses)
        self.places = places[np.arange(len(number)) + (begin - self.first)[number]].astype(np.int64)
        self.keys = np.append(number << 32 | self.places, np.iinfo(np.int64).max)

    def near(self, term: np.ndarray, place: np.ndarray, slack: int) -> np.ndarray:
        """Whether each word stands within ``slack`` positions of its place."""
        key = term << 32 | place
        return self.keys[np.searchsorted(self.keys, key - slack)] <= key + slack


def find_windows(terms: np.ndarray, postings: Postings, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``window, start`` of every place where all words of a window stand within ``slack`` of their order."""
    uses = np.where(terms < 0, np.iinfo(np.int64).max, postings.uses[terms])
    order = np.argsort(uses, axis=1, kind="stable")  # rarest word first
    rarest = np.take_along_axis(uses, order[:, :1], axis=1)[:, 0]
    alive = np.flatnonzero(rarest > 0)
    ends = np.cumsum(rarest[alive])
    low = 0
    while low < len(alive):
        before = ends[low] - rarest[alive[low]]
        high = max(low + 1, int(np.searchsorted(ends, before + CANDIDATES // (2 * slack + 1), side="right")))
        own = alive[low:high]
        window = np.repeat(own, rarest[own])
        nth = np.arange(len(window)) - np.repeat(ends[low:high] - rarest[own] - before, rarest[own])
        anchor = order[window, 0]
        start = postings.places[postings.first[terms[window, anchor]] + nth] - anchor
        window, start = np.repeat(window, 2 * slack + 1), (start[:, None] + np.arange(-slack, slack + 1)).ravel()
        for k in range(1, terms.shape[1]):
            offset = order[window, k]
            term = terms[window, offset]
            stands = (term < 0) | postings.near(np.maximum(term, 0), start + offset, slack)
            window, start = window[stands], start[stands]
        yield window, start
        low = high


def search(index: DataFrame, windows: Windows, slack: int) -> DataFrame:
    """Where the segments of ``index`` hold the windows: ``segment, row, item, first, last, exact``."""
    shared = index.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        lengths = (w.terms >= 0).sum(axis=1)
        for batch in batches:
            for k in range(batch.num_rows):
                words, uses, places = (np.frombuffer(batch.column(c)[k].as_buffer(), t)
                                       for c, t in (("words", np.uint64), ("uses", np.uint32), ("places", np.uint32)))
                postings, starts = Postings(words, uses, places, w.vocabulary), batch.column("starts")[k].values.to_numpy()
                for window, start in find_windows(w.terms, postings, slack):
                    exact = np.ones(len(window), dtype=bool)
                    for offset in range(w.terms.shape[1] if slack else 0):
                        term = w.terms[window, offset]
                        exact &= (term < 0) | postings.near(np.maximum(term, 0), start + offset, 0)
                    items = w.bounds[window + 1] - w.bounds[window]
                    nth = np.arange(items.sum()) - np.repeat(np.cumsum(items) - items, items)
                    item = w.owners[np.repeat(w.bounds[window], items) + nth]
                    row = np.maximum(np.searchsorted(starts, start + slack, side="right") - 1, 0)
                    first = start - starts[row]
                    yield pa.record_batch([
                        pa.repeat(batch.column("segment")[k], len(item)), pa.array(np.repeat(row, items), pa.int32()),
                        pa.array(np.array(w.items, dtype=object)[item], pa.string()), pa.array(np.repeat(first, items)),
                        pa.array(np.repeat(first + lengths[window] - 1, items)), pa.array(np.repeat(exact, items))],
                        names=["segment", "row", "item", "first", "last", "exact"])

    return index.select("segment", "starts", "words", "uses", "places").mapInArrow(run, MATCHES)


def blocks(items: DataFrame) -> Iterator[tuple[list[str], list[str | None]]]:
    """Ids and texts of ``items`` in blocks of about ``BLOCK_BYTES``."""
    ids, texts, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row["item"])
        texts.append(row["text"])
        size += len(row["text"] or "")
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def covered(spans: Column) -> Column:
    """How many positions sorted spans ``first, last`` cover together."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["last"] - F.greatest(s["first"] - 1, seen["end"]), F.lit(0))).alias("n"),
        F.greatest(seen["end"], s["last"]).alias("end")), lambda seen: seen["n"])


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = 1, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The benchmark passages in each document.

    ``items`` has ``item_id`` and ``text``.  Returns ``doc_id, n_words, n_hit,
    items, near_items``, one row per input row.  An item's windows are its runs
    of ``width`` words, or all of its words if they are fewer.  ``n_hit`` counts
    the document's words inside exact occurrences of windows, and ``items``
    lists the ids, as sorted texts, of the items they belong to.  ``near_items``
    are the others that have a window all of whose words stand at most
    ``slack`` words from their places in an exact occurrence.

    Words are runs of letters and digits, whatever their case for A to Z, and
    of all characters outside ASCII.  Null and empty texts have none.  Items
    that repeat an id count as one; a null id counts as an empty text.  Other
    columns are ignored.
    """
    if width - 1 + 2 * slack >= GAP:
        raise ValueError(f"windows of {width} words with a slack of {slack} could reach over {GAP} places")
    index = index_documents(docs, id_col, text_col)
    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    matches = None
    for ids, block in blocks(texts):
        found = stored(search(index, Windows(ids, block, width), slack), "matches")
        matches = found if matches is None else matches.unionByName(found)
    spans = F.array_sort(F.collect_set(F.when(F.col("exact"), F.struct("first", "last"))))
    hits = matches.groupBy("segment", "row").agg(
        covered(spans).alias("n_hit"), F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.collect_set("item").alias("near"))
    rows = index.select("segment", F.posexplode(F.arrays_zip("ids", "counts")).alias("row", "doc"))
    none = F.array().cast("array<string>")
    return (rows.join(hits, ["segment", "row"], "left")
            .select(F.col("doc.ids").alias("doc_id"), F.col("doc.counts").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items"),
                    F.coalesce(F.array_sort(F.array_except("near", "items")), none).alias("near_items")))
