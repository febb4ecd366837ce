"""Near-duplicate documents by SuperMinHash, banding, exact verification and union-find.

Documents whose sets of word shingles are equal are taken as one.  Signatures
are cut into bands, and documents that share a band are candidates.  Each band
value is led by its most central document (the one with the largest buckets),
and documents with a common leader form a family; every candidate pair lies in
a family.  Families are compared on full sets inside tasks of bounded size,
which return one link per document rather than pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerflow.llm.components import components, merge_labels
from trackerflow.llm.superminhash import signatures
from trackerflow.llm.words import mix, multipliers, shingle_sets, small_batches, split_words
from trackerflow.session import stored

BANDS, BAND_SLOTS = 32, 4  # at a similarity of 0.75 a pair shares no band with a chance of 5 in a million
TILE = 512  # documents of a family that a task compares with one another
LINKS = "a long, b long"
FILTER_BITS, SEGMENTS = 1 << 28, 64  # largest size of the filter of candidate documents, and the parts it is made in


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, bands``: the size, identity and band values of each document's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = multipliers(np.arange(BAND_SLOTS))
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(split_words(batch.column("text")), words)
            sizes = np.array([len(s) for s in sets])
            slots = signatures(np.concatenate(sets), sizes, BANDS * BAND_SLOTS).reshape(-1, BANDS, BAND_SLOTS)
            bands = mix((slots * factors).sum(axis=2, dtype=np.uint64) + multipliers(np.arange(BANDS))).view(np.int64)
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(bands.ravel()))],
                names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def id_filter(ids: DataFrame) -> np.ndarray:
    """A Bloom filter of ``doc_id``: it holds every id in ``ids`` and about one in 20 others.

    Its size is bounded, so of very many ids it passes more.  Tasks make its segments.
    """
    bits = min(FILTER_BITS, 1 << max(16, (16 * ids.count()).bit_length()))
    segment_bits = bits // SEGMENTS

    def segment(group: pa.Table) -> pa.Table:
        table = np.zeros(segment_bits, dtype=bool)
        table[group.column("place").to_numpy() % segment_bits] = True
        return pa.table({"segment": group.column("segment")[:1], "bits": pa.array([np.packbits(table).tobytes()], pa.binary())})

    places = ids.select(F.pmod(F.xxhash64("doc_id"), F.lit(bits)).alias("place")).distinct()
    made = (places.withColumn("segment", F.expr(f"int(place div {segment_bits})")).groupBy("segment")
            .applyInArrow(segment, "segment int, bits binary"))
    found = np.zeros((SEGMENTS, segment_bits // 8), dtype=np.uint8)
    for row in made.toLocalIterator():
        found[row["segment"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found.ravel()


def full_sets(docs: DataFrame, words: int, wanted: np.ndarray) -> DataFrame:
    """``doc_id, shingles``: the sorted 64-bit hashes of the shingles, packed, of documents that pass the filter ``wanted``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            passing = batch.filter(pa.array((shared.value[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)))
            for small in small_batches([passing], "text"):
                sets = shingle_sets(split_words(small.column("text")), words)
                yield pa.record_batch([small.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                      names=["doc_id", "shingles"])

    place = F.pmod(F.xxhash64("doc_id"), F.lit(8 * len(wanted))).alias("place")
    return docs.select("doc_id", "text", place).mapInArrow(run, "doc_id long, shingles binary")


def families(sketched: DataFrame) -> DataFrame:
    """``leader, doc_id``: each document with the leaders of the band values that it shares with others."""
    bands = sketched.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bands = stored(bands.join(shared, "band"), "bands")
    central = bands.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    leaders = (bands.join(central, "doc_id").groupBy("band")
               .agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("order"))).alias("top"))
               .select("band", (-F.col("top.order")).alias("leader")))
    return stored(bands.join(leaders, "band").select("leader", "doc_id").distinct(), "families")


def compare_all(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest index that each set is connected with by links of at least ``percent`` similarity."""
    sizes = np.array([len(s) for s in sets])
    elements, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.cumsum(uses > 1) - 1  # columns of the elements that more than one set holds
    keep = uses[place] > 1
    owner, column = owner[keep], shared[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        table = np.zeros((len(sets), width), dtype=np.float32)
        table[owner[a:b], column[a:b] - low] = 1
        common += table @ table.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    return merge_labels(np.arange(len(sets)), *np.nonzero(np.triu(linked, 1)))


def links_within(groups: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links ``a, b`` that connect, in each group of documents, those that similar pairs connect."""

    def run(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
        order = np.argsort(ids, kind="stable")
        root = compare_all([sets[i] for i in order], percent)
        moved = root != np.arange(len(root))
        return pa.table({"a": ids[order][moved], "b": ids[order][root[moved]]})

    return groups.groupBy(*keys).applyInArrow(run, LINKS)


def family_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between similar documents of a family.

    Families of up to ``TILE`` documents are compared as a whole.  A larger one
    is first compared in tiles that all hold its leader, which connects most of
    it; what stays outside the leader's component is then compared with every
    tile.
    """
    sizes = members.groupBy("leader").agg(F.count(F.lit(1)).alias("n"))
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    placed = members.join(sizes.select("leader", tiles.alias("tiles")), "leader")
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")
    placed = stored(placed.withColumn("tile", F.explode(
        F.when(F.col("leader") == F.col("doc_id"), F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(own)))),
        "tiles")
    first = stored(links_within(placed.join(sets, "doc_id"), ["leader", "tile"], percent), "tile-links")
    large = placed.where("tiles > 1").select("leader", "doc_id").distinct()
    if large.isEmpty():
        return first

    joined = components(first)
    at = F.coalesce("component_id", "doc_id")
    large = large.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("leader", "doc_id", at.alias("at"))
    home = large.where("leader = doc_id").select("leader", F.col("at").alias("home"))
    large = large.join(home, "leader").withColumn("outside", F.col("at") != F.col("home"))
    count = large.groupBy("leader").agg(F.ceil(F.sum(F.col("outside").cast("int")) / TILE).cast("int").alias("outer"),
                                        F.ceil(F.sum((~F.col("outside")).cast("int")) / TILE).cast("int").alias("inner"))
    large = large.join(count.where("outer > 0"), "leader")
    spread = F.xxhash64("doc_id", F.lit(1))
    tile = F.when(F.col("outside"), F.pmod(spread, F.col("outer"))).otherwise(
        F.col("outer") + F.pmod(spread, F.col("inner"))).cast("int")
    last = F.when(F.col("outside"), F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1
    grid = (large.withColumn("tile", tile).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .select("leader", "doc_id", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))
    return first.unionByName(links_within(grid.join(sets, "doc_id"), ["leader", "low", "high"], percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 75) -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row.
    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths.  A document of fewer
    words has its whole sequence as one shingle; one without words (null and
    empty texts too) is linked with nothing.  Rows that repeat an id count as
    one document; a row without an id is linked with nothing and kept.  Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = stored(sketches(docs, words), "sketches")
    filled = sketched.where("n_shingles > 0 and doc_id is not null")
    copies = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("same")), "copies")
    members = families(filled.join(copies.select(F.col("same").alias("doc_id"), "digest"), ["doc_id", "digest"])
                       .select("doc_id", "bands").dropDuplicates(["doc_id"]))
    candidates = members.select("doc_id").distinct()
    sets = stored(full_sets(docs, words, id_filter(candidates)), "shingle-sets")  # texts are read again, not shuffled
    found = components(family_links(members, sets, percent))
    return (sketched.join(copies, "digest", "left")
            .join(found.withColumnRenamed("id", "same"), "same", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "same", "doc_id"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
