"""Balanced shards through fixed virtual slots and a versioned slot map.

Every record belongs to one of a fixed number of slots by the hash of its id,
for good.  Only the small map from slots to shards is ever edited: it is first
made from the bytes per slot, and when a shard is added or sizes drift, a new
version moves as few slots as the balance needs.  Records of unmoved slots stay
where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackerflow.session import path_exists

SLOTS = 8192
RECORD_OVERHEAD = 16  # bytes that a record takes beside its text
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes bigint"


def slotted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of every row; a null text has no bytes of its own."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"),
                       (F.octet_length(text) + RECORD_OVERHEAD).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       F.pmod(F.xxhash64(id_col), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of each slot: at most one row per slot, whatever the corpus."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def first_map(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Slot -> shard with near-equal bytes: the largest slots first, each to the lightest shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (load + sizes.get(slot, 0), shard))
    return placed


def edited_map(old: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """``old`` with slots moved until each shard is near the mean of ``shards`` shards.

    Slots leave shards above the mean, and shards that no longer exist, for the
    lightest shard.  A slot stays where it is when moving it can't help.
    """
    new, loads, members = dict(old), dict.fromkeys(range(shards), 0), {}
    for slot, shard in old.items():
        members.setdefault(shard, []).append(slot)
        if shard < shards:
            loads[shard] += sizes.get(slot, 0)
    mean = sum(sizes.values()) / shards
    heap = [(load, shard) for shard, load in loads.items()]
    heapq.heapify(heap)
    for shard in sorted(members, key=lambda s: (s < shards, -loads.get(s, 0), s)):
        for slot in sorted(members[shard], key=lambda s: (-sizes.get(s, 0), s)):
            size = sizes.get(slot, 0)
            if shard < shards and loads[shard] - mean <= size / 2:  # without the slot it would be further from the mean
                continue
            while heap[0][0] != loads[heap[0][1]]:  # an entry from before its shard changed
                heapq.heapreplace(heap, (loads[heap[0][1]], heap[0][1]))
            load, target = heap[0]
            if shard < shards and load + size >= loads[shard]:
                continue
            new[slot] = target
            loads[target] += size
            heapq.heapreplace(heap, (loads[target], target))
            if shard < shards:
                loads[shard] -= size
    return new


def save_map(spark: SparkSession, placed: dict[int, int], sizes: dict[int, int], version: int, path: str) -> DataFrame:
    """Append one version of the map to the table at ``path`` and return that version."""
    rows = spark.createDataFrame([(version, slot, shard, sizes.get(slot, 0)) for slot, shard in sorted(placed.items())], MAP_SCHEMA)
    rows.coalesce(1).write.mode("append").partitionBy("version").parquet(path)
    return load_map(spark, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the map: ``version, virtual_slot, shard, bytes``."""
    return spark.read.schema(MAP_SCHEMA).parquet(path).where(F.col("version") == version)


def latest_version(spark: SparkSession, path: str) -> int:
    """The number of the map's last version at ``path``, 0 if there is none."""
    if not path_exists(spark, path):
        return 0
    return spark.read.schema(MAP_SCHEMA).parquet(path).agg(F.max("version")).first()[0] or 0


def rebalance(spark: SparkSession, path: str, shards: int, sizes: dict[int, int] | None = None, slots: int = SLOTS) -> DataFrame:
    """Save the next version of the slot map at ``path``, for ``shards`` shards, and return it.

    It edits the latest version, so only few slots change their shard; without
    one, it makes the first.  ``sizes`` are the bytes per slot now; by default
    those of the latest version count.
    """
    version = latest_version(spark, path)
    rows = load_map(spark, path, version).collect() if version else []  # one row per slot
    old = {row["virtual_slot"]: row["shard"] for row in rows}
    if old and sizes is not None and len(old) != slots:
        raise ValueError(f"the map at {path} has {len(old)} slots, not {slots}")
    if sizes is None:
        sizes = {row["virtual_slot"]: row["bytes"] for row in rows}
    placed = edited_map(old, sizes, shards) if old else first_map(sizes, shards, slots)
    return save_map(spark, placed, sizes, version + 1, path)


def place(records: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, counted from 0 without gaps.

    Records of a shard stand by virtual slot, then by id.  No task sorts more
    than the records of one virtual slot together.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (slot_map.join(sizes, "virtual_slot")
              .select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before")))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    return (records.withColumn("_place", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), "virtual_slot")  # one row per virtual slot
            .withColumn("slot", (F.col("_before") + F.col("_place")).cast("bigint")).drop("_before", "_place"))


def shard_documents(docs: DataFrame, path: str, shards: int = 40, slots: int = SLOTS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every document with its shard; shards hold nearly equal bytes.

    Returns ``doc_id, size, text_crc32, shard, slot, virtual_slot``.  The slot
    map at ``path`` is edited with the present sizes and saved as its next
    version, so documents placed by it before mostly stay in their shards; an
    unused path gets a first version.  Rows that repeat an id
    share its virtual slot; a null id has one too.  Equal texts are spread by
    their ids.  An empty table gives an empty result.
    """
    records = slotted(docs, id_col, text_col, slots)
    sizes = slot_sizes(records)
    by_slot = {row["virtual_slot"]: row["bytes"] for row in sizes.collect()}  # at most `slots` rows
    slot_map = rebalance(docs.sparkSession, path, shards, by_slot, slots).select("virtual_slot", "shard")
    return (place(records, sizes, slot_map)
            .select("doc_id", "size", "text_crc32", "shard", "slot", "virtual_slot"))
