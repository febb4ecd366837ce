"""Near-duplicate vectors by a pigeonhole join over low-dimensional blocks.

Unit vectors with a cosine of at least ``c`` lie within a squared distance of
``2 - 2c``.  After a rotation each vector is cut into blocks of a few
dimensions, and each block gets the share of that distance that its dimensions
have.  Some block of a similar pair then keeps within its share, so a range
join per block meets every such pair.  A pair counts in the first block that
meets it, and only after its cosine is computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerflow.llm.components import components, merge_labels
from trackerflow.session import stored

BLOCK_DIMS = 8
BIN_RANGES = 3  # width of a bin of the range join, in distances that the block allows
TILE = 1 << 16  # vectors of a bin on either side of one comparison task
LEAF = 128  # vectors that are compared at a time with all that come near any of them
SLACK = 1 + 1e-9  # keeps rounding from failing a pair in every block


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation of ``dims`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(20).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def shares(dims: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Where each block starts, and the squared distance that it allows."""
    starts = np.arange(0, dims, BLOCK_DIMS)
    return starts, np.diff(np.append(starts, dims)) / dims * (2 - 2 * cosine) * SLACK


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``vector, same, copies``: each usable vector once, with the smallest id that holds it."""
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (vectors.where("vec_id is not null").where(usable & F.exists("vector", lambda x: x != 0))
            .groupBy("vector").agg(F.min("vec_id").alias("same"), F.countDistinct("vec_id").alias("copies")))


def binned(vectors: DataFrame, cosine: float, carry: bool) -> DataFrame:
    """Each vector in every bin of every block that its range touches; ``home`` marks the bin it lies in.

    With ``carry`` the rows hold the vector itself, else only its place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            for dims in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == dims)
                packed = column.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), dims)
                starts, allowed = shares(dims, cosine)
                first = (unit(packed) @ rotation(dims))[:, starts]
                reach = np.sqrt(allowed)
                low, at, high = (np.floor((first + k * reach) / (BIN_RANGES * reach)).astype(np.int64) for k in (-1, 0, 1))
                for bins, there in ((low, low < at), (at, at == at), (high, high > at)):
                    row, block = np.nonzero(there)
                    out = {"dims": np.full(len(row), dims), "block": block, "bin": bins[row, block]}
                    if carry:
                        out |= {"home": np.full(len(row), bins is at), "copies": batch.column("copies").to_numpy()[rows[row]],
                                "same": batch.column("same").to_numpy()[rows[row]],
                                "data": pa.array([v.tobytes() for v in packed[row]], pa.binary())}
                    yield pa.RecordBatch.from_pydict(out)

    schema = "dims long, block long, bin long" + ", home boolean, copies long, same long, data binary" * carry
    return vectors.mapInArrow(run, schema)


def leaves(points: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Groups of at most ``size`` neighbouring points: halves along the widest coordinate, again and again."""
    groups = [np.arange(len(points))]
    while groups:
        group = groups.pop()
        if len(group) <= size:
            if len(group):
                yield group
            continue
        axis, half = np.argmax(points[group].std(axis=0)), len(group) // 2
        order = np.argpartition(points[group, axis], half)
        groups += [group[order[:half]], group[order[half:]]]


def linked(group: pa.Table, cosine: float) -> pa.Table:
    """Links of the group's ``left`` rows to all its rows that the group's block is the first to meet."""
    dims, block = group.column("dims")[0].as_py(), group.column("block")[0].as_py()
    data = b"".join(group.column("data").to_pylist())
    vectors = unit(np.frombuffer(data, dtype=np.float64).reshape(-1, dims))
    starts, allowed = shares(dims, cosine)
    turned = vectors @ rotation(dims)
    right = np.flatnonzero(group.column("right").to_numpy())
    ids, copies = group.column("same").to_numpy(), group.column("copies").to_numpy()
    part = turned[:, starts[block]:starts[block] + BLOCK_DIMS].astype(np.float32)
    norm, others, within = (part ** 2).sum(axis=1), part[right], allowed[block] + 1e-5
    links, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    homes = np.flatnonzero(group.column("left").to_numpy())
    for leaf in leaves(part[homes], LEAF):
        own = homes[leaf]
        low, high = part[own].min(axis=0), part[own].max(axis=0)
        apart = np.maximum(low - others, others - high).clip(0)  # from the box around the leaf, in all coordinates of the block
        near = right[np.einsum("ij,ij->i", apart, apart) <= within]
        close = norm[own, None] + norm[None, near] - 2 * (part[own] @ part[near].T) <= within
        x, y = np.nonzero(close)
        for k in range(0, len(x), 1 << 15):
            a, b = own[x[k:k + (1 << 15)]], near[y[k:k + (1 << 15)]]
            met = np.add.reduceat((turned[a] - turned[b]) ** 2, starts, axis=1) <= allowed
            found = met[:, block] & ~met[:, :block].any(axis=1) & (ids[a] != ids[b])
            found &= np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
            a, b = a[found], b[found]
            np.add.at(links, a, copies[b])
            labels = merge_labels(labels, a, b)
    out = np.flatnonzero((links > 0) | (labels != np.arange(len(ids))))
    return pa.table({"same": ids[out], "n": links[out], "root": ids[labels[out]]})


def near_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.95) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``cosine``.

    Returns ``vec_id, n_links, component_id, kept``, one row per input row.
    Vectors of different lengths aren't linked.  A vector that is null, empty,
    zero, or holds null or non-finite components is linked with nothing.  Rows
    that repeat an id count as one vector when they are equal.  A row without
    an id is linked with nothing and kept.  Other columns are ignored.
    """
    rows = embeddings.select(F.col(id_col).cast("long").alias("vec_id"),
                             F.col(vector_col).cast("array<double>").alias("vector"))
    classes = stored(distinct_vectors(rows), "vectors")
    keys = ["dims", "block", "bin"]
    tiles = (binned(classes, cosine, False).groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles")))
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    placed = (binned(classes, cosine, True).join(tiles, keys)
              .withColumn("tile", F.pmod(F.xxhash64("same"), F.col("tiles")).cast("int")))
    # tile i of the vectors at home meets tile j of all vectors of the bin
    pairs = (placed.withColumn("other", F.explode(every))
             .withColumn("cell", F.explode(F.array_distinct(F.array(
                 F.struct(F.col("tile").alias("i"), F.col("other").alias("j")),
                 F.struct(F.col("other").alias("i"), F.col("tile").alias("j"))))))
             .withColumn("left", F.col("home") & (F.col("cell.i") == F.col("tile")))
             .withColumn("right", F.col("cell.j") == F.col("tile")).where(F.col("left") | F.col("right")))
    found = stored(pairs.select(*keys, "cell.i", "cell.j", "left", "right", "same", "copies", "data")
                   .groupBy(*keys, "i", "j").applyInArrow(lambda g: linked(g, cosine), "same long, n long, root long"),
                   "vector-links")
    joined = components(found.select(F.col("same").alias("a"), F.col("root").alias("b")))
    classes = (classes.join(found.groupBy("same").agg(F.sum("n").alias("n")), "same", "left")
               .join(joined.withColumnRenamed("id", "same"), "same", "left")
               .select("vector", "same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "same").alias("component_id")))
    usable = F.when(F.col("vec_id").isNotNull(), F.col("vector"))
    return (rows.withColumn("vector", usable).join(classes, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
