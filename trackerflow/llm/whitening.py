"""Whitening vectors by the leading eigenvectors of their covariance, found with Jacobi-Davidson.

The covariance matrix is never formed.  Spark multiplies it with a few vectors
at a time: each task sums the products of its centred rows.  The search space
grows by one correction for each eigenvector that isn't exact yet.  The
corrections solve the projected equations with a few steps of MINRES, all at
once, so that each step is one pass over the data.  A Rayleigh-Ritz step gives
the best eigenvectors of the space; those whose residual is down to rounding
are locked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackerflow.session import stored

TASKS = 1024  # tasks of a pass, which bounds what the driver adds up
INNER = 4  # steps of MINRES for each correction
WIDTH = 6  # vectors of the search space for each wanted one before a restart
ROUNDING = 16 * np.finfo(float).eps  # residual of an exact eigenvector, relative to the largest eigenvalue


@dataclass
class Whitening:
    """``components`` has an eigenvector in each column, by falling ``variances``; ``sums`` are those of all rows."""

    n: int
    sums: np.ndarray
    trace: float
    variances: np.ndarray
    components: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("vector")
    return column.flatten().to_numpy().astype(np.float64).reshape(batch.num_rows, -1)


def added_up(vectors: DataFrame, part) -> np.ndarray | None:
    """The sum over all batches of ``part(rows)``, an array of fixed shape; None without rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(rows_of(batch))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary()), pa.array([list(total.shape)])], names=["sum", "shape"])

    parts = vectors.select("vector").coalesce(TASKS).mapInArrow(run, "sum binary, shape array<long>").collect()
    return sum(np.frombuffer(p["sum"]).reshape(p["shape"]) for p in parts) if parts else None


def covariance_times(vectors: DataFrame, n: int, mean: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The covariance of ``vectors`` times each column of ``block``."""

    def part(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean
        return centred.T @ (centred @ block)

    return added_up(vectors, part) / n


def project_out(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return block - basis @ (basis.T @ block)


def orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors for what the columns of ``block`` add to an orthonormal ``basis``."""
    kept = basis
    for column in block.T:
        norm = np.linalg.norm(column)
        for _ in range(3):
            column = project_out(column, kept)
        if np.linalg.norm(column) > 1e-10 * norm > 0:
            kept = np.column_stack([kept, column / np.linalg.norm(column)])
    return kept[:, basis.shape[1]:]


def corrections(times, values: np.ndarray, residuals: np.ndarray, known: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of (I - QQ')(A - value)(I - QQ') t = -residual, a column each, by MINRES.

    ``times`` multiplies by A and ``known`` is Q.  Each column has a recurrence
    of its own; a column that is solved stays as it is.
    """
    r = project_out(-residuals, known)
    beta = np.linalg.norm(r, axis=0)
    t, v_old, w, w_old = (np.zeros_like(r) for _ in range(4))
    v = r / np.where(beta > 0, beta, 1)
    eta, scale = beta.copy(), beta.copy()
    c, c_old, s, s_old = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        u = project_out(times(v) - v * values, known)
        alpha = (v * u).sum(axis=0)
        u = u - v * alpha - v_old * beta
        after = np.linalg.norm(u, axis=0)
        r1, r2, r3 = c * alpha - c_old * s * beta, s * alpha + c_old * c * beta, s_old * beta
        length = np.hypot(r1, after)
        going = (length > 0) & (np.abs(eta) > 1e-14 * scale)
        safe = np.where(length > 0, length, 1)
        w, w_old = np.where(going, (v - w_old * r3 - w * r2) / safe, 0), w
        c_old, s_old, c, s = c, s, r1 / safe, after / safe
        t = t + w * c * eta * going
        eta = -s * eta * going
        v_old, v, beta = v, u / np.where(after > 0, after, 1), after
    return t


def leading_eigenvectors(times, dims: int, count: int, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, by Jacobi-Davidson."""
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    space = orthonormal(np.random.default_rng(7).standard_normal((dims, min(dims, count + 2))), locked)
    image = times(space)
    for _ in range(rounds):
        ritz, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        turn = turn[:, ::-1]
        ritz, space, image = ritz[::-1], space @ turn, image @ turn
        left = count - len(values)
        residuals = project_out(image[:, :left] - space[:, :left] * ritz[:left], locked)
        exact = np.linalg.norm(residuals, axis=0) <= ROUNDING * np.sqrt(dims) * max(ritz[0], *values[:1], 0)
        whole = locked.shape[1] + space.shape[1] == dims
        done = left if whole else int(np.argmin(np.append(exact, False)))  # in order, so that none is passed over
        locked, values = np.column_stack([locked, space[:, :done]]), np.append(values, ritz[:done])
        space, image = space[:, done:], image[:, done:]
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        left -= done
        if space.shape[1] + left > WIDTH * count:
            space, image = space[:, :2 * count], image[:, :2 * count]
        known = np.column_stack([locked, space[:, :left]])
        more = corrections(times, ritz[done:done + left], residuals[:, done:], known, INNER)
        more = orthonormal(more, np.column_stack([locked, space]))
        if not more.shape[1]:  # nothing new along the corrections
            more = orthonormal(np.random.default_rng(space.shape[1]).standard_normal((dims, left)), np.column_stack([locked, space]))
        space, image = np.column_stack([space, more]), np.column_stack([image, times(more)])
    raise ArithmeticError(f"{count - len(values)} eigenvectors did not settle in {rounds} rounds")


def fit(vectors: DataFrame, components: int = 8) -> Whitening:
    """The whitening of ``vectors``, whose column ``vector`` holds arrays of one length.

    Components without variance are left out, so there may be fewer than asked
    for, and none without rows.
    """
    sums = added_up(vectors, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if sums is None or len(sums) == 1:
        return Whitening(0, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)))
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n
    trace = float(added_up(vectors, lambda rows: ((rows - mean) ** 2).sum(keepdims=True))[0, 0]) / n
    if trace == 0:
        return Whitening(n, sums, trace, np.zeros(0), np.zeros((len(sums), 0)))
    values, found = leading_eigenvectors(lambda block: covariance_times(vectors, n, mean, block), len(sums), min(components, len(sums)))
    real = values > 1e-12 * trace
    return Whitening(n, sums, trace, values[real], found[:, real])


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with their whitened coordinates, an array of one double per component, in place of ``vector``."""
    mean, scaled = model.mean, model.components / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        rows = rows_of(pa.record_batch([column], names=["vector"]))
        flat = ((rows - mean) @ scaled).ravel() if len(column) else np.zeros(0)
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * scaled.shape[1], pa.array(flat))

    return vectors.withColumn("vector", project("vector"))


def identity_error(coordinates: DataFrame, n: int, count: int) -> float:
    """The largest difference between the covariance of whitened ``coordinates`` and the identity."""
    if not count:
        return 0.0
    mean = added_up(coordinates, lambda rows: rows.sum(axis=0)) / n
    return float(np.abs(covariance_times(coordinates, n, mean, np.eye(count)) - np.eye(count)).max())


def usable_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the vectors that are complete and finite, written once.

    If lengths differ, those of the commonest length stay (of equally common
    ones, the greatest).  Rows that repeat an id count each.
    """
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    fit_for_use = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(rows.where((F.size("vector") > 0) & fit_for_use), "usable")
    length = rows.groupBy(F.size("vector").alias("size")).count().agg(F.max_by("size", F.struct("count", "size"))).first()[0]
    return rows.where(F.size("vector") == F.lit(length))
