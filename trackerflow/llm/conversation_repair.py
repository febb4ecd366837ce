"""Cheapest repair of damaged chat transcripts.

A sound conversation opens with an optional system turn and then alternates
between user and assistant, ending with the assistant.  Rows may be kept, given
another role or deleted, and empty turns may be inserted; each edit has a cost.

Every row is reduced to a symbol for its role and fault, and equal neighbours
become runs.  A row's effect is a small matrix of costs between the states
"nothing yet", "after system", "after user" and "after assistant".  A run is
passed by the binary powers of its matrix in min-plus algebra, which are kept
for all conversations.  The choices are unrolled from the costs afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs; the last one is that of leaving a truncated row in
START, SYSTEM, USER, ASSISTANT = range(4)  # states, named for the turn before; also the order of initials in ROLES
ROLES = "-sua"  # initials of the known roles; all others count as "-"
CUT, REPEATED, BLANK = 1, 2, 3  # faults; a symbol is 4 * fault + the role's place in ROLES
NEVER = np.inf
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # the turn that an insertion or a new role adds
CLOSING = np.array([0.0, 2 * INSERT, INSERT, 0.0])  # cost of ending a conversation in each state
CACHED_RUNS = 64  # conversations of at most so many runs are solved once for all that look alike


def row_edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """``letter, next state, cost`` of every edit that uses up a row, in the order of the letters."""
    fault, role = divmod(symbol, 4)
    edits = [("D", state, DELETE)]
    if fault < REPEATED:
        extra = TRUNCATED if fault == CUT else 0
        if role == NEXT[state] or (role == SYSTEM and state == START):
            edits.append(("K", role, extra))
        edits.append(("R", NEXT[state], REROLE + extra))
    return edits


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The min-plus product of two cost matrices, or of a matrix and a vector."""
    return (a[:, :, None] + b[None]).min(axis=1) if b.ndim == 2 else (a + b).min(axis=1)


@lru_cache(maxsize=None)
def power(symbol: int, k: int) -> np.ndarray:
    """The cheapest costs between states over ``2 ** k`` rows of one symbol, with insertions before each."""
    if k:
        return times(power(symbol, k - 1), power(symbol, k - 1))
    cost = np.full((4, 4), NEVER)
    for state in range(4):
        at, paid = state, 0
        for _ in range(3):  # more than two insertions in a row only lead back
            for _, after, extra in row_edits(symbol, at):
                cost[state, after] = min(cost[state, after], paid + extra)
            at, paid = NEXT[at], paid + INSERT
    return cost


def before(symbol: int, length: int, after: np.ndarray) -> np.ndarray:
    """The cost to go from each state before a run, given the costs to go behind it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            after = times(power(symbol, k), after)
    return after


def unroll(symbol: int, length: int, state: int, after: np.ndarray, out: list[str]) -> int:
    """Append the edits of a run to ``out`` and return the state behind it; of equal costs the least letter wins."""
    while length > 1:  # the front half first, so that no more than a few cost vectors are held
        half = 1 << (length.bit_length() - 2)
        state = unroll(symbol, half, state, before(symbol, length - half, after), out)
        length -= half
    here = times(power(symbol, 0), after)
    while True:
        edits = row_edits(symbol, state)
        insert = ("I", NEXT[state], INSERT)
        letter, state, _ = next(e for e in [edits[0], insert, *edits[1:]]
                                if e[2] + (here if e[0] == "I" else after)[e[1]] == here[state])
        out.append(letter)
        if letter != "I":
            return state


def solve(symbols: bytes, lengths: tuple[int, ...]) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the letters of its edits: Delete, Insert, Keep, Rerole."""
    ahead = [CLOSING]
    for symbol, length in zip(reversed(symbols), reversed(lengths)):
        ahead.append(before(symbol, length, ahead[-1]))
    state, letters = START, []
    for k, (symbol, length) in enumerate(zip(symbols, lengths)):
        state = unroll(symbol, length, state, ahead[-2 - k], letters)
    return int(ahead[-1][START]), "".join(letters) + "I" * int(CLOSING[state] // INSERT)


@lru_cache(maxsize=1 << 14)
def solve_alike(symbols: bytes, lengths: tuple[int, ...]) -> tuple[int, str]:
    return solve(symbols, lengths)


def described(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, digest, role, text, symbol``: rows with an identity and a symbol, repeats not yet known."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    inked = F.rtrim(text, F.lit(SPACE))
    fault = F.when(inked == "", BLANK).when(F.right(inked, F.lit(1)).isin(".", "!", "?"), 0).otherwise(CUT)
    place = F.greatest(F.instr(F.lit(ROLES), F.left(role, F.lit(1))) - 1, F.lit(0))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    return rows.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), digest.alias("digest"),
        role.alias("role"), text.alias("text"), (fault * 4 + F.when(role == "", 0).otherwise(place)).cast("int").alias("symbol"))


def run_lengths(lines: DataFrame) -> DataFrame:
    """``conv_id, piece, symbols, lengths``: the runs of each conversation, in as many pieces as tasks and batches hold.

    ``lines`` are distinct rows with their number ``n`` and whether they were
    ``seen`` before.  They are dealt by order, so a long conversation is spread
    over many tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, symbol, n = (batch.column(c).to_numpy() for c in ("conv_id", "symbol", "n"))
            again = np.where(symbol < 4 * REPEATED, 4 * REPEATED + symbol % 4, symbol)
            first = np.where(batch.column("seen").to_numpy(zero_copy_only=False), again, symbol)
            owner, codes = np.repeat(conv, 2), np.column_stack([first, again]).ravel()
            lengths = np.column_stack([np.ones_like(n), n - 1]).ravel()
            owner, codes, lengths = (a[lengths > 0] for a in (owner, codes, lengths))
            starts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (codes[1:] != codes[:-1])))
            lengths, codes, owner = np.add.reduceat(lengths, starts), codes[starts].astype(np.uint8), owner[starts]
            edges = np.append(np.flatnonzero(np.append(True, owner[1:] != owner[:-1])), len(owner)).tolist()
            spans = list(zip(edges, edges[1:]))
            yield pa.record_batch([
                pa.array(owner[edges[:-1]]), pa.array(np.arange(piece, piece + len(spans))),
                pa.array([codes[a:b].tobytes() for a, b in spans], pa.binary()),
                pa.array([lengths[a:b] for a, b in spans], pa.list_(pa.int64()))], names=["conv_id", "piece", "symbols", "lengths"])
            piece += len(spans)

    order = ["conv_id", "turn", "digest"]
    return (lines.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "symbol", "n", "seen")
            .mapInArrow(run, "conv_id long, piece long, symbols binary, lengths array<long>"))


def audited(pieces: DataFrame) -> DataFrame:
    """``conv_id, blank, duplicate, truncated, illegal, cost, audit`` of each conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for parts in batch.column("parts").to_pylist():
                symbols = b"".join(p["symbols"] for p in parts)
                lengths = tuple(n for p in parts for n in p["lengths"])
                faults = [0] * 4
                for symbol, n in zip(symbols, lengths):
                    faults[symbol // 4] += n
                roles = [ROLES[s % 4] for s in symbols]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])) + sum(lengths) - len(lengths)
                cost, audit = (solve_alike if len(symbols) <= CACHED_RUNS and sum(lengths) < 1000 else solve)(symbols, lengths)
                found.append((faults[BLANK], faults[REPEATED], faults[CUT], illegal, cost, audit))
            columns = zip(*found) if found else [[]] * 6
            types = [pa.int64()] * 5 + [pa.string()]
            yield pa.record_batch([batch.column("conv_id"), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                  names=["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    parts = F.array_sort(F.collect_list(F.struct("piece", "symbols", "lengths"))).alias("parts")
    return pieces.groupBy("conv_id").agg(parts).mapInArrow(
        run, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def edited(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, edit``: the repaired conversations, whose rows pass a task one after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, place, state = iter(""), 0, START
        for batch in batches:
            out = []
            for conv, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if audit is not None:
                    letters, place, state = iter(audit), 0, START
                    closing = len(audit) - len(audit.rstrip("I"))
                    rows_left = len(audit) - audit.count("I")
                    continue
                rows_left -= 1
                for letter in letters:
                    if letter != "D":
                        state = SYSTEM if letter == "K" and state == START and role.startswith("s") else NEXT[state]
                        name = role if letter == "K" else "user" if state == USER else "assistant"
                        out.append((conv, place, name, "" if letter == "I" else text, letter))
                        place += 1
                    if letter != "I":
                        break
                if not rows_left:
                    for _ in range(closing):
                        state = NEXT[state]
                        out.append((conv, place, "user" if state == USER else "assistant", "", "I"))
                        place += 1
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)],
                                  names=["conv_id", "place", "role", "text", "edit"])

    nothing = F.lit(None)
    plans = audits.select("conv_id", nothing.cast("long").alias("turn"), nothing.cast("binary").alias("digest"), "audit",
                          nothing.cast("string").alias("role"), nothing.cast("string").alias("text"))
    both = plans.unionByName(rows.select("conv_id", "turn", "digest", nothing.cast("string").alias("audit"), "role", "text"))
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "digest")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(run, "conv_id long, place long, role string, text string, edit string"))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``conversations`` has ``conv_id, turn, role, text``.  Returns ``conv_id,
    gaps, blank, duplicate, truncated, illegal, cost, audit``, one row for each
    conversation with rows.  Rows count in the order of their turns, null turns
    first; rows of one turn stand in a fixed order, equal ones side by side.

    A row is blank without a printing character (null texts too), a duplicate
    if an earlier row has its role and text, and else truncated if it doesn't
    end with a mark that closes a sentence.  Blank rows and duplicates are
    deleted.  ``gaps`` are missing turn numbers and ``illegal`` the neighbours
    whose roles don't follow each other.  ``audit`` has a letter for each edit;
    of equally cheap repairs it is the first in the order of letters.  A null
    or unknown role is replaced or deleted.  Rows without a ``conv_id`` are left
    out, and other columns are ignored.
    """
    lines = described(conversations).groupBy("conv_id", "turn", "digest", "symbol").agg(F.count(F.lit(1)).alias("n"))
    first = lines.groupBy("conv_id", "digest").agg(F.min(F.struct(F.col("turn").isNotNull().alias("later"), "turn")).alias("first"))
    seen = ~F.col("first.turn").eqNullSafe(F.col("turn"))
    marked = lines.join(first, ["conv_id", "digest"]).withColumn("seen", seen)
    turns = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    gaps = lines.groupBy("conv_id").agg(F.coalesce(turns, F.lit(0)).alias("gaps"))
    return gaps.join(audited(run_lengths(marked)), "conv_id")


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations after the edits of :func:`audit_conversations`: ``conv_id, place, role, text, edit``.

    ``place`` counts from 0.  Inserted turns are empty.  Deleted rows are absent,
    and so is a conversation of which nothing is left.
    """
    return edited(described(conversations), audits.select("conv_id", "audit"))
