"""Words of many texts as 64-bit hashes, computed with numpy for a whole batch.

A word is a run of characters outside ``[\\x20\\x09-\\x0D]``; A-Z count as a-z.
The hash of a word is a multilinear sum over its bytes with one pseudo-random
multiplier per position, mixed at the end; the hash of a word sequence is the
same sum over word hashes.  Equal words hash alike on every machine and in
every run.  Different words collide with a chance of about 2^-60 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers, modulo 2^64, whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(positions: np.ndarray) -> np.ndarray:
    """The odd pseudo-random multiplier of each position."""
    return mix((positions.astype(np.uint64) + np.uint64(1)) * _GAMMA) | np.uint64(1)


@dataclass
class Words:
    """The words of a batch of texts, one after the other.

    ``hashes`` holds one hash per word, ``counts`` the number of words of each
    text and ``first`` the index of each text's first word.  ``data`` are the
    bytes of all texts; word ``i`` is ``data[start[i]:end[i]]``.
    """

    hashes: np.ndarray
    counts: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def first(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts

    @property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins and the last ends; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, between: np.ndarray = SPACE) -> Words:
    """All words of ``texts`` with their hashes; ``between`` marks the bytes that separate words."""
    data, offsets = text_bytes(texts)
    inside = np.empty(len(data) + 1, dtype=bool)
    np.logical_not(between[data], out=inside[:-1])
    inside[-1] = False
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = offsets[:-1][(offsets[:-1] < len(data))]
    begins[edges] = inside[edges]  # a text begins a new word even when no space comes before it
    start = np.flatnonzero(begins)
    closes = ~inside[1:]
    closes[edges[edges > 0] - 1] = True
    end = np.flatnonzero(closes & inside[:-1]) + 1
    counts = np.diff(np.searchsorted(start, offsets))
    return Words(_hash_slices(data, start, end), counts, data, start, end)


def _hash_slices(data: np.ndarray, start: np.ndarray, end: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """The hash of each slice ``data[start:end]``; slices don't overlap and stand in order."""
    out = np.empty(len(start), dtype=np.uint64)
    table = multipliers(np.arange(64))
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(start, start[low] + block)))
        a, b = start[low], end[high - 1]
        length = end[low:high] - start[low:high]
        place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        values = _LOWER[data[a:b]]
        if len(place) != b - a:
            values = values[np.repeat(start[low:high] - a, length) + place]
        factors = table[place] if length.max() <= 64 else multipliers(place)
        sums = np.add.reduceat((values.astype(np.uint64) + np.uint64(1)) * factors, np.cumsum(length) - length)
        out[low:high] = mix(sums + length.astype(np.uint64) * _GAMMA)
        low = high
    return out


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` neighbours in ``hashes`` (``len(hashes) - n + 1`` of them, or none)."""
    size = max(0, len(hashes) - n + 1)
    factors = multipliers(np.arange(n))
    total = np.full(size, n, dtype=np.uint64)
    for k in range(n):
        total += hashes[k:k + size] * factors[k]
    return mix(total)


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of the runs of ``n`` words of each text.

    A text of fewer words has its whole sequence as its only element; a text
    without words has none.
    """
    ends = np.cumsum(words.counts)
    return [np.unique(sequence_hashes(words.hashes[end - count:end], min(n, count))) if count else words.hashes[:0]
            for end, count in zip(ends.tolist(), words.counts.tolist())]


def small_batches(batches: Iterator[pa.RecordBatch], text_col: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, so that a task's memory doesn't depend on row counts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)
