"""SuperMinHash signatures of sets of 64-bit elements, computed with numpy.

Every element draws one random permutation of the signature's slots and puts
the value ``round + fraction`` into the slot that comes up in each round; a
slot keeps its smallest value.  The ranks of one element are thus correlated
over the slots, which gives estimates of lower variance than independent
minima.  Once every slot of a set holds a value of the rounds so far, later
rounds can't lower any slot, so the set stops early.
"""

from __future__ import annotations

import numpy as np

from trackerflow.llm.words import mix

_ROUND = np.uint64(56)  # the round stands in the upper byte of a value, the fraction below it
_STEP = np.uint64(0xD1B54A32D192ED03)
_CHUNK = 1 << 18  # elements handled at a time, which bounds the permutation table


def signatures(elements: np.ndarray, counts: np.ndarray, slots: int = 128) -> np.ndarray:
    """One row of ``slots`` values per set; set ``i`` holds the next ``counts[i]`` elements.

    Two sets agree in a slot with a chance equal to their Jaccard similarity.
    An empty set has the largest value in every slot.  ``slots`` is at most 256.
    """
    out = np.full((len(counts), slots), np.iinfo(np.uint64).max, dtype=np.uint64)
    ends = np.cumsum(counts)
    low = 0
    while low < len(counts):
        begin = ends[low] - counts[low]
        high = max(low + 1, int(np.searchsorted(ends, begin + _CHUNK, side="right")))
        _fill(out[low:high], elements[begin:ends[high - 1]], np.repeat(np.arange(high - low), counts[low:high]))
        low = high
    return out


def _fill(table: np.ndarray, elements: np.ndarray, owner: np.ndarray) -> None:
    sets, slots = table.shape
    flat = table.reshape(-1)
    multiplier = np.arange(1, slots + 1, dtype=np.uint64) * _STEP
    order = None  # each element's permutation as far as it is drawn; made when a second round is needed
    for k in range(slots):
        if not len(elements):
            return
        draw = mix(elements + multiplier[k])
        pick = k + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - k) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, k]
        np.minimum.at(flat, owner * slots + slot, (np.uint64(k) << _ROUND) | (mix(draw) >> np.uint64(8)))
        going = ((table >> _ROUND).max(axis=1) > k)[owner]
        if order is None:
            elements, owner, pick = elements[going], owner[going], pick[going]
            order = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
            order[np.arange(len(elements)), pick] = 0
        elif not going.all():
            elements, owner, order = elements[going], owner[going], order[going]
