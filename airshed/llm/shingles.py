"""Word shingles of texts and their SuperMinHash signatures."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airshed.llm import words

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.arange(4096, dtype=np.uint64) * _STEP
_ACTIVE_CELLS = 1 << 25


class ShingleSets(NamedTuple):
    """Distinct shingle hashes of a batch of texts, ascending within a text; ``first`` bounds each text's run."""

    values: np.ndarray
    first: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Distinct ``width``-word shingles of each text.

    A text with fewer words has its whole word sequence as its one shingle, a
    text without words has none.
    """
    found = words.scan(texts)
    code = words.hashes(found)
    count = np.diff(found.first)
    grams = np.zeros(len(code), np.uint64)
    for k in range(width):
        grams[:len(code) - k] += words.mix(code[k:] + _STEPS[k + 1])
    grams = words.mix(grams)
    runs = []
    for row, n in enumerate(count.tolist()):
        low = found.first[row]
        if n >= width:
            runs.append(np.unique(grams[low:low + n - width + 1]))
        elif n:
            short = words.mix(code[low:low + n] + _STEPS[1:n + 1])
            runs.append(words.mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(n)))
        else:
            runs.append(grams[:0])
    first = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int64)
    return ShingleSets(np.concatenate(runs) if runs else grams[:0], first)


def set_keys(sets: ShingleSets) -> list[bytes]:
    """A 128-bit key of each set: equal sets have equal keys."""
    totals = np.zeros((2, len(sets.values) + 1), np.uint64)
    np.cumsum(sets.values, out=totals[0, 1:])
    np.cumsum(words.mix(sets.values ^ _STEP), out=totals[1, 1:])
    pairs = (totals[:, sets.first[1:]] - totals[:, sets.first[:-1]]).T
    return [pair.tobytes() for pair in pairs]


def _draw(values: np.ndarray, step: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """For one step of each element: where its permutation swaps, and the fraction that it bids."""
    x = words.mix(values + _STEPS[step + 1])
    swap = step + (((x & np.uint64(0xFFFFFFFF)) * np.uint64(slots - step)) >> np.uint64(32)).astype(np.int64)
    return swap, (x >> np.uint64(32)).astype(np.float64) / 2.0 ** 32


def super_minhash(sets: ShingleSets, slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` values per set.

    In step j each element bids j plus a fraction for the slot that its own
    random permutation ranks j-th; a slot keeps its lowest bid.  Bids only rise
    from step to step, so a set is finished once all of its slots are taken.
    """
    n_sets = len(sets.first) - 1
    best = np.full((n_sets, slots), np.inf)
    row = np.repeat(np.arange(n_sets), np.diff(sets.first))
    slot, bid = _draw(sets.values, 0, slots)
    np.minimum.at(best.reshape(-1), row * slots + slot, bid)
    open_sets = np.flatnonzero(np.isinf(best).any(axis=1) & (np.diff(sets.first) > 0))
    sizes = np.diff(sets.first)[open_sets]
    part = np.cumsum(sizes) * slots // _ACTIVE_CELLS
    for block in np.unique(part):
        _finish(sets, open_sets[part == block], best, slots)
    return best


def _finish(sets: ShingleSets, rows: np.ndarray, best: np.ndarray, slots: int) -> None:
    """Run the steps after the first for sets that still have free slots."""
    sizes = sets.first[rows + 1] - sets.first[rows]
    row = np.repeat(rows, sizes)
    values = np.concatenate([sets.values[sets.first[r]:sets.first[r + 1]] for r in rows])
    ranks = np.tile(np.arange(slots, dtype=np.int16), (len(values), 1))
    every = np.arange(len(values))
    swap, _ = _draw(values, 0, slots)
    ranks[every, swap], ranks[:, 0] = 0, swap
    for step in range(1, slots):
        alive = np.isinf(best[rows]).any(axis=1)
        if not alive.all():
            keep = np.repeat(alive, sizes)
            row, values, ranks = row[keep], values[keep], ranks[keep]
            rows, sizes, every = rows[alive], sizes[alive], np.arange(len(values))
        if not len(values):
            return
        swap, fraction = _draw(values, step, slots)
        taken = ranks[every, swap]
        ranks[every, swap], ranks[:, step] = ranks[:, step], taken.copy()
        np.minimum.at(best.reshape(-1), row * slots + taken, step + fraction)


def prints(signatures: np.ndarray) -> np.ndarray:
    """16-bit prints of signature values, for band keys and similarity estimates."""
    return (words.mix(signatures.view(np.uint64)) >> np.uint64(48)).astype(np.uint16)
