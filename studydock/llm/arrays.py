"""Shared NumPy helpers for hashing, run-length encoding and ranges."""

from collections.abc import Iterable

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(columns: Iterable[np.ndarray], seed: int = 1) -> np.ndarray:
    """Combine columns of 64-bit hashes into one hash per row. Column order matters."""
    state = np.uint64(seed)
    for column in columns:
        state = state ^ column
        state *= np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> 29
    return state


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans and return them sorted. Adjacent spans are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]
