"""Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016).

Each level replaces every run of a repeated symbol with a new symbol, then does the same for every
left-right pair. A symbol's id (`name`) is a hash of what it replaces, and a hash of the id
classifies it as left or right. All tasks therefore derive the same ids without a shared dictionary.

Identical passages produce identical symbols, except near their boundaries, where the surrounding
words affect the parse. Each symbol therefore tracks its *context*: the range of words that produce
it wherever they occur. A symbol is *interior* to a window of words if its context lies within it.
"""

import math
from collections.abc import Iterator
from itertools import count, islice
from typing import NamedTuple

import numpy as np

from studydock.llm.arrays import combine_hashes, mix64, find_runs

# Words parsed per chunk, sized to fit in the CPU cache. Does not affect the results.
CHUNK_WORDS = 1 << 15

MAX_WINDOW = 255


class Symbols(NamedTuple):
    """One level of the parse: each symbol's id, first word position and context [low, high)."""

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Return the *anchor* of each sliding window over the hashed words.

    An anchor identifies a high-level interior symbol and its context. It depends only on the words
    in the window, so identical windows have identical anchors, and most adjacent windows share one.
    """
    chunk_starts = range(0, len(words) - window + 1, CHUNK_WORDS)
    chunk_anchors = (
        _compute_anchors(words[start : start + CHUNK_WORDS + window - 1], window)
        for start in chunk_starts
    )
    return np.concatenate([np.empty(0, np.uint64), *chunk_anchors])


def levels(words: np.ndarray) -> Iterator[Symbols]:
    """Yield successive recompression levels indefinitely, starting with the words themselves."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions, positions + 1)
    for level in count(1):
        yield symbols
        symbols = _compress_pairs(_compress_runs(symbols, words), level, len(words))


def _compute_anchors(words: np.ndarray, window: int) -> np.ndarray:
    # Short contexts match by chance, while long ones fit in few windows. Contexts start at about
    # three words and grow by a third with each level.
    target_span = window // 2 + 1
    max_level = max(1, math.ceil(math.log(target_span / 3, 4 / 3)))
    prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words)))
    candidates = np.zeros((window + 1, len(words)), np.uint64)
    for symbols in islice(levels(words), max_level + 1):
        is_interior = (symbols.low >= 0) & (symbols.high <= len(words))
        eligible = np.flatnonzero(is_interior & (symbols.high - symbols.low <= window))
        low = symbols.low[eligible]
        high = symbols.high[eligible]
        scores = (MAX_WINDOW - np.abs(high - low - target_span)).astype(np.uint64)
        anchor_hashes = combine_hashes(
            (symbols.name[eligible], prefix_sums[high] - prefix_sums[low])
        )
        np.maximum.at(
            candidates.ravel(),
            (high - low) * len(words) + low,
            scores << 56 | anchor_hashes >> 8,
        )

    anchors = np.zeros(len(words) - window + 1, np.uint64)
    for span in range(1, window + 1):
        np.maximum(candidates[span], candidates[span - 1], out=candidates[span])
        np.maximum(
            anchors, candidates[span, window - span :][: len(anchors)], out=anchors
        )
    return anchors


def _compress_runs(symbols: Symbols, words: np.ndarray) -> Symbols:
    """Replace each maximal run of identical symbols with a single symbol.

    One extra word of context is usually enough to show that an adjacent symbol differs.
    """
    start = symbols.start
    end = np.append(symbols.start[1:], np.int32(len(words)))
    may_extend_left = words[start - 1] == words[end - 1]
    may_extend_right = words[start] == words.take(end, mode="clip")
    extended_symbols = symbols._replace(
        low=np.minimum(symbols.low, start - 1), high=np.maximum(symbols.high, end + 1)
    )
    low, high = _extend_contexts(
        extended_symbols, may_extend_left, may_extend_right, len(words)
    )
    run_starts, run_lengths = find_runs(symbols.name)
    symbol_ids = symbols.name[run_starts]
    repeated = np.flatnonzero(run_lengths > 1)
    symbol_ids[repeated] = combine_hashes(
        (symbol_ids[repeated], run_lengths[repeated].astype(np.uint64)), seed=2
    )
    return Symbols(
        symbol_ids,
        start[run_starts],
        np.minimum.reduceat(low, run_starts),
        np.maximum.reduceat(high, run_starts),
    )


def _compress_pairs(symbols: Symbols, level: int, n_words: int) -> Symbols:
    """Merge each adjacent left-right pair of symbols into a single symbol."""
    is_left = mix64(symbols.name + np.uint64(level)).view(np.int64) < 0
    low, high = _extend_contexts(symbols, ~is_left, is_left, n_words)
    pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    symbol_ids = symbols.name.copy()
    symbol_ids[pair_starts] = combine_hashes(
        (symbol_ids[pair_starts], symbol_ids[pair_starts + 1]), seed=3
    )
    keep_indices = np.delete(np.arange(len(symbol_ids)), pair_starts + 1)
    return Symbols(
        symbol_ids[keep_indices],
        symbols.start[keep_indices],
        low[keep_indices],
        high[keep_indices],
    )


def _extend_contexts(
    symbols: Symbols, extend_left: np.ndarray, extend_right: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each context to cover those of the neighbours selected by the masks.

    Neighbours beyond either end of the input are unknown, so they get out-of-bounds contexts.
    """
    low = np.pad(symbols.low, 1, constant_values=-1)
    high = np.pad(symbols.high, 1)
    high[[0, -1]] = n_words + 1
    padded_indices = np.arange(1, len(symbols.name) + 1)
    left = padded_indices - extend_left
    right = padded_indices + extend_right
    return (
        np.minimum(symbols.low, np.minimum(low[left], low[right])),
        np.maximum(symbols.high, np.maximum(high[left], high[right])),
    )
