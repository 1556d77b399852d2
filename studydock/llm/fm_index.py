"""An FM-index over a sequence of integers (Ferragina and Manzini, 2000).

All operations are vectorized over arrays of queries.
"""

import numpy as np

from studydock.llm.arrays import changes, offsets


class RankBitVector:
    """A packed bit vector supporting rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        masks = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A balanced wavelet tree with its nodes concatenated into one bit vector per level.

    Each level partitions the symbols by one bit, least significant first, with zeros on the left
    (Claude et al., "The wavelet matrix", 2015). The leaves are therefore sorted, and a position
    maps to the number of smaller symbols plus its rank among equal symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def leaf_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each query, count all smaller symbols plus the equal symbols before its position."""
        for level, bits in enumerate(self._levels):
            positions = self._descend(bits, symbols & (1 << level) != 0, positions)
        return positions

    def own_leaf_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the `leaf_rank` of the symbol stored at each position."""
        for bits in self._levels:
            positions = self._descend(bits, bits.get(positions), positions)
        return positions

    @staticmethod
    def _descend(
        bits: RankBitVector, go_right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        ones_before = bits.rank(positions)
        return np.where(go_right, bits.zeros + ones_before, positions - ones_before)


class FMIndex:
    """A phrase search index over a sequence of positive integers.

    Instead of the original sequence, it stores the Burrows-Wheeler transform as a wavelet tree,
    plus the position of every suffix that starts at a multiple of `sample_step`.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_step == 0
        self._size = len(text)
        self._tree = WaveletTree(text[suffixes - 1])
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for phrases given as ranges of `symbols`.

        Phrase symbols must be in the index's alphabet. Returns each phrase's first suffix array
        row and its occurrence count.
        """
        row_ranges = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[
                (lengths[active] >= step)
                & (row_ranges[0, active] < row_ranges[1, active])
            ]
            query_symbols = symbols[starts[active] + lengths[active] - step]
            row_ranges[:, active] = self._tree.leaf_rank(
                query_symbols, row_ranges[:, active]
            )
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._is_sampled.get(rows)
            positions[pending[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._tree.own_leaf_rank(rows[~is_sampled])
            positions[pending] += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text terminated by a unique 0 sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and
    Sadakane, 2007).
    """
    size = len(text)
    symbol_bits = max(int(text.max()).bit_length(), 8)
    prefix_len = 63 // symbol_bits
    keys = np.zeros(len(text), np.int64)
    for shift in range(prefix_len):
        keys <<= symbol_bits
        keys[: max(size - shift, 0)] |= text[shift:]

    order = np.empty(size, np.int32)
    rank = np.empty(size, np.int32)
    slots = suffixes = np.arange(size, dtype=np.int32)
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = changes(keys[key_order])
        order[slots], rank[suffixes] = suffixes, np.maximum.accumulate(
            slots * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return order
