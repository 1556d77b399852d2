"""Shingle sets, MinHash signatures and parity bitmaps.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once and
assigned to a bin, and each bin keeps its minimum hash. Empty bins are filled by optimal
densification (Shrivastava, 2017), in which each probes the other bins in its own random order.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from studydock.llm.arrays import changes, combine_hashes, mix64, offsets
from studydock.llm.words import split_words

PARITY_BITS_PER_SHINGLE = 8


class ShingleSets(NamedTuple):
    """Sorted, distinct shingle hashes for each text in a batch, with the offsets of each set."""

    hashes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def each(self) -> list[np.ndarray]:
        return [self.hashes[start:end] for start, end in pairwise(self.bounds)]


def build_shingle_sets(texts: Sequence[bytes], width: int) -> ShingleSets:
    """Hash lowercase word shingles. A non-empty text under `width` words yields one shingle."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    num_windows = max(len(hashes) - width + 1, 0)
    window_hashes = combine_hashes(hashes[i : i + num_windows] for i in range(width))
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            shingles = np.sort(window_hashes[start : end - width + 1])
            sets.append(shingles[changes(shingles)])
        else:
            sets.append(
                combine_hashes(hashes[start:end, None]) if end > start else hashes[:0]
            )
    return ShingleSets(
        np.concatenate(sets), offsets([len(shingle_set) for shingle_set in sets])
    )


def compute_signatures(sets: ShingleSets, num_bins: int) -> np.ndarray:
    """Compute a MinHash signature of `num_bins` values for each set.

    The probability that two signatures match in a bin is the Jaccard similarity of their sets.
    """
    set_ids = np.repeat(np.arange(len(sets.sizes())), sets.sizes())
    slots = set_ids * num_bins + (
        (sets.hashes >> 32) * np.uint64(num_bins) >> 32
    ).astype(np.int64)
    min_indices = np.flatnonzero(changes(slots))
    values = np.zeros(len(sets.sizes()) * num_bins, np.uint64)
    is_filled = np.zeros(len(values), bool)
    values[slots[min_indices]], is_filled[slots[min_indices]] = (
        sets.hashes[min_indices],
        True,
    )

    empty_slots = np.flatnonzero(~is_filled & np.repeat(sets.sizes() > 0, num_bins))
    bin_ids = empty_slots % num_bins
    for probes in _probe_orders(num_bins):
        if not len(empty_slots):
            break
        source_slots = empty_slots - bin_ids + probes[bin_ids]
        values[empty_slots] = values[source_slots]
        misses = np.flatnonzero(~is_filled[source_slots])
        empty_slots = empty_slots[misses]
        bin_ids = bin_ids[misses]
    return values.reshape(-1, num_bins)


def band_buckets(sets: ShingleSets, num_bands: int, band_size: int) -> np.ndarray:
    """Compute an LSH bucket per set and band by hashing the band index and its signature slice."""
    banded = compute_signatures(sets, num_bands * band_size).reshape(
        -1, band_size, num_bands
    )
    return combine_hashes(
        (mix64(np.arange(num_bands, dtype=np.uint64)), *banded.swapaxes(0, 1))
    )


def parity_bitmap_width(num_shingles: int) -> int:
    """Return the parity bitmap width in 64-bit words for this set size, always a power of two."""
    return 1 << (num_shingles * PARITY_BITS_PER_SHINGLE // 64).bit_length()


def build_parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap by flipping one bit per shingle.

    Shared shingles cancel out, so the Hamming distance between two bitmaps folded to the same width
    is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo,
    "Bitmap filter", 2020).
    """
    bitmap = np.zeros(parity_bitmap_width(len(shingles)), np.uint64)
    word_indices = (shingles >> 6).astype(np.int64) % len(bitmap)
    np.bitwise_xor.at(bitmap, word_indices, 1 << (shingles & 63))
    return bitmap


def fold_bitmap(bitmap: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold a parity bitmap into the equivalent bitmap at a smaller width."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, width))


def _probe_orders(num_bins: int) -> np.ndarray:
    """Return the probe sequences, where row n holds the bin that each bin probes on attempt n."""
    sort_keys = mix64(np.arange(1, num_bins * num_bins + 1, dtype=np.uint64))
    return np.argsort(sort_keys.reshape(num_bins, num_bins)).T
