"""Split a batch of texts into words without allocating a Python object per word."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from studydock.llm.arrays import offsets, expand_ranges

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, flattened in input order."""

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray  # vocabulary index of each word
    bounds: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    edges: (
        np.ndarray
    )  # each word's [start, end) byte offsets in the texts joined by one separator

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all `width`-word windows that fit within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts() - width + 1, 0))


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, lower=False
) -> Words:
    """Split UTF-8 texts on ASCII separators. If `lower` is set, lowercase A-Z only."""
    joined = separators[:1].join([b"", *texts, b""])
    if lower:
        joined = joined.lower()
    is_word_byte = bytes(code not in separators for code in range(256))
    in_word = np.frombuffer(joined.translate(is_word_byte), bool)
    spans = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    buffers = (offsets(spans[:, 1] - spans[:, 0]), joined.translate(None, separators))
    words = pa.Array.from_buffers(
        pa.large_binary(), len(spans), [None, *map(pa.py_buffer, buffers)]
    )
    encoded = words.dictionary_encode()
    bounds = np.searchsorted(spans[:, 0], text_offsets(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds, spans)


def text_offsets(texts: Sequence[bytes]) -> np.ndarray:
    """Return each text's starting byte offset, in the same coordinates as `Words.edges`."""
    return offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
