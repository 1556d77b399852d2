"""Encode texts as token IDs, stored as little-endian unsigned 32-bit integers."""

from collections.abc import Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from studydock.llm.arrays import offsets
from studydock.llm.words import split_words

TOKEN_DTYPE = np.dtype("<u4")

# Soft size limit for each Python worker's cache of words and their token IDs.
CACHE_BYTES = 16 << 20

_WORDS_PER_CALL = 256


class Encoder:
    """A tokenizer loaded from a `tokenizers` JSON file, which only the driver needs to access.

    Set `by_word` only if the tokenizer discards whitespace and tokenizes each word independently.
    Each distinct word is then encoded once, which produces the same IDs several times faster.
    """

    def __init__(self, path: str | Path, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._cache = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token IDs of each UTF-8 text, without adding special tokens."""
        if not self._by_word:
            return [self._ids(_decode_utf8(text)).tobytes() for text in texts]
        words = split_words(texts)
        ids = self._lookup(words.vocabulary.cast(pa.binary())).take(words.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, ids), b""
        ).to_pylist()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )

    def _lookup(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return token IDs for distinct words. The cache never evicts, as common words appear early."""
        indices = pc.index_in(self._cache["word"], words)
        hit_indices = indices.drop_null().to_numpy()
        cached = self._cache["ids"].filter(indices.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        encoded = list(map(self._each, batched(new_words.to_pylist(), _WORDS_PER_CALL)))
        if encoded and self._cache.nbytes < CACHE_BYTES:
            new_entries = pa.table(
                [new_words, pa.concat_arrays(encoded)], schema=self._cache.schema
            )
            self._cache = pa.concat_tables([self._cache, new_entries])
        order = np.argsort(np.concatenate((hit_indices, miss_indices)))
        return (
            pa.chunked_array([*cached.chunks, *encoded], pa.binary())
            .combine_chunks()
            .take(order)
        )

    def _each(self, words: Sequence[bytes]) -> pa.BinaryArray:
        """Encode words in one tokenizer call, then split the IDs by word using token offsets."""
        texts = list(map(_decode_utf8, words))
        encoding = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        word_starts = offsets([len(text) + 1 for text in texts])
        bounds = np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        buffers = (
            (bounds * TOKEN_DTYPE.itemsize).astype(np.int32),
            np.array(encoding.ids, TOKEN_DTYPE),
        )
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")
