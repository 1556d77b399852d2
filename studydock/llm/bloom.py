"""Bloom filter cascades, built and queried with built-in Spark functions.

The first level stores the member keys. The second stores the non-members that pass the first, the
third the members that pass the second, and so on until a level has no false positives (Larisch
et al., "CRLite", 2017). A key is a member if it passes an odd number of consecutive levels from the
first. The result is exact for every key in the universe used to build the cascade.
"""

import json
import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studydock.sources.scratch import Scratch

MAX_HASHES = 8


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, error_rate: float, seed: int
    ) -> Self:
        """Build a filter from the `key` column, sized for `num_keys` values."""
        num_hashes = min(MAX_HASHES, max(1, round(-math.log2(error_rate))))
        num_words = math.ceil(
            -num_keys * num_hashes / math.log1p(-(error_rate ** (1 / num_hashes))) / 64
        )
        bits = F.explode(
            F.array(*_bit_positions(F.col("key"), seed, num_hashes, num_words))
        ).alias("bit")
        bits_by_word = keys_df.select(bits).groupBy(F.expr("bit DIV 64"))
        nonzero_words = dict(
            bits_by_word.agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))")).collect()
        )
        return cls(
            seed, num_hashes, tuple(nonzero_words.get(i, 0) for i in range(num_words))
        )

    def may_contain(self, key: Column) -> Column:
        # Spark constant-folds this into a single array literal.
        words = F.from_json(F.lit(json.dumps(self.words)), "array<long>")

        def is_set(bit: Column) -> Column:
            word = F.get(words, F.shiftright(bit, 6).cast("int"))
            return F.getbit(word, (bit % 64).cast("int")) == 1

        return F.forall(
            F.array(*_bit_positions(key, self.seed, self.hashes, len(self.words))),
            is_set,
        )


@dataclass(frozen=True)
class BloomFilterCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members_df: DataFrame, universe_df: DataFrame, universe_size: int
    ) -> Self:
        """Build a cascade that separates the keys in `members_df` from the rest of `universe_df`.

        The first level is sized to produce fewer false positives than there are member keys. The
        cascade therefore takes a few bytes per member even for a large universe, which is scanned
        once and not shuffled. Both DataFrames must have a single non-null column, `key`.
        `universe_df` may contain duplicates.
        """
        levels = []
        with Scratch(members_df.sparkSession) as scratch:
            include_df, exclude_df = (
                scratch.materialize(members_df.distinct()),
                universe_df,
            )
            while num_keys := include_df.count():
                error_rate = (
                    0.25 if levels else num_keys / max(4 * num_keys, 2 * universe_size)
                )
                levels.append(
                    BloomFilter.of(include_df, num_keys, error_rate, seed=len(levels))
                )
                false_positives_df = exclude_df.filter(
                    levels[-1].may_contain(F.col("key"))
                )
                if exclude_df is universe_df:
                    false_positives_df = scratch.materialize(
                        false_positives_df.distinct()
                    ).join(include_df, "key", "anti")
                include_df, exclude_df = (
                    scratch.materialize(false_positives_df),
                    include_df,
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        def apply_level(acc: Column, level: BloomFilter) -> Column:
            return level.may_contain(key) & ~acc

        return reduce(apply_level, reversed(self.levels), F.lit(False))


def _bit_positions(
    key: Column, seed: int, num_hashes: int, num_words: int
) -> list[Column]:
    return [
        F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), 64 * num_words)
        for i in range(num_hashes)
    ]
