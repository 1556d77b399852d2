"""Compression-based text quality classifier.

One Zstandard dictionary is trained on text labelled good and one on text labelled bad. A text's
*margin* is the difference between its two compressed sizes, divided by its length in bytes. An
isotonic calibration curve, fitted on out-of-fold margins, maps the margin to the probability that
the text is good.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.llm.batches import with_text_columns
from studydock.sources.scratch import Scratch

DICTIONARY_BYTES = 64 << 10
COMPRESSION_LEVEL = 3

# A dictionary helps mostly at the start of a frame, so long texts are split into multiple frames.
FRAME_BYTES = 1024

NUM_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for labels 0 and 1, and the margin-to-score calibration points."""

    dictionaries: tuple[bytes, bytes]
    margins: tuple[float, ...]
    scores: tuple[float, ...]

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Add or replace the `margin` and `score` (0 to 1) columns.

        Each row is scored independently, using only its full text. Null text is treated as empty,
        and empty text has a margin of 0.
        """

        def score_batch(texts: list[bytes]) -> list[np.ndarray]:
            margins = _compute_margins(texts, self.dictionaries)
            return [margins, np.interp(margins, self.margins, self.scores)]

        output_schema = pa.schema({"margin": pa.float64(), "score": pa.float64()})
        return with_text_columns(documents_df, "text", score_batch, output_schema)


def train_quality_model(
    documents_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 12 << 20,
) -> QualityModel:
    """Fit a model to documents (doc_id, text) and labels (doc_id, quality: 0 or 1).

    Training uses at most `sample_rows` texts and `sample_bytes` bytes per label, excluding texts
    larger than a quarter of `sample_bytes`. The sample is selected by hash and reweighted to match
    the class counts of all labelled documents. Null and invalid labels are ignored, and rows are
    deduplicated. If either class has no sampled texts, the model always predicts the smoothed
    fraction of good labels, or 0.5 if there are no labelled documents.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts_df = documents_df.select(
        "doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("draw")
    )
    valid_labels_df = labels_df.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sizes_df = texts_df.select("doc_id", "draw", F.length("text").alias("size"))
    with Scratch(documents_df.sparkSession) as scratch:
        examples_df = scratch.materialize(
            sizes_df.distinct().join(valid_labels_df.distinct(), "doc_id")
        )
        label_counts = dict(examples_df.groupBy("quality").count().collect())
        thresholds = [
            _find_sample_hash_threshold(examples_df, label, sample_rows, sample_bytes)
            for label in (0, 1)
        ]
        sample_keys_df = examples_df.filter(
            F.col("draw") <= F.lit(thresholds).cast("array<long>")[F.col("quality")]
        )
        sample_df = texts_df.join(F.broadcast(sample_keys_df), ["doc_id", "draw"])
        rows = sorted(sample_df.select("draw", "quality", "text").distinct().collect())
    samples = [
        [bytes(row.text) for row in rows if row.quality == label] for label in (0, 1)
    ]
    return _fit(samples, [label_counts.get(label, 0) for label in (0, 1)])


def _find_sample_hash_threshold(
    examples_df: DataFrame, label: int, max_rows: int, size: int
) -> int | None:
    """Return the largest hash that keeps a label's sample within `max_rows` and `size` bytes."""
    eligible_df = examples_df.filter(
        (F.col("quality") == label) & (F.col("size") <= size // 4)
    )
    candidates = eligible_df.orderBy("draw").take(max_rows)
    num_sampled = bisect_right(list(accumulate(row.size for row in candidates)), size)
    return candidates[num_sampled - 1].draw if num_sampled else None


def _fit(samples: list[list[bytes]], label_counts: list[int]) -> QualityModel:
    if not all(samples):
        return QualityModel(
            (b"", b""), (0.0,), ((label_counts[1] + 1) / (sum(label_counts) + 2),)
        )
    margins, labels = [], []
    for fold in range(NUM_FOLDS):
        train_samples = [
            [text for i, text in enumerate(texts) if i % NUM_FOLDS != fold]
            for texts in samples
        ]
        dictionaries = _train_dictionaries(train_samples)
        for label, texts in enumerate(samples):
            margins.extend(_compute_margins(texts[fold::NUM_FOLDS], dictionaries))
            labels.extend([label] * len(texts[fold::NUM_FOLDS]))
    weights = np.divide(label_counts, [len(texts) for texts in samples])[labels]
    calibration = _fit_isotonic_regression(
        np.array(margins), np.array(labels), weights / weights.mean()
    )
    return QualityModel(_train_dictionaries(samples), *calibration)


def _train_dictionaries(samples: list[list[bytes]]) -> tuple[bytes, bytes]:
    """Train one dictionary per label, falling back to raw text if there is too little data."""
    dict_size = min(DICTIONARY_BYTES, *(sum(map(len, texts)) // 4 for texts in samples))
    try:
        return tuple(
            zstandard.train_dictionary(
                dict_size,
                [frame for text in texts for frame in _split_frames(text)],
                k=64,
                d=6,
                level=COMPRESSION_LEVEL,
            ).as_bytes()
            for texts in samples
        )
    except zstandard.ZstdError:
        return tuple(b"".join(texts)[-DICTIONARY_BYTES:] for texts in samples)


def _split_frames(text: bytes) -> list[bytes]:
    return [
        text[start : start + FRAME_BYTES] for start in range(0, len(text), FRAME_BYTES)
    ]


def _compute_margins(
    texts: Sequence[bytes], dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return each text's margin, positive when the good-text dictionary compresses it better."""
    bad_sizes, good_sizes = (
        _compressed_sizes(texts, dictionary) for dictionary in dictionaries
    )
    return (bad_sizes - good_sizes) / np.array([len(text) or 1 for text in texts])


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(len(compress(frame)) for frame in _split_frames(text)) for text in texts],
        float,
    )


def _fit_isotonic_regression(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[tuple]:
    """Fit a centred isotonic regression (Oron and Flournoy, 2017).

    Merge adjacent pools until the weighted fraction of positive labels is strictly increasing,
    then return the pools' mean margins and scores.
    """
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    total_weights = np.bincount(inverse, weights)
    positive_weights = np.bincount(inverse, weights * labels)
    pools = []
    for pool in np.column_stack(
        (total_weights, positive_weights, total_weights * unique_margins)
    ):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0] - 1e-9:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_weights, pool_positives, margin_sums = np.array(pools).T
    # Clip the scores because a finite sample cannot justify a probability of exactly 0 or 1.
    epsilon = 1 / (len(labels) + 2)
    return [
        tuple(values.tolist())
        for values in (
            margin_sums / pool_weights,
            np.clip(pool_positives / pool_weights, epsilon, 1 - epsilon),
        )
    ]
