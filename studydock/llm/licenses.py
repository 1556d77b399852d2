"""Detect license texts and notices in documents, even when reflowed, reworded or truncated.

Each template is aligned with the words around every occurrence of its first required word. A
match's coverage is the fraction of template words in the highest-scoring alignment segment.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydock.llm.alignment import align
from studydock.llm.batches import with_text_columns
from studydock.llm.license_templates import TEMPLATES, Template
from studydock.llm.words import ASCII_NON_ALPHANUMERIC, split_words

# Penalty for each word in the text that is not in the template; an aligned word scores 1.
INSERTION_COST = 0.4

_WORD = re.compile(f"[^{re.escape(ASCII_NON_ALPHANUMERIC.decode())}]+")
_MATCH = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


class _TokenizedTemplate(NamedTuple):
    template: Template
    words: list[str]
    required: list[str]


class _Match(NamedTuple):
    merit: float
    coverage: float
    first: int
    last: int
    template: Template


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add `licenses` (all matches, best first) and the top `license`, `category` and `coverage`.

    A match is (license, category, coverage, start, end), with code point offsets and an exclusive
    end. Case, punctuation and line breaks are ignored. When matches overlap, only the best is kept,
    scored by aligned words minus penalties for missing and inserted words. Ties are broken by
    earliest position, then template order.

    Each row is scanned independently and in full. If nothing matches, as with null or empty text,
    `licenses` is empty, `coverage` is 0, and `license` and `category` are null. Existing columns
    with the same names are overwritten.
    """
    by_keyword = defaultdict(list)
    for template in templates:
        tokenized = _TokenizedTemplate(
            template, _words(template.text), _words(template.required)
        )
        if not tokenized.required or not set(tokenized.required) <= set(
            tokenized.words
        ):
            raise ValueError(
                f"{template.license} must require one or more of its own words."
            )
        by_keyword[tokenized.required[0]].append(tokenized)
    scan = partial(_scan, by_keyword=dict(by_keyword), min_coverage=min_coverage)
    scanned = with_text_columns(
        documents, "text", scan, pa.schema({"licenses": pa.list_(_MATCH)})
    )
    best_match = F.get("licenses", 0)
    return scanned.withColumns(
        {
            "license": best_match["license"],
            "category": best_match["category"],
            "coverage": F.coalesce(best_match["coverage"], F.lit(0.0)),
        }
    )


def _words(text: str) -> list[str]:
    return _WORD.findall(text.encode().lower().decode())


def _scan(texts: list[bytes], by_keyword: dict, min_coverage: float) -> list[list]:
    words = split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)
    keywords = pa.array(list(by_keyword), pa.large_binary())
    is_keyword = pc.is_in(words.vocabulary, keywords).to_numpy(zero_copy_only=False)
    results = [[] for _ in texts]
    for row in np.unique(words.owners(np.flatnonzero(is_keyword[words.codes]))):
        text = texts[row].decode(errors="replace")
        spans = None
        is_matched = np.zeros(words.bounds[row + 1] - words.bounds[row], bool)
        matches = _find_matches(_words(text), by_keyword, min_coverage)
        for _, coverage, first, last, template in sorted(
            matches, key=lambda match: -match.merit
        ):
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                spans = spans or [word.span() for word in _WORD.finditer(text)]
                match_span = (spans[first][0], spans[last][1])
                results[row].append(
                    (template.license, template.category, coverage, *match_span)
                )
    return [results]


def _find_matches(
    words: list[str], by_keyword: dict, min_coverage: float
) -> Iterator[_Match]:
    for pos, word in enumerate(words):
        for template, pattern, required in by_keyword.get(word, ()):
            before = pattern.index(word)
            after = len(pattern) - pattern.index(word)
            # The narrow window excludes adjacent notices; the padded one allows for insertions.
            for padding in (0, len(pattern) // 2 + 1):
                start = max(pos - before - padding, 0)
                window = words[start : pos + after + padding]
                if not all(required_word in window for required_word in required):
                    continue
                segment_score, pairs = _best_alignment_segment(align(window, pattern))
                coverage = len(pairs) / len(pattern)
                aligned_words = {pattern[i] for _, i in pairs}
                if coverage >= min_coverage and aligned_words.issuperset(required):
                    score = segment_score - (len(pattern) - len(pairs))
                    yield _Match(
                        score,
                        coverage,
                        start + pairs[0][0],
                        start + pairs[-1][0],
                        template,
                    )


def _best_alignment_segment(
    pairs: list[tuple[int, int]],
) -> tuple[float, list[tuple[int, int]]]:
    """Return the score and pairs of the best segment, trimming distant matches at either end."""
    best, score, start = (0.0, 0, 0), 0.0, 0
    for i, (pos, _) in enumerate(pairs):
        score -= INSERTION_COST * (pos - pairs[i - 1][0] - 1) if i else 0
        if score <= 0:
            score, start = 0.0, i
        score += 1
        best = max(best, (score, start, i + 1))
    return best[0], pairs[best[1] : best[2]]
