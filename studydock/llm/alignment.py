"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise


def align(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Return (text, template) index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors. The longest chain of anchors in the
    same order is extended over adjacent matching words. The remaining gaps are then aligned in the
    same way, since a frequent word may be unique within a gap.
    """
    matches = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_lo, template_lo), (text_hi, template_hi) = gaps.pop()
        while (
            template_lo >= 0 and min(text_hi - text_lo, template_hi - template_lo) > 1
        ):
            if text[text_lo + 1] != template[template_lo + 1]:
                break
            text_lo = text_lo + 1
            template_lo = template_lo + 1
            matches.append((text_lo, template_lo))
        while (
            template_hi < len(template)
            and min(text_hi - text_lo, template_hi - template_lo) > 1
        ):
            if text[text_hi - 1] != template[template_hi - 1]:
                break
            text_hi = text_hi - 1
            template_hi = template_hi - 1
            matches.append((text_hi, template_hi))
        text_index = _index_word_positions(text, text_lo + 1, text_hi)
        template_index = _index_word_positions(template, template_lo + 1, template_hi)
        if chain := longest_increasing_subsequence(
            _find_anchors(text_index, template_index)
        ):
            matches += chain
            gaps += pairwise([(text_lo, template_lo), *chain, (text_hi, template_hi)])
    return sorted(matches)


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find a longest subsequence with strictly increasing second values by patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1])
        pile_tops[pile_idx : pile_idx + 1] = [pair[1]]
        piles[pile_idx : pile_idx + 1] = [
            (pair, piles[pile_idx - 1] if pile_idx else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _index_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, list[int]]:
    positions = defaultdict(list)
    for position in range(start, end):
        positions[words[position]].append(position)
    return positions


def _find_anchors(text_index: dict, template_index: dict) -> list[tuple[int, int]]:
    """Return position pairs of words that occur once in each sequence, in text order.

    If there are none, fall back to the first occurrence of the least frequent shared word.
    """
    shared = [
        (positions, template_index[word])
        for word, positions in text_index.items()
        if word in template_index
    ]
    unique = [pair for pair in shared if len(pair[0]) == len(pair[1]) == 1]
    anchors = unique or sorted(shared, key=lambda pair: len(pair[0]) + len(pair[1]))[:1]
    return [
        (text_positions[0], template_positions[0])
        for text_positions, template_positions in anchors
    ]
