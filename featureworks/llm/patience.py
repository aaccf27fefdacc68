"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

import bisect
from collections.abc import Hashable, Iterable, Sequence


def align(
    text: Sequence[Hashable], template: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the (text, template) index pairs of aligned words, ascending in both sequences.

    Words that occur exactly once in each sequence are candidate anchors, and their longest common subsequence is
    kept. The gaps between anchors are then aligned in the same way, since more words are unique within a smaller range.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, template_lo, template_hi = gaps.pop()
        if text_lo == text_hi or template_lo == template_hi:
            continue
        anchors = _find_anchors(
            text, template, text_lo, text_hi, template_lo, template_hi
        )
        pairs += anchors
        if anchors:
            boundaries = [
                (text_lo - 1, template_lo - 1),
                *anchors,
                (text_hi, template_hi),
            ]
            gaps += [
                (i + 1, next_i, j + 1, next_j)
                for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def longest_increasing_subsequence(values: Sequence[int]) -> list[int]:
    """Return the indices of a longest strictly increasing subsequence, using patience sorting."""
    pile_tops, predecessors = [], []
    for i, value in enumerate(values):
        pile = bisect.bisect_left(pile_tops, value, key=values.__getitem__)
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [i]
    indices = pile_tops[-1:]
    while indices and predecessors[indices[-1]] is not None:
        indices.append(predecessors[indices[-1]])
    return indices[::-1]


def _find_anchors(
    text: Sequence,
    template: Sequence,
    text_lo: int,
    text_hi: int,
    template_lo: int,
    template_hi: int,
) -> list[tuple[int, int]]:
    """Find the anchors within one gap.

    Prefer a common prefix or suffix adjacent to an existing anchor, then unique words, and fall back to any common
    prefix or suffix.
    """
    forward_pairs = zip(range(text_lo, text_hi), range(template_lo, template_hi))
    backward_pairs = zip(
        reversed(range(text_lo, text_hi)), reversed(range(template_lo, template_hi))
    )
    prefix = _find_matching_run(text, template, forward_pairs)
    suffix = _find_matching_run(text, template, backward_pairs)[::-1]
    if prefix and template_lo > 0:
        return prefix
    if suffix and template_hi < len(template):
        return suffix
    template_pos = _unique_word_positions(template, template_lo, template_hi)
    candidates = [
        (i, template_pos[word])
        for word, i in _unique_word_positions(text, text_lo, text_hi).items()
        if word in template_pos
    ]
    return (
        [
            candidates[idx]
            for idx in longest_increasing_subsequence([j for _, j in candidates])
        ]
        or prefix
        or suffix
    )


def _find_matching_run(
    text: Sequence, template: Sequence, index_pairs: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    run = []
    for i, j in index_pairs:
        if text[i] != template[j]:
            break
        run.append((i, j))
    return run


def _unique_word_positions(
    words: Sequence, start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for pos in range(start, end):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}
