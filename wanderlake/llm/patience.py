"""Align two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return ascending pairs of positions at which `text` and `template` have the same word.

    The common prefix and suffix are matched first. Words that occur exactly once in both remaining
    ranges are candidate anchors, and their longest increasing subsequence is kept. The gaps between
    anchors are then aligned the same way, since other words may be unique within a gap.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        left, right = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and text[left[end]] == template[right[end]]:
                pairs.append((left[end], right[end]))
                left, right = left[rest], right[rest]
        if not left or not right:
            continue
        left_unique, right_unique = _unique_positions(text, left), _unique_positions(
            template, right
        )
        anchors = longest_increasing_subsequence(
            [
                (pos, right_unique[w])
                for w, pos in left_unique.items()
                if w in right_unique
            ]
        )
        if anchors:
            pairs += anchors
            bounds = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence whose second elements increase, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        chain = (pair, chains[pile - 1] if pile else None)
        pile_tops[pile : pile + 1], chains[pile : pile + 1] = [pair[1]], [chain]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    position_by_word = {}
    for pos in positions:
        position_by_word[words[pos]] = None if words[pos] in position_by_word else pos
    return {word: pos for word, pos in position_by_word.items() if pos is not None}
