"""Bin packing over a histogram of piece lengths, using exact complements and best fit.

The histogram has one count per possible length, so running time and plan size depend on the
sequence capacity rather than the corpus size.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A combination of piece lengths shared by ``count`` sequences."""

    lengths: tuple[int, ...]
    count: int


class _SumIndex:
    """Counts of ordered singles, pairs and triples of available lengths, indexed by their sum."""

    def __init__(self, histogram: np.ndarray):
        singles = (histogram > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: len(histogram)]
        triples = np.convolve(pairs, singles)[: len(histogram)]
        empty_sum = (np.arange(len(histogram)) == 0).astype(np.int64)
        self._ways = [empty_sum, singles, pairs, triples]

    def remove(self, length: int) -> None:
        """Remove every combination that uses an exhausted length."""

        def shift_counts(size: int, multiplicity: int) -> np.ndarray:
            return np.pad(self._ways[size], (multiplicity * length, 0))[
                : len(self._ways[size])
            ]

        self._ways[1] -= shift_counts(0, 1)
        self._ways[2] -= 2 * shift_counts(1, 1) + shift_counts(0, 2)
        self._ways[3] -= (
            3 * shift_counts(2, 1) + 3 * shift_counts(1, 2) + shift_counts(0, 3)
        )

    def complement(self, gap: int, histogram: np.ndarray) -> list[int] | None:
        """Return the fewest available piece lengths (up to three) that sum to ``gap``, or None."""
        candidates = (
            lengths
            for size in (1, 2, 3)
            for lengths in self._combinations(gap, size, histogram)
        )
        return next(candidates, None)

    def _combinations(
        self, gap: int, size: int, histogram: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield combinations of ``size`` available piece lengths that sum to ``gap``.

        Even splits come first, which saves short pieces for gaps that only they can fill.
        """
        if not self._ways[size][gap]:
            return
        if not size:
            yield []
            return
        max_lengths = np.arange(-(-gap // size), gap + 1)
        is_feasible = (histogram[max_lengths] > 0) & (
            self._ways[size - 1][gap - max_lengths] > 0
        )
        for length in max_lengths[is_feasible].tolist():
            remaining = histogram.copy()
            remaining[length] -= 1
            for other_lengths in self._combinations(gap - length, size - 1, remaining):
                yield [length, *other_lengths]


def plan_patterns(length_counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use every piece in ``length_counts`` exactly once.

    Each sequence starts with the longest remaining piece. The gap is filled with an exact
    complement if one is available. Otherwise the best-fitting piece is added and the search repeats
    on the smaller gap. Each pattern is repeated as many times as the remaining counts allow.
    """
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    histogram[list(length_counts)] = list(length_counts.values())
    index = _SumIndex(histogram)
    patterns = []
    while histogram.any():
        lengths = []
        remaining = histogram.copy()
        gap = capacity
        while (candidate_lengths := np.flatnonzero(remaining[: gap + 1])).size:
            exact_fit = index.complement(gap, remaining) if lengths else None
            for length in exact_fit or [int(candidate_lengths[-1])]:
                lengths.append(length)
                remaining[length] -= 1
                gap -= length

        multiplicities = Counter(lengths)
        count = min(
            int(histogram[length]) // multiplicity
            for length, multiplicity in multiplicities.items()
        )
        patterns.append(PackingPattern(tuple(lengths), count))
        for length, multiplicity in multiplicities.items():
            histogram[length] -= multiplicity * count
            if not histogram[length]:
                index.remove(length)
    return patterns
