"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for each maximal scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring ones on either side.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores, dtype=float)])
    candidates: list[_Candidate] = []
    for index in np.flatnonzero(scores > 0).tolist():
        start = index
        total_before = prefix_sums[index]
        total_after = prefix_sums[index + 1]
        predecessor = len(candidates) - 1
        while True:
            # Each candidate links to the last one with a lower starting sum, which avoids rescans.
            while (
                predecessor >= 0
                and candidates[predecessor].total_before >= total_before
            ):
                predecessor = candidates[predecessor].lower
            if predecessor < 0 or candidates[predecessor].total_after >= total_after:
                break
            merged = candidates[predecessor]
            del candidates[predecessor:]
            start = merged.start
            total_before = merged.total_before
            predecessor = merged.lower
        candidates.append(
            _Candidate(start, index + 1, total_before, total_after, predecessor)
        )
    return [(c.start, c.end, float(c.total_after - c.total_before)) for c in candidates]
