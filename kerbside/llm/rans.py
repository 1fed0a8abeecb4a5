"""Static range asymmetric numeral systems (Duda, 2013), with interleaved lanes (Giesen, 2014).

Symbol i belongs to lane ``i % lanes``. All lanes advance in lockstep as NumPy vectors and share one
stream of 32-bit words. The final encoder states are the initial decoder states.
"""

from functools import cached_property

import numpy as np

SCALE_BITS = 22
_WORD_BITS = 32
_STATE_LOWER_BOUND = 1 << 31


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to frequencies summing to ``2**SCALE_BITS``; nonzero counts stay nonzero."""
    is_observed = counts > 0
    if not is_observed.any():
        return np.zeros_like(counts)
    remaining_slots = (1 << SCALE_BITS) - int(is_observed.sum())
    frequencies = (counts / counts.sum() * remaining_slots).astype(
        np.int64
    ) + is_observed
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes ids using a static table of scaled frequencies, indexed by id."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(len(self._frequencies), dtype="<u4")
        return np.repeat(ids, self._frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``ids`` and return the final lane states and the stream of 32-bit words."""
        if not self._frequencies[ids].all():
            raise ValueError("an id has no frequency")
        states = np.full(lanes, _STATE_LOWER_BOUND, dtype="<u8")
        words = [np.empty(0, dtype="<u4")]
        for offset in reversed(range(0, len(ids), lanes)):
            symbols = ids[offset : offset + lanes]
            frequency = self._frequencies[symbols]
            state = states[: len(symbols)]
            renorm_lanes = np.flatnonzero(state >> (63 - SCALE_BITS) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << SCALE_BITS) + remainder + self._starts[symbols]
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        states, lanes, words_read = states.copy(), len(states), 0
        ids = np.empty(count, dtype="<u4")
        for offset in range(0, count, lanes):
            state = states[: count - offset]
            slot = state & ((1 << SCALE_BITS) - 1)
            symbols = ids[offset : offset + lanes] = self._id_of_slot[slot]
            state[:] = (
                self._frequencies[symbols] * (state >> SCALE_BITS)
                + slot
                - self._starts[symbols]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | words[words_read : words_read + len(renorm_lanes)]
            )
            words_read += len(renorm_lanes)
        if words_read != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError("the words were not encoded with this frequency table")
        return ids
