"""64-bit hash keys for words over a reduced alphabet and all their single-edit neighbours.

A word's key is the sum of one hash per (position, symbol) pair. Neighbour keys are derived from
the partial sums before and after the edit, so the cost is O(n) for a word of any length n.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonecast.llm.support.arrays import (
    counts_to_bounds,
    flatten_bytes,
    mix64,
    bounds_to_segment_ids,
    concat_ranges,
)


class ReducedWords:
    """A batch of words with code points reduced modulo `size`. `keys` holds one key per word."""

    def __init__(self, words: pa.Array, size: int):
        utf32_bytes = flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le")
        self._size = size
        self._symbols = np.frombuffer(utf32_bytes, "<u4").astype(np.int64) % size
        self._bounds = counts_to_bounds(pc.utf8_length(words).to_numpy())
        self._places = (
            np.arange(len(self._symbols))
            - self._bounds[bounds_to_segment_ids(self._bounds)]
        )
        self.keys = np.diff(self._sums(0)[self._bounds])

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word keys, neighbour keys) arrays, one edit type and symbol at a time.

        Different edits can produce the same neighbour, and a substitution can produce the word itself.
        """
        starts = self._bounds[:-1]
        ends = self._bounds[1:]
        lengths = np.diff(self._bounds)
        sums = self._sums(0)
        right_shifted = self._sums(1)
        left_shifted = self._sums(-1)

        word_ids = bounds_to_segment_ids(self._bounds)
        char_indices = np.arange(len(self._symbols))
        word_keys = self.keys[word_ids]
        prefix_keys = sums[char_indices] - sums[starts[word_ids]]
        yield word_keys, prefix_keys + left_shifted[ends[word_ids]] - left_shifted[
            char_indices + 1
        ]

        substitution_base = word_keys - self._terms(self._places, self._symbols)
        for symbol in range(self._size):
            yield word_keys, substitution_base + self._terms(self._places, symbol)

        word_ids = bounds_to_segment_ids(counts_to_bounds(lengths + 1))
        gaps = concat_ranges(starts, lengths + 1)
        insertion_base = (
            sums[gaps]
            - sums[starts[word_ids]]
            + right_shifted[ends[word_ids]]
            - right_shifted[gaps]
        )
        for symbol in range(self._size):
            yield self.keys[word_ids], insertion_base + self._terms(
                gaps - starts[word_ids], symbol
            )

    def _sums(self, shift: int) -> np.ndarray:
        """Return prefix sums of the hash terms, with each symbol's position offset by `shift`."""
        return counts_to_bounds(self._terms(self._places + shift, self._symbols))

    def _terms(self, positions: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
        # Add 1 so that position 0 never hashes the value 0, which is a fixed point of mix64.
        return mix64(
            mix64(((positions + 1) * self._size + symbols).view(np.uint64))
        ).view(np.int64)
