"""A compact, exact hash table mapping short byte strings to their token counts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from zonecast.llm.support.arrays import LOW_BYTES, sliding_uint64, flatten_bytes, mix64

# Each key is stored in full in two 64-bit words, with the last byte holding its size.
MAX_KEY_BYTES = 15
SLOT_BYTES = 17


@dataclass(frozen=True)
class LengthTable:
    """Hash table backed by three flat arrays, with two candidate slots per key."""

    heads: np.ndarray
    tails: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array, lengths: np.ndarray, slots: int) -> LengthTable:
        """Build a table from distinct keys of 1 to `MAX_KEY_BYTES` bytes, highest priority first.

        A key is skipped if both of its candidate slots are occupied.
        """
        table = cls(
            *(np.zeros(slots, dtype) for dtype in (np.uint64, np.uint64, np.uint8))
        )
        heads, tails = _pack_keys(keys)
        is_pending = np.ones(len(keys), bool)
        for candidate_slots in _iter_candidate_slots(heads, tails, slots):
            eligible = np.flatnonzero(is_pending & (table.tails[candidate_slots] == 0))
            target_slots, first_indices = np.unique(
                candidate_slots[eligible], return_index=True
            )
            inserted = eligible[first_indices]
            table.heads[target_slots], table.tails[target_slots] = (
                heads[inserted],
                tails[inserted],
            )
            table.lengths[target_slots] = lengths[inserted]
            is_pending[inserted] = False
        return table

    def look_up(self, keys: pa.Array) -> np.ndarray:
        """Return each key's token count, or 0 if it is not in the table. Keys may be any size."""
        heads, tails = _pack_keys(keys)
        token_counts = np.zeros(len(keys), np.int64)
        for candidate_slots in _iter_candidate_slots(heads, tails, len(self.lengths)):
            unmatched = np.flatnonzero(token_counts == 0)
            slots = candidate_slots[unmatched]
            is_match = (self.heads[slots] == heads[unmatched]) & (
                self.tails[slots] == tails[unmatched]
            )
            token_counts[unmatched] = self.lengths[slots] * is_match
        return token_counts


def _pack_keys(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each key into two 64-bit words. Oversized keys get a size that matches no stored key."""
    data, offsets = flatten_bytes(keys)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)
    words = sliding_uint64(data)
    heads = words[starts] & LOW_BYTES[np.minimum(sizes, 8)]
    tails = words[starts + 8] & LOW_BYTES[np.clip(sizes - 8, 0, 7)]
    return heads, tails | (sizes.astype(np.uint64) << 56)


def _iter_candidate_slots(
    heads: np.ndarray, tails: np.ndarray, slots: int
) -> Iterator[np.ndarray]:
    hashes = mix64(heads + mix64(tails))
    for hash32 in (hashes >> 32, hashes & 0xFFFFFFFF):
        yield (hash32 * np.uint64(slots) >> 32).view(np.int64)
