"""NumPy kernels for blocks of concatenated texts: tokenization, rolling hashes and minimizers."""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from zonecast.llm.support.tasks import BLOCK_BYTES, find_run_starts

# Target chunk size. A block only exceeds it when its last text is long.
PIECE_BYTES = 2 * BLOCK_BYTES

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# The multipliers of the SplitMix64 finalizer.
_MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# LOW_BYTES[n] is the mask for the first n bytes of a little-endian uint64, for n from 0 to 8.
LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordOffsets(NamedTuple):
    """The byte range of every word; text `i` has the words from `bounds[i]` to `bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class WordChunk(NamedTuple):
    """A chunk of consecutive `words` from a block of texts, as offsets into `data`.

    The first `own` words do not overlap any later chunk. For each text in the block, `skipped`
    counts its words before this chunk, and `complete` is true if it has no words outside it.
    """

    data: np.ndarray
    words: WordOffsets
    own: int
    skipped: np.ndarray
    complete: np.ndarray


class Runs(NamedTuple):
    """Runs of consecutive windows sharing a minimizer (`anchor`). Offsets are block-relative."""

    row: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    occurrences: np.ndarray

    def folded(self, keys: np.ndarray) -> tuple["Runs", np.ndarray]:
        """Merge a row's adjacent runs whose anchors have equal `keys`, as in periodic text."""
        run_starts = np.union1d(find_run_starts(keys), find_run_starts(self.row))
        counts = (
            np.add.reduceat(values, run_starts)
            for values in (self.windows, self.occurrences)
        )
        return (
            Runs(
                self.row[run_starts],
                self.anchor[run_starts],
                self.first[run_starts],
                *counts
            ),
            keys[run_starts],
        )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | ((data - np.uint8(65) < 26).view(np.uint8) << 5)


def find_words(data: np.ndarray, bounds: np.ndarray) -> WordOffsets:
    """Split on ASCII whitespace and return word offsets. Words never cross text boundaries."""
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordOffsets(starts, ends, np.searchsorted(starts, bounds))


def iter_word_chunks(texts: pa.Array, window: int) -> Iterator[WordChunk]:
    """Yield overlapping chunks of a block so each n-gram of `window` words is in exactly one.

    A chunk exceeds `PIECE_BYTES` only when a single window does.
    """
    data, bounds = flatten_bytes(texts)
    skipped = np.zeros(len(texts), np.int64)
    chunk_bytes = PIECE_BYTES
    while len(data) > chunk_bytes:
        offsets = find_words(data[:chunk_bytes], bounds.clip(0, chunk_bytes))
        # Exclude the last word, which may be truncated at the chunk boundary.
        count = len(offsets.starts) - 1
        if count < window:
            chunk_bytes *= 2
            continue
        words = WordOffsets(
            offsets.starts[:count], offsets.ends[:count], offsets.bounds.clip(0, count)
        )
        stride = count - window + 1
        end = offsets.starts[count]
        yield WordChunk(
            data[:end], words, stride, skipped, (skipped == 0) & (bounds[1:] <= end)
        )
        skipped = skipped + np.diff(offsets.bounds.clip(0, stride))
        consumed = offsets.starts[stride]
        data = data[consumed:]
        bounds = bounds - consumed
        chunk_bytes = PIECE_BYTES
    words = find_words(data, bounds.clip(0))
    yield WordChunk(data, words, len(words.starts), skipped, skipped == 0)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values)
    is_new = np.ones(len(sorted_values), bool)
    is_new[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_new]


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the segment in `bounds` that contains it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX[0]
    values = (values ^ (values >> 27)) * _MIX[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, up to eight past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, mixing every 8-byte chunk with its position.

    Unlike a polynomial hash, this has no structured families of colliding inputs.
    """
    counts = (ends - starts + 7) // 8
    bounds = counts_to_bounds(counts)
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    offsets = starts[segment_ids] + 8 * (np.arange(bounds[-1]) - bounds[segment_ids])
    remaining = ends[segment_ids] - offsets
    chunks = sliding_uint64(data)[offsets] & LOW_BYTES[np.minimum(remaining, 8)]
    terms = mix64(mix64(chunks) + remaining.view(np.uint64) * np.uint64(_BASE))
    return mix64(
        np.diff(counts_to_bounds(terms.view(np.int64))[bounds]).view(np.uint64)
    )


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every sliding window of `width` bytes.

    Like `hash_ranges`, this avoids the structured collisions of a polynomial hash. Each window's
    hash combines the hashes of its two halves, so hashing all windows takes log `width` passes.
    """
    current_width = min(width, 8)
    hashes = (
        sliding_uint64(data)[: max(len(data) - current_width + 1, 0)]
        & LOW_BYTES[current_width]
    )
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = (
            mix64(hashes[:-step] + np.uint64(current_width * _BASE % 2**64))
            + hashes[step:]
        )
        current_width += step
    return hashes


class RollingHash:
    """Position-independent 64-bit polynomial hashes for arbitrary ranges of a sequence.

    Some structured inputs collide: Thue-Morse words of about a thousand symbols, and certain
    patterns of a few hundred bytes.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        powers, self._inverses = _compute_power_tables(max(size.bit_length(), 20))
        terms = symbols.astype(np.uint64)
        terms += 1
        terms *= powers[:size]
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each range, mixed so it can serve as a symbol in another sequence."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Hash every sliding window of `width` symbols. The high bits are the best distributed."""
        count = max(len(self._sums) - width, 0)
        return (self._sums[width:] - self._sums[:count]) * self._inverses[:count]


@functools.lru_cache(maxsize=1)
def _compute_power_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    powers, inverse_powers = (
        np.full(1 << bits, b, np.uint64).cumprod() for b in (_BASE, _INVERSE)
    )
    return powers * np.uint64(_BASE), inverse_powers


def find_minimizer_runs(
    symbols: np.ndarray, bounds: np.ndarray, window: int, anchor: int
) -> Runs:
    """Group each text's sliding windows into runs that share a minimizer.

    A window's minimizer is its substring of `anchor` symbols with the smallest hash. It depends
    only on the window's content, so equal windows have equal minimizers. Adjacent windows usually
    share one, giving about two minimizers per `window - anchor` symbols.
    """
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    window_starts = concat_ranges(bounds[:-1], counts)
    min_hashes = RollingHash(symbols).sliding(anchor)
    min_hashes &= np.uint64(0xFFFFFFFF00000000)
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    current_width = 1
    num_candidates = window - anchor + 1
    while current_width < num_candidates:
        step = min(current_width, num_candidates - current_width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        current_width += step
    minimizer_offsets = min_hashes.astype(np.uint32)[window_starts]
    run_starts = find_run_starts(minimizer_offsets)
    return Runs(
        row=np.searchsorted(bounds, window_starts[run_starts], "right") - 1,
        anchor=minimizer_offsets[run_starts].astype(np.int64),
        first=window_starts[run_starts],
        windows=np.diff(run_starts, append=len(window_starts)),
        occurrences=np.ones(len(run_starts), np.int64),
    )
