"""Word shingle sets as sorted token arrays, and filtering bounds for a Jaccard threshold."""

import hashlib
import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from zonecast.errors import SettingsError
from zonecast.llm.support.arrays import (
    WordChunk,
    RollingHash,
    counts_to_bounds,
    distinct,
    hash_ranges,
    lower_ascii,
    concat_ranges,
    iter_word_chunks,
)

HASH_BITS = 56
_MAX_TOKEN_LENGTH = 127
_COLUMN_BATCH_SIZE = 8192


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if their `words`-word shingle sets have a Jaccard similarity of at least
    `percent` percent. ASCII letters are lower-cased, and a text with fewer words is a single shingle.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise SettingsError(
                "a similarity needs one word or more and 1 to 100 percent"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct tokens in ascending order.

        A token packs a shingle's inverted length into the high bits and its hash into the low bits,
        so long shingles, which tend to be rare, sort first. Long texts are hashed in chunks, and
        only their tokens are held in full.
        """
        chunk_sets = [
            self._sets_within(chunk) for chunk in iter_word_chunks(texts, self.words)
        ]
        if len(chunk_sets) == 1:
            return chunk_sets[0]
        return [distinct(np.concatenate(parts)) for parts in zip(*chunk_sets)]

    def _sets_within(self, chunk: WordChunk) -> list[np.ndarray]:
        word_spans = chunk.words
        word_hashes = hash_ranges(
            lower_ascii(chunk.data), word_spans.starts, word_spans.ends
        )
        word_counts = np.diff(word_spans.bounds)
        widths = np.where(chunk.complete, word_counts.clip(1, self.words), self.words)
        shingle_counts = np.maximum(word_counts - widths + 1, 0)
        starts = concat_ranges(word_spans.bounds[:-1], shingle_counts)
        ends = starts + np.repeat(widths, shingle_counts)
        cumulative_lengths = counts_to_bounds(word_spans.ends - word_spans.starts)
        inverted_lengths = np.maximum(
            _MAX_TOKEN_LENGTH - (cumulative_lengths[ends] - cumulative_lengths[starts]),
            0,
        )
        shingle_hashes = RollingHash(word_hashes).between(starts, ends) >> (
            64 - HASH_BITS
        )
        tokens = inverted_lengths << HASH_BITS | shingle_hashes.astype(np.int64)
        return [
            distinct(tokens[a:b])
            for a, b in itertools.pairwise(counts_to_bounds(shingle_counts).tolist())
        ]

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens a set of this size shares with any similar set."""
        return -(-self.percent * size // 100)

    def probe_length(self, size: int) -> int:
        """Return the prefix length guaranteed to include the first token shared with a similar set."""
        return size - self.least_overlap(size) + 1

    def reach(self, size: int, rank: int) -> int:
        """Return the maximum size of a similar set that shares none of the first `rank` tokens."""
        return (size - rank) * (100 + self.percent) // self.percent - size

    def screen(self, size: int) -> tuple[int, int]:
        """Return an extended prefix length and its minimum overlap with a similar set's extended prefix."""

        def get_extension_length(size: int) -> int:
            return self.least_overlap(size) // 24

        return self.probe_length(size) + get_extension_length(
            size
        ), 1 + get_extension_length(self.least_overlap(size))

    def links(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a boolean matrix of similar `left` and `right` pairs, using an incidence matrix product."""
        common_tokens = np.intersect1d(
            distinct(np.concatenate(left)),
            distinct(np.concatenate(right)),
            assume_unique=True,
        )
        overlap = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, len(common_tokens), _COLUMN_BATCH_SIZE):
            columns = common_tokens[start : start + _COLUMN_BATCH_SIZE]
            overlap += (
                _build_incidence_matrix(left, columns)
                @ _build_incidence_matrix(right, columns).T
            ).astype(np.int64)
        size_sums = np.add.outer(
            [len(tokens) for tokens in left], [len(tokens) for tokens in right]
        )
        return 100 * overlap >= self.percent * (size_sums - overlap)


def set_key(tokens: np.ndarray) -> bytes:
    """Return a 16-byte fingerprint of a token set."""
    return hashlib.sha256(tokens).digest()[:16]


def min_hash(tokens: np.ndarray) -> int:
    """Return the MinHash, which two sets share with probability equal to their Jaccard similarity."""
    return int((tokens & ((1 << HASH_BITS) - 1)).min())


def _build_incidence_matrix(
    sets: Sequence[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    return np.array(
        [s[np.searchsorted(s[:-1], columns)] == columns for s in sets], np.float32
    )
