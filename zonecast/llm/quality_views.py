"""Feature extraction for the two document views used to train the quality classifiers.

The content view is built from the words of the full text. The metadata view uses only what a page
index would record: source, language, sizes, layout and the character classes of the title line.
"""

import functools
import string
import zlib

import numpy as np
import pyarrow as pa

from zonecast.llm.stop_words import STOP_WORDS
from zonecast.llm.support.arrays import (
    PIECE_BYTES,
    RollingHash,
    distinct,
    flatten_bytes,
    lower_ascii,
    bounds_to_segment_ids,
    concat_ranges,
    iter_word_chunks,
)
from zonecast.llm.support.tasks import iter_text_blocks

_CLASS_MEMBERS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
)
_CLASSES = len(_CLASS_MEMBERS) + 1
_CLASS_OF = np.array(
    [
        next(
            (k for k, members in enumerate(_CLASS_MEMBERS) if byte in members),
            _CLASSES - 1,
        )
        for byte in range(256)
    ]
)
_LENGTH_EDGES = (2, 3, 4, 6, 9, 14, 25)
_WORD_BUCKETS = 32
_SOURCE_BUCKETS = 32
_LANGUAGE_BUCKETS = 8

CONTENT_SIZE = _CLASSES**2 + len(_LENGTH_EDGES) + 1 + _WORD_BUCKETS + 4
METADATA_SIZE = _SOURCE_BUCKETS + _LANGUAGE_BUCKETS + _CLASSES + 7


def extract_features(
    texts: pa.Array, sources: pa.Array, languages: pa.Array, declared_chars: pa.Array
) -> np.ndarray:
    """Return `CONTENT_SIZE` then `METADATA_SIZE` features per document. Inputs must be non-null."""
    features = np.empty((len(texts), CONTENT_SIZE + METADATA_SIZE), np.float32)
    for block in iter_text_blocks(texts):
        features[block, :CONTENT_SIZE] = _extract_content_features(texts[block])
        features[block, CONTENT_SIZE:] = _metadata(
            texts[block], sources[block], languages[block], declared_chars[block]
        )
    return features


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return sqrt-scaled proportions of word shapes, lengths, hash buckets, stop words and repeats.

    Long texts are processed in chunks. Only their distinct words and trigrams are held in full.
    """
    n_docs = len(texts)
    stop_hashes = _hash_stop_words()
    counts = 0
    word_counter = _RepeatCounter(n_docs)
    trigram_counter = _RepeatCounter(n_docs)
    for data, spans, n_owned, _, _ in iter_word_chunks(texts, 3):
        row = bounds_to_segment_ids(spans.bounds)
        hashes = RollingHash(lower_ascii(data)).between(spans.starts, spans.ends)
        same_doc = row[2:] == row[:-2]
        trigram_counter.add(row[2:][same_doc], RollingHash(hashes).sliding(3)[same_doc])
        adjacent_repeats = np.flatnonzero(
            ((hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))[:n_owned]
        )

        row = row[:n_owned]
        hashes = hashes[:n_owned]
        starts = spans.starts[:n_owned]
        ends = spans.ends[:n_owned]
        word_counter.add(row, hashes)
        shapes = _CLASS_OF[data[starts]] * _CLASSES + _CLASS_OF[data[ends - 1]]
        length_bins = np.searchsorted(_LENGTH_EDGES, ends - starts, "right")
        is_stop_word = stop_hashes[np.searchsorted(stop_hashes[:-1], hashes)] == hashes
        counts += np.column_stack(
            [
                _compute_histograms(row, shapes, n_docs, _CLASSES**2),
                _compute_histograms(row, length_bins, n_docs, len(_LENGTH_EDGES) + 1),
                _compute_histograms(
                    row,
                    (hashes % _WORD_BUCKETS).astype(np.int64),
                    n_docs,
                    _WORD_BUCKETS,
                ),
                np.bincount(row[is_stop_word], minlength=n_docs),
                np.bincount(row[adjacent_repeats], minlength=n_docs),
            ]
        )
    counts = np.column_stack(
        [counts, word_counter.repeated(), trigram_counter.repeated()]
    )
    return np.sqrt(counts / np.maximum(word_counter.seen, 1)[:, None])


def _metadata(
    texts: pa.Array, sources: pa.Array, languages: pa.Array, declared_chars: pa.Array
) -> np.ndarray:
    data, bounds = flatten_bytes(texts)
    text_sizes = np.diff(bounds)
    newlines = np.append(np.flatnonzero(data == ord("\n")), len(data))
    first_newline = np.searchsorted(newlines, bounds)
    title_sizes = np.minimum(newlines[first_newline[:-1]], bounds[1:]) - bounds[:-1]
    title_class_counts = _count_byte_classes(
        data, bounds[:-1], bounds[:-1] + title_sizes
    )
    codec = pa.Codec("lz4_raw")
    compressed_sizes = np.array(
        [len(codec.compress(text)) for text in np.split(data, bounds[1:-1])]
    )
    compression_ratio = compressed_sizes / (text_sizes + 8)
    log_size = np.log1p(text_sizes) / 8
    return np.column_stack(
        [
            _one_hot_encode(sources, _SOURCE_BUCKETS),
            _one_hot_encode(languages, _LANGUAGE_BUCKETS),
            np.sqrt(title_class_counts / np.maximum(title_sizes, 1)[:, None]),
            np.log1p(title_sizes) / 8,
            np.log1p(np.diff(first_newline)) / 4,
            np.log1p(np.maximum(declared_chars.to_numpy(), 0)) / 8,
            log_size,
            compression_ratio,
            compression_ratio**2,
            compression_ratio * log_size,
        ]
    )


def _compute_histograms(
    row: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(row * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def _count_byte_classes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count bytes by class in each range, in chunks because a range may span an entire long text."""
    rows = np.arange(len(starts))
    counts = np.zeros((len(starts), _CLASSES), np.int64)
    for offset in range(0, len(data), PIECE_BYTES):
        chunk_starts, chunk_ends = (
            edges.clip(offset, offset + PIECE_BYTES) for edges in (starts, ends)
        )
        classes = _CLASS_OF[
            data[concat_ranges(chunk_starts, chunk_ends - chunk_starts)]
        ]
        counts += _compute_histograms(
            np.repeat(rows, chunk_ends - chunk_starts), classes, len(rows), _CLASSES
        )
    return counts


class _RepeatCounter:
    """Track the total (`seen`) and duplicate hash counts for each row."""

    def __init__(self, n_rows: int) -> None:
        self.seen = np.zeros(n_rows, np.int64)
        self._keys = []

    def add(self, row: np.ndarray, hashes: np.ndarray) -> None:
        self.seen += np.bincount(row, minlength=len(self.seen))
        self._keys.append(distinct(row.astype(np.uint64) << 44 | hashes >> 20))

    def repeated(self) -> np.ndarray:
        key_bounds = np.arange(len(self.seen) + 1, dtype=np.uint64) << 44
        return self.seen - np.diff(
            np.searchsorted(distinct(np.concatenate(self._keys)), key_bounds)
        )


def _one_hot_encode(names: pa.Array, n_buckets: int) -> np.ndarray:
    """One-hot encode hashed names, scaled down so each needs many labelled documents to matter."""
    return (
        0.25
        * np.eye(n_buckets)[
            [zlib.crc32(name.encode()) % n_buckets for name in names.to_pylist()]
        ]
    )


@functools.cache
def _hash_stop_words() -> np.ndarray:
    data, bounds = flatten_bytes(pa.array(sorted(STOP_WORDS)))
    return np.sort(RollingHash(data).between(bounds[:-1], bounds[1:]))
