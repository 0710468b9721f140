"""Test that results do not depend on chunk boundaries. All texts are synthetic."""

import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text
from zonecast.llm import quality_views
from zonecast.llm.shingle_sets import JaccardSimilarity
from zonecast.llm.support import arrays

FRAGMENTS = ["a", "B", "the", "é", "7!", "x" * 30, " ", " ", " ", "\n", " " * 20]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
)


def features(texts):
    metadata = pa.array(["web"] * len(texts))
    return quality_views.extract_features(
        texts, metadata, metadata, pa.array([0] * len(texts))
    )


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS, st.integers(1, 5), st.integers(1, 60))
def test_each_window_appears_in_exactly_one_chunk(texts, window_size, chunk_bytes):
    def build_windows(row, word_offset, words):
        starts = range(len(words) - window_size + 1)
        return [
            (row, word_offset + start, words[start : start + window_size])
            for start in starts
        ]

    actual = []
    with patch.object(arrays, "PIECE_BYTES", chunk_bytes):
        for chunk in arrays.iter_word_chunks(pa.array(texts), window_size):
            starts, ends, bounds = chunk.words
            words = [
                chunk.data[start:end].tobytes() for start, end in zip(starts, ends)
            ]
            for row, word_offset in enumerate(chunk.skipped):
                actual += build_windows(
                    row, word_offset, words[bounds[row] : bounds[row + 1]]
                )

    expected_by_row = (
        build_windows(row, 0, text.encode().split()) for row, text in enumerate(texts)
    )
    assert actual == [
        window for row_windows in expected_by_row for window in row_windows
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(TEXTS, st.integers(1, 5), st.integers(1, 60))
def test_shingle_sets_are_independent_of_chunk_size(texts, shingle_size, chunk_bytes):
    unchunked = JaccardSimilarity(shingle_size).sets(pa.array(texts))
    with patch.object(arrays, "PIECE_BYTES", chunk_bytes):
        chunked = JaccardSimilarity(shingle_size).sets(pa.array(texts))

    assert [tokens.tolist() for tokens in chunked] == [
        tokens.tolist() for tokens in unchunked
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(TEXTS, st.integers(1, 60))
def test_quality_features_are_independent_of_chunk_size(texts, chunk_bytes):
    unchunked = features(pa.array(texts))
    with (
        patch.object(arrays, "PIECE_BYTES", chunk_bytes),
        patch.object(quality_views, "PIECE_BYTES", chunk_bytes),
    ):
        assert features(pa.array(texts)).tolist() == unchunked.tolist()


@pytest.mark.parametrize(
    "work", [features, JaccardSimilarity().sets], ids=["features", "shingles"]
)
def test_long_text_peak_memory_is_under_ten_times_input_size(work):
    line = generate_text(1, 50_000).replace("\n", " ")
    texts = pa.array([line * (16_000_000 // len(line))])
    tracemalloc.start()
    try:
        work(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak_bytes < 10 * texts.nbytes
