"""Tests for suffix-array deduplication against a brute-force substring count."""

import hashlib
import random
import re
from collections import Counter
from string import ascii_letters

import numpy as np
import pytest

from tests.event_log import recorded
from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    collect_in_input_order,
    read_prepared_rows,
    repetitive_rows,
)
from zonecast.llm import jobs, suffix_arrays
from zonecast.llm.suffix_arrays import SuffixIndex, remove_repeated_strings
from zonecast.llm.support import tables
from zonecast.llm.support.arrays import RollingHash, hash_windows


def reference_span_removal(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(raw[i : i + length])
        for raw in encoded_texts
        for i in range(len(raw) - length + 1)
    )
    for raw in encoded_texts:
        mask = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if counts[hash(raw[i : i + length])] > 1:
                mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(raw, mask) if not is_removed
        )


def outcome(result):
    return [
        ([(span["start"], span["end"]) for span in row["removed"]], row["kept_bytes"])
        for row in collect_in_input_order(result)
    ]


def test_edge_cases_with_small_chunks_skewed_suffixes_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_arrays, "SLICE_PLACES", 4)
    monkeypatch.setattr(suffix_arrays, "PIECE_BYTES", 1000)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    rows = repetitive_rows()
    result = remove_repeated_strings(documents(spark, rows), batches=3)
    assert outcome(result) == list(
        reference_span_removal([text for _, text in rows], 400)
    )


def test_polynomial_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    # Build two colliding strings: their difference is the product of (1 - x^n) for n = 1..23,
    # which evaluates to a multiple of 2^64.
    difference = np.ones(1, int)
    for power in range(1, 24):
        difference = np.convolve(difference, [1, *[0] * (power - 1), -1])
    colliding = [
        (ord("m") + delta).astype(np.uint8) for delta in (difference, 0 * difference)
    ]
    assert len({RollingHash(chars).sliding(len(chars))[0] for chars in colliding}) == 1

    monkeypatch.setattr(suffix_arrays, "SLICE_PLACES", 1)
    contexts = [
        "".join(random.Random(seed).choices(ascii_letters, k=300)) for seed in range(40)
    ]
    texts = [
        ctx[:150] + chars.tobytes().decode() + ctx[150:]
        for ctx in contexts
        for chars in colliding
    ]
    result = remove_repeated_strings(documents(spark, enumerate(texts)), batches=1)
    assert outcome(result) == [([], text.encode()) for text in texts]


@pytest.mark.parametrize("width", [1, 7, 8, 9, 400, 1024, 5000])
def test_window_hashes_match_only_for_equal_windows(width):
    thue_morse = bytes(i.bit_count() % 2 for i in range(4096))
    windows = [thue_morse[i : i + width] for i in range(len(thue_morse) - width + 1)]
    hashes = hash_windows(np.frombuffer(thue_morse, np.uint8), width).tolist()

    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_levels_merge_like_a_binary_counter_and_results_update_incrementally(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(50)]
    docs = documents(spark, enumerate(texts))
    index = SuffixIndex(spark, min_length=12)
    level_sizes = []
    for end in range(10, 51, 10):
        index.add(docs.filter(docs.row.between(end - 10, end - 1)))
        level_sizes.append([level.batches for level in index.levels])
        if end in (20, 50):
            deduplicated_df = index.remove_repeats(docs.filter(docs.row < end))
            assert outcome(deduplicated_df) == list(
                reference_span_removal(texts[:end], 12)
            )
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]

    large_df, small_df = (level.suffixes for level in index.levels)
    assert large_df.count() == len({bytes(row.suffix) for row in large_df.collect()})
    assert len(large_df.inputFiles()) <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    joined_df = large_df.hint("merge").join(small_df, "suffix", "left_semi")
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_text_is_scanned_three_times_regardless_of_batch_count(
    spark, prepared, tmp_path
):
    with recorded(spark, tmp_path / "log") as log:
        remove_repeated_strings(jobs.read_table(spark, prepared), batches=5).collect()
    assert len(log.scans("text#")) == 3


def test_job_matches_reference(job_rows, prepared):
    ids, texts = zip(*read_prepared_rows(prepared))
    expected = {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, reference_span_removal(texts, 400)
        )
        for size in [len(text.encode())]
    }
    result = job_rows("repeated_strings")
    assert (
        index_by_doc_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )
