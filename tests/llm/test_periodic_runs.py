"""Test periodic run detection against a brute-force search. All texts are synthetic."""

import hashlib
import itertools
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    collect_in_input_order,
    read_prepared_rows,
    generate_text,
)
from zonecast import SettingsError
from zonecast.llm import periodic_runs
from zonecast.llm.last_occurrences import find_maximal_runs
from zonecast.llm.periodic_runs import collapse_runs, longest_run

REPORT_COLUMNS = ("n_runs", "start", "length", "period", "exponent_milli")
REPORT_COLUMNS += ("runs_sha256", "collapsed_sha256")


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def brute_force_runs(words, min_length):
    """Return each maximal run spanning at least two periods, with its smallest period."""
    word_ids = {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        match_mask = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        spans = np.flatnonzero(np.diff(match_mask)).reshape(-1, 2)
        is_long_enough = spans[:, 1] - spans[:, 0] >= max(min_length - period, period)
        for start, end in spans[is_long_enough].tolist():
            periods.setdefault((start, end + period - start), period)
    runs = [(*span, period) for span, period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_words(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def expected_report(words):
    runs = brute_force_runs(words, 12)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        remove_repeated_words(words, runs)
    )
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        len(runs),
        *longest_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def as_tuples(runs):
    return [(run["start"], run["length"], run["period"]) for run in runs]


def test_automaton_finds_runs_in_all_short_binary_sequences():
    for length in range(12):
        for symbols in itertools.product("ab", repeat=length):
            assert find_maximal_runs(symbols) == brute_force_runs(symbols, 2)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=7), st.integers(1, 6)), max_size=9
    )
)
def test_automaton_finds_overlapping_and_nested_runs(segments):
    symbols = "".join(pattern * repeats for pattern, repeats in segments) * 2

    assert find_maximal_runs(symbols, 5) == brute_force_runs(symbols, 5)


def test_long_run_has_bounded_memory_per_symbol():
    size = 20_000
    tracemalloc.start()
    try:
        runs = find_maximal_runs(i % 50 for i in range(size))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert runs == [(0, size, 50)] and peak_bytes < 50 * size


@pytest.mark.parametrize("least", [2, 7, 12])
def test_runs_and_collapsed_texts_match_brute_force(spark, least):
    phrase = generate_text(1, 7)
    texts = [
        *EDGE_CASE_TEXTS,
        *("go " * repeats for repeats in (1, 2, 6, 7, 11, 12, 13)),
        *(f"{generate_text(period, period)} " * 2 for period in range(3, 9)),
        f"{generate_text(2, 40)} {phrase} {phrase}\n{phrase}\t{phrase[:20]} {generate_text(3, 9)}",
        f"{generate_text(4, 30)} apart {generate_text(4, 30)}",
        ("x " * 13 + "y ") * 3,
        "Go go " * 9,
        " ".join(fibonacci_word(700)),
        " ".join("ab"[i.bit_count() % 2] for i in range(2048)),
        generate_text(5, 500),
    ]
    rows = [*enumerate(texts), (None, "é " * 20), *[(7, "on off " * 8)] * 2]
    result = collect_in_input_order(collapse_runs(documents(spark, rows), least))

    assert len(result) == len(rows)
    for row in result:
        words = split_words(row["text"])
        runs = brute_force_runs(words, least)
        remaining_words = remove_repeated_words(words, runs)
        assert as_tuples(row["runs"]) == runs
        assert row["collapsed"] == " ".join(remaining_words)
        assert (row["n_words"], row["n_dropped"]) == (
            len(words),
            len(words) - len(remaining_words),
        )


def test_very_long_text_is_searched_without_truncation(spark):
    repeated_words = [f"w{i}" for i in range(70_000)]
    text = " ".join(
        ["start", *repeated_words, *repeated_words, "stop", *["ha"] * 50_000]
    )
    (row,) = collect_in_input_order(collapse_runs(documents(spark, [(1, text)])))

    assert as_tuples(row["runs"]) == [(1, 140_000, 70_000), (140_002, 50_000, 1)]
    assert row["collapsed"] == " ".join(["start", *repeated_words, "stop", "ha"])


def test_longest_run_breaks_ties_by_earliest_start(spark):
    docs_df = documents(spark, [(1, "a b " * 7 + "c " * 14), (2, "nothing here")])
    result_df = collapse_runs(docs_df.withColumn("runs", docs_df.text)).withColumn(
        "top", longest_run()
    )

    assert [row["top"] for row in collect_in_input_order(result_df)] == [
        dict(start=0, length=14, period=2),
        None,
    ]


def test_empty_input_returns_no_rows_without_shuffle(spark):
    result_df = collapse_runs(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )

    assert result_df.collect() == []
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_rejects_min_run_length_of_one(spark):
    with pytest.raises(SettingsError):
        collapse_runs(documents(spark, []), 1)


def test_job_reports_every_prepared_document(job_rows, prepared):
    expected = {
        doc_id: expected_report(split_words(text))
        for doc_id, text in read_prepared_rows(prepared)
    }

    assert index_by_doc_id(job_rows("periodic_runs"), *REPORT_COLUMNS) == expected


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.text("abc", max_size=30), min_size=1),
    st.integers(2, 9),
    st.integers(1, 20),
)
def test_chunked_window_hashing_finds_all_runs(sequences, min_length, chunk_size):
    with patch.object(periodic_runs, "_WINDOWS_AT_ONCE", chunk_size):
        result = periodic_runs._collapse_batch(
            pa.array(map(" ".join, sequences)), min_length
        ).to_pylist()

    for words, row in zip(sequences, result, strict=True):
        runs = brute_force_runs(words, min_length)
        assert as_tuples(row["runs"]) == runs
        assert row["collapsed"] == " ".join(remove_repeated_words(words, runs))
