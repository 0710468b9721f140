"""Detect and collapse periodic repetition in text, as found in spam and degenerate model output.

A run is a maximal span of words with smallest period q and a length of at least 2q: no adjacent
word can extend it. Runs are found with the suffix automaton in `last_occurrences`, in a single
pass over the documents and without a shuffle.

Every word in a run of `min_words` is covered by a window of half that length that occurs at least
twice in the same text. Other words are filtered out before the automaton without missing any run.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.basics import column
from zonecast.llm.last_occurrences import find_maximal_runs
from zonecast.llm.support.arrays import RollingHash, mix64, bounds_to_segment_ids
from zonecast.llm.support.expressions import coalesce_empty, with_struct_fields
from zonecast.llm.support.tasks import make_arrow_udf, iter_text_blocks

_WINDOWS_AT_ONCE = 1 << 17
_RUN_FIELDS = ("start", "length", "period")
_RESULT = (
    "struct<runs: array<struct<start: long, length: long, period: long>>,"
    " n_words: long, n_dropped: long, collapsed: string>"
)


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add each text's periodic `runs` of at least `min_words`, and the text with repeats removed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. `runs` holds each
    run's `start`, `length` and `period`, sorted by start and then period; runs may overlap or nest.
    `n_words` counts all words, `n_dropped` counts those after the first period of any run, and
    `collapsed` joins the remaining words with single spaces.

    A null, empty or blank text has no runs and collapses to "". Rows are processed independently,
    so duplicate rows and null ids are preserved, and empty input gives empty output. Long texts are
    not chunked: in addition to the words themselves, a task needs about 20 bytes per word, 100 per
    word in a periodic run, and several hundred per word in a repetitive but non-periodic span.
    """
    if min_words < 2:
        raise SettingsError("a run has at least two words")

    def collapse_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _collapse_batch(texts[block], min_words)
                for block in iter_text_blocks(texts)
            ]
        )

    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, collapse_texts, _RESULT)(
            coalesce_empty("text")
        ),
    )


def longest_run(runs: Column | str = "runs") -> Column:
    """Return the longest run (the first on ties), or null if there are no runs."""
    lengths = column(runs)["length"]
    return F.get(
        column(runs), F.array_position(lengths, F.array_max(lengths)).cast("int") - 1
    )


def _collapse_batch(texts: pa.Array, min_words: int) -> pa.StructArray:
    words, bounds = _tokenize_words(texts)
    symbols = words.dictionary_encode().indices.to_numpy()
    run_records = [
        (span_start + start, length, period)
        for span_start, span_end in _find_repetitive_spans(symbols, bounds, min_words)
        for start, length, period in find_maximal_runs(
            symbols[span_start:span_end].data, min_words
        )
    ]
    starts, lengths, periods = np.array(run_records, np.int64).reshape(-1, 3).T
    run_bounds = np.searchsorted(starts, bounds)
    relative_starts = starts - bounds[bounds_to_segment_ids(run_bounds)]
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)

    keep_mask = ~_build_coverage_mask(starts + periods, starts + lengths, len(words))
    kept_bounds = _remap_bounds(keep_mask, bounds)
    kept_words = pa.ListArray.from_arrays(kept_bounds, words.filter(keep_mask))
    fields = {
        "runs": pa.ListArray.from_arrays(run_bounds, runs),
        "n_words": np.diff(bounds),
        "n_dropped": np.diff(bounds - kept_bounds),
        "collapsed": pc.binary_join(kept_words, pa.scalar(" ", words.type)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and each text's bounds within it."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return tokens.filter(is_word), _remap_bounds(
        is_word, token_lists.offsets.to_numpy()
    )


def _remap_bounds(kept: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Map `bounds` to their positions after filtering by the `kept` mask."""
    return bounds - np.searchsorted(np.flatnonzero(~kept), bounds)


def _find_repetitive_spans(
    symbols: np.ndarray, bounds: np.ndarray, min_words: int
) -> list:
    """Return the start and end of each span covered by repeated windows within a single text."""
    window_size = (min_words + 1) // 2
    window_starts = _find_repeated_windows(symbols, bounds, window_size)
    is_covered = _build_coverage_mask(
        window_starts, window_starts + window_size, len(symbols)
    )

    continues_span = np.zeros(len(symbols) + 1, bool)
    continues_span[1:-1] = is_covered[1:] & is_covered[:-1]
    continues_span[bounds] = False
    starts = np.flatnonzero(is_covered & ~continues_span[:-1])
    ends = np.flatnonzero(is_covered & ~continues_span[1:]) + 1
    return np.column_stack([starts, ends])[ends - starts >= min_words].tolist()


def _find_repeated_windows(
    symbols: np.ndarray, bounds: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the unordered start offsets of windows that occur more than once in the same text.

    Each window is packed into one integer (hash in the high bits, start in the low bits) to allow
    an in-place sort. Hash collisions only add false positives, which widen the candidate spans.
    """
    windows = np.arange(max(len(symbols) - window_size + 1, 0), dtype=np.uint64)
    offset_mask = np.uint64((1 << len(windows).bit_length()) - 1)
    for start in range(0, len(windows), _WINDOWS_AT_ONCE):
        end = start + _WINDOWS_AT_ONCE + window_size - 1
        doc_symbol_keys = (
            bounds_to_segment_ids(bounds.clip(start, end)) << 32
        ) + symbols[start:end]
        hashes = RollingHash(mix64(doc_symbol_keys.view(np.uint64))).sliding(
            window_size
        )
        windows[start : start + _WINDOWS_AT_ONCE] |= hashes & ~offset_mask
    windows.sort()
    matches_previous = np.zeros(len(windows) + 1, bool)
    matches_previous[1:-1] = (windows[1:] ^ windows[:-1]) <= offset_mask
    return (windows[matches_previous[:-1] | matches_previous[1:]] & offset_mask).view(
        np.int64
    )


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    deltas = np.bincount(starts, minlength=size + 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas, out=deltas)[:size] > 0
