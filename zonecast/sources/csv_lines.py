"""Executor-side record assembly for CSV files with line breaks in quoted fields.

Each batch contains the lines of one or more input splits, in order. A row has the line's `file`,
the `start` offset of its split, and flags for whether the line ends inside quotes when it starts
outside them (`opens`) or inside them (`stays`).
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUMMARY = "file string, start long, ends_inside array<boolean>, closes array<boolean>"
PIECES = "text string, file string, start long, seam long"

# File -> (start offset, ends inside quotes, trailing boundary id) for each split, in order.
SplitStates = Mapping[str, Sequence[tuple[int, bool, int]]]


def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's final quote state and whether any record ends in it.

    Both are computed for each possible initial state: outside quotes and inside quotes.
    """
    for (file, start), blocks in _group_by_split(batches):
        in_quotes = [False, True]
        has_record_end = [False, False]
        for block in blocks:
            for i in (0, 1):
                quote_states = _ends_inside_quotes(block, in_quotes[i])
                in_quotes[i], has_record_end[i] = (
                    bool(quote_states[-1]),
                    has_record_end[i] or not quote_states.all(),
                )
        summary = {
            "file": file,
            "start": start,
            "ends_inside": in_quotes,
            "closes": has_record_end,
        }
        yield pa.RecordBatch.from_pylist([summary])


def join_lines(
    batches: Iterable[pa.RecordBatch], states: SplitStates
) -> Iterator[pa.RecordBatch]:
    """Assemble each split's lines into records, skipping the header.

    Fragments of a record that spans splits share a boundary id in the `seam` column.
    """
    for (file, start), blocks in _group_by_split(batches):
        file_states = states.get(file, ())
        split_index = bisect_left(file_states, (start,))
        _, in_quotes, boundary_id = (
            file_states[split_index - 1] if split_index else (0, False, 0)
        )
        is_continuation = in_quotes
        pending = pa.array([], pa.string())
        for block in _skip_header(blocks) if start == 0 else blocks:
            quote_states = _ends_inside_quotes(block, in_quotes)
            lines = pa.concat_arrays([pending, block["text"].cast(pa.string())])
            offsets = np.concatenate(
                [[0], np.flatnonzero(~quote_states) + len(pending) + 1]
            )
            records = _concat_lines(lines, offsets)
            pending = lines[offsets[-1] :]
            in_quotes = bool(quote_states[-1])
            if is_continuation and len(records):
                yield _pieces(records[:1], file, start, boundary_id)
                records, is_continuation = records[1:], False
            yield _pieces(records)
        if in_quotes:
            boundary_id = (
                boundary_id if is_continuation else file_states[split_index][2]
            )
            yield _pieces(
                _concat_lines(pending, [0, len(pending)]), file, start, boundary_id
            )


def _group_by_split(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    def iter_blocks() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = (batch["file"], batch["start"])
            key_changed = pc.or_(*(pc.not_equal(key[1:], key[:-1]) for key in keys))
            offsets = np.flatnonzero(key_changed.to_numpy(zero_copy_only=False)) + 1
            yield from (
                batch[a:b] for a, b in pairwise([0, *offsets.tolist(), len(batch)])
            )

    return groupby(
        iter_blocks(),
        lambda block: (block["file"][0].as_py(), block["start"][0].as_py()),
    )


def _ends_inside_quotes(block: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line preserves, toggles or sets the state."""
    opens_quote, stays_quoted = (
        np.concatenate([[in_quotes], block[name].to_numpy(zero_copy_only=False)])
        for name in ("opens", "stays")
    )
    toggle_parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
    last_set = np.maximum.accumulate(
        np.where(opens_quote == stays_quoted, np.arange(len(opens_quote)), 0)
    )
    return (opens_quote[last_set] ^ toggle_parity[last_set] ^ toggle_parity)[1:]


def _skip_header(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Skip the header, which runs through the first non-blank line that ends outside quotes."""
    header, in_quotes = "", False
    for block in blocks:
        quote_states = _ends_inside_quotes(block, in_quotes)
        non_blank = pc.match_substring_regex(block["text"], r"\S").to_numpy(
            zero_copy_only=False
        )
        record_ends = np.flatnonzero(non_blank & ~quote_states)
        consumed = record_ends[0] + 1 if len(record_ends) else len(block)
        header = header + "".join(block["text"][:consumed].to_pylist())
        in_quotes = bool(quote_states[consumed - 1])
        if len(record_ends):
            if "\r" in re.sub('"[^"]*"', "", header).strip():
                raise ValueError(
                    "records with line breaks in them must end in LF or CRLF, not CR"
                )
            yield from filter(len, [block[consumed:]])
            break
    if in_quotes:
        raise ValueError("a header must end within the first split of its file")
    yield from blocks


def _concat_lines(lines: pa.Array, offsets: Sequence[int]) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")


def _pieces(
    texts: pa.Array,
    file: str | None = None,
    start: int | None = None,
    boundary_id: int | None = None,
) -> pa.RecordBatch:
    metadata = (
        pa.scalar(file, pa.string()),
        pa.scalar(start, pa.int64()),
        pa.scalar(boundary_id, pa.int64()),
    )
    columns = [texts, *(pa.repeat(value, len(texts)) for value in metadata)]
    return pa.record_batch(columns, ["text", "file", "start", "seam"])
