"""Text and array column expressions that scale linearly, even on very long texts."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: long, end: long>>"
_SCAN_BLOCK_SIZE = 64


def coalesce_empty(text: Column | str) -> Column:
    """Cast to string and replace null with the empty string."""
    return F.coalesce(column(text).cast("string"), F.lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all leftmost, non-overlapping matches of a regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return find_matches(text, WORD_PATTERN)


def digest(text: Column | str) -> Column:
    """Return a 16-byte content hash: the first half of the text's SHA-256."""
    return F.unhex(F.substring(F.sha2(coalesce_empty(text), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates an expression at every reference, which inside a higher-order function
    means once per array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column, step: int = 1) -> Column:
    """Return `range(0, count, step)` as an array, which is empty unless `count` is positive."""
    sequence = F.sequence(F.lit(0), count - 1, F.lit(step))
    return F.when(count > 0, sequence).otherwise(F.array().cast("array<int>"))


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan starting from 0, such as a running sum or maximum.

    Appending to an array copies it, so the scan runs within short blocks and over their totals.
    """
    zero = F.lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        def append_next(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

        return F.slice(
            F.aggregate(values, F.array(initial), append_next), 1, F.size(values)
        )

    def split_into_blocks(values: Column) -> Column:
        def get_block(start: Column) -> Column:
            length = F.least(F.size(values) - start, F.lit(_SCAN_BLOCK_SIZE))
            return F.transform(indices(length), lambda i: values[start + i])

        return F.transform(indices(F.size(values), _SCAN_BLOCK_SIZE), get_block)

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, zero, lambda acc, x: combine(acc, x))

    def scan_blocks(blocks: Column) -> Column:
        block_prefixes = let(
            F.transform(blocks, reduce_block), lambda totals: scan(totals, zero)
        )
        return F.flatten(F.zip_with(blocks, block_prefixes, scan))

    return let(let(numbers, split_into_blocks), scan_blocks)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval [`start`, `end`)."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def merge_overlapping(max_ends: Column) -> Column:
            def is_group_start(i: Column) -> Column:
                return (i == 0) | (sorted_spans[i]["start"] > max_ends[i])

            def merge_groups(group_starts: Column) -> Column:
                def build_span(start_idx: Column, i: Column) -> Column:
                    end = F.coalesce(
                        max_ends[F.get(group_starts, i + 1)],
                        F.array_max(sorted_spans["end"]),
                    )
                    return span(sorted_spans[start_idx]["start"], end)

                return F.transform(group_starts, build_span)

            return let(
                F.filter(indices(F.size(sorted_spans)), is_group_start), merge_groups
            )

        return let(prefix_scan(sorted_spans["end"], F.greatest), merge_overlapping)

    return let(F.sort_array(spans), merge_sorted)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace one column for each field of a struct, evaluating the struct once per row."""
    temp_col = temp_column_name()
    # explode() stops the optimizer from inlining the expression into later filters and projections.
    struct_df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)
