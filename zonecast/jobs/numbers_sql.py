"""Numeric SQL expressions shared by the jobs' reference queries."""


def nan_to_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN with null.

    The check uses the string representation because Parquet statistics exclude NaN, so DuckDB
    infers that a column has none and optimizes away `isnan` and comparisons with NaN.
    """
    return f"CASE WHEN ({expr})::VARCHAR NOT LIKE '%nan' THEN {expr} END"


def round_half_even_sql(expr: str) -> str:
    """Return SQL that rounds `expr` to the nearest integer, with ties to even."""
    is_half = f"abs(({expr}) % 1) = 0.5"
    return f"CASE WHEN {is_half} THEN 2 * round(({expr}) / 2) ELSE round({expr}) END"
