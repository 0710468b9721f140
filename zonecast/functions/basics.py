"""Column helpers for name quoting, null handling and sums."""

import json
import math
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGIT, _DIGITS = 2**21, 3
NUM_EXACT_PARTS = _DIGITS + 1


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: Column | str) -> Column:
    """Return the column with this exact name. A `Column` is returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def array_literal(values: list, data_type: str) -> Column:
    """Build a large or nested array literal, sent to the JVM as one string, not per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    return F.nanvl(column(value), F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(column(value).cast("double")) < math.inf


def is_positive(value: Column | str) -> Column:
    """Check that a value is finite and greater than 0. Null input returns null."""
    number = column(value)
    return (number > 0) & (number < math.inf)


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column(value), F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(column(value)))


def totals(names: Iterable[str]) -> list[Column]:
    """Return the `total` of each column, aliased to its own name, using one JVM call each."""
    return [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in map(quoted, names)
    ]


def exact_total(name: str, times: str | None = None) -> Column:
    """Compute the `total` of a double column, bitwise reproducible under any partitioning.

    Floating-point addition rounds at every step, so row order decides whether 25 values of 0.1
    sum to a number that rounds to 2 or to 3. To avoid this, each value is split into an integer
    part and three 21-bit fractional digits, which is lossless unless its magnitude is below
    0.0005. These parts sum exactly for up to 2^42 rows whose magnitudes total less than 2^53.
    Null and NaN are ignored; infinities propagate.

    `times` names an integer frequency column: each row counts exactly as that many copies would.
    """
    quoted_name, fraction = quoted(name), "0"
    integer_part, *digits = _digit_expressions(name, times)
    for digit in reversed(digits):
        fraction = f"({fraction} + sum({digit})) / {_DIGIT}D"
    return F.expr(
        f"coalesce(sum({integer_part}), 0) + coalesce({fraction}, 0) AS {quoted_name}"
    )


def exact_parts(name: str, times: str | None = None) -> Column:
    """Return an array of the integer part and digits of `exact_total`, scaled to place value.

    Parts at the same position can be added and subtracted as plain doubles without rounding, for
    up to 2^32 rows. Use `total_from_parts` to recombine the running sums.
    """
    parts = (
        f"{digit} / {_DIGIT**i}D"
        for i, digit in enumerate(_digit_expressions(name, times))
    )
    return F.expr(f"array({', '.join(parts)})")


def total_from_parts(name: str, position_col: str) -> Column:
    """Recombine per-position sums of `exact_parts` into the same result as `exact_total`."""
    integer_part, *digits = (
        total(F.when(column(position_col) == i, column(name)))
        for i in range(NUM_EXACT_PARTS)
    )
    return (integer_part + reduce(Column.__add__, reversed(digits))).alias(name)


def _digit_expressions(name: str, times: str | None) -> list[str]:
    """Build SQL expressions for a value's nearest integer and the remainder's signed digits."""
    scaled = [f"rint({quoted(name)} * {_DIGIT**i}D)" for i in range(_DIGITS + 1)]
    remainders = (
        f"{finer} - {coarser} * {_DIGIT}D" for coarser, finer in pairwise(scaled)
    )
    digits = [
        f"nanvl(rint({quoted(name)}), 0)",
        *(f"try_cast({r} AS BIGINT)" for r in remainders),
    ]
    return [f"{digit} * {quoted(times)}" for digit in digits] if times else digits


def reproducible_totals(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return partitioning-independent `totals`, using `exact_total` for floating-point columns."""
    float_cols = {name for name, dtype in df.dtypes if dtype in ("double", "float")}
    return [
        exact_total(name) if name in float_cols else totals([name])[0] for name in names
    ]
