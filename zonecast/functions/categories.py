"""Encode household categories as 0/1 flags and as class numbers.

Flags are computed row by row, so the output schema does not depend on which values occur.
Missing and out-of-range values belong to no category.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.functions.basics import column, flag, nan_to_null


def count_flags(
    count: Column | str, names: Sequence[str], start: int
) -> dict[str, Column]:
    """One-hot encode a count from `start` upward. The last flag includes all larger counts."""
    value = column(count)
    *exact_names, top_name = names
    flags = {
        name: flag(value == level) for level, name in enumerate(exact_names, start)
    }
    return {**flags, top_name: flag(nan_to_null(value) >= start + len(exact_names))}


def band_flags(
    amount: Column | str, names: Sequence[str], breaks: Sequence[float]
) -> dict[str, Column]:
    """One-hot encode an amount into half-open bins `[low, high)` with edges at 0 and `breaks`."""
    value = column(amount)
    bands = zip(names, pairwise((0, *breaks)), strict=True)
    return {name: flag((value >= low) & (value < high)) for name, (low, high) in bands}


def below_flag(amount: Column | str, cutoff: float) -> Column:
    """Flag amounts below the cutoff, including negative amounts."""
    return flag(column(amount) < cutoff)


def flagged_class(
    flags: Iterable[Column | str], start: int, default: int | None = None
) -> Column:
    """Return the index of the first set flag, counting from `start`, or `default` if none is."""
    levels = [F.when(column(f) == 1, level) for level, f in enumerate(flags, start)]
    return F.coalesce(*levels, F.lit(default))


def capped_class(count: Column | str, top_class: int) -> Column:
    """Convert a count to a class number capped at `top_class`. Nulls are preserved."""
    value = column(count)
    return F.when(value > top_class, top_class).otherwise(value).cast("int")
