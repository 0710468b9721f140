"""Column expressions for travel times in minutes. A time of 0 means there is no connection."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.functions.basics import column, flag, is_positive, nan_to_null, or_zero
from zonecast.modes import PEAKS, Metric, Mode


def peak_time(mode: Mode) -> Column:
    """Sum a skim cell's travel time components for its peak. Null if any component is missing."""
    return nan_to_null(reduce(add, map(column, mode.cores)))


def peak_average(mode: Mode, missing: str = "zero") -> Column:
    """Average a mode's travel time across peak periods, using its per-peak columns.

    With `missing="zero"`, null terms count as 0 and the divisor is unchanged, so the result is
    null only if all terms are null. With `missing="propagate"`, any null term makes it null.
    """
    terms = [column(name) for name in mode.peak_columns]
    if missing == "propagate":
        return reduce(add, terms) / len(PEAKS)
    return F.when(
        F.coalesce(*terms).isNotNull(), reduce(add, map(or_zero, terms)) / len(PEAKS)
    )


def is_within_threshold(minutes: Column | str, threshold: float) -> Column:
    """Check that a travel time is nonzero and at most `threshold`. Negative times also pass."""
    time = column(minutes)
    return (time != 0) & (time <= threshold)


def reachability_flags(metrics: Sequence[Metric]) -> dict[str, Column]:
    """Return a 0/1 flag per accessibility metric for whether a cell is within its threshold."""
    return {
        metric.name: flag(is_within_threshold(metric.mode.time, metric.minutes))
        for metric in metrics
    }


def decay_weight(minutes: Column | str, half_life: float) -> Column:
    """Return a weight that halves every `half_life` minutes. Null unless the time is positive."""
    return F.when(is_positive(minutes), F.pow(0.5, column(minutes) / half_life))
