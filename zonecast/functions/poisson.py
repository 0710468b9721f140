"""Column expressions for the Poisson count model."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import sub

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.functions.basics import column
from zonecast.specification import Specification

INVALID_COUNT_MESSAGE = "no 64-bit vehicle count"

_BIGINT_LIMIT = 2.0**63


def weighted_sum(
    intercept: Column | float, terms: Iterable[tuple[str, Column | float]]
) -> Column:
    """Return the intercept plus each column times its coefficient, summed from left to right."""
    return sum(
        (column(name) * coefficient for name, coefficient in terms), F.lit(intercept)
    )


def linear_predictor(specification: Specification) -> Column:
    """Return the log of the expected vehicle count under a specification."""
    terms = [(term.column, term.coefficient) for term in specification.terms]
    return weighted_sum(specification.intercept, terms)


def rounded_mean(log_mean: Column | str) -> Column:
    """Return the expected count as a double, rounded half to even. No random sampling is used."""
    return F.rint(F.exp(column(log_mean)))


def try_vehicle_count(log_mean: Column | str) -> Column:
    """Return the rounded mean as a bigint, or null if it is undefined or overflows."""
    count = rounded_mean(log_mean)
    return F.when(count < _BIGINT_LIMIT, count.try_cast("bigint"))


def vehicle_count(log_mean: Column | str) -> Column:
    """Return the rounded mean as a bigint, failing the job if it is undefined or overflows."""
    message = F.format_string(
        f"{INVALID_COUNT_MESSAGE} for a log mean of %s", column(log_mean)
    )
    return F.coalesce(try_vehicle_count(log_mean), F.raise_error(message))


def class_probabilities(mean: Column, names: Sequence[str]) -> dict[str, Column]:
    """Return the Poisson probabilities of 0, 1, ... vehicles. The last class is the upper tail."""
    *exact_names, top_name = names
    zero_prob = F.exp(-mean)
    exact_probs = {
        name: math.prod([mean] * count, start=F.lit(1.0))
        * zero_prob
        / float(math.factorial(count))
        for count, name in enumerate(exact_names)
    }
    return {**exact_probs, top_name: reduce(sub, exact_probs.values(), F.lit(1.0))}
