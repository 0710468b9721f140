"""Scoring rules: functions that add vehicle predictions to zero-filled model inputs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.errors import SpecificationError
from zonecast.functions.basics import column
from zonecast.functions.categories import count_flags
from zonecast.functions.poisson import (
    class_probabilities,
    linear_predictor,
    try_vehicle_count,
    vehicle_count,
)
from zonecast.settings import Settings
from zonecast.specification import Specification

# A rule may be evaluated more than once, so it must give the same row the same result.
ScoringRule = Callable[[DataFrame, Settings], DataFrame]


def row_formula(rule: ScoringRule) -> ScoringRule:
    """Mark a rule as cheap, as judging each row alone, and as passing on all columns it is given.

    A run then computes its predictions where they are needed, and neither stores nor shuffles them.
    """
    rule.is_row_formula = True
    return rule


def is_row_formula(rule: ScoringRule) -> bool:
    """Whether a rule makes the promises of a `row_formula`."""
    return getattr(rule, "is_row_formula", False)


def fill_missing(inputs: DataFrame) -> DataFrame:
    """Replace every missing number by 0, ids included. Infinities stay."""
    return inputs.fillna(0)


def fill_missing_text(inputs: DataFrame) -> DataFrame:
    """Replace null and empty text by "0", as the gaps of a file whose columns have no types."""
    texts = [name for name, kind in inputs.dtypes if kind == "string"]
    return inputs.withColumns(
        {n: F.when(column(n) != "", column(n)).otherwise("0") for n in texts}
    )


def prepare_inputs(inputs: DataFrame, specification: Specification) -> DataFrame:
    """Check that every model term has a column, without starting a job, and fill the gaps."""
    specification.require_columns(inputs.columns)
    return fill_missing(inputs)


def with_log_mean(inputs: DataFrame, specification: Specification) -> DataFrame:
    """Add `log_veh`, the log of the expected vehicle count."""
    specification.require_columns(inputs.columns)
    return inputs.withColumn("log_veh", linear_predictor(specification))


@row_formula
def rounded_mean_rule(inputs: DataFrame, settings: Settings) -> DataFrame:
    """The default rule: `vehicles` is the rounded Poisson mean, and its class flag is 1."""
    return (
        with_log_mean(inputs, settings.specification)
        .withColumn("vehicles", vehicle_count("log_veh"))
        .withColumns(count_flags("vehicles", settings.vehicle_flags, start=0))
    )


@row_formula
def probability_rule(inputs: DataFrame, settings: Settings) -> DataFrame:
    """Spread each household over the vehicle classes by their Poisson probabilities."""
    chances = class_probabilities(F.exp("log_veh"), settings.vehicle_flags)
    return rounded_mean_rule(inputs, settings).withColumns(chances)


def require_rule(rule: ScoringRule | None) -> None:
    """Reject a model that comes without a scoring rule."""
    if not callable(rule):
        raise SpecificationError(
            "a model needs a scoring rule: (inputs, settings) -> DataFrame"
        )


def score(
    inputs: DataFrame, settings: Settings, rule: ScoringRule = rounded_mean_rule
) -> DataFrame:
    """Fill the gaps in the model inputs and apply a rule, which must set the vehicle flags."""
    require_rule(rule)
    scored = fill_missing(inputs).transform(rule, settings)
    _require_flags(scored, settings.vehicle_flags)
    return scored


def find_unscorable_zones(inputs: DataFrame, specification: Specification) -> DataFrame:
    """Each `taz` with rows that get no vehicle count, and the `term` that adds most to them."""
    effects = [(F.lit(specification.intercept), "intercept")]
    effects += [
        (column(term.column) * term.coefficient, term.name)
        for term in specification.terms
    ]
    named = [
        F.struct(added.alias("added"), F.lit(name).alias("term"))
        for added, name in effects
    ]
    count = try_vehicle_count(linear_predictor(specification))
    failing = fill_missing(inputs).filter(count.isNull())
    return failing.select(
        "taz", F.array_max(F.array(*named))["term"].alias("term")
    ).distinct()


def _require_flags(scored: DataFrame, flags: Sequence[str]) -> None:
    if missing := [name for name in flags if name not in scored.columns]:
        raise SpecificationError(f"the scoring rule does not set {missing}")
