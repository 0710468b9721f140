"""User-defined model specifications, stored as a table with one row per term."""

from collections.abc import Collection, Mapping
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.basics import holds, is_finite, nan_to_null
from zonecast.functions.categories import capped_class
from zonecast.functions.poisson import linear_predictor, try_vehicle_count
from zonecast.operators.relational import explode_records, collect_bounded
from zonecast.specification import Specification, Term

VALID_STATUSES = ("intercept", "ok")


def bind_terms(terms: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add each term's `bound_column` and `status`, and whether its specification is `usable`.

    The lowest `term_no` is the intercept. If any row of a specification sets `input_column`,
    all its terms are bound by that column instead of by `term`. Names must match exactly.
    """
    spec_window = Window.partitionBy("spec_name")
    is_intercept = F.col("term_no") == F.min("term_no").over(spec_window)
    is_mapped = F.count("input_column").over(spec_window) > 0
    binding = F.when(is_mapped, F.col("input_column")).otherwise(F.col("term"))
    status = (
        F.when(~holds(is_finite("coefficient")), "no_coefficient")
        .when(is_intercept, "intercept")
        .when(F.col("bound_column").isNull(), "unmapped")
        .when(~F.col("bound_column").isin(*columns), "no_column")
        .otherwise("ok")
    )
    return (
        terms.withColumn("bound_column", F.when(~is_intercept, binding))
        .withColumn("status", status)
        .withColumn(
            "usable",
            F.bool_and(F.col("status").isin(*VALID_STATUSES)).over(spec_window),
        )
    )


def offending_terms(bound_terms: DataFrame) -> DataFrame:
    """Return the invalid terms that make their specification unusable."""
    invalid_terms = bound_terms.filter(~F.col("status").isin(*VALID_STATUSES))
    return invalid_terms.select(
        "spec_name", "term_no", "term", "bound_column", "status"
    )


def collect_usable_specifications(bound_terms: DataFrame) -> dict[str, Specification]:
    """Collect the usable specifications to the driver, to be compiled into expressions.

    This is safe because they are hand-written configuration and do not scale with the population.
    """
    terms = collect_bounded(
        bound_terms.filter("usable"), "terms in usable specifications"
    )
    rows = sorted(terms, key=lambda row: (row.spec_name, row.term_no))
    specifications = {}
    for name, (intercept, *term_rows) in groupby(rows, lambda row: row.spec_name):
        terms = tuple(
            Term(row.term, row.bound_column, row.coefficient) for row in term_rows
        )
        specifications[name] = Specification(intercept.coefficient, terms)
    return specifications


def score_specifications(
    inputs: DataFrame, specifications: Mapping[str, Specification]
) -> DataFrame:
    """Score zero-filled rows once per specification, adding `spec_name`, `log_veh` and `vehicles`.

    All specifications are evaluated in a single pass. Undefined results are null, so one
    specification cannot fail the job for the others.
    """
    if not specifications:
        return score_specifications(inputs, {"": Specification(0.0)}).limit(0)
    scores = explode_records(
        {"spec_name": name, "log_veh": nan_to_null(linear_predictor(specification))}
        for name, specification in specifications.items()
    )
    return inputs.select("*", scores).withColumn(
        "vehicles", try_vehicle_count("log_veh")
    )


def count_class_transitions(
    scored: DataFrame, specifications: Mapping[str, Specification], top_class: int
) -> DataFrame:
    """Count households by vehicle class in `scored` and under each alternative specification."""
    inputs = scored.withColumn("default_class", capped_class("vehicles", top_class))
    spec_window = Window.partitionBy("spec_name")
    return (
        score_specifications(inputs.drop("log_veh", "vehicles"), specifications)
        .withColumn("spec_class", capped_class("vehicles", top_class))
        .groupBy("spec_name", "default_class", "spec_class")
        .agg(F.count("spec_class").alias("households"))
        .filter(F.col("households") > 0)
        .withColumn(
            "share", F.col("households") / F.sum("households").over(spec_window)
        )
    )
