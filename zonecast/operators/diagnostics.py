"""Model diagnostics: term contributions, sensitivity analysis and prediction accuracy."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.errors import SpecificationError
from zonecast.functions.basics import column, is_finite
from zonecast.functions.categories import capped_class
from zonecast.operators.households import category_flags
from zonecast.operators.relational import merge_sums, explode_records, create_literal_df
from zonecast.operators.scoring import score
from zonecast.settings import Settings
from zonecast.specification import Specification


def term_contributions(scored: DataFrame, specification: Specification) -> DataFrame:
    """Compute each term's mean, contribution to mean `log_veh` and fleet elasticity per zone."""
    if not specification.terms:
        raise SpecificationError(
            "a model with only an intercept has no terms to explain"
        )
    expected_vehicles = F.exp("log_veh")
    term_values = [column(term.column) for term in specification.terms]
    zone_stats = (
        scored.filter(is_finite("log_veh"))
        .groupBy("taz")
        .agg(
            F.array(*map(F.avg, term_values)).alias("means"),
            F.array(*(F.sum(value * expected_vehicles) for value in term_values)).alias(
                "exposures"
            ),
            F.sum(expected_vehicles).alias("fleet"),
        )
    )
    terms = explode_records(
        {"place": index, "term": term.name, "coefficient": term.coefficient}
        for index, term in enumerate(specification.terms)
    )
    mean = F.get("means", "place")
    coefficient = F.col("coefficient")
    return zone_stats.select("*", terms).select(
        "taz",
        "term",
        mean.alias("mean_value"),
        (coefficient * mean).alias("contribution"),
        (coefficient * F.try_divide(F.get("exposures", "place"), "fleet")).alias(
            "elasticity"
        ),
    )


def sensitivity_sweep(
    inputs: DataFrame,
    input_cols: Sequence[str],
    percents: Sequence[int],
    settings: Settings,
) -> DataFrame:
    """Compute regional totals with one input at a time scaled by each percentage, in one pass.

    Category flags are recomputed from the scaled values before missing values are filled.
    """
    variant_schema = {"input_column": "string", "scale_percent": "int"}
    factor = F.col("scale_percent") / 100
    scaled_cols = {
        name: column(name) * F.when(F.col("place") == index, factor).otherwise(1)
        for index, name in enumerate(input_cols)
    }
    variants = (
        inputs.withColumn("place", F.explode(F.lit(list(range(len(input_cols))))))
        .withColumn("scale_percent", F.explode(F.lit(list(percents))))
        .withColumns(scaled_cols)
        .withColumns(category_flags(settings))
    )
    results = (
        score(variants, settings)
        .groupBy("place", "scale_percent")
        .agg(
            *(F.sum(column(name)).alias(name) for name in settings.vehicle_flags),
            F.sum("vehicles").alias("fleet"),
            F.sum(F.exp("log_veh")).alias("expected_vehicles"),
        )
        .withColumn("input_column", F.get(F.lit(list(input_cols)), "place"))
        .drop("place")
    )
    variant_grid = create_literal_df(
        inputs.sparkSession, product(input_cols, percents), variant_schema
    )
    return variant_grid.join(results, list(variant_schema), "left").fillna(0)


def confusion_matrix(surveyed: DataFrame, max_class: int) -> DataFrame:
    """Count scored survey households for every pair of observed and predicted vehicle classes."""
    classes = {
        "observed_class": capped_class("survey_vehicles", max_class),
        "predicted_class": capped_class("vehicles", max_class),
    }
    classified = surveyed.withColumns(classes).select(
        *classes, F.lit(1).alias("households")
    )
    levels = range(max_class + 1)
    zero_counts = create_literal_df(
        surveyed.sparkSession, product(levels, levels, [0]), dict(classified.dtypes)
    )
    shares = {
        f"share_of_{axis}": F.try_divide(
            "households", F.sum("households").over(Window.partitionBy(f"{axis}_class"))
        )
        for axis in ("observed", "predicted")
    }
    return merge_sums([zero_counts, classified], *classes).withColumns(shares)
