"""Weight surveyed households to regional totals by iterative proportional fitting (raking)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import or_zero
from zonecast.operators.joins import skew_join


def rake(
    population_df: DataFrame,
    survey_df: DataFrame,
    dimensions: Sequence[str],
    iterations: int,
) -> DataFrame:
    """Return each surveyed household's `weight` after `iterations` passes over the dimensions.

    Both inputs need `rpa` and one class column per dimension. Households in the same cell of the
    cross-classification always share a weight, so fitting runs on each region's cells. The cell
    count is bounded by the number of class combinations, regardless of region size.
    """
    cell_keys = ["rpa", *dimensions]
    population_counts = population_df.groupBy(*cell_keys).agg(
        F.count("*").alias("households")
    )
    survey_counts = survey_df.groupBy(*cell_keys).agg(F.count("*").alias("surveyed"))
    initial_cell = F.struct(
        F.array(*dimensions).alias("classes"),
        "households",
        "surveyed",
        F.coalesce("surveyed", F.lit(0.0)).alias("mass"),
    )
    dimension_indices = F.flatten(
        F.array_repeat(F.lit(list(range(len(dimensions)))), iterations)
    )
    weights_df = (
        population_counts.join(survey_counts, cell_keys, "left")
        .groupBy("rpa")
        .agg(F.sort_array(F.collect_list(initial_cell)).alias("cells"))
        .select(
            "rpa", F.inline(F.aggregate(dimension_indices, "cells", _scale_to_margin))
        )
        .select(
            "rpa",
            *(F.get("classes", i).alias(name) for i, name in enumerate(dimensions)),
            (F.col("mass") / F.col("surveyed")).alias("weight"),
        )
    )
    return skew_join(survey_df, weights_df, cell_keys).select("hid", "rpa", "weight")


def _scale_to_margin(cells: Column, dimension: Column) -> Column:
    """Scale each cell's total weight (`mass`) to match the population margins of a dimension."""

    def rescale_cell(cell: Column) -> Column:
        class_cells = F.filter(
            cells, lambda x: x.classes[dimension] == cell.classes[dimension]
        )
        target = F.aggregate(class_cells, F.lit(0.0), lambda acc, x: acc + x.households)
        current = F.aggregate(class_cells, F.lit(0.0), lambda acc, x: acc + x.mass)
        return cell.withField(
            "mass", cell.mass * or_zero(F.try_divide(target, current))
        )

    return F.transform(cells, rescale_cell)
