"""Population, activity density and street connectivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import exact_total, nan_to_null, total, totals
from zonecast.functions.landuse import (
    FOUR_WAY_KINDS,
    INTERSECTION_KINDS,
    activity_per_area,
    sum_intersection_densities,
    job_population_balance,
)
from zonecast.operators.joins import skew_join

POPULATION_COUNTS = ("households", "hh_pop", "hh_workers")


def aggregate_population(
    households: DataFrame, keys: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Sum households, people and workers per group. A `weight` of -1 subtracts a household."""
    metrics = (F.lit(1), F.col("persons"), F.col("workers"))
    sums = [
        total(c.cast("bigint") * weight).alias(n)
        for n, c in zip(POPULATION_COUNTS, metrics)
    ]
    return households.groupBy(*keys).agg(*sums)


def block_population(populations: DataFrame) -> DataFrame:
    """Sum the output of `aggregate_population` by block, excluding null block IDs."""
    valid_df = populations.filter(F.col("block_id").isNotNull())
    return valid_df.groupBy("block_id").agg(*totals(POPULATION_COUNTS))


def population_pieces(blocks: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Allocate each block's population by area share to its crosswalk rows that have a zone.

    Blocks are aggregated before this join, so even a heavily populated block is a single row.
    """
    joined_df = skew_join(
        crosswalk.filter(F.col("taz").isNotNull()), blocks, "block_id"
    )
    return joined_df.withColumns(
        {
            name: nan_to_null(F.col(name) * F.col("area_fct"))
            for name in POPULATION_COUNTS
        }
    )


def zone_population(blocks: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Allocate block populations to zones by area share, without rounding."""
    grouped = population_pieces(blocks, crosswalk).groupBy("taz")
    return grouped.agg(*map(exact_total, POPULATION_COUNTS))


def zone_attributes(
    employment: DataFrame, group_quarters: DataFrame, land_area: DataFrame
) -> DataFrame:
    """Return `emp`, `gq_pop` and `land_area` for zones present in all three tables."""
    return employment.join(group_quarters, "taz").join(land_area, "taz")


def with_density(zones: DataFrame) -> DataFrame:
    """Add `actden` and `jobpop`, computed from each zone's population and attribute columns."""
    hh_pop = F.col("hh_pop")
    gq_pop = F.col("gq_pop")
    jobs = F.col("emp")
    return zones.select(
        "*",
        activity_per_area(hh_pop + gq_pop, jobs, F.col("land_area")).alias("actden"),
        job_population_balance(hh_pop, gq_pop, jobs).alias("jobpop"),
    )


def filter_by_state(block_groups: DataFrame, state_fips: int) -> DataFrame:
    """Return the block groups with the given state FIPS code."""
    return block_groups.filter(F.col("sfips") == state_fips)


def intersection_density(block_groups: DataFrame) -> DataFrame:
    """Compute total (`intden`) and four-way (`pct4way`) intersections per square mile.

    Despite its name, `pct4way` is a density, which is what the model's coefficient expects.
    """
    return block_groups.select(
        F.col("geoid10").alias("blockgroup_id"),
        sum_intersection_densities(INTERSECTION_KINDS).alias("intden"),
        sum_intersection_densities(FOUR_WAY_KINDS).alias("pct4way"),
    )
