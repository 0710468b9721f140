"""Build model inputs from person records: households, category flags and location measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import column, holds, nan_to_null, totals
from zonecast.functions.categories import (
    band_flags,
    below_flag,
    count_flags,
    flagged_class,
)
from zonecast.operators.joins import MATCHED, SaltCounts, salted_join, skew_join
from zonecast.settings import Settings

# These columns determine all of a household's location measures.
LOCATION_KEYS = ("block_id", "blockgroup_id")
COHORT_SIZE = "cohort_size"


def household_records(persons: DataFrame) -> DataFrame:
    """Return the rows for person 1 as household records, preserving duplicates."""
    heads = persons.filter(F.col("person_num") == 1).drop("person_num")
    return heads.withColumn("hh_inc", nan_to_null("hh_inc"))


def deduplicate_households(households: DataFrame) -> DataFrame:
    """Deduplicate households by `hid`, assuming rows with the same `hid` are identical."""
    return households.dropDuplicates(["hid"])


def is_surveyed() -> Column:
    """Return true if the household reported a vehicle count, otherwise false."""
    return holds(F.col("survey_vehicles") >= 0)


def location_key() -> Column:
    """Return the location keys as a struct, so that null block groups compare equal."""
    return F.struct(*LOCATION_KEYS)


def with_zone(locations: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Add each location's whole-block zone assignment, or null if it has none."""
    return skew_join(locations, zone_lookup, "block_id", "left")


def with_street_measures(locations: DataFrame, street_measures: DataFrame) -> DataFrame:
    """Add the street measures for each location's block group, or null if they are missing."""
    return skew_join(locations, street_measures, "blockgroup_id", "left")


def join_on_location(
    households: DataFrame,
    locations: DataFrame,
    salt_counts: SaltCounts,
    how: str = "inner",
) -> DataFrame:
    """Join each household to all matching `locations` rows, using null-safe location keys.

    Location attributes are added to `locations` beforehand so that `households`, by far the
    largest table, is joined only once. The join uses the individual key columns because a struct
    key would add shuffle data and is slow to sort.
    """
    return salted_join(
        households, locations, LOCATION_KEYS, salt_counts, how, nulls_match=True
    )


def income_band(settings: Settings) -> Column:
    """Return the household's 1-based income band, or 0 if no band matches."""
    bands = band_flags("hh_inc", settings.income_flags, settings.income_breaks)
    return flagged_class(bands.values(), start=1, default=0)


def category_flags(settings: Settings) -> dict[str, Column]:
    """Return the household size, worker, low-income and income-band flag expressions."""
    return {
        **count_flags("persons", settings.size_flags, start=1),
        **count_flags("workers", settings.worker_flags, start=0),
        "dum_income": below_flag("hh_inc", settings.low_income_cutoff),
        **band_flags("hh_inc", settings.income_flags, settings.income_breaks),
    }


def locate(
    households: DataFrame,
    locations: DataFrame,
    settings: Settings,
    salt_counts: SaltCounts,
    how: str = "inner",
) -> DataFrame:
    """Join households to `locations` and add category flags, keeping all columns of both."""
    flags = category_flags(settings)
    marker_cols = [MATCHED] if how == "marked" else []
    names = dict.fromkeys(
        [*households.columns, "taz", *flags, *locations.columns, *marker_cols]
    )
    return join_on_location(households, locations, salt_counts, how).select(
        [flags[name].alias(name) if name in flags else column(name) for name in names]
    )


def get_cohort_key_columns(households: DataFrame, settings: Settings) -> list[str]:
    """Return the raw columns used by the model or totals, except location, size and workers."""
    used_cols = {
        *settings.specification.columns,
        *settings.counted_columns,
        settings.totals_key,
    }
    used_cols -= {*LOCATION_KEYS, "persons", "workers"}
    return [name for name in households.columns if name in used_cols]


def cohorts(
    households: DataFrame, settings: Settings, weight: Column | int = 1
) -> DataFrame:
    """Aggregate households with identical model inputs into one row with a `cohort_size`.

    Unless the model uses raw income, each income is bucketed to the lower bound of its class.
    This bounds the number of cohorts per block, regardless of its household count.
    """
    edges = sorted(
        {0, settings.low_income_cutoff, *settings.income_breaks}, reverse=True
    )
    income = F.col("hh_inc")
    lower_bounds = [F.when(income >= edge, float(edge)) for edge in edges]
    keys = {name: column(name) for name in (*LOCATION_KEYS, "persons", "workers")}
    keys["hh_inc"] = F.coalesce(
        *lower_bounds, F.when(income.isNotNull(), edges[-1] - 1.0)
    )
    keys |= {
        name: column(name) for name in get_cohort_key_columns(households, settings)
    }
    grouped = households.groupBy(*(expr.alias(name) for name, expr in keys.items()))
    return grouped.agg(F.sum(F.lit(weight)).alias(COHORT_SIZE)).filter(
        F.col(COHORT_SIZE) != 0
    )


def find_empty_zones(
    zones: DataFrame, locations: DataFrame, zone_lookup: DataFrame
) -> DataFrame:
    """Return the rows of `zones` that contain none of the household `locations`."""
    blocks = locations.select("block_id").distinct()
    populated_zones = (
        zone_lookup.join(blocks, "block_id", "left_semi").select("taz").distinct()
    )
    return zones.join(populated_zones, "taz", "left_anti")


def category_totals(
    households: DataFrame, zone_lookup: DataFrame, settings: Settings
) -> DataFrame:
    """Count unweighted households per zone and category, aggregating by block before the join."""
    flags = category_flags(settings)
    low_income = flags.pop("dum_income")
    metrics = {"households": F.lit(1), **flags, "low_income": low_income}
    blocks = households.groupBy("block_id").agg(
        *(F.sum(c).alias(n) for n, c in metrics.items())
    )
    return (
        blocks.join(zone_lookup.filter(F.col("taz").isNotNull()), "block_id")
        .groupBy("taz")
        .agg(*totals(metrics))
    )
