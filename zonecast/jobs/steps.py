"""Jobs that expose each intermediate table of a run, for debugging and tracing results."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from zonecast.functions.basics import column
from zonecast.functions.categories import band_flags, below_flag, count_flags
from zonecast.functions.landuse import (
    FOUR_WAY_KINDS,
    INTERSECTION_KINDS,
    sum_intersection_densities,
)
from zonecast.functions.travel import reachability_flags
from zonecast.modes import MODES, OD_KEYS, ROAD, TRANSIT
from zonecast.operators import accessibility, allocation, landuse, scoring, skims
from zonecast.operators.households import (
    LOCATION_KEYS,
    join_on_location,
    find_empty_zones,
    with_street_measures,
    with_zone,
)
from zonecast.operators.relational import union_by_name
from zonecast.plans.study import Study
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources import person_files
from zonecast.sources.csv_files import publish_csv
from zonecast.sources.parquet import publish_table
from zonecast.sources.schemas import PERSON
from zonecast.sources.scratch import materialize, output_path

# From skim cells to travel times


def region_zones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the zones in the study region."""
    return Study.open(spark, data_dir, settings).region


def scenario_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the scenario's road and transit skim cells, with the matrix cores the model uses."""
    return Study.open(spark, data_dir, settings).scenario_cells(*MODES)


def region_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the scenario's skim cells whose origin and destination are both in the region."""
    study = Study.open(spark, data_dir, settings)
    return skims.filter_within_zones(study.scenario_cells(*MODES), study.region)


def peak_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the six road and transit peak times into one row per zone pair."""
    cells = Study.open(spark, data_dir, settings).scenario_cells(*MODES)
    return skims.pivot_peaks(cells, MODES)


def average_road_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return statewide road times averaged over the peaks."""
    return (
        Study.open(spark, data_dir, settings)
        .average_times(ROAD)
        .select(*OD_KEYS, ROAD.time)
    )


def average_transit_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return statewide total transit times averaged over the peaks."""
    return (
        Study.open(spark, data_dir, settings)
        .average_times(TRANSIT)
        .select(*OD_KEYS, TRANSIT.time)
    )


def export_travel_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the statewide peak and average times of both modes to one Parquet table."""
    times = Study.open(spark, data_dir, settings).average_times(*MODES)
    return publish_table(times, output_path(spark, out_dir, "travel_times.parquet"))


# From travel times to accessibility


def delivered_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the two employment input columns the model uses, renamed to `taz` and `emp`."""
    return Study.open(spark, data_dir, settings).employment


def zone_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the job count of every zone in the region, defaulting to 0 where it is missing."""
    return Study.open(spark, data_dir, settings).jobs


def regional_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the region's total jobs, the denominator of every accessibility share."""
    return accessibility.regional_jobs(Study.open(spark, data_dir, settings).jobs)


def cells_within_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether each zone pair in the region is within each travel-time threshold."""
    flags = reachability_flags(settings.metrics)
    times = Study.open(spark, data_dir, settings).composite(*MODES)
    return times.select(*OD_KEYS, *(flag.alias(name) for name, flag in flags.items()))


def road_cell_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join job counts to the region's road cells, with the zone each count is attributed to."""
    study = Study.open(spark, data_dir, settings)
    times = study.composite(ROAD).select(*OD_KEYS, ROAD.time)
    return accessibility.join_jobs_to_cells(times, study.jobs, settings.direction)


def reachable_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the jobs within each threshold of every zone, before conversion to shares."""
    study = Study.open(spark, data_dir, settings)
    flags = {
        f"jobs_{name}": flag
        for name, flag in reachability_flags(settings.metrics).items()
    }
    return accessibility.reachable_jobs(
        study.travel_times, study.jobs, flags, settings.direction
    )


def job_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each zone's accessibility shares with their denominator, the regional job total."""
    study = Study.open(spark, data_dir, settings)
    return accessibility.with_regional_jobs(study.accessibility, study.jobs)


def zone_measures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return accessibility by mode and threshold, plus density, for every zone in the region."""
    return Study.open(spark, data_dir, settings).zone_measures


# Land use


def population_pieces(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the households, population and workers allocated to each block-zone intersection."""
    study = Study.open(spark, data_dir, settings)
    return landuse.population_pieces(study.blocks, study.crosswalk)


def density_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each zone's activity density with the counts and land area used to compute it."""
    zones = landuse.with_density(Study.open(spark, data_dir, settings).zone_activity)
    return zones.select("taz", "hh_pop", "gq_pop", "emp", "land_area", "actden")


def balance_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each zone's job-population balance with the counts used to compute it."""
    zones = landuse.with_density(Study.open(spark, data_dir, settings).zone_activity)
    return zones.select("taz", "hh_pop", "gq_pop", "emp", "jobpop")


def state_block_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the block-group street statistics for the study's state."""
    return Study.open(spark, data_dir, settings).block_groups


def intersection_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each block group's intersection density and its five components."""
    block_groups = Study.open(spark, data_dir, settings).block_groups
    density_cols = INTERSECTION_KINDS
    return block_groups.select(
        "geoid10",
        *density_cols,
        sum_intersection_densities(density_cols).alias("intden"),
    )


def four_way_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each block group's four-way intersection density and its two components."""
    block_groups = Study.open(spark, data_dir, settings).block_groups
    density_cols = FOUR_WAY_KINDS
    return block_groups.select(
        "geoid10",
        *density_cols,
        sum_intersection_densities(density_cols).alias("pct4way"),
    )


# From persons to model inputs


def forecast_persons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append the person records from the growth files to the base population."""
    study = Study.open(spark, data_dir, settings)
    new_persons = person_files.loaded_persons(
        person_files.parse_lines(study.person_files)
    )
    return union_by_name(
        [study.inputs.read("person_records", *PERSON), new_persons.select(*PERSON)]
    )


def household_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter the person records to the rows that represent households."""
    return Study.open(spark, data_dir, settings).households


def export_households(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the household records as CSV."""
    households = Study.open(spark, data_dir, settings).households
    return publish_csv(households, output_path(spark, out_dir, "household_records.csv"))


def size_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each household's size flags."""
    flags = count_flags("persons", settings.size_flags, start=1)
    return _select_household_flags(
        Study.open(spark, data_dir, settings), "persons", flags
    )


def worker_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each household's worker flags."""
    flags = count_flags("workers", settings.worker_flags, start=0)
    return _select_household_flags(
        Study.open(spark, data_dir, settings), "workers", flags
    )


def low_income_flag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each household's low-income flag."""
    flags = {"dum_income": below_flag("hh_inc", settings.low_income_cutoff)}
    return _select_household_flags(
        Study.open(spark, data_dir, settings), "hh_inc", flags
    )


def income_band_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each household's income-band flags."""
    flags = band_flags("hh_inc", settings.income_flags, settings.income_breaks)
    return _select_household_flags(
        Study.open(spark, data_dir, settings), "hh_inc", flags
    )


def household_zones(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each household's zone from the block-to-zone lookup, or null if unmatched."""
    study = Study.open(spark, data_dir, settings)
    zones = with_zone(study.homes.select(*LOCATION_KEYS), study.lookup)
    return join_on_location(study.households, zones, study.crowded).select(
        "hid", "block_id", "taz"
    )


def household_streets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the street connectivity of each household's block group, or null if unknown."""
    study = Study.open(spark, data_dir, settings)
    streets = with_street_measures(study.homes.select(*LOCATION_KEYS), study.streets)
    return join_on_location(study.households, streets, study.crowded).select(
        "hid", *study.streets.columns
    )


def household_accessibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return accessibility for each household in the region and for zones with no households."""
    study = Study.open(spark, data_dir, settings)
    shares = materialize(study.accessibility)
    household_shares = study.place(study.households.select("hid", "block_id"), shares)
    return union_by_name(
        [household_shares, find_empty_zones(shares, study.homes, study.lookup)]
    )


def household_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the zone density for each household in the region, or null if unavailable."""
    study = Study.open(spark, data_dir, settings)
    zones = study.region.join(study.density, "taz", "left")
    return study.place(study.households.select("hid", "block_id"), zones)


def filled_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the model inputs used for scoring, with missing values filled with 0."""
    return scoring.prepare_inputs(
        Study.open(spark, data_dir, settings).features, settings.specification
    )


# From model inputs to totals


def log_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the log of each row's expected vehicle count."""
    return Study.open(spark, data_dir, settings).scored.select("hid", "taz", "log_veh")


def vehicle_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row's predicted vehicle count."""
    return Study.open(spark, data_dir, settings).scored.select("hid", "taz", "vehicles")


def vehicle_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each row's vehicle-class flags."""
    scored = Study.open(spark, data_dir, settings).scored
    return scored.select("hid", "taz", *map(column, settings.vehicle_flags))


def class_probabilities(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    rule: scoring.ScoringRule = scoring.probability_rule,
) -> DataFrame:
    """Return each row's vehicle-class columns as scored by `rule` (probabilities by default)."""
    scored = scoring.score(
        Study.open(spark, data_dir, settings).features, settings, rule
    )
    return scored.select("hid", "taz", *map(column, settings.vehicle_flags))


def household_fragments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join scored households to the block-to-zone crosswalk, before area weighting."""
    study = Study.open(spark, data_dir, settings)
    return study.fragments(study.crosswalk).select(
        "hid", "block_id", "taz", "vehicles", "area_fct"
    )


def fragment_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each household fragment's contribution to its zone's totals."""
    study = Study.open(spark, data_dir, settings)
    return study.results.select("hid", "taz", *map(column, settings.counted_columns))


def unrounded_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the totals before rounding."""
    return Study.open(spark, data_dir, settings).sums


def rounding_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each zone's totals before and after rounding."""
    sums = Study.open(spark, data_dir, settings).sums
    unpivoted = sums.unpivot(settings.totals_key, None, "flag_name", "unrounded")
    return allocation.round_totals(
        unpivoted.withColumn("rounded", column("unrounded")), ["rounded"]
    )


def vehicle_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return only the vehicle-class totals, sorted by the grouping key in ascending order."""
    study = Study.open(
        spark, data_dir, replace(settings, totals_columns=settings.vehicle_flags)
    )
    return study.totals.orderBy(settings.totals_key)


def _select_household_flags(
    study: Study, source: str, flags: dict[str, Column]
) -> DataFrame:
    return study.households.select("hid", source).withColumns(flags)
