"""Spark jobs that compute employment accessibility metrics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.travel import peak_time
from zonecast.modes import MODES, OD_KEYS, PEAKS, ROAD
from zonecast.operators import accessibility, competition, proximity, skims
from zonecast.operators.relational import explode_records
from zonecast.plans import runs
from zonecast.plans.outputs import write_output
from zonecast.plans.study import Study
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources.scratch import materialize, output_folder

SECTOR_COLUMNS = {"service": "srv_emp", "retail": "ret_emp", "basic": "bas_emp"}


def employment_accessibility(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each zone's share of regional jobs within the road and transit thresholds."""
    study = Study.open(spark, data_dir, settings)
    return write_output(study, "accessibility", study.accessibility, out_dir)


def tiled_accessibility(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    skim_dir: str | None = None,
) -> DataFrame:
    """Write employment accessibility from dense composite skim tiles, shuffling only zone sums.

    Use this to evaluate many employment forecasts or thresholds on one network. Tiles are read
    from `skim_dir`, or exported first if it is not given.
    """
    study = Study.open(spark, data_dir, settings.tiled)
    output_dir = output_folder(spark, out_dir)
    if skim_dir is None:
        runs.export_skims(study, output_dir)
    shares_df = runs.stored_accessibility(study, str(skim_dir or output_dir))
    return write_output(study, "accessibility", shares_df, output_dir)


def outbound_accessibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the share of regional jobs that each zone's residents can travel to."""
    return Study.open(
        spark, data_dir, replace(settings, direction="outbound")
    ).accessibility


def accessibility_curve(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    thresholds: Sequence[int] = range(5, 65, 5),
) -> DataFrame:
    """Compute reachable jobs over a range of travel time thresholds, for both modes."""
    study = Study.open(spark, data_dir, settings)
    return accessibility.accessibility_curve(
        study.travel_times, study.jobs, thresholds, settings.direction
    )


def sector_accessibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute accessibility separately for service, retail and basic jobs."""
    study = Study.open(spark, data_dir, settings)
    employment_df = study.inputs.read("employment", "id", *SECTOR_COLUMNS.values())
    jobs_df = accessibility.zone_jobs(
        study.region, employment_df.withColumnRenamed("id", "taz")
    )
    sectors = explode_records(
        {"sector": name, "emp": F.col(c)} for name, c in SECTOR_COLUMNS.items()
    )
    return study.using(jobs=jobs_df.select("taz", sectors)).accessibility


def peak_accessibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute accessibility per peak period, to show differences that averaging hides."""
    study = Study.open(spark, data_dir, settings)
    peak_time_cols = [peak_time(mode).alias(mode.time) for mode in MODES]
    times_df = study.scenario_cells(*MODES).select(*OD_KEYS, "peak", *peak_time_cols)
    return accessibility.employment_accessibility(
        times_df,
        study.jobs,
        settings.metrics,
        settings.direction,
        layers={"peak": PEAKS},
    )


def scenario_accessibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the reachable jobs each zone gains and loses in each alternative network scenario."""
    study = Study.open(spark, data_dir, settings)
    # Each OD pair has only a few cells, and both the averaging and comparison reuse this shuffle.
    cells_df = study.cells(*MODES).repartition(*OD_KEYS)
    return accessibility.compute_scenario_changes(
        skims.composite(cells_df, MODES, settings.missing_times, by=["scenario"]),
        study.jobs,
        settings.metrics,
        study.scenario_names(),
        base=settings.scenario,
        direction=settings.direction,
    )


def decay_accessibility(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    half_life: float = 15,
) -> DataFrame:
    """Compute reachable jobs using exponential travel time decay instead of a threshold."""
    study = Study.open(spark, data_dir, settings)
    return accessibility.decay_accessibility(
        study.travel_times, study.jobs, half_life, settings.direction
    )


def competitive_accessibility(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    minutes: float = 30,
) -> DataFrame:
    """Compute the jobs within `minutes` of each zone by road, per worker who can reach them."""
    study = Study.open(spark, data_dir, settings)
    market_df = competition.build_labour_market(study.jobs, study.population)
    return competition.competitive_accessibility(
        study.average_times(ROAD), market_df, minutes
    )


def balanced_accessibility(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    minutes: float = 60,
    half_life: float = 15,
    sweeps: int = 10,
) -> DataFrame:
    """Compute job accessibility by road after iteratively balancing workers and jobs."""
    study = Study.open(spark, data_dir, settings)
    market_df = competition.build_labour_market(study.jobs, study.population)
    times_df = study.average_times(ROAD)
    return competition.balanced_accessibility(
        times_df, market_df, minutes, half_life, sweeps
    )


def minutes_to_jobs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    targets: Sequence[int] = (500, 1000, 2000),
) -> DataFrame:
    """Compute the travel time needed from each zone to reach each target number of jobs."""
    study = Study.open(spark, data_dir, settings)
    return proximity.minutes_to_jobs(study.travel_times, study.jobs, targets)


def intrazonal_times(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    neighbours: int = 3,
) -> DataFrame:
    """Estimate intrazonal road times and compute accessibility including each zone's own jobs."""
    study = Study.open(spark, data_dir, replace(settings, transit_thresholds=()))
    road_times_df = materialize(study.composite(ROAD).select(*OD_KEYS, ROAD.time))
    intrazonal_df = materialize(
        proximity.intrazonal_times(road_times_df, study.region, neighbours)
    )
    updated_study = study.using(
        travel_times=proximity.replace_diagonal(road_times_df, intrazonal_df)
    )
    return intrazonal_df.join(updated_study.accessibility, "taz")
