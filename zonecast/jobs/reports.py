"""Reports on the model's inputs, behaviour and results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import diagnostics, profiling, reports, sampling, updates
from zonecast.operators.households import deduplicate_households
from zonecast.plans.study import Study
from zonecast.session import run_concurrently
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources.model_inputs import model_input_types
from zonecast.sources.parquet import publish_table
from zonecast.sources.scratch import materialize, output_path

SEGMENT_TABLE = "market_segments.parquet"
PERSON_TABLE = "person_results.parquet"
SAMPLE_TABLE = "sampled_households.parquet"


def fleet_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report households, people, vehicles and ownership rates by zone, town and region."""
    study = Study.open(spark, data_dir, settings)
    return reports.fleet_rollup(study.weighted, study.zones("town"), settings.region)


def market_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the cross-tabulation of size, workers, income and vehicles for trip generation."""
    segments_df = reports.market_segments(
        Study.open(spark, data_dir, settings).weighted, settings
    )
    return publish_table(segments_df, output_path(spark, out_dir, SEGMENT_TABLE))


def vehicle_sufficiency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count households per zone with zero, insufficient or sufficient vehicles, for mode choice."""
    return reports.vehicle_sufficiency(Study.open(spark, data_dir, settings).weighted)


def person_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write person-level results and count zero-vehicle residents by zone and age group."""
    study = Study.open(spark, data_dir, settings)
    persons_df = study.inputs.read(
        "person_records", "hid", "person_num", "age", "is_worker"
    )
    residents_df = reports.residents(
        persons_df, study.score(deduplicate_households(study.households))
    )
    published_df = publish_table(
        residents_df, output_path(spark, out_dir, PERSON_TABLE)
    )
    return reports.count_zero_vehicle_residents(published_df)


def fleet_change_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each zone's change in vehicles after the household updates by cause."""
    study = Study.open(spark, data_dir, settings)
    before_df, latest_updates_df, accessibility_df = run_concurrently(
        spark,
        lambda: materialize(deduplicate_households(study.households)),
        lambda: materialize(
            updates.winning_updates(study.inputs.read("household_updates"))
        ),
        lambda: materialize(study.accessibility),
    )
    causes_df = materialize(
        updates.classify_changes(before_df, latest_updates_df, study.lookup)
    )

    def score_with_cause(households_df: DataFrame) -> DataFrame:
        labeled_df = households_df.join(causes_df, "hid", "left").fillna(
            {"cause": "unchanged"}
        )
        return study.using(
            households=households_df, accessibility=accessibility_df
        ).score(labeled_df)

    after_df = updates.apply_updates(before_df, latest_updates_df)
    return updates.summarize_fleet_changes(
        *run_concurrently(
            spark,
            lambda: score_with_cause(before_df),
            lambda: score_with_cause(after_df),
        )
    )


def ownership_by_density(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report predicted vehicle ownership by household decile of activity density."""
    study = Study.open(spark, data_dir, settings)
    return reports.ownership_by_density(study.score(study.households))


def transit_gap_zones(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    transit: str = "pctemp30t",
    top: int = 3,
) -> DataFrame:
    """Rank each town's zones with low transit access by count of vehicle-deficient households."""
    study = Study.open(spark, data_dir, settings)
    zones_df = study.zone_measures.join(study.zones("town"), "taz")
    return reports.transit_gap_zones(
        study.score(study.households), zones_df, transit, top
    )


def accessibility_by_income(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    road: str = "pctemp30a",
    transit: str = "pctemp30t",
) -> DataFrame:
    """Compare home-zone job accessibility across household income bands."""
    study = Study.open(spark, data_dir, settings)
    return reports.accessibility_by_income(
        study.households, study.lookup, study.accessibility, road, transit, settings
    )


def model_input_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each numeric model input, including missing values before they are zero-filled."""
    study = Study.open(spark, data_dir, settings)
    measure_columns = [
        name for name, dtype in model_input_types(settings).items() if dtype == "double"
    ]
    inputs_df = study.locate(study.households)
    return profiling.profile_columns(
        inputs_df, ["persons", "workers", *measure_columns]
    )


def term_contributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the contribution and elasticity of each model term by zone."""
    study = Study.open(spark, data_dir, settings)
    return diagnostics.term_contributions(
        study.score(study.households), settings.specification
    )


def sensitivity_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    columns: Sequence[str] = ("hh_inc", "actden", "intden", "pctemp30t"),
    percents: Sequence[int] = (50, 75, 100, 125, 200),
) -> DataFrame:
    """Test how regional ownership responds when one input at a time is scaled up or down."""
    study = Study.open(spark, data_dir, settings)
    inputs_df = study.locate(study.households)
    return diagnostics.sensitivity_sweep(inputs_df, columns, percents, settings)


def survey_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a confusion matrix of predicted versus survey-reported vehicle classes."""
    study = Study.open(spark, data_dir, settings)
    return diagnostics.confusion_matrix(
        study.score(study.surveyed), settings.top_vehicle_class
    )


def sampled_vehicle_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    one_in: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Score and write a zone-stratified household sample, then estimate regional class shares."""
    study = Study.open(spark, data_dir, settings)
    population_df = study.place(deduplicate_households(study.households), study.region)
    sample_df = sampling.draw_sample(population_df, one_in, seed).drop("taz")
    scored_sample_df = publish_table(
        study.score(sample_df), output_path(spark, out_dir, SAMPLE_TABLE)
    )
    return sampling.estimate_class_shares(scored_sample_df, settings.top_vehicle_class)
