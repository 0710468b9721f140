"""Vehicle ownership jobs: feature assembly, scoring, area-weighted allocation and aggregation."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import allocation, scoring
from zonecast.operators.households import household_records
from zonecast.plans import refresh, runs
from zonecast.plans.outputs import run_outputs, write_output
from zonecast.plans.study import Study
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources.files import resolve_path
from zonecast.sources.model_inputs import read_measures, read_model_inputs
from zonecast.sources.schemas import PERSON
from zonecast.sources.scratch import output_folder, output_path

REALLOCATED_FILE = "zone_totals_reallocated.csv"
BLOCKGROUP_FILE = "blockgroup_totals.csv"
REFRESH_STORE = "refreshed_totals"


def household_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the model inputs: each household with its zone, flags and location measures."""
    study = Study.open(spark, data_dir, settings)
    features_df = study.features
    compressed = settings.compresses(study.household_count)
    return write_output(study, "model_inputs", features_df, out_dir, compressed)


def assemble_model_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    measure_dir: str | None = None,
    persons: DataFrame | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Write a population's model inputs from precomputed measure files, without reading skims.

    The three files are named in `settings.outputs` and read from `measure_dir`, which defaults to
    `data_dir`. `persons` and `lookup` override the corresponding input tables.
    """
    study = Study.open(spark, data_dir, settings)
    file_names = settings.outputs
    join_keys = {
        file_names.accessibility: "taz",
        file_names.density: "taz",
        file_names.streets: "blockgroup_id",
    }
    folder = str(measure_dir or data_dir)
    measure_dfs = [
        read_measures(spark, resolve_path(folder, name), key, settings)
        for name, key in join_keys.items()
    ]
    if persons is not None:
        households_df = household_records(
            persons.select(*PERSON, *settings.extra_columns)
        )
        study = study.using(households=households_df)
    if lookup is not None:
        study = study.using(lookup=lookup.select("block_id", "taz"))
    with run_outputs(study, output_folder(spark, out_dir)) as outputs:
        runs.write_model_inputs(study, *measure_dfs, outputs)
    return outputs.read("model_inputs")


def load_model_inputs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    file: str | None = None,
) -> DataFrame:
    """Load a model-input CSV from any tool, validate it against the model spec and fill nulls."""
    path = resolve_path(data_dir, file or settings.outputs.model_inputs)
    inputs_df = scoring.fill_missing_text(read_model_inputs(spark, path, settings))
    return scoring.prepare_inputs(inputs_df, settings.specification)


def score_households(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each household's vehicle count and flag its vehicle class."""
    study = Study.open(spark, data_dir, settings)
    study.require_model_columns()
    return study.scored


def split_households(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one result row per household and block fragment, with area-weighted counts."""
    study = Study.open(spark, data_dir, settings)
    results_df = study.results
    compressed = settings.compresses(study.household_count)
    return write_output(study, "results", results_df, out_dir, compressed)


def zone_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write zone household counts by size, workers, income and vehicles for the travel model."""
    study = Study.open(spark, data_dir, settings)
    return runs.write_totals(
        study, output_path(spark, out_dir, settings.outputs.totals)
    )


def zone_totals_reallocated(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write zone totals with each block fragment assigned to its zone in the crosswalk."""
    study = Study.open(spark, data_dir, replace(settings, zone_from="crosswalk"))
    return runs.write_totals(study, output_path(spark, out_dir, REALLOCATED_FILE))


def blockgroup_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the totals by census block group, for comparison with census tables."""
    study = Study.open(spark, data_dir, replace(settings, totals_key="blockgroup_id"))
    return runs.write_totals(study, output_path(spark, out_dir, BLOCKGROUP_FILE))


def zone_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = 3,
) -> DataFrame:
    """Incrementally refresh the stored zone totals by applying household updates in batches."""
    study = Study.open(spark, data_dir, settings)
    updates_df = study.inputs.read("household_updates")
    return refresh.refresh_totals(
        study, updates_df, output_path(spark, out_dir, REFRESH_STORE), batches
    )


def custom_model_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    rule: scoring.ScoringRule = scoring.probability_rule,
) -> DataFrame:
    """Write results and totals using a custom scoring rule (class probabilities by default)."""
    scoring.require_rule(rule)
    study = Study.open(spark, data_dir, replace(settings, aggregate=True))
    with run_outputs(study, output_folder(spark, out_dir)) as outputs:
        runs.write_results(study, study.for_splitting(rule).features, outputs, rule)
    return outputs.read("totals")


def controlled_rounding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Round the reallocated totals while preserving each category group's household count."""
    study = Study.open(
        spark, data_dir, replace(settings, zone_from="crosswalk", totals_columns=())
    )
    return allocation.controlled_rounding(
        study.sums, settings.totals_key, settings.flag_groups
    )


def whole_household_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each household to exactly one zone, in proportion to its block's area shares."""
    study = Study.open(spark, data_dir, settings)
    return allocation.allocate_whole_households(study.households, study.crosswalk)
