"""Jobs that run the model pipeline end to end or one stage at a time."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.basics import column, total
from zonecast.modes import MODES
from zonecast.operators import scoring
from zonecast.operators.relational import union_by_name
from zonecast.plans import forecasts, handover, runs, years
from zonecast.plans.outputs import RunOutputs, run_outputs
from zonecast.plans.study import Study
from zonecast.session import run_concurrently
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources.scratch import output_folder
from zonecast.specification import Specification


def ownership_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the full pipeline from peak skims and land use to totals; resumable if interrupted.

    Writes both composite skims, the four preprocessing tables, the household results and the
    totals. Returns the totals or, if aggregation is disabled, the counts per household fragment.
    """
    study = Study.open(spark, data_dir, settings)
    folder = output_folder(spark, out_dir)
    runs.run_model(study, folder)
    return runs.read_final_output(study, folder)


def published_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Atomically publish the six CSV outputs for the travel model and return their audit receipt.

    The `outputs` setting names the files, and `single_files` selects those written as a single
    file. A failure at any stage leaves the previous files and their receipt unchanged.
    """
    study = Study.open(spark, data_dir, settings)
    study_with_totals = Study(study.inputs, replace(settings, aggregate=True))
    return handover.publish_deliverables(
        study_with_totals, output_folder(spark, out_dir)
    )


def preprocess_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    skim_dir: str | None = None,
) -> DataFrame:
    """Write the four preprocessing files and return a per-zone summary.

    The composite skims are read from `skim_dir`, or exported first if it is not set.
    """
    study = Study.open(spark, data_dir, settings)
    folder = output_folder(spark, out_dir)
    runs.validate_land_use_inputs(study)
    if skim_dir is None:
        runs.export_skims(study, folder)
    else:
        for mode in MODES:
            runs.load_composite(study, skim_dir, mode)
    get_accessibility = partial(runs.stored_accessibility, folder=skim_dir or folder)
    with run_outputs(study, folder) as outputs:
        runs.preprocess(study, get_accessibility, outputs)
    household_stats_df = (
        outputs.read("model_inputs")
        .groupBy("taz")
        .agg(
            F.count("hid").alias("households"),
            F.avg("intden").alias("mean_intden"),
            F.avg("pct4way").alias("mean_pct4way"),
        )
    )
    measures_df = outputs.read("accessibility").join(
        outputs.read("density"), "taz", "left"
    )
    return measures_df.join(household_stats_df, "taz", "left")


def model_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    model_inputs: str | None = None,
    specification: Specification | None = None,
    rule: scoring.ScoringRule = scoring.rounded_mean_rule,
) -> DataFrame:
    """Apply a specification to a stored model-input file and return a per-zone summary.

    The file is read from `model_inputs`, or built and written first if that path is not set.
    All its columns pass through to the household results, and any can be grouped by or summed.
    `specification` overrides the one in `settings`. A custom `rule` receives the file's extra
    columns as numbers or strings, and must set `vehicles` and the vehicle class flags. All
    outputs are replaced atomically.
    """
    if specification is not None:
        settings = replace(settings, specification=specification)
    study = Study.open(spark, data_dir, settings)
    folder = output_folder(spark, out_dir)
    if model_inputs is not None:
        return _build_results_report(
            runs.apply_model(study, model_inputs, folder, rule), settings
        )
    study.require_model_columns()
    with run_outputs(study, folder) as outputs:
        outputs.write(
            "model_inputs", study.features, settings.compresses(study.household_count)
        )
        runs.write_results(study, outputs.read("model_inputs"), outputs, rule)
    return _build_results_report(outputs, settings)


def forecast_years_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    populations: Mapping[str, str] | None = None,
    only: Sequence[str] | None = None,
    midpoint: str = "2024-03-15 00:00:00Z",
) -> DataFrame:
    """Run several forecast years into one folder, sharing accessibility and street measures.

    `populations` maps each year to its person file. The default years are household snapshots
    with no updates ("start"), updates before `midpoint` ("middle") and all updates ("end").
    `only` reruns a subset of years. The report covers every year whose stored outputs are
    complete and were built from the folder's current shared measures.
    """
    zone_settings = replace(
        settings, aggregate=True, totals_key="taz", totals_columns=()
    )
    study = Study.open(spark, data_dir, zone_settings)
    folder = output_folder(spark, out_dir)
    update_filters = {
        "start": F.lit(False),
        "middle": F.col("changed_at") < F.lit(midpoint).cast("timestamp"),
        "end": F.lit(True),
    }

    def load_households(year: str) -> DataFrame:
        if populations:
            return study.households_in(populations[year])
        return study.households_after(update_filters[year])

    known_years = list(populations or update_filters)
    selected_years = list(dict.fromkeys(only or known_years))
    if unknown_years := [year for year in selected_years if year not in known_years]:
        raise SettingsError(f"there are no forecast years named {unknown_years}")
    household_dfs = run_concurrently(
        spark, *(partial(load_households, year) for year in selected_years)
    )
    years.run_years(study, dict(zip(selected_years, household_dfs)), folder)
    report_years = [
        year
        for year in known_years
        if year in selected_years or years.is_year_up_to_date(study, year, folder)
    ]
    return union_by_name(
        years.build_year_report(study, year, folder) for year in report_years
    )


def growth_forecast_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the delivered growth households, rerun the model and report the change per zone."""
    study = Study.open(spark, data_dir, settings)
    return forecasts.forecast_growth(
        study, study.person_files, output_folder(spark, out_dir)
    )


def scenario_batch_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    scenarios: Sequence[str] | None = None,
    rerun: bool | None = None,
    scenarios_per_pass: int = 4,
) -> DataFrame:
    """Run the model for all or selected network scenarios, writing to one results table.

    By default, scenarios listed in `scenarios` are recomputed and overwritten, while a full run
    skips those already stored and so resumes an interrupted batch. `rerun` overrides either default.
    """
    study = Study.open(spark, data_dir, settings)
    folder = output_folder(spark, out_dir)
    if rerun is None:
        rerun = scenarios is not None
    forecasts.run_scenarios(study, folder, scenarios, rerun, scenarios_per_pass)
    return forecasts.read_scenario_results(study, folder)


def all_regions_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the model for all planning regions at once, each with its own OD pairs and employment."""
    study = Study.open(spark, data_dir, settings)
    return forecasts.run_all_regions(study, output_folder(spark, out_dir))


def _build_results_report(outputs: RunOutputs, settings: Settings) -> DataFrame:
    key = settings.totals_key
    counted_columns = settings.counted_columns
    vehicle_weight = 1 if "vehicles" in counted_columns else F.col("area_fct")
    report_df = (
        outputs.read("results")
        .groupBy(key)
        .agg(
            F.count("*").alias("result_rows"),
            F.count_distinct("hid").alias("households"),
            total(F.col("vehicles") * vehicle_weight).alias("fleet"),
        )
    )
    if not settings.aggregate:
        return report_df
    class_columns = [
        column(name) for name in settings.vehicle_flags if name in counted_columns
    ]
    return report_df.join(outputs.read("totals").select(key, *class_columns), key)
