"""Run multiple forecast years, each with its own population, into one output directory."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.errors import InputError
from zonecast.functions.basics import column, total
from zonecast.plans import runs
from zonecast.plans.outputs import RunOutputs
from zonecast.plans.study import Study
from zonecast.session import run_concurrently
from zonecast.sources.csv_files import CsvFiles
from zonecast.sources.files import child, exists
from zonecast.sources.model_inputs import read_measures
from zonecast.sources.publication import recover
from zonecast.sources.schemas import SKIM_TABLES


def run_years(study: Study, populations: Mapping[str, DataFrame], out_dir: str) -> None:
    """Publish each year's density, model inputs, results and totals together.

    Accessibility and street measures are shared across years and rewritten only when their inputs
    change. If the study has no skims, the existing measures in `out_dir` are reused.
    """
    spark = study.spark
    shared_paths = _shared_paths(study, out_dir)

    def write_shared_measures(outputs: RunOutputs) -> None:
        run_concurrently(
            spark,
            lambda: runs.write_accessibility(study, runs.from_peaks, outputs),
            lambda: runs.write_streets(study, outputs),
        )

    def run_year(forecast: str) -> None:
        year_study = _build_year_study(study, forecast).using(
            households=populations[forecast]
        )
        runs.run_stage(year_study, _build_year_stage(year_study, out_dir), out_dir)

    study.require_model_columns()
    recover(spark, out_dir)
    if study.inputs.paths(*SKIM_TABLES):
        inputs = study.inputs.paths("zones", "employment", "block_groups", *SKIM_TABLES)
        stage = runs.Stage(
            "measures",
            write_shared_measures,
            runs.PREPROCESS_SETTINGS,
            inputs,
            shared_paths,
        )
        runs.update(study, stage, out_dir)
    elif not all(exists(spark, path) for path in shared_paths):
        raise InputError(
            f"there are neither skims nor the stored measures {shared_paths}"
        )
    run_concurrently(spark, *(partial(run_year, forecast) for forecast in populations))


def is_year_up_to_date(study: Study, forecast: str, out_dir: str) -> bool:
    """Return whether a year's outputs are unchanged from a single run on the current measures."""
    year_study = _build_year_study(study, forecast)
    return runs.is_up_to_date(
        year_study, _build_year_stage(year_study, out_dir), out_dir
    )


def build_year_report(study: Study, forecast: str, out_dir: str) -> DataFrame:
    """Join a year's four outputs into a summary of each zone in its totals."""
    settings = study.settings
    names = settings.outputs.of_forecast(forecast)
    multiline = bool(settings.extra_columns)

    def read_output(name: str, **column_types: str) -> DataFrame:
        schema = settings.retyped({"taz": "bigint", **column_types})
        return CsvFiles(study.spark, child(out_dir, name)).read(schema, multiline)

    households_by_zone = read_output(names.model_inputs, hid="bigint").groupBy("taz")
    results_by_zone = read_output(
        names.results, vehicles="double", area_fct="double"
    ).groupBy("taz")
    total_vehicles = total(F.col("vehicles") * F.col("area_fct"))
    vehicle_columns = map(column, settings.vehicle_flags)
    return (
        read_output(names.totals, **dict.fromkeys(settings.vehicle_flags, "double"))
        .join(households_by_zone.agg(F.count("hid").alias("households")), "taz", "left")
        .join(results_by_zone.agg(total_vehicles.alias("fleet")), "taz", "left")
        .join(read_output(names.density, actden="double"), "taz", "left")
        .withColumn("forecast", F.lit(forecast))
        .select("forecast", "taz", "actden", "households", "fleet", *vehicle_columns)
    )


def _build_year_study(study: Study, forecast: str) -> Study:
    names = study.settings.outputs.of_forecast(forecast)
    return Study(study.inputs, replace(study.settings, outputs=names))


def _shared_paths(study: Study, out_dir: str) -> list[str]:
    names = study.settings.outputs
    return [child(out_dir, names.accessibility), child(out_dir, names.streets)]


def _build_year_stage(year_study: Study, out_dir: str) -> runs.Stage:
    shared_paths = _shared_paths(year_study, out_dir)
    names = year_study.settings.outputs

    def write_outputs(outputs: RunOutputs) -> None:
        accessibility_df, streets_df = (
            read_measures(year_study.spark, path, key, year_study.settings)
            for path, key in zip(shared_paths, ("taz", "blockgroup_id"))
        )
        aggregated_study = runs.write_density(year_study, outputs)
        runs.write_model_inputs(
            aggregated_study,
            accessibility_df,
            outputs.read("density"),
            streets_df,
            outputs,
        )
        runs.write_results(year_study, outputs.read("model_inputs"), outputs)

    year_files = (names.density, names.model_inputs, names.results, names.totals)
    return runs.Stage(
        "year",
        write_outputs,
        (),
        shared_paths,
        [child(out_dir, name) for name in year_files],
    )
