"""Model runs for population growth, network scenarios and all planning regions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.basics import column, or_zero
from zonecast.modes import MODES
from zonecast.operators import allocation, skims
from zonecast.operators.accessibility import employment_accessibility
from zonecast.operators.households import household_records
from zonecast.operators.joins import skew_join
from zonecast.operators.relational import create_empty_df, union_by_name
from zonecast.plans.deliveries import PersonStore
from zonecast.plans.provenance import RESULT_SETTINGS, basis
from zonecast.plans.runs import ordered_totals
from zonecast.plans.study import Study
from zonecast.session import run_concurrently
from zonecast.sources.csv_files import read_written_csv, store_csv
from zonecast.sources.documents import read_manifest, write_document
from zonecast.sources.files import child, entries
from zonecast.sources.parquet import partition_path, write_partitioned, write_table
from zonecast.sources.publication import publishing
from zonecast.sources.schemas import GEOGRAPHY_TABLES, PERSON, SKIM_TABLES, to_ddl
from zonecast.sources.scratch import materialize

SCENARIO_TABLE = "scenario_totals.parquet"
REGION_TABLE = "region_results.parquet"

_RECEIPT = "_receipt.json"


def forecast_growth(study: Study, person_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write totals before and after adding the new persons, and return the change per zone.

    New residents increase densities, so all households are rescored. Accessibility does not
    depend on the population and is computed once.
    """
    store = PersonStore(study.spark, child(out_dir, "growth"))
    _, accessibility = run_concurrently(
        study.spark,
        lambda: store.load(person_lines),
        lambda: materialize(study.accessibility),
    )
    # The store may also contain files from an earlier forecast.
    current_file_ids = person_lines.select("file_id").distinct()
    new_persons = skew_join(
        store.persons(), current_file_ids, "file_id", "left_semi"
    ).select(*PERSON)
    baseline = study.using(accessibility=accessibility)
    forecast = baseline.using(
        households=union_by_name([study.households, household_records(new_persons)])
    )

    key = study.settings.totals_key
    flags = study.settings.vehicle_flags
    spark = study.spark
    outputs = study.settings.outputs
    studies = {
        outputs.totals: baseline,
        outputs.of_forecast("forecast").totals: forecast,
    }

    def write_totals(name: str) -> dict[str, str]:
        totals = ordered_totals(studies[name])
        store_csv(totals, publication.stage(name), study.settings.is_one_file("totals"))
        return dict(totals.dtypes)

    with publishing(spark, out_dir) as publication:
        schema, _ = run_concurrently(
            spark, *(partial(write_totals, name) for name in studies)
        )
    before, after = (
        read_written_csv(spark, publication.path(name), schema) for name in studies
    )
    before = before.select(key, F.struct(*map(column, flags)).alias("before"))
    changes = [
        (column(name) - or_zero(F.col("before")[name])).alias(
            "change_" + name.removeprefix("hh_")
        )
        for name in flags
    ]
    return after.join(before, key, "left").select(key, *map(column, flags), *changes)


def run_all_regions(study: Study, out_dir: str) -> DataFrame:
    """Model all planning regions in one pass and write zone results partitioned by region.

    Each region is a separate labor market, using only its own jobs and intra-region cells.
    """
    statewide = study.using(region=study.zones("rpa").dropna())
    metric_cols = [column(metric.name) for metric in study.settings.metrics]
    totals = statewide.totals.select("taz", *map(column, study.settings.vehicle_flags))
    zones = statewide.grouped.zone_measures.select("taz", "rpa", *metric_cols)
    results = zones.join(totals, "taz", "left")
    return write_partitioned(results, child(out_dir, REGION_TABLE), by="rpa")


def run_scenarios(
    study: Study,
    out_dir: str,
    scenarios: Sequence[str] | None,
    rerun: bool,
    per_pass: int,
) -> list[str]:
    """Write totals for the given `scenarios` (all if None) and return the names that were run.

    Unless `rerun` is set, scenarios already written with the same settings and inputs are
    skipped. A full run also truncates stored scenarios that are no longer in the skims. Scenarios
    are scored in batches of `per_pass`, and each batch is written before the next one starts.
    """
    spark = study.spark
    available = study.scenario_names()
    stored_provenance = _read_scenario_manifests(study, out_dir)
    if unknown := [name for name in scenarios or () if name not in available]:
        raise SettingsError(f"the skims have no scenarios named {unknown}")
    input_paths = study.inputs.paths("person_records", *SKIM_TABLES, *GEOGRAPHY_TABLES)
    provenance = basis(study, RESULT_SETTINGS, input_paths)
    selected = dict.fromkeys(
        [*available, *stored_provenance] if scenarios is None else scenarios
    )
    pending = [
        name for name in selected if rerun or stored_provenance.get(name) != provenance
    ]

    def write_scenario(totals: DataFrame, name: str) -> None:
        partition_dir = partition_path(child(out_dir, SCENARIO_TABLE), name)
        write_table(
            totals.filter((F.col("scenario") == name) & (name in available)),
            partition_dir,
        )
        write_document(
            spark,
            child(partition_dir, _RECEIPT),
            {"scenario": name, "basis": provenance},
        )

    if len(pending) > per_pass:
        study = study.using(
            cohorts=study.cohorts, density=materialize(study.grouped.density)
        )
    for start in range(0, len(pending), per_pass):
        names = pending[start : start + per_pass]
        totals = materialize(_scenario_totals(study, names))
        run_concurrently(
            spark, *(partial(write_scenario, totals, name) for name in names)
        )
    return pending


def read_scenario_results(study: Study, out_dir: str) -> DataFrame:
    """Read the totals of all completed scenarios."""
    measure_types = dict.fromkeys(
        [*study.settings.vehicle_flags, "expected_vehicles"], "double"
    )
    schema = study.settings.retyped(
        {"scenario": "string", "taz": "bigint", **measure_types}
    )
    table_path = child(out_dir, SCENARIO_TABLE)
    if partition_dirs := [
        partition_path(table_path, name)
        for name in _read_scenario_manifests(study, out_dir)
    ]:
        return study.spark.read.schema(to_ddl(schema)).parquet(*partition_dirs)
    return create_empty_df(study.spark, schema)


def _read_scenario_manifests(study: Study, out_dir: str) -> dict[str, dict]:
    """Return provenance for scenarios with a manifest. Overwriting a partition deletes it."""
    spark = study.spark
    table_path = child(out_dir, SCENARIO_TABLE)
    manifests = (
        read_manifest(spark, child(table_path, entry, _RECEIPT))
        for entry in entries(spark, table_path)
    )
    return {
        manifest["scenario"]: manifest["basis"] for manifest in manifests if manifest
    }


def _scenario_totals(study: Study, names: Sequence[str]) -> DataFrame:
    settings = study.settings
    cells = study.cells(*MODES).filter(F.col("scenario").isin(*names))
    times = skims.composite(cells, MODES, settings.missing_times, by=["scenario"])
    accessibility = employment_accessibility(
        times,
        study.jobs,
        settings.metrics,
        settings.direction,
        layers={"scenario": names},
    )
    weighted = study.using(accessibility=accessibility).weighted
    measures = [*settings.vehicle_flags, "expected_vehicles"]
    allocated = allocation.apply_area_weights(
        weighted.withColumn("expected_vehicles", F.exp("log_veh")), measures
    )
    sums = allocation.sum_by(allocated, ["scenario", "taz"], measures)
    return allocation.round_totals(sums, settings.vehicle_flags)
