"""Run the model as a resumable pipeline of three stages that exchange data through files."""

import logging
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.errors import InputError, SpecificationError
from zonecast.functions.basics import column, total
from zonecast.functions.poisson import INVALID_COUNT_MESSAGE
from zonecast.modes import MODES, Mode
from zonecast.operators import allocation, scoring, skims
from zonecast.operators.accessibility import tiled_accessibility
from zonecast.operators.households import category_flags
from zonecast.operators.joins import MATCHED, find_skewed_keys
from zonecast.operators.packing import FlagPacker
from zonecast.operators.relational import create_empty_df, union_by_name
from zonecast.plans.ledger import OutputMetrics
from zonecast.plans.outputs import RunOutputs, run_outputs
from zonecast.plans.provenance import RESULT_SETTINGS, basis
from zonecast.plans.study import STREET_COLUMNS, Study
from zonecast.session import run_concurrently
from zonecast.sources import files
from zonecast.sources.csv_files import CsvFiles, read_written_csv, publish_csv
from zonecast.sources.documents import read_manifest, write_document
from zonecast.sources.files import child
from zonecast.sources.inputs import is_csv
from zonecast.sources.model_inputs import (
    counted_types,
    model_input_types,
    read_model_inputs,
)
from zonecast.sources.schemas import GEOGRAPHY_TABLES, SKIM_TABLES
from zonecast.sources.scratch import materialize
from zonecast.sources.skim_files import read_composite, read_tiled_composite
from zonecast.sources.tile_files import is_tiled

log = logging.getLogger(__name__)

_ZONES_NAMED = 50
_SKIM_SETTINGS = (
    "scenario",
    "region",
    "missing_times",
    "core_names",
    "composite_names",
)
_MODEL_ONLY_SETTINGS = (
    "specification",
    "vehicle_flags",
    "zone_from",
    "aggregate",
    "totals_key",
    "totals_columns",
)
PREPROCESS_SETTINGS = tuple(
    name for name in RESULT_SETTINGS if name not in _MODEL_ONLY_SETTINGS
)

Measure = Callable[[Study], DataFrame]


@dataclass(frozen=True)
class Stage:
    """A pipeline stage, with the settings and inputs that its outputs depend on."""

    name: str
    run: Callable[[RunOutputs], None]
    settings: Sequence[str]
    inputs: Sequence[str]
    outputs: Sequence[str]


def composite_path(study: Study, folder: str, mode: Mode) -> str:
    """Return a mode's composite skim path: an input if precomputed, otherwise in `folder`."""
    if mode in _modes_to_average(study):
        return child(folder, getattr(study.settings.outputs, mode.composite_file))
    return study.inputs.path(mode.composite_file)


def load_composite(study: Study, folder: str, mode: Mode) -> DataFrame:
    """Read the averaged travel times from `composite_path`."""
    return read_composite(
        study.spark, composite_path(study, folder, mode), mode, study.settings
    )


def stored_accessibility(study: Study, folder: str) -> DataFrame:
    """Compute accessibility from the stored composites, using tiles directly if all are tiled."""
    settings = study.settings
    paths = {mode: composite_path(study, folder, mode) for mode in MODES}
    if all(map(is_tiled, paths.values())):
        matrices = {
            m: read_tiled_composite(study.spark, paths[m], m, settings) for m in MODES
        }
        return tiled_accessibility(
            matrices, study.jobs, settings.metrics, settings.direction
        )
    travel_times = union_by_name(load_composite(study, folder, mode) for mode in MODES)
    return study.using(travel_times=travel_times, jobs=study.jobs).accessibility


def export_skims(
    study: Study, out_dir: str, modes: Sequence[Mode] = MODES
) -> list[DataFrame]:
    """Publish each mode's peak-averaged regional skim. Precomputed skims are left in place."""
    modes_to_write = [mode for mode in modes if mode in _modes_to_average(study)]
    with run_outputs(study, out_dir) as outputs:
        write_skims(study, modes_to_write, outputs)
    return [
        outputs.read(m.composite_file) if m in modes_to_write else study.composite(m)
        for m in modes
    ]


def write_skims(
    study: Study, modes: Sequence[Mode], outputs: RunOutputs, counted: bool = False
) -> None:
    """Stage the composite skims for `modes` concurrently.

    If `counted`, record the scenario's peak cells as `rows_in`, and those with an origin or
    destination outside the region as `rows_lost`. Tiled outputs record only `rows_out`: they are
    shuffled after the observation point, so retried tasks would be double-counted.
    """

    def write_skim(mode: Mode) -> None:
        kind = mode.composite_file
        if counted and not is_tiled(outputs.path(kind)):
            cells_df = outputs.ledger.merged(
                kind, study.counted_composite(mode), skims.CELLS
            )
        else:
            cells_df = study.composite(mode)
        compressed = study.settings.compresses(study.zone_count**2)
        outputs.write_composite(mode, cells_df, study.region, compressed)

    run_concurrently(study.spark, *(partial(write_skim, mode) for mode in modes))


def validate_skim_inputs(study: Study) -> None:
    """Open every skim input to fail fast on a missing file or matrix core."""
    for mode in MODES:
        if mode in _modes_to_average(study):
            study.cells(mode)
        else:
            load_composite(study, study.inputs.folder, mode)


def validate_land_use_inputs(study: Study) -> None:
    """Open every land-use input to fail fast on a missing file or column."""
    study.build(
        "jobs", "zone_attributes", "households", "crosswalk", "streets", "lookup"
    )


def preprocess(study: Study, accessibility: Measure, outputs: RunOutputs) -> None:
    """Stage the three location measures concurrently, then the model inputs derived from them."""
    updated_study, *_ = run_concurrently(
        study.spark,
        lambda: write_density(study, outputs),
        lambda: write_accessibility(study, accessibility, outputs),
        lambda: write_streets(study, outputs),
    )
    write_model_inputs(
        updated_study,
        *map(outputs.read, ("accessibility", "density", "streets")),
        outputs,
    )


def from_peaks(study: Study) -> DataFrame:
    """Compute accessibility directly from the skim inputs, without writing composites."""
    return study.accessibility


def write_accessibility(study: Study, measure_fn: Measure, outputs: RunOutputs) -> None:
    """Stage the accessibility output, recording zones outside the region as `rows_lost`.

    Zones are counted as the region is materialized, so `measure_fn` need not reread the zone table.
    """
    if not study.replaces("region", "jobs", "accessibility"):
        in_region = F.col("rpa") == study.settings.region
        region = outputs.ledger.kept("accessibility", study.zones("rpa"), in_region)
        study = study.using(region=materialize(region.select("taz")))
    outputs.write("accessibility", measure_fn(study))


def write_streets(study: Study, outputs: RunOutputs) -> None:
    """Stage the street measures, recording out-of-state block groups as `rows_lost`."""
    if not study.replaces("block_groups", "streets"):
        raw_df = study.inputs.read("block_groups", *STREET_COLUMNS)
        in_state = F.col("sfips") == study.settings.state
        study = study.using(
            block_groups=outputs.ledger.kept("streets", raw_df, in_state)
        )
    outputs.write("streets", study.streets)


def write_density(study: Study, outputs: RunOutputs) -> Study:
    """Stage the density output, recording populated zones with missing attributes as `rows_lost`.

    Returns the study with `homes` materialized, which also records the input household count.
    """
    metrics = outputs.ledger
    homes = study.unstored(study.households).homes
    homes = materialize(
        metrics.count("model_inputs", homes, rows_in=total("households"))
    )
    study = study.using(homes=homes)
    zones = study.population.join(_mark_matched(study.zone_attributes), "taz", "left")
    activity = metrics.matched("density", zones, rows_in=F.count("*"))
    outputs.write("density", study.using(zone_activity=activity).density)
    return study


def write_model_inputs(
    study: Study,
    accessibility: DataFrame,
    density: DataFrame,
    streets: DataFrame,
    outputs: RunOutputs,
) -> None:
    """Stage the model inputs from stored measures, placing any extra measure columns last.

    Only the households and the lookup are read from the study's inputs. The zones in
    `accessibility` define the region, and households outside it are recorded as `rows_lost`.
    """
    measure_cols = [
        name.lower() for df in (accessibility, density, streets) for name in df.columns
    ]
    if duplicate_cols := sorted(
        {c for c in measure_cols if measure_cols.count(c) > 1} - {"taz"}
    ):
        raise InputError(f"more than one measure file has the columns {duplicate_cols}")
    zone_measures = accessibility.join(density, "taz", "left")
    study = study.using(homes=study.homes, zone_measures=zone_measures, streets=streets)
    df = union_by_name(
        [study.locate(study.households, "marked"), _mark_matched(study.blank_rows)]
    )
    features = outputs.ledger.matched("model_inputs", df)
    standard_cols = [
        name for name in model_input_types(study.settings) if name in features.columns
    ]
    ordered_cols = map(column, dict.fromkeys(standard_cols + features.columns))
    compressed = study.settings.compresses(study.household_count)
    outputs.write("model_inputs", features.select(*ordered_cols), compressed)


def apply_model(
    study: Study,
    model_inputs: str,
    out_dir: str,
    rule: scoring.ScoringRule = scoring.rounded_mean_rule,
) -> RunOutputs:
    """Score a model-input CSV and publish the results. The crosswalk is the only other input."""
    scoring.require_rule(rule)
    required_cols = ("hid", "block_id", "taz")
    features = read_model_inputs(
        study.spark, model_inputs, study.settings, required_cols
    )
    with run_outputs(study, out_dir) as outputs:
        write_results(study, scoring.fill_missing_text(features), outputs, rule)
    return outputs


def write_results(
    study: Study,
    features: DataFrame,
    outputs: RunOutputs,
    rule: scoring.ScoringRule = scoring.rounded_mean_rule,
    rounded: bool = True,
) -> None:
    """Score model inputs in one scan, then stage the area-allocated results and optional totals.

    Rows whose block has no crosswalk match are dropped from the results. Allocated rows with a
    null area factor or key are dropped from the totals. If aggregation is disabled, any existing
    totals are overwritten with an empty table.
    """
    spark = study.spark
    settings = study.settings
    metrics = outputs.ledger
    with _explain_scoring_errors(study, features):
        narrow_df, widen = _materialize_scores(study, features, rule, metrics)
        # A single scan of the scores provides both the totals and the skewed block keys.
        block_sums = materialize(
            study.block_sums(widen(narrow_df).withColumn("_rows", F.lit(1)), "_rows")
        )

    def write_allocated_results() -> None:
        skewed_keys = find_skewed_keys(block_sums, "block_id", F.col("_rows"))
        results = metrics.matched(
            "results", study.split(narrow_df, skewed_keys, "marked", widen)
        )
        if settings.aggregate:
            lost_count = F.count_if(
                F.isnull("area_fct") | column(settings.totals_key).isNull()
            )
            results = metrics.count(
                "totals", results, rows_in=F.count("*"), rows_lost=lost_count
            )
        outputs.write("results", results, settings.compresses(narrow_df.count()))

    def write_aggregates() -> None:
        if settings.aggregate:
            outputs.write(
                "totals",
                ordered_totals(study.using(sums=study.spread(block_sums)), rounded),
            )
        elif files.exists(spark, outputs.path("totals")):
            column_types = counted_types(settings, [settings.totals_key])
            outputs.write("totals", create_empty_df(spark, column_types))

    with _explain_scoring_errors(study, features):
        run_concurrently(spark, write_allocated_results, write_aggregates)


def ordered_totals(study: Study, rounded: bool = True) -> DataFrame:
    """Return the study's totals sorted by `totals_key` in ascending order."""
    return (study.totals if rounded else study.sums).orderBy(study.settings.totals_key)


def write_totals(study: Study, path: str) -> DataFrame:
    """Publish `ordered_totals` as a standalone CSV and return the stored data."""
    return publish_csv(
        ordered_totals(study), path, study.settings.is_one_file("totals")
    )


def run_model(study: Study, out_dir: str) -> list[str]:
    """Run the stages that are not up to date in `out_dir`, and return their names.

    Each completed stage writes a manifest of its settings, input files and output files. It is
    skipped only if all of these are unchanged, so partial output is never reused and a new
    specification reruns only the last stage. If a stage fails, its error propagates and its
    previous outputs are left intact.
    """
    study.require_model_columns()
    validate_land_use_inputs(study)
    validate_skim_inputs(study)
    return [
        stage.name
        for stage in _build_stages(study, out_dir)
        if update(study, stage, out_dir)
    ]


def read_final_output(study: Study, out_dir: str) -> DataFrame:
    """Read the totals or, if aggregation is disabled, the same columns of the household results."""
    settings = study.settings
    keys = [settings.totals_key] if settings.aggregate else ["hid", settings.totals_key]
    file_name = (
        settings.outputs.totals if settings.aggregate else settings.outputs.results
    )
    source = CsvFiles(study.spark, child(out_dir, file_name))
    return source.read(
        counted_types(settings, keys), multiline=bool(settings.extra_columns)
    )


def update(study: Study, stage: Stage, out_dir: str) -> bool:
    """Run a stage unless it is up to date, and return whether it ran."""
    if is_up_to_date(study, stage, out_dir):
        log.info("stage %s is up to date", stage.name)
        return False
    run_stage(study, stage, out_dir)
    return True


def is_up_to_date(study: Study, stage: Stage, out_dir: str) -> bool:
    """Return whether a stage's settings, inputs and outputs match its manifest."""
    spark = study.spark
    manifest = read_stage_manifest(study, stage, out_dir)
    return (
        bool(manifest)
        and all(files.exists(spark, path) for path in (*stage.inputs, *stage.outputs))
        and manifest["basis"] == basis(study, stage.settings, stage.inputs)
        and manifest["outputs"] == files.fingerprint_files(spark, stage.outputs)
    )


def run_stage(study: Study, stage: Stage, out_dir: str) -> None:
    """Run a stage, publish its outputs together, then write its manifest with the row counts."""
    log.info("running stage %s", stage.name)
    manifest = {"basis": basis(study, stage.settings, stage.inputs)}
    with run_outputs(study, out_dir) as outputs:
        stage.run(outputs)
        manifest["rows"] = outputs.ledger.entries()
    log.info("rows of stage %s: %s", stage.name, manifest["rows"])
    manifest["outputs"] = files.fingerprint_files(study.spark, stage.outputs)
    write_document(study.spark, _manifest_path(stage, out_dir), manifest)


def read_stage_manifest(study: Study, stage: Stage, out_dir: str) -> dict:
    """Return the manifest from a stage's last successful run in `out_dir`, or an empty dict."""
    return read_manifest(study.spark, _manifest_path(stage, out_dir))


def _manifest_path(stage: Stage, out_dir: str) -> str:
    """Return a manifest path keyed by the output paths, so different runs can share a folder."""
    checksum = zlib.crc32("\n".join(stage.outputs).encode())
    return child(out_dir, "receipts", f"{stage.name}-{checksum:08x}.json")


def _mark_matched(df: DataFrame) -> DataFrame:
    return df.withColumn(MATCHED, F.lit(True))


def _build_stages(study: Study, out_dir: str) -> list[Stage]:
    def resolve_paths(*names: str) -> list[str]:
        return [child(out_dir, name) for name in names]

    def score_and_write(outputs: RunOutputs) -> None:
        features = read_written_csv(
            study.spark, model_inputs, model_input_types(study.settings)
        )
        write_results(study, features, outputs)

    names = study.settings.outputs
    modes_to_write = _modes_to_average(study)
    skim_paths = {mode: composite_path(study, out_dir, mode) for mode in MODES}
    model_inputs = child(out_dir, names.model_inputs)
    totals_files = [names.totals] if study.settings.aggregate else []
    csv_settings = (
        ["compression"] if any(is_csv(skim_paths[m]) for m in modes_to_write) else []
    )
    stages = [
        Stage(
            "skims",
            partial(write_skims, study, modes_to_write, counted=True),
            settings=(*_SKIM_SETTINGS, *csv_settings),
            inputs=study.inputs.paths("zones", *SKIM_TABLES),
            outputs=[skim_paths[mode] for mode in modes_to_write],
        ),
        Stage(
            "preprocess",
            partial(preprocess, study, partial(stored_accessibility, folder=out_dir)),
            settings=PREPROCESS_SETTINGS,
            inputs=[
                *skim_paths.values(),
                *study.inputs.paths("person_records", *GEOGRAPHY_TABLES),
            ],
            outputs=resolve_paths(
                names.accessibility, names.density, names.streets, names.model_inputs
            ),
        ),
        Stage(
            "model",
            score_and_write,
            settings=RESULT_SETTINGS,
            inputs=[model_inputs, *study.inputs.paths("block_crosswalk")],
            outputs=resolve_paths(names.results, *totals_files),
        ),
    ]
    return [stage for stage in stages if stage.outputs]


def _modes_to_average(study: Study) -> list[Mode]:
    return [mode for mode in MODES if mode.composite_file not in study.settings.files]


def _materialize_scores(
    study: Study, features: DataFrame, rule: scoring.ScoringRule, metrics: OutputMetrics
) -> tuple[DataFrame, allocation.Widen]:
    """Return the scores as a narrow scratch table, plus a function that restores all columns.

    For a `row_formula`, only the inputs are stored. Any other rule is applied once, before writing.
    """
    settings = study.settings
    scored_df = scoring.score(features, settings, rule)
    allocation.require_columns(
        scored_df, [settings.totals_key, *settings.counted_columns]
    )
    defer_scoring = scoring.is_row_formula(rule)
    wide_df = scoring.fill_missing(features) if defer_scoring else scored_df
    flag_cols = [*category_flags(settings), *settings.vehicle_flags]
    # Packing only helps in a shuffle, and rows with crosswalk data attached are not shuffled again.
    packer = FlagPacker(wide_df, () if allocation.has_pieces(wide_df) else flag_cols)

    def widen(narrow_df: DataFrame) -> DataFrame:
        unpacked_df = packer.unpack(narrow_df)
        return rule(unpacked_df, settings) if defer_scoring else unpacked_df

    observed_df = metrics.count("results", packer.pack(wide_df), rows_in=F.count("*"))
    return materialize(observed_df, compact=True), widen


@contextmanager
def _explain_scoring_errors(study: Study, features: DataFrame) -> Iterator[None]:
    """Re-raise invalid vehicle count errors as a `SpecificationError` listing zones and terms."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if INVALID_COUNT_MESSAGE not in str(error):
            raise
        failures = materialize(
            scoring.find_unscorable_zones(features, study.settings.specification)
        )
        details = [
            f"zone {taz} by {term}"
            for taz, term in failures.sort("taz").take(_ZONES_NAMED)
        ]
        raise SpecificationError(
            f"{INVALID_COUNT_MESSAGE} for households in {', '.join(details)} ({failures.count()} in all)"
        ) from error
