"""Jobs that build, convert, validate and gap-fill travel-time matrices (skims)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonecast.modes import MODES, OD_KEYS, ROAD, TRANSIT
from zonecast.operators import gap_fill, skim_quality, skims
from zonecast.operators.relational import union_by_name
from zonecast.plans.runs import export_skims
from zonecast.plans.study import Study
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources import grids
from zonecast.sources.files import child, resolve_path
from zonecast.sources.parquet import read_with_schema_of, write_table
from zonecast.sources.publication import publishing
from zonecast.sources.scratch import output_folder

ZONE_INDEX_TABLE = "zone_index.parquet"
POSITIONAL_TABLE = "positional_cells.parquet"


def road_skim_composite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the region's AM and PM peak road times and their average."""
    study = Study.open(spark, data_dir, settings)
    return export_skims(study, output_folder(spark, out_dir), [ROAD])[0]


def transit_skim_composite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the region's peak-averaged total transit times and their four components."""
    study = Study.open(spark, data_dir, settings)
    return export_skims(study, output_folder(spark, out_dir), [TRANSIT])[0]


def composite_skims(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export both composite skims (the first stage of a run) and return average times by mode."""
    skim_dfs = export_skims(
        Study.open(spark, data_dir, settings), output_folder(spark, out_dir)
    )
    return union_by_name(
        skims.by_mode(cells, [mode]) for cells, mode in zip(skim_dfs, MODES)
    )


def skim_tile_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export both composite skims as dense tiles and return the stored average times.

    Tiles cannot distinguish a cell with only null times from a missing cell, so both are omitted.
    """
    return composite_skims(spark, data_dir, out_dir, settings.tiled)


def strict_skim_composite(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Average only complete cells, so that a missing peak does not halve a zone pair's time."""
    return skims.strict_times(Study.open(spark, data_dir, settings).composite(*MODES))


def skim_positional_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export both composite skims by matrix position, with the zone index for matrix software."""
    study = Study.open(spark, data_dir, settings)
    folder = output_folder(spark, out_dir)
    times = study.travel_times.select(*OD_KEYS, *(mode.time for mode in MODES))
    with publishing(spark, folder) as publication:
        index = write_table(
            skims.zone_index(study.region), publication.stage(ZONE_INDEX_TABLE)
        )
        cells = write_table(
            skims.to_positions(times, index), publication.stage(POSITIONAL_TABLE)
        )
    return read_with_schema_of(cells, publication.path(POSITIONAL_TABLE))


def import_positional_skims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells keyed by matrix position and map the positions to zones using the zone index."""
    cells = spark.read.parquet(child(data_dir, POSITIONAL_TABLE))
    return skims.to_zones(cells, spark.read.parquet(child(data_dir, ZONE_INDEX_TABLE)))


def import_skim_grids(
    spark: SparkSession,
    data_dir: str,
    grid_files: str = "skim_grids.txt",
    index_file: str = "grid_index.csv",
    time: str = ROAD.time,
) -> DataFrame:
    """Read square travel-time grids and their zone index as a table of cells keyed by zone."""
    index = grids.read_grid_index(spark, resolve_path(data_dir, index_file))
    cells = grids.read_grid_cells(
        spark, resolve_path(data_dir, grid_files), index, time
    )
    return skims.to_zones(cells, index, by=["grid"]).drop("grid")


def skim_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile every input matrix for missing values, invalid times and unknown zones."""
    study = Study.open(spark, data_dir, settings)
    return union_by_name(
        skim_quality.audit_skims(study.cells(mode), mode, study.zones())
        for mode in MODES
    )


def skim_asymmetry(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    ratio: float = 1.5,
) -> DataFrame:
    """Return the region's zone pairs whose times are asymmetric enough to suggest a data error."""
    times = Study.open(spark, data_dir, settings).composite(*MODES)
    return skim_quality.find_asymmetric_pairs(times, ratio)


def travel_time_quantiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate travel-time percentiles per matrix, to compare scenarios and choose thresholds."""
    study = Study.open(spark, data_dir, settings)
    return union_by_name(
        skim_quality.time_percentiles(study.cells(mode), mode, percents)
        for mode in MODES
    )


def road_skim_gap_fill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fill the missing cells of each road matrix with shortest-path times via other zones."""
    return gap_fill.fill_gaps(Study.open(spark, data_dir, settings).cells(ROAD))
