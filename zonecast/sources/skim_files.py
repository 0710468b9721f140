"""Read and write network model skims using the configured file and core names."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import InputError
from zonecast.modes import MATRIX_KEYS, OD_KEYS, Mode
from zonecast.operators.tiles import TILE_ROW_KEYS, TiledMatrix
from zonecast.settings import Settings
from zonecast.sources import files
from zonecast.sources.csv_files import store_csv
from zonecast.sources.inputs import InputFolder, StoredTable, is_csv, open_table
from zonecast.sources.parquet import write_table
from zonecast.sources.schemas import declared_types
from zonecast.sources.tile_files import TileFiles, is_tiled, store_tiles


def read_cells(inputs: InputFolder, mode: Mode, settings: Settings) -> DataFrame:
    """Read a mode's skim cells with `scenario` and `peak`, from one table or one file per peak.

    Per-peak files have neither column and are assumed to contain the configured scenario.
    """

    def read_skim(table: str, *keys: str) -> DataFrame:
        types = settings.retyped(declared_types(mode.table, [*keys, *mode.cores]))
        return read_matrix(inputs.open(table), types, settings.core_names)

    if settings.files.keys().isdisjoint(mode.peak_files.values()):
        return read_skim(mode.table, *OD_KEYS, *MATRIX_KEYS)
    scenario = F.lit(settings.scenario).alias("scenario")
    am_df, pm_df = (
        read_skim(name, *OD_KEYS).select(
            *OD_KEYS, scenario, F.lit(peak).alias("peak"), *mode.cores
        )
        for peak, name in mode.peak_files.items()
    )
    return am_df.unionByName(pm_df)


def store_composite(
    cells: DataFrame,
    zones: DataFrame,
    path: str,
    settings: Settings,
    observe: Callable[[DataFrame], DataFrame],
    compressed: bool = False,
) -> None:
    """Write a new composite skim over `zones` as CSV, tiles or Parquet, based on the extension.

    `observe` is applied to the DataFrame being written. CSV output is gzipped if `compressed`.
    """
    renamed_df = cells.toDF(
        *(settings.composite_names.get(name, name) for name in cells.columns)
    )
    if is_tiled(path):
        store_tiles(renamed_df, zones, path, watch=observe)
    elif is_csv(path):
        store_csv(observe(renamed_df), path, compressed=compressed)
    else:
        write_table(observe(renamed_df), path)


def read_composite(
    spark: SparkSession, path: str, mode: Mode, settings: Settings
) -> DataFrame:
    """Read the average travel time for each OD pair from a stored composite skim."""
    if not files.exists(spark, path) or files.is_partially_written(spark, path):
        raise InputError(f"no composite skim has been completed at {path}")
    types = settings.retyped(declared_types(mode.table, [*OD_KEYS, mode.time]))
    return read_matrix(open_table(spark, path), types, settings.composite_names)


def read_tiled_composite(
    spark: SparkSession, path: str, mode: Mode, settings: Settings
) -> TiledMatrix:
    """Read average travel times from a tiled composite skim without unpacking the tiles."""
    matrix = TileFiles(spark, path).matrix(
        [settings.composite_names.get(mode.time, mode.time)]
    )
    return replace(matrix, tiles=matrix.tiles.toDF(*TILE_ROW_KEYS, mode.time))


def read_matrix(
    source: StoredTable, types: Mapping[str, str], source_names: Mapping[str, str]
) -> DataFrame:
    """Read the matrix columns in `types`; `source_names` maps them to their stored names."""
    return source.read(
        {source_names.get(name, name): dtype for name, dtype in types.items()}
    ).toDF(*types)
