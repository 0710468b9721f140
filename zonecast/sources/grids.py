"""Read square travel-time grids exported by matrix software without zone ids.

A grid file is text with one line per matrix row: `grid,row position,time,time,...`. A file
may contain any number of grids, of different widths and in any line order, so it is splittable.
The index is a CSV table with the columns `grid`, `position` (zero-based) and `taz`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import InputError
from zonecast.functions.basics import holds, nan_to_null
from zonecast.sources.csv_files import CsvFiles

INDEX_COLUMNS = {"grid": "string", "position": "int", "taz": "bigint"}

_MAX_REPORTED_ERRORS = 5


def read_grid_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index that maps each grid position to a zone."""
    return CsvFiles(spark, path).read(INDEX_COLUMNS)


def read_grid_cells(
    spark: SparkSession, path: str, index_df: DataFrame, time_col: str
) -> DataFrame:
    """Read grids as one row per cell: `grid`, `row_pos`, `col_pos` and `time_col` (null if empty).

    Grids are validated eagerly and rejected if they are not square or do not match the index.
    """
    fields = F.col("fields")
    lines_df = (
        spark.read.text(path)
        .filter(F.col("value") != "")
        .select(F.split("value", ",").alias("fields"))
        .select(
            F.get(fields, 0).alias("grid"),
            F.get(fields, 1).try_cast("int").alias("row_pos"),
            F.slice(fields, 3, F.size(fields)).alias("times"),
        )
    )
    if invalid_grids := _find_invalid_grids(lines_df, index_df).take(
        _MAX_REPORTED_ERRORS
    ):
        names = [row.grid for row in invalid_grids]
        raise InputError(
            f"grids are not square or do not match their index, among them {names}"
        )
    cells_df = lines_df.select(
        "grid", "row_pos", F.posexplode("times").alias("col_pos", "text")
    )
    text = F.col("text")
    cast_error = F.raise_error(
        F.format_string("grid %s holds the time '%s'", "grid", text)
    )
    minutes = F.when(text != "", F.coalesce(text.try_cast("double"), cast_error))
    return cells_df.withColumn(time_col, nan_to_null(minutes)).drop("text")


def _find_invalid_grids(lines_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the grids that are not square or do not match the index.

    A valid grid has positions 0 to n - 1, each with a unique zone and exactly one line of n values.
    """
    widths_df = lines_df.select("grid", "row_pos", F.size("times")).toDF(
        "grid", "position", "width"
    )
    positions_df = (
        index_df.unionByName(widths_df, allowMissingColumns=True)
        .groupBy("grid", "position")
        .agg(
            ((F.count("*") == 2) & (F.count("width") == 1)).alias("paired"),
            F.max("width").alias("width"),
            F.max("taz").alias("taz"),
        )
    )
    size = F.count("*")
    is_valid = (
        F.bool_and(F.col("paired") & holds(F.col("position") >= 0))
        & (F.max("position") == size - 1)
        & (F.min("width") == size)
        & (F.max("width") == size)
        & (F.count_distinct("taz") == size)
    )
    return (
        positions_df.groupBy("grid")
        .agg(holds(is_valid).alias("sound"))
        .filter(~F.col("sound"))
    )
