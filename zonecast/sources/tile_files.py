"""Read and write tiled matrices as `*.tiles` folders of arrays, zone index and layout metadata."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from zonecast.errors import InputError
from zonecast.functions.basics import column
from zonecast.modes import OD_KEYS
from zonecast.operators.skims import zone_index
from zonecast.operators.tiles import TILE_ROW_KEYS, TILE_SIZE, TiledMatrix
from zonecast.sources.conversion import locate_columns, with_types
from zonecast.sources.documents import read_manifest, write_document
from zonecast.sources.files import child
from zonecast.sources.parquet import write_table

_TILES = "tiles.parquet"
_INDEX = "zone_index.parquet"
_LAYOUT = "layout.json"


def is_tiled(path: str) -> bool:
    """Return whether `path` has the `.tiles` extension of a tiled matrix."""
    return path.lower().rstrip("/").endswith(".tiles")


def store_tiles(
    cells: DataFrame,
    zones: DataFrame,
    path: str,
    size: int = TILE_SIZE,
    watch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Write the cells between `zones` to a new folder as tiles. `watch` observes the tile rows."""
    matrix = TiledMatrix.of(
        cells, write_table(zone_index(zones), child(path, _INDEX)), size
    )
    write_table(watch(matrix.tiles), child(path, _TILES))
    layout = {"zone_count": matrix.zone_count, "size": size}
    write_document(cells.sparkSession, child(path, _LAYOUT), layout)


class TileFiles:
    """A reader for a folder fully written by `store_tiles`. Only the requested cores are read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._layout = read_manifest(spark, child(path, _LAYOUT))
        if not self._layout:
            raise InputError(f"no tiled matrix has been completed at {path}")
        self._tiles, self._index = (
            spark.read.parquet(child(path, n)) for n in (_TILES, _INDEX)
        )

    def matrix(self, cores: Sequence[str]) -> TiledMatrix:
        """Return the requested `cores` as a tiled matrix."""
        locate_columns(self._tiles.columns, cores, self._path)
        tiles = self._tiles.select(*TILE_ROW_KEYS, *map(column, cores))
        return TiledMatrix(tiles, self._index, **self._layout)

    def read(self, columns: Mapping[str, str]) -> DataFrame:
        """Read the matrix as one row per cell, casting `columns` to the given types."""
        cells = self.matrix([name for name in columns if name not in OD_KEYS]).cells()
        return with_types(cells, columns, self._path)
