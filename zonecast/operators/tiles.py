"""Dense matrices stored as square tiles, which avoids storing IDs for each cell.

Zones map to matrix positions, and each tile covers `size` x `size` cells. A tile row is stored as
one array per core to limit the memory used by Spark's readers, which batch thousands of records.
Missing cells are null, arrays have no trailing padding, and empty tile rows are omitted.
A tile's rows are co-located, so each tile is fully aggregated map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.basics import column, quoted, reproducible_totals
from zonecast.modes import OD_KEYS
from zonecast.operators.joins import skew_join
from zonecast.operators.skims import POSITIONS, to_positions, to_zones

TILE_SIZE = 256
# At this zone count, a vector takes 32 MB and the corresponding dense matrix 128 TB.
MAX_BROADCAST_VECTOR = 4_000_000
TILE_ROW_KEYS = ("row_block", "col_block", "row")


@dataclass(frozen=True)
class TiledMatrix:
    """A matrix stored as `tiles`, with an `index` mapping its `zone_count` zones to positions."""

    tiles: DataFrame
    index: DataFrame
    zone_count: int
    size: int = TILE_SIZE

    @classmethod
    def of(
        cls, cells: DataFrame, index: DataFrame, size: int = TILE_SIZE
    ) -> TiledMatrix:
        """Tile the cells covered by a materialized `zone_index`. Duplicate cells raise an error."""
        if size < 1:
            raise SettingsError("the size of a tile must be positive")
        cores = [name for name in cells.columns if name not in OD_KEYS]
        indexed = to_positions(cells, index).selectExpr(
            f"row_pos DIV {size} AS row_block",
            f"col_pos DIV {size} AS col_block",
            f"int(row_pos % {size}) AS row",
            f"int(col_pos % {size}) AS _at",
            *map(quoted, cores),
        )
        tiles = _collect_dense_arrays(
            indexed.repartition("row_block", "col_block"), TILE_ROW_KEYS, cores
        )
        return cls(
            tiles.sortWithinPartitions(*TILE_ROW_KEYS), index, index.count(), size
        )

    @property
    def cores(self) -> list[str]:
        """The names of the matrix's value columns."""
        return [name for name in self.tiles.columns if name not in TILE_ROW_KEYS]

    def cells(self) -> DataFrame:
        """Return one row per `origin` and `destination` with a non-null value in any core."""
        value_cols = list(map(column, self.cores))
        non_null_cells = self._unpacked(self.tiles).filter(
            F.coalesce(*value_cols).isNotNull()
        )
        return to_zones(non_null_cells.select(*POSITIONS, *value_cols), self.index)

    def multiply(
        self, vector: DataFrame, weights: Mapping[str, Column], along: str
    ) -> DataFrame:
        """Compute a matrix-vector product for each of the `weights`, keyed by `taz`.

        `vector` has a `taz` and a value column. `along` is the axis it is joined on and summed
        over: "origin" or "destination". `weights` are expressions over the cores. Zones with no
        contributing cells are omitted. Tiles are shuffled only if the vector is too large to
        broadcast.
        """
        by_row = along == OD_KEYS[0]
        vector_blocks = self._in_blocks(vector)
        if self.zone_count <= MAX_BROADCAST_VECTOR:
            vector_blocks = F.broadcast(vector_blocks)
        joined = skew_join(
            self.tiles, vector_blocks, {"row_block" if by_row else "col_block": "block"}
        )
        factor = F.get("_factor", F.col("row" if by_row else "_at"))
        products = (
            self._unpacked(joined)
            .filter(reduce(Column.__or__, (weight != 0 for weight in weights.values())))
            .select(
                F.col("col_pos" if by_row else "row_pos").alias("position"),
                *((weight * factor).alias(name) for name, weight in weights.items()),
            )
        )
        sums = products.groupBy("position").agg(*reproducible_totals(products, weights))
        return self.index.join(sums, "position").drop("position")

    def _in_blocks(self, vector: DataFrame) -> DataFrame:
        indexed = self.index.join(vector.toDF("taz", "_factor"), "taz").selectExpr(
            f"position DIV {self.size} AS block",
            f"int(position % {self.size}) AS _at",
            "_factor",
        )
        return _collect_dense_arrays(indexed, ["block"], ["_factor"])

    def _unpacked(self, tiles: DataFrame) -> DataFrame:
        """Explode to one row per array element. Codegen compiles this to a loop with no copying."""
        first_core, *other_cores = self.cores
        values = {
            first_core: F.col("_first"),
            **{c: F.get(column(c), F.col("_at")) for c in other_cores},
        }
        return tiles.select(
            "*", F.posexplode(column(first_core)).alias("_at", "_first")
        ).withColumns(
            {
                "row_pos": F.col("row_block") * self.size + F.col("row"),
                "col_pos": F.col("col_block") * self.size + F.col("_at"),
                **values,
            }
        )


def _collect_dense_arrays(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Group by `keys` and collect each value column into a null-padded array indexed by `_at`."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("_at", *map(column, value_cols)))
    )

    def to_dense_array(name: str) -> Column:
        def pad_entry(entry: Column, index: Column) -> Column:
            gap = entry["_at"] - F.coalesce(
                F.get("_entries", index - 1)["_at"] + 1, F.lit(0)
            )
            padded = F.concat(F.array_repeat(F.lit(None), gap), F.array(entry[name]))
            return F.when(gap >= 0, padded).otherwise(
                F.raise_error("a cell or zone is repeated")
            )

        return F.flatten(F.transform("_entries", pad_entry)).alias(name)

    return (
        df.groupBy(*keys)
        .agg(sorted_entries.alias("_entries"))
        .select(*keys, *map(to_dense_array, value_cols))
    )
