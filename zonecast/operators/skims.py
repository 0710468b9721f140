"""Travel-time matrices in long format: one row (cell) per origin-destination (OD) pair."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import column, nan_to_null
from zonecast.functions.travel import peak_average
from zonecast.modes import MODES, OD_KEYS, PEAKS, Mode
from zonecast.operators.joins import MATCHED, skew_join
from zonecast.operators.key_filter import BloomFilter
from zonecast.operators.ranking import with_row_number
from zonecast.operators.relational import explode_records

POSITIONS = ("row_pos", "col_pos")
# Output column of `counted_composite`: the number of input cells aggregated into each row.
CELLS = "_cells"


def region_zones(zones: DataFrame, region: str) -> DataFrame:
    """Return the IDs (`taz`) of zones whose planning region exactly matches `region`."""
    return zones.filter(F.col("rpa") == region).select(F.col("id").alias("taz"))


def filter_within_zones(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep cells whose origin and destination are both in `zones`."""
    for key in OD_KEYS:
        cells = skew_join(cells, zones.select("taz"), {key: "taz"}, "left_semi")
    return cells


def flag_within_zones(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a `MATCHED` flag, true if both OD keys are in `zones`. The zones must be distinct."""
    for key in OD_KEYS:
        flagged = skew_join(cells, zones.select("taz"), {key: "taz"}, "marked")
        cells = flagged.withColumnRenamed(MATCHED, MATCHED + key)
    origin_flag, dest_flag = (MATCHED + key for key in OD_KEYS)
    return cells.withColumn(MATCHED, F.col(origin_flag) & F.col(dest_flag)).drop(
        origin_flag, dest_flag
    )


def build_zone_bloom_filter(zones: DataFrame) -> BloomFilter:
    """Build a Bloom filter of bounded size for any zone count; see `prefilter_within_zones`."""
    return BloomFilter.of(zones, _zone_hash(zones, "taz"))


def prefilter_within_zones(cells: DataFrame, zone_filter: BloomFilter) -> DataFrame:
    """Approximate `filter_within_zones` at scan time without a join. May keep false positives."""
    return cells.filter(might_be_within_zones(cells, zone_filter))


def might_be_within_zones(cells: DataFrame, zone_filter: BloomFilter) -> Column:
    """Return the Bloom filter predicate used by `prefilter_within_zones`."""
    return zone_filter.passes(
        cells.sparkSession, *(_zone_hash(cells, key) for key in OD_KEYS)
    )


def _zone_hash(df: DataFrame, col_name: str) -> Column:
    """Hash zone IDs so that matching join keys hash equally, across string and numeric types."""
    numeric_id = F.col(col_name).try_cast("bigint")
    if dict(df.dtypes)[col_name] != "string":
        return F.xxhash64(numeric_id)
    is_integer = F.col(col_name).rlike(r"^\s*[+-]?[0-9]+\s*$")
    return F.when(is_integer, F.xxhash64(numeric_id)).otherwise(F.xxhash64(col_name))


def peak_times(modes: Sequence[Mode]) -> list[Column]:
    """Build aggregate expressions that pivot an OD pair's cells by peak and core."""
    return [
        F.max(F.when(F.col("peak") == peak, nan_to_null(core))).alias(name)
        for mode in modes
        for name, (peak, core) in mode.peak_columns.items()
    ]


def pivot_peaks(
    cells: DataFrame, modes: Sequence[Mode], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per OD pair present in any peak, with a column for each peak and core.

    Equivalent to a full outer join of all the matrices, but computed in a single aggregation.
    """
    return (
        cells.filter(F.col("peak").isin(*PEAKS))
        .groupBy(*by, *OD_KEYS)
        .agg(*peak_times(modes))
    )


def composite(
    cells: DataFrame,
    modes: Sequence[Mode],
    missing: str = "zero",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each OD pair's peak travel times and their average per mode."""
    averages = {mode.time: peak_average(mode, missing) for mode in modes}
    return pivot_peaks(cells, modes, by).withColumns(averages)


def counted_composite(
    cells: DataFrame, wanted: Column, mode: Mode, missing: str
) -> DataFrame:
    """Return the `composite` of cells matching `wanted`, plus one null-keyed row for the rest.

    `CELLS` holds each row's input cell count. Excluded cells are aggregated map-side, so
    counting them shuffles only one row per task.
    """
    group_keys = [F.when(wanted, F.col(key)).alias(key) for key in OD_KEYS]
    grouped = cells.filter(F.col("peak").isin(*PEAKS)).groupBy(*group_keys)
    peaks = grouped.agg(*peak_times([mode]), F.count("*").alias(CELLS))
    return peaks.withColumn(mode.time, peak_average(mode, missing))


def strict_times(composites: DataFrame, modes: Sequence[Mode] = MODES) -> DataFrame:
    """Compute null-propagating averages, flagging nulls the default average would have filled."""
    strict_averages = {mode: peak_average(mode, "propagate") for mode in modes}
    return composites.select(
        *OD_KEYS,
        *(time.alias(mode.time) for mode, time in strict_averages.items()),
        *(
            (time.isNull() & peak_average(mode).isNotNull()).alias(
                f"{mode.name}_withheld"
            )
            for mode, time in strict_averages.items()
        ),
    )


def by_mode(times: DataFrame, modes: Sequence[Mode] = MODES) -> DataFrame:
    """Unpivot to one row per OD pair and `travel_mode`, with the travel time in `minutes`."""
    records = [
        {"travel_mode": mode.name, "minutes": F.col(mode.time)} for mode in modes
    ]
    return times.select(*OD_KEYS, explode_records(records))


def zone_index(zones: DataFrame) -> DataFrame:
    """Assign consecutive zero-based matrix positions in ascending zone order."""
    ranked = with_row_number(zones.select("taz"), order=["taz"])
    return ranked.select("taz", (F.col("rank") - 1).alias("position"))


def to_positions(cells: DataFrame, index: DataFrame) -> DataFrame:
    """Key cells by `row_pos` and `col_pos`, keeping those whose zones are both in the index."""
    return _remap_keys(
        cells, index, dict(zip(OD_KEYS, POSITIONS)), "taz", "position", ()
    )


def to_zones(cells: DataFrame, index: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Invert `to_positions`. `by` lists extra join keys for matrices that have their own index."""
    return _remap_keys(
        cells, index, dict(zip(POSITIONS, OD_KEYS)), "position", "taz", by
    )


def _remap_keys(
    cells: DataFrame,
    index: DataFrame,
    key_map: dict[str, str],
    from_col: str,
    to_col: str,
    by: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in cells.columns if name not in key_map]
    for old_key, new_key in key_map.items():
        lookup = index.select(
            *by, F.col(from_col).alias(old_key), F.col(to_col).alias(new_key)
        )
        cells = skew_join(cells, lookup, [*by, old_key])
    return cells.select(*key_map.values(), *map(column, value_cols))
