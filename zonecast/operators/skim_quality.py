"""Data quality checks for input travel-time matrices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import is_positive, nan_to_null, total
from zonecast.functions.travel import peak_time
from zonecast.modes import MATRIX_KEYS, OD_KEYS, Mode
from zonecast.operators.joins import skew_join
from zonecast.operators.profiling import approximate_percentiles
from zonecast.operators.relational import explode_records
from zonecast.operators.skims import by_mode


def audit_skims(cells: DataFrame, mode: Mode, zones: DataFrame) -> DataFrame:
    """Profile missing and invalid times, unknown zones and one-way pairs per matrix and core."""
    cores = explode_records(
        {"core": core, "value": nan_to_null(core)} for core in mode.cores
    )
    value = F.col("value")
    valid_time = F.when(is_positive(value), value)
    counts = {
        "cells": F.count("*"),
        "missing_cells": F.count_if(value.isNull()),
        "zero_cells": F.count_if(value == 0),
        "negative_cells": F.count_if(value < 0),
    }
    time_stats = {
        "min_minutes": F.min(valid_time),
        "mean_minutes": F.avg(valid_time),
        "max_minutes": F.max(valid_time),
    }
    return (
        cells.select(*MATRIX_KEYS, cores)
        .groupBy(*MATRIX_KEYS, "core")
        .agg(
            *(measure.alias(name) for name, measure in {**counts, **time_stats}.items())
        )
        .join(_count_pair_errors(cells, zones), list(MATRIX_KEYS))
        .select(
            *MATRIX_KEYS, "core", *counts, "unknown_cells", "one_way_cells", *time_stats
        )
    )


def find_asymmetric_pairs(times: DataFrame, max_ratio: float) -> DataFrame:
    """Return zone pairs where one direction takes more than `max_ratio` times the other."""
    is_forward = F.col("origin") < F.col("destination")
    direction_cols = ("minutes_ab", "minutes_ba")
    max_time = F.greatest(*direction_cols)
    min_time = F.least(*direction_cols)
    return (
        by_mode(times)
        .filter(is_positive("minutes"))
        .groupBy("travel_mode", *_unordered_pair())
        .agg(
            F.max(F.when(is_forward, F.col("minutes"))).alias("minutes_ab"),
            F.max(F.when(~is_forward, F.col("minutes"))).alias("minutes_ba"),
        )
        .dropna(subset=direction_cols)
        .filter(max_time > min_time * max_ratio)
        .withColumn("ratio", max_time / min_time)
    )


def time_percentiles(
    cells: DataFrame, mode: Mode, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of the positive travel times in each matrix of a mode."""
    times = cells.select(
        F.lit(mode.name).alias("travel_mode"),
        *MATRIX_KEYS,
        peak_time(mode).alias("travel_minutes"),
    ).filter(is_positive("travel_minutes"))
    group_keys = ["travel_mode", *MATRIX_KEYS]
    return approximate_percentiles(
        times, group_keys, "travel_minutes", percentiles, count_as="cells"
    )


def _unordered_pair() -> list[Column]:
    return [F.least(*OD_KEYS).alias("zone_a"), F.greatest(*OD_KEYS).alias("zone_b")]


def _count_pair_errors(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Count unknown-zone and one-way cells, grouping by unordered pair to avoid a self-join."""
    pairs = cells.groupBy(*MATRIX_KEYS, *_unordered_pair()).agg(
        F.count("*").alias("stored")
    )
    for key in ("zone_a", "zone_b"):
        known_zones = zones.select("taz", F.lit(True).alias(f"{key}_known"))
        pairs = skew_join(pairs, known_zones, {key: "taz"}, "left")
    has_unknown_zone = F.col("zone_a_known").isNull() | F.col("zone_b_known").isNull()
    is_one_way = (F.col("stored") == 1) & (F.col("zone_a") != F.col("zone_b"))
    return pairs.groupBy(*MATRIX_KEYS).agg(
        total(F.when(has_unknown_zone, F.col("stored"))).alias("unknown_cells"),
        F.count_if(is_one_way).alias("one_way_cells"),
    )
