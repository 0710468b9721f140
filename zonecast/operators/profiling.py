"""Input data profiling: ranges, percentiles, distinct counts and zone coverage."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import column, holds, is_finite, nan_to_null
from zonecast.operators.joins import skew_join
from zonecast.operators.relational import (
    explode_records,
    create_literal_df,
    union_by_name,
)

# Percentiles have a relative rank error of at most 1/5000.
PERCENTILE_ACCURACY = 5000
# 2**14 registers give distinct counts a standard error of 0.8%; small counts are nearly exact.
SKETCH_PRECISION = 14


def approximate_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    count_as: str,
) -> DataFrame:
    """Return one row per group and `pct`, with the approximate percentile and exact row count.

    Each percentile is an actual value from its group. Tasks shuffle small sketches instead of
    raw values, so this scales to groups of any size.
    """
    fractions = [pct / 100 for pct in percentiles]
    summaries = df.groupBy(*by).agg(
        F.count("*").alias(count_as),
        F.percentile_approx(value_col, fractions, PERCENTILE_ACCURACY).alias(value_col),
    )
    records = (
        {"pct": pct, count_as: F.col(count_as), value_col: F.col(value_col)[i]}
        for i, pct in enumerate(percentiles)
    )
    return summaries.select(*by, explode_records(records))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return missing, infinite, finite and zero counts and summary statistics for each column."""
    value = F.col("value")
    finite_value = F.when(is_finite(value), value)
    counts = {
        "missing_values": F.count_if(value.isNull()),
        "infinite_values": F.count_if(F.abs(value) == math.inf),
        "finite_values": F.count(finite_value),
        "zero_values": F.count_if(value == 0),
    }
    values = F.array(*(nan_to_null(column(name).cast("double")) for name in columns))
    profiles = (
        df.select(F.posexplode(values).alias("place", "value"))
        .groupBy("place")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
            F.stddev_pop(finite_value).alias("std_value"),
        )
    )
    labels = create_literal_df(
        df.sparkSession, enumerate(columns), {"place": "int", "input_column": "string"}
    )
    return labels.join(profiles, "place", "left").drop("place").fillna(0, list(counts))


def approx_count_households(
    persons: DataFrame, crosswalk: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return approximate household counts and exact populated block counts per town and region.

    Household IDs are aggregated into one HyperLogLog sketch per block. Each area then merges the
    sketches of all blocks that overlap it.
    """
    levels = {"town": "town", "region": "rpa"}
    areas = explode_records(
        {"geo_level": level, "geo_name": F.col(name)} for level, name in levels.items()
    )
    block_areas = (
        skew_join(crosswalk, zones, "taz").select("block_id", areas).dropna().distinct()
    )
    sketch = F.hll_sketch_agg("hid", SKETCH_PRECISION).alias("sketch")
    return (
        skew_join(block_areas, persons.groupBy("block_id").agg(sketch), "block_id")
        .groupBy("geo_level", "geo_name")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("households"),
            F.count("*").alias("blocks"),
        )
    )


def zone_coverage(coverage_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return one row per zone found in any input, combining its coverage flags with OR.

    Each DataFrame in `coverage_dfs` has `taz` and a boolean column for each flag it provides.
    """
    combined_df = union_by_name(coverage_dfs).filter(F.col("taz").isNotNull())
    flags = [
        holds(F.bool_or(name)).alias(name)
        for name in combined_df.columns
        if name != "taz"
    ]
    return combined_df.groupBy("taz").agg(*flags)
