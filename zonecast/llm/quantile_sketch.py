"""A mergeable quantile sketch (DDSketch) stored as rows of logarithmic bucket counts.

A sketch is a table with `bucket`, `count` and any key columns. Sketches are merged by summing
their counts, so the result is independent of row order and partitioning, and every quantile
estimate has a relative error of at most `RELATIVE_ACCURACY`. See Masson, Rim and
Lee, VLDB 2019.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.005
# Values below this are treated as 0.
MIN_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
_ZERO_BUCKET = math.floor(math.log(MIN_VALUE, _BUCKET_GROWTH_FACTOR))


def sketch(df: DataFrame, value: Column, keys: Sequence[str]) -> DataFrame:
    """Build one sketch per group of a non-negative, finite `value`. Nulls are ignored."""
    bucket = F.when(value < MIN_VALUE, _ZERO_BUCKET).otherwise(
        F.ceil(F.log(_BUCKET_GROWTH_FACTOR, value))
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same `keys`."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total `count` and one quantile column per entry in `probabilities`.

    Each window partition holds one sketch's buckets, a few hundred rows regardless of group size.
    """
    sketch_window = Window.partitionBy(*keys)
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    cumulative_df = sketches.select(
        *keys,
        F.when(F.col("bucket") == _ZERO_BUCKET, 0.0)
        .otherwise(bucket_value)
        .alias("value"),
        F.sum("count").over(sketch_window.orderBy("bucket")).alias("reached"),
        F.sum("count").over(sketch_window).alias("count"),
    )
    return cumulative_df.groupBy(*keys, "count").agg(
        *(
            F.min(
                F.when(F.col("reached") >= probability * F.col("count"), F.col("value"))
            ).alias(name)
            for name, probability in probabilities.items()
        )
    )
