"""Exact running totals, ranks and medians for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.basics import column, or_zero
from zonecast.sources.scratch import materialize


def with_running_total(
    df: DataFrame, weight: Column | str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of `weight`, and `group_total` for each group.

    A window over `by` would move an entire group into one task. Instead, rows are range
    partitioned evenly, summed within each partition, and combined with the group's subtotals
    from other partitions. The partitioned data is materialized because the range boundaries
    are sampled and must not change between the two reads.

    Rows tied in `order` share a running total. The `by` columns must not be null.
    """
    partitioned_df = materialize(
        df.withColumn("_weight", column(weight))
        .repartitionByRange(*by, *order)
        .withColumns({"_slice": F.spark_partition_id(), "_sole_group": F.lit(True)})
    )
    group_keys = list(by) or ["_sole_group"]
    partition_keys = [*group_keys, "_slice"]
    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # These windows process one subtotal per group and partition. Only a partition's first and last
    # groups can span other partitions, so the broadcast has at most two rows per partition.
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *partition_keys,
            F.sum("_weight").over(preceding_window).alias("_earlier"),
            F.sum("_weight").over(group_window).alias("_overall"),
            F.count("*").over(group_window).alias("_slices"),
        )
        .filter(F.col("_slices") > 1)
    )
    local_window = Window.partitionBy(*partition_keys)
    local_running_total = F.sum("_weight").over(local_window.orderBy(*order))
    return partitioned_df.join(F.broadcast(offsets_df), partition_keys, "left").select(
        *map(column, df.columns),
        (or_zero("_earlier") + local_running_total).alias("running"),
        F.coalesce("_overall", F.sum("_weight").over(local_window)).alias(
            "group_total"
        ),
    )


def with_row_number(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `rank` and the `group_size`. `order` must be unique within each group."""
    ranked_df = with_running_total(df, F.lit(1), order, by)
    return ranked_df.withColumnsRenamed(
        {"running": "rank", "group_total": "group_size"}
    )


def lower_median(value_col: str) -> Column:
    """Return the lower weighted median as an aggregate over the output of `with_running_total`."""
    return F.min(
        F.when(2 * F.col("running") >= F.col("group_total"), column(value_col))
    )
