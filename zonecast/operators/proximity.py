"""Proximity measures based on ranking each zone's destinations by travel time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.basics import is_positive
from zonecast.modes import MODES
from zonecast.operators.accessibility import join_jobs_to_cells
from zonecast.operators.ranking import with_running_total
from zonecast.operators.skims import by_mode


def minutes_to_jobs(
    times: DataFrame, jobs: DataFrame, targets: Sequence[int]
) -> DataFrame:
    """Return the minimum outbound time to reach each target job count, per zone and mode."""
    group_keys = ["taz", "travel_mode"]
    trips = by_mode(times).filter(is_positive("minutes"))
    jobs_by_time = (
        join_jobs_to_cells(trips, jobs.filter(F.col("emp") > 0), "outbound")
        .groupBy(*group_keys, "minutes")
        .agg(F.sum("emp").alias("emp"))
    )
    exploded_targets = F.explode(F.lit(list(targets)))
    reached_targets = (
        with_running_total(jobs_by_time, "emp", order=["minutes"], by=group_keys)
        .withColumn("target_jobs", exploded_targets)
        .filter(F.col("running") >= F.col("target_jobs"))
        .groupBy(*group_keys, "target_jobs")
        .agg(
            F.min("minutes").alias("minutes_needed"),
            F.min("running").alias("jobs_reached"),
        )
    )
    return (
        jobs.select(
            "taz", F.explode(F.lit([mode.name for mode in MODES])).alias("travel_mode")
        )
        .withColumn("target_jobs", exploded_targets)
        .join(reached_targets, [*group_keys, "target_jobs"], "left")
    )


def intrazonal_times(
    road_times: DataFrame, zones: DataFrame, num_neighbours: int
) -> DataFrame:
    """Return each zone's intrazonal road time, estimating it where no positive time is stored.

    The estimate is half the mean time to the nearest `num_neighbours` zones. Spark applies the
    row number limit before the shuffle, so even a zone connected to all others shuffles only a
    few rows per task.
    """
    time_window = Window.partitionBy("origin", "diagonal").orderBy("congtime")
    time = F.col("congtime")
    is_diagonal = F.col("diagonal")
    candidates = (
        road_times.filter(is_positive(time))
        .withColumn("diagonal", F.col("origin") == F.col("destination"))
        .withColumn("place", F.row_number().over(time_window))
        .filter(F.col("place") <= num_neighbours)
        .groupBy(F.col("origin").alias("taz"))
        .agg(
            F.max(F.when(is_diagonal, time)).alias("stored"),
            (F.avg(F.when(~is_diagonal, time)) / 2).alias("estimate"),
        )
    )
    return zones.join(candidates, "taz", "left").select(
        "taz",
        F.coalesce("stored", "estimate").alias("intrazonal_minutes"),
        (F.col("stored").isNull() & F.col("estimate").isNotNull()).alias("estimated"),
    )


def replace_diagonal(road_times: DataFrame, intrazonal: DataFrame) -> DataFrame:
    """Replace the road matrix diagonal with the output of `intrazonal_times`."""
    off_diagonal = road_times.filter(F.col("origin") != F.col("destination"))
    diagonal = intrazonal.select("taz", "taz", "intrazonal_minutes")
    return off_diagonal.select("origin", "destination", "congtime").union(diagonal)
