"""K-means clustering of zones into area types.

Clusters are initialised as equal-sized buckets of zones ordered by density. No iteration can
increase the within-cluster variance, so the result is deterministic and never worse than that
baseline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zonecast.errors import ConvergenceError
from zonecast.estimation.regression import filter_finite_terms
from zonecast.functions.basics import column
from zonecast.operators.ranking import with_row_number
from zonecast.sources.scratch import materialize

MAX_PASSES = 300
CONVERGENCE_THRESHOLD = 0.02


def area_types(zones_df: DataFrame, measures: Sequence[str], types: int) -> DataFrame:
    """Cluster zones by log density and `measures`, numbering `area_type` from 1 (least dense).

    Zones with a negative density or a non-finite feature are dropped. Iteration stops once the
    fraction of zones that would change cluster is at most `CONVERGENCE_THRESHOLD`. Raises
    `ConvergenceError` if that takes more than `MAX_PASSES` iterations.
    """
    features = ["log_density", *measures]
    valid_df = zones_df.filter(F.col("actden") >= 0).withColumn(
        "log_density", F.log1p("actden")
    )
    ranked_df = with_row_number(
        filter_finite_terms(valid_df, features), order=["actden", "taz"]
    )
    points_df = materialize(
        _standardise_features(ranked_df, features).select(
            "taz", "point", _slice(types).alias("slice")
        )
    )

    def collect_cluster_stats(cluster_id: Column, previous_id: Column) -> list[Row]:
        means = [F.avg(F.get("point", i)) for i in range(len(features))]
        grouped = points_df.withColumn("cluster", cluster_id).groupBy("cluster")
        stats_df = grouped.agg(
            F.array(*means).alias("centre"),
            F.count("*").alias("zones"),
            F.count_if(F.col("cluster") != previous_id).alias("moved"),
            F.min("point").alias("lowest"),
            F.max("point").alias("highest"),
        )
        return sorted(stats_df.collect())

    assignment = F.col("slice")
    clusters = collect_cluster_stats(assignment, assignment)
    if not clusters:
        return points_df.select("taz", F.lit(1).alias("area_type"))
    for iteration in range(MAX_PASSES):
        seeds = _replacement_centres(clusters)[: types - len(clusters)]
        new_assignment = _nearest_centre(
            [*(cluster.centre for cluster in clusters), *seeds]
        )
        previous_id = F.array_position(
            F.lit([cluster.cluster for cluster in clusters]), assignment
        )
        new_clusters = collect_cluster_stats(new_assignment, previous_id)
        num_reassigned = sum(cluster.moved for cluster in new_clusters)
        if (
            iteration
            and not seeds
            and num_reassigned <= CONVERGENCE_THRESHOLD * sum(c.zones for c in clusters)
        ):
            break
        assignment, clusters = new_assignment, new_clusters
    else:
        raise ConvergenceError(
            f"the area types were still changing after {MAX_PASSES} passes"
        )

    ids_by_density = [
        cluster.cluster for cluster in sorted(clusters, key=lambda c: c.centre)
    ]
    area_type = F.array_position(F.lit(ids_by_density), assignment).cast("int")
    return points_df.select("taz", area_type.alias("area_type"))


def _standardise_features(zones_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a `point` array column containing the z-score of each feature."""
    cols = [column(name) for name in features]
    stddevs = [F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in cols]
    means, stddevs = zones_df.agg(F.array(*map(F.avg, cols)), F.array(*stddevs)).first()
    z_scores = [
        (col - mean) / std if std else F.lit(0.0)
        for col, mean, std in zip(cols, means, stddevs)
    ]
    return zones_df.withColumn("point", F.array(*z_scores))


def _slice(count: int) -> Column:
    """Assign each ranked row to one of `count` near-equal buckets, larger first, like `ntile`."""
    num_rows = F.col("group_size")
    base_size = F.floor(num_rows / count)
    remainder = num_rows % count
    upper_bounds = [
        base_size * bucket + F.least(remainder, F.lit(bucket))
        for bucket in range(1, count)
    ]
    return sum(
        ((F.col("rank") > bound).cast("int") for bound in upper_bounds), F.lit(1)
    )


def _nearest_centre(centres: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of the centre nearest to `point`."""
    coordinates = [F.get("point", i) for i in range(len(centres[0]))]
    distances = F.array(
        *(sum((x - c) ** 2 for x, c in zip(coordinates, centre)) for centre in centres)
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _replacement_centres(clusters: Sequence[Row]) -> list[list[float]]:
    """Return an extreme point from each splittable cluster, for reseeding empty clusters."""
    largest_first = sorted(clusters, key=lambda cluster: -cluster.zones)
    return [
        cluster.highest
        for cluster in largest_first
        if cluster.lowest != cluster.highest
    ]
