"""Job accessibility: how many of the region's jobs lie within reach of each zone.

`times` is a table of cells with a time column per mode. It need not be cut to the region:
one end of a cell is matched with the region's jobs and the other with its zones anyway.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.basics import (
    column,
    or_zero,
    reproducible_totals,
    total,
    totals,
)
from zonecast.functions.travel import (
    decay_weight,
    is_within_threshold,
    reachability_flags,
)
from zonecast.modes import MODES, OD_KEYS, Metric, Mode
from zonecast.operators.joins import skew_join
from zonecast.operators.relational import explode_records
from zonecast.operators.skims import by_mode
from zonecast.operators.tiles import TiledMatrix

# For each direction: the end of a cell that holds the jobs, and the end that is measured.
_ENDPOINTS_BY_DIRECTION = {
    "inbound": ("origin", "destination"),
    "outbound": ("destination", "origin"),
}


def zone_jobs(zones: DataFrame, employment: DataFrame) -> DataFrame:
    """Each zone with its job counts, 0 where they are missing.

    Both tables are keyed by `taz`. A zone that `employment` lists twice fails the job, since
    its jobs would otherwise be counted twice without notice.
    """
    repeated = F.raise_error(
        F.format_string("the employment input repeats zone %s", "taz")
    )
    counts = [
        F.when(F.count("*") > 1, repeated).otherwise(total(name)).alias(name)
        for name in employment.columns
        if name != "taz"
    ]
    return zones.join(employment, "taz", "left").groupBy(*zones.columns).agg(*counts)


def regional_jobs(jobs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The sum of `emp` over the zones, as `regional_jobs`."""
    return (
        jobs.groupBy(*by)
        .agg(*reproducible_totals(jobs, ["emp"]))
        .toDF(*by, "regional_jobs")
    )


def join_jobs_to_cells(
    times: DataFrame, jobs: DataFrame, direction: str = "inbound"
) -> DataFrame:
    """Each cell with the zone that it is measured for, `taz`, and the jobs at its other end."""
    job_end, measured_end = _ENDPOINTS_BY_DIRECTION[direction]
    return skew_join(times, jobs, {job_end: "taz"}).withColumn(
        "taz", F.col(measured_end)
    )


def reachable_jobs(
    times: DataFrame,
    jobs: DataFrame,
    weights: Mapping[str, Column],
    direction: str = "inbound",
    layers: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """For every row of `jobs`, the sum of weight times jobs over its cells; 0 without cells.

    All `weights` share one pass over the cells, and sums are formed before they are shuffled.
    Columns of `jobs` other than `taz` and `emp`, such as a sector, define separate job markets.
    `layers` names columns of `times`, such as the scenario, and the values to measure.
    """
    layers = layers or {}
    zones = jobs.drop("emp")
    for name, values in layers.items():
        zones = zones.withColumn(name, F.explode(F.lit(list(values))))
    terms = join_jobs_to_cells(
        _filter_weighted_cells(times, weights), jobs, direction
    ).select(
        *zones.columns,
        *((weight * F.col("emp")).alias(name) for name, weight in weights.items()),
    )
    # Fractional jobs reach the totals through the shares, so their sums must be reproducible too.
    fractional = dict(jobs.dtypes)["emp"] == "double"
    sums = reproducible_totals(terms, weights) if fractional else totals(weights)
    reached = terms.groupBy(*zones.columns).agg(*sums)
    return zones.join(reached, zones.columns, "left").withColumns(
        {name: or_zero(name) for name in weights}
    )


def with_regional_jobs(zones: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add the `regional_jobs` of each row's job market."""
    if markets := [name for name in jobs.columns if name not in ("taz", "emp")]:
        return skew_join(zones, regional_jobs(jobs, markets), markets)
    return zones.withColumn("regional_jobs", regional_jobs(jobs).scalar())


def job_shares(
    reached: DataFrame, jobs: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Turn reachable jobs into fractions of the regional total; null if that is 0."""
    shares = {m.name: F.try_divide(column(m.name), "regional_jobs") for m in metrics}
    return with_regional_jobs(reached, jobs).withColumns(shares).drop("regional_jobs")


def employment_accessibility(
    times: DataFrame,
    jobs: DataFrame,
    metrics: Sequence[Metric],
    direction: str = "inbound",
    layers: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Each zone's share of regional jobs within every threshold; see `reachable_jobs`."""
    reached = reachable_jobs(
        times, jobs, reachability_flags(metrics), direction, layers
    )
    return job_shares(reached, jobs, metrics)


def tiled_accessibility(
    matrices: Mapping[Mode, TiledMatrix],
    jobs: DataFrame,
    metrics: Sequence[Metric],
    direction: str = "inbound",
) -> DataFrame:
    """`employment_accessibility` from each mode's dense matrix, by a product with the jobs."""
    reached = jobs.select("taz")
    for mode, matrix in matrices.items():
        if flags := reachability_flags(
            [metric for metric in metrics if metric.mode == mode]
        ):
            sums = matrix.multiply(
                jobs.select("taz", "emp"),
                flags,
                along=_ENDPOINTS_BY_DIRECTION[direction][0],
            )
            reached = reached.join(sums, "taz", "left")
    filled = reached.select(
        "taz", *(or_zero(metric.name).alias(metric.name) for metric in metrics)
    )
    return job_shares(filled, jobs, metrics)


def accessibility_curve(
    times: DataFrame,
    jobs: DataFrame,
    thresholds: Sequence[int],
    direction: str = "inbound",
) -> DataFrame:
    """Reachable jobs and their share, in one row per zone, mode and threshold.

    A cell is counted once, at the lowest threshold that it meets; the rest is a running sum.
    """
    steps = sorted(set(thresholds))
    lowest = F.coalesce(*(F.when(F.col("minutes") <= step, step) for step in steps))
    trips = (
        by_mode(times)
        .filter(is_within_threshold("minutes", steps[-1]))
        .withColumn("threshold", lowest)
    )
    layers = {"travel_mode": [mode.name for mode in MODES], "threshold": steps}
    rising = Window.partitionBy("taz", "travel_mode").orderBy("threshold")
    added = reachable_jobs(trips, jobs, {"jobs": F.lit(1)}, direction, layers)
    return (
        with_regional_jobs(added.withColumn("jobs", F.sum("jobs").over(rising)), jobs)
        .withColumn("share", F.try_divide("jobs", "regional_jobs"))
        .drop("regional_jobs")
    )


def decay_accessibility(
    times: DataFrame, jobs: DataFrame, half_life: float, direction: str = "inbound"
) -> DataFrame:
    """Jobs discounted by travel time for both modes, and the ratio of transit to road."""
    weights = {
        f"{mode.name}_jobs": decay_weight(mode.time, half_life) for mode in MODES
    }
    reached = reachable_jobs(times, jobs, weights, direction)
    return reached.withColumn(
        "transit_ratio", F.try_divide("transit_jobs", "road_jobs")
    )


def compute_scenario_changes(
    times: DataFrame,
    jobs: DataFrame,
    metrics: Sequence[Metric],
    scenarios: Sequence[str],
    base: str,
    direction: str = "inbound",
) -> DataFrame:
    """The jobs that each zone gains and loses under every scenario, compared with `base`.

    Gains and losses both follow from the jobs that are kept, so a cell that only the base has
    needs no counterpart. The windows hold one row per scenario.
    """
    in_base = F.col("scenario") == base
    flags = reachability_flags(metrics)
    pair = Window.partitionBy(*OD_KEYS)
    zone = Window.partitionBy("taz", "metric")
    kept = {
        f"kept_{n}": f * F.max(F.when(in_base, f)).over(pair) for n, f in flags.items()
    }
    reached = reachable_jobs(
        _filter_weighted_cells(times, flags).withColumns(kept),
        jobs,
        {**flags, **{name: column(name) for name in kept}},
        direction,
        layers={"scenario": sorted({base, *scenarios})},
    )
    measures = explode_records(
        {"metric": n, "jobs": column(n), "kept": column(f"kept_{n}")} for n in flags
    )
    compared = (
        reached.select("scenario", "taz", measures)
        .withColumn("base_jobs", F.max(F.when(in_base, F.col("jobs"))).over(zone))
        .filter(~in_base)
    )
    return with_regional_jobs(compared, jobs).select(
        "scenario",
        "taz",
        "metric",
        (F.col("jobs") - F.col("kept")).alias("jobs_gained"),
        (F.col("base_jobs") - F.col("kept")).alias("jobs_lost"),
        F.try_divide("jobs", "regional_jobs").alias("share"),
        F.try_divide(F.col("jobs") - F.col("base_jobs"), "regional_jobs").alias(
            "share_change"
        ),
    )


def _filter_weighted_cells(
    times: DataFrame, weights: Mapping[str, Column]
) -> DataFrame:
    """The cells with any weight; the others need not be joined or sorted."""
    return times.filter(reduce(or_, (weight != 0 for weight in weights.values())))
