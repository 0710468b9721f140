"""Accessibility measures that account for workers competing for the same jobs.

`times` holds road times as `congtime`. `market` holds the region's zones with their jobs
(`emp`) and resident workers (`hh_workers`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.travel import decay_weight, is_within_threshold
from zonecast.modes import OD_KEYS
from zonecast.operators.accessibility import reachable_jobs
from zonecast.operators.joins import skew_join
from zonecast.sources.scratch import materialize

_SWEEPS_PER_PLAN = 3


def build_labour_market(jobs: DataFrame, population: DataFrame) -> DataFrame:
    """Join resident worker counts to every zone in `jobs`, filling nulls with 0."""
    return jobs.join(population.select("taz", "hh_workers"), "taz", "left").fillna(0)


def competitive_accessibility(
    times: DataFrame, market: DataFrame, minutes: float
) -> DataFrame:
    """Compute two-step floating catchment area (2SFCA) accessibility.

    A zone's `competitors` are the workers who can reach it. Its `jobs_per_worker` is the sum of
    the jobs-to-competitors ratios of all zones reachable from it.
    """
    od_pairs = materialize(
        times.filter(is_within_threshold("congtime", minutes)).select(*OD_KEYS)
    )
    market = materialize(market)

    def with_catchment_sum(
        zones: DataFrame, value: Column, name: str, direction: str
    ) -> DataFrame:
        zone_values = zones.select("taz", value.alias("emp"))
        return zones.join(
            reachable_jobs(od_pairs, zone_values, {name: F.lit(1)}, direction), "taz"
        )

    demand = materialize(
        with_catchment_sum(market, F.col("hh_workers"), "competitors", "inbound")
    )
    supply_ratio = F.when(F.col("competitors") > 0, F.col("emp") / F.col("competitors"))
    return with_catchment_sum(demand, supply_ratio, "jobs_per_worker", "outbound").drop(
        "emp", "hh_workers"
    )


def balanced_accessibility(
    times: DataFrame,
    market: DataFrame,
    minutes: float,
    half_life: float,
    num_iterations: int,
) -> DataFrame:
    """Compute the balancing factors of a doubly constrained gravity model, normalized to mean 1.

    Each iteration discounts jobs by the demand for them and then workers by their access to jobs.
    Several iterations share a query plan, reusing one shuffle of the OD pairs per endpoint.
    """
    market = materialize(market)
    home_zones = market.filter(F.col("hh_workers") > 0).select("taz", "hh_workers")
    work_zones = market.filter(F.col("emp") > 0).select("taz", "emp")
    trips = times.filter((F.col("congtime") > 0) & (F.col("congtime") <= minutes))
    trips = skew_join(trips, home_zones, {"origin": "taz"})
    trips = skew_join(trips, work_zones, {"destination": "taz"})
    weight = decay_weight("congtime", half_life)
    od_pairs = materialize(
        trips.select(
            *OD_KEYS,
            *((weight * F.col(name)).alias(name) for name in ("emp", "hh_workers"))
        )
    )

    def update_factors(
        value_col: str, factors: DataFrame, join_key: str, group_key: str
    ) -> DataFrame:
        joined = skew_join(od_pairs, factors, join_key)
        return joined.groupBy(group_key).agg(
            F.sum(F.try_divide(value_col, "factor")).alias("factor")
        )

    access = od_pairs.groupBy("origin").agg(F.sum("emp").alias("factor"))
    for iteration in range(1, num_iterations):
        demand = update_factors(
            "hh_workers", access, join_key="origin", group_key="destination"
        )
        access = update_factors(
            "emp", demand, join_key="destination", group_key="origin"
        )
        if iteration % _SWEEPS_PER_PLAN == 0 or iteration == num_iterations - 1:
            access = materialize(access)

    zones = access.withColumnRenamed("origin", "taz").join(home_zones, "taz")
    weighted_mean = zones.select(
        F.sum(F.col("factor") * F.col("hh_workers")) / F.sum("hh_workers")
    )
    return zones.select(
        "taz", (F.col("factor") / weighted_mean.scalar()).alias("access_index")
    )
