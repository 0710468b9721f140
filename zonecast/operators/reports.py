"""Planning reports on scored households.

`weighted_df` holds scored households weighted by their block's summed `area_fct`; `scored_df` is
unweighted. Reports aggregate to zone level first, so the remaining steps run on a small table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.basics import column, total
from zonecast.functions.categories import flagged_class
from zonecast.operators.households import income_band
from zonecast.operators.joins import skew_join
from zonecast.operators.ranking import lower_median, with_running_total
from zonecast.operators.relational import explode_records
from zonecast.settings import Settings


def fleet_rollup(weighted_df: DataFrame, zones: DataFrame, region: str) -> DataFrame:
    """Roll up households, people, vehicles and ownership rates by zone, town and region."""
    sums = {
        "households": total("area_fct"),
        "people": _weighted_sum(F.col("persons")),
        "fleet": _weighted_sum(F.col("vehicles")),
        "carless": _weight_where(F.col("vehicles") == 0),
    }
    levels = {
        "zone": F.col("taz").cast("string"),
        "town": F.coalesce("town", F.lit("")),
        "region": region,
    }
    areas = explode_records(
        {"geo_level": level, "geo_name": name} for level, name in levels.items()
    )
    return (
        weighted_df.groupBy("taz")
        .agg(*(expr.alias(name) for name, expr in sums.items()))
        .join(zones, "taz", "left")
        .select(areas, *sums)
        .groupBy("geo_level", "geo_name")
        .agg(*(F.sum(name).alias(name) for name in sums))
        .withColumn("vehicles_per_household", F.try_divide("fleet", "households"))
        .withColumn("vehicles_per_person", F.try_divide("fleet", "people"))
    )


def market_segments(weighted_df: DataFrame, settings: Settings) -> DataFrame:
    """Count households per zone by size, worker, income and vehicle class (-1 if unknown)."""
    classes = {
        "size_class": flagged_class(settings.size_flags, start=1, default=-1),
        "worker_class": flagged_class(settings.worker_flags, start=0, default=-1),
        "income_class": flagged_class(settings.income_flags, start=1, default=-1),
        "vehicle_class": flagged_class(settings.vehicle_flags, start=0, default=-1),
    }
    segments = weighted_df.withColumns(classes).groupBy("taz", *classes)
    return segments.agg(total("area_fct").alias("households"))


def vehicle_sufficiency(weighted_df: DataFrame) -> DataFrame:
    """Count households per zone with no vehicle, fewer vehicles than workers, or enough."""
    is_carless = F.col("vehicles") == 0
    shortfall = F.col("workers") - F.col("vehicles")
    return weighted_df.groupBy("taz").agg(
        _weight_where(is_carless).alias("no_vehicle"),
        _weight_where(~is_carless & (shortfall > 0)).alias("too_few"),
        _weight_where(~is_carless & (shortfall <= 0)).alias("enough"),
        _weighted_sum(F.when(shortfall > 0, shortfall)).alias("workers_without"),
    )


def residents(persons: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Deduplicate persons and join them to their scored household's `taz` and `vehicles`."""
    members = persons.dropDuplicates(["hid", "person_num"])
    return skew_join(members, scored_df.select("hid", "taz", "vehicles"), "hid")


def count_zero_vehicle_residents(residents_df: DataFrame) -> DataFrame:
    """Count all residents and those in zero-vehicle households, per zone and age group."""
    age = F.col("age")
    is_carless = F.col("vehicles") == 0
    age_group = (
        F.when(age >= 65, "senior").when(age >= 18, "adult").when(age >= 0, "child")
    )
    return residents_df.groupBy(
        "taz", age_group.otherwise("unknown").alias("age_group")
    ).agg(
        F.count("*").alias("residents"),
        F.count_if(is_carless).alias("carless"),
        F.count_if(is_carless & F.col("is_worker")).alias("carless_workers"),
        (F.count_if(is_carless) / F.count("*")).alias("carless_share"),
    )


def ownership_by_density(scored_df: DataFrame) -> DataFrame:
    """Summarize predicted ownership by activity density decile. Equal densities share a decile."""
    densities = scored_df.groupBy("actden").agg(
        F.count("*").alias("households"),
        F.sum(F.col("vehicles").cast("double")).alias("fleet"),
        F.count_if(F.col("vehicles") == 0).alias("carless"),
    )
    decile = F.expr("1 + 10 * (running - households) DIV group_total").cast("int")
    return (
        with_running_total(densities, "households", order=["actden"])
        .groupBy(decile.alias("decile"))
        .agg(
            F.sum("households").alias("households"),
            F.min("actden").alias("min_actden"),
            F.max("actden").alias("max_actden"),
            (F.sum("fleet") / F.sum("households")).alias("mean_vehicles"),
            (F.sum("carless") / F.sum("households")).alias("carless_share"),
        )
    )


def transit_gap_zones(
    scored_df: DataFrame, zones: DataFrame, transit_col: str, top_n: int
) -> DataFrame:
    """Return each town's `top_n` underserved zones, ranked by vehicle-deficient households.

    A zone is underserved if its `transit_col` value is at or below the regional median. `zones`
    must contain every zone in the region, with its `town` and `transit_col` columns.
    """
    counts = (
        zones.select(column(transit_col)).dropna().groupBy(column(transit_col)).count()
    )
    median = with_running_total(counts, "count", order=[transit_col]).select(
        lower_median(transit_col)
    )
    deficient_counts = (
        scored_df.groupBy("taz")
        .agg(
            F.count_if(F.col("vehicles") < F.greatest("workers", F.lit(1))).alias(
                "short"
            )
        )
        .filter(F.col("short") > 0)
    )
    rank_window = Window.partitionBy("town").orderBy(F.desc("short"), "taz")
    return (
        zones.filter(
            F.col("town").isNotNull() & (column(transit_col) <= median.scalar())
        )
        .join(deficient_counts, "taz")
        .withColumn("town_rank", F.row_number().over(rank_window))
        .filter(F.col("town_rank") <= top_n)
        .select(
            "taz",
            "town",
            "town_rank",
            F.col("short").alias("short_households"),
            transit_col,
        )
    )


def accessibility_by_income(
    households: DataFrame,
    zone_lookup: DataFrame,
    accessibility: DataFrame,
    road_col: str,
    transit_col: str,
    settings: Settings,
) -> DataFrame:
    """Summarize home-zone road and transit accessibility by income band, weighted by households."""
    blocks = households.groupBy(
        "block_id", income_band(settings).alias("income_band")
    ).count()
    zones = (
        skew_join(blocks, zone_lookup, "block_id")
        .groupBy("taz", "income_band")
        .agg(F.sum("count").alias("households"))
        .join(accessibility, "taz")
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col("households")) / F.sum("households")

    return (
        with_running_total(
            zones, "households", order=[transit_col, "taz"], by=["income_band"]
        )
        .groupBy("income_band")
        .agg(
            F.sum("households").alias("households"),
            weighted_mean(F.col(road_col)).alias(f"mean_{road_col}"),
            weighted_mean(F.col(transit_col)).alias(f"mean_{transit_col}"),
            lower_median(transit_col).alias(f"median_{transit_col}"),
            weighted_mean((F.col(transit_col) == 0).cast("int")).alias(
                "no_transit_share"
            ),
        )
    )


def _weighted_sum(value: Column) -> Column:
    return total(value * F.col("area_fct"))


def _weight_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("area_fct")))
