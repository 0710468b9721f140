"""Household sampling, stratified by zone, for quick model runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import total
from zonecast.functions.categories import capped_class
from zonecast.operators.ranking import with_row_number
from zonecast.operators.relational import explode_records


def draw_sample(households: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample one in `one_in` households per zone, rounded up, without replacement.

    Households are ordered by a seeded hash of their ID, so the sample is deterministic
    regardless of partitioning or task retries. Each row includes its rank (`draw`), its
    stratum size (`zone_households`) and its expansion `weight`.
    """
    hashed = households.withColumn("lot", F.xxhash64(F.lit(seed), "hid"))
    sample_size = F.ceil(F.col("group_size") / one_in)
    return (
        with_row_number(hashed, order=["lot", "hid"], by=["taz"])
        .filter(F.col("rank") <= sample_size)
        .withColumn("weight", F.col("group_size") / sample_size)
        .withColumnsRenamed({"rank": "draw", "group_size": "zone_households"})
        .drop("lot")
    )


def estimate_class_shares(sample: DataFrame, top_class: int) -> DataFrame:
    """Estimate each vehicle class's share of all households from a scored sample."""
    classes = range(top_class + 1)
    vehicle_class = capped_class("vehicles", top_class)
    weights = [
        total(F.when(vehicle_class == level, F.col("weight"))) for level in classes
    ]
    sample_totals = sample.agg(
        F.sum(F.when(F.col("draw") == 1, F.col("zone_households"))).alias("population"),
        F.count("*").alias("sample_size"),
        F.array(*weights).alias("weights"),
    )
    return (
        sample_totals.filter(F.col("sample_size") > 0)
        .select(explode_records({"vehicle_class": level} for level in classes), "*")
        .withColumn("share", F.get("weights", "vehicle_class") / F.col("population"))
        .drop("weights")
    )
