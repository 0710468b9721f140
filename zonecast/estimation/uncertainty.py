"""Bootstrap confidence intervals for zone totals, reflecting the model's sampling error."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import array_literal, column, nan_to_null, total
from zonecast.functions.categories import capped_class
from zonecast.functions.poisson import rounded_mean, weighted_sum


def compute_total_intervals(
    weighted_df: DataFrame,
    terms: Sequence[str],
    fits: Sequence[np.ndarray],
    top_class: int,
    confidence: float,
) -> DataFrame:
    """Compute household totals with bootstrap percentile intervals per zone and vehicle class.

    The first fit gives the point estimate, `households`; the others are the replicates.
    Households with the same zone and terms are pre-aggregated before being exploded to one row
    per fit. The rebalance hint co-locates each zone's rows while splitting skewed zones, so the
    exploded rows are partially aggregated within their tasks.
    """
    fit_matrix = array_literal(
        [coefficients.tolist() for coefficients in fits], "array<array<double>>"
    )
    coef_cols = [F.get("slopes", i) for i in range(len(terms) + 1)]
    vehicles = nan_to_null(
        rounded_mean(weighted_sum(coef_cols[0], zip(terms, coef_cols[1:])))
    )
    class_totals = [
        total(F.when(F.col("vehicle_class") == level, F.col("area_fct")))
        for level in range(top_class + 1)
    ]
    replicate_total = F.when(F.col("fit") > 0, F.col("total"))
    tail_prob = (1 - confidence) / 2
    return (
        weighted_df.groupBy(*map(column, dict.fromkeys(["taz", *terms])))
        .agg(F.sum("area_fct").alias("area_fct"))
        .hint("rebalance", "taz")
        .select("*", F.posexplode(fit_matrix).alias("fit", "slopes"))
        .withColumn("vehicles", vehicles)
        .withColumn("vehicle_class", capped_class("vehicles", top_class))
        .groupBy("taz", "fit")
        .agg(F.array(*class_totals).alias("totals"))
        .select("taz", "fit", F.posexplode("totals").alias("vehicle_class", "total"))
        .groupBy("taz", "vehicle_class")
        .agg(
            F.max(F.when(F.col("fit") == 0, F.col("total"))).alias("households"),
            F.percentile(replicate_total, tail_prob).alias("lower_bound"),
            F.percentile(replicate_total, 1 - tail_prob).alias("upper_bound"),
            F.stddev(replicate_total).alias("std_error"),
            F.count(replicate_total).alias("replicates"),
        )
    )
