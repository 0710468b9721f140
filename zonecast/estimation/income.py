"""Household income prediction from worker count, household size and block group."""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import is_positive, or_zero
from zonecast.functions.categories import capped_class
from zonecast.operators.joins import SaltCounts, salted_join, skew_join
from zonecast.sources.scratch import materialize

# Each effect is a mean residual, shrunk towards zero by a pseudo-count of this many households.
_PRIOR_HOUSEHOLDS = {"worker_group": 0, "size_group": 25, "blockgroup_id": 25}
_LOG_LIMIT = math.floor(math.log(sys.float_info.max)) - 1


def predict_income(
    households_df: DataFrame, may_train: Column, salt_counts: SaltCounts | None = None
) -> DataFrame:
    """Add `predicted_inc`, trained on rows with a positive income where `may_train` is true.

    Log income is the overall mean plus worker, size and block group effects, each fitted to
    the residuals of the previous ones. Groups without training rows have zero effect. Fitting
    uses only group aggregates, computed in one pass over the households. `salt_counts`
    identifies the skewed block groups to salt in the join.
    """
    bucket_cols = {
        "worker_group": _count_bucket("workers", top=3),
        "size_group": _count_bucket("persons", top=5),
    }
    df = households_df.withColumns(bucket_cols)
    groups_df = materialize(
        df.filter(may_train & is_positive("hh_inc"))
        .groupBy(*_PRIOR_HOUSEHOLDS)
        .agg(F.count("*").alias("size"), F.sum(F.log("hh_inc")).alias("residual"))
    )
    overall_mean = F.lit(
        groups_df.agg(F.sum("residual") / F.sum("size")).first()[0]
    ).cast("double")
    groups_df = groups_df.withColumn(
        "residual", F.col("residual") - overall_mean * F.col("size")
    )
    df = df.withColumn("log_income", overall_mean)

    for key, prior_count in _PRIOR_HOUSEHOLDS.items():
        effect = (F.sum("residual") / (F.sum("size") + prior_count)).alias("effect")
        effects_df = materialize(groups_df.groupBy(key).agg(effect))
        if key in bucket_cols:
            effects_df = F.broadcast(effects_df)
        groups_df = _apply_effect(
            skew_join(groups_df, effects_df, key, "left"), "residual", -F.col("size")
        )
        salts = None if key in bucket_cols else salt_counts
        df = _apply_effect(
            salted_join(df, effects_df, key, salts, "left"), "log_income", F.lit(1)
        )

    log_income = F.col("log_income")
    clipped_log_income = F.signum(log_income) * F.least(
        F.abs(log_income), F.lit(_LOG_LIMIT)
    )
    return df.select(
        *households_df.columns, F.exp(clipped_log_income).alias("predicted_inc")
    )


def _count_bucket(count: str, top: int) -> Column:
    """Map a count to one of `top` + 3 buckets: the capped count, -1 if negative or -2 if missing."""
    return F.coalesce(F.when(F.col(count) < 0, -1), capped_class(count, top), F.lit(-2))


def _apply_effect(df: DataFrame, col_name: str, multiplier: Column) -> DataFrame:
    return df.withColumn(
        col_name, F.col(col_name) + multiplier * or_zero("effect")
    ).drop("effect")
