"""Joins that handle skewed keys, such as a block with a large share of the households."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import column
from zonecast.operators.relational import create_literal_df
from zonecast.session import get_shuffle_partitions

# Maximum size of a salt bucket, as a fraction of the mean task size.
TASK_SHARE_PER_SALT = 0.5

# Indicator column added by a "marked" join: true for matched rows, otherwise null.
MATCHED = "_matched"

# Maps the hash of each skewed key to its number of salts.
SaltCounts = Mapping[int, int]


def skew_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, tolerating arbitrary key skew in `fact_df`.

    `on` names the join keys, or maps the keys of `fact_df` to those of `dim_df`. The result has
    the columns of `fact_df`, followed by the non-key columns of `dim_df`. Null keys match only if
    `nulls_match` is true. `how` accepts any Spark join type or "marked", a left join that adds
    the `MATCHED` indicator column.

    No broadcast hint is used, so Spark decides whether a side is small enough to broadcast.
    Otherwise adaptive query execution (AQE) splits skewed partitions according to their size,
    but only if the join does not share its partitioning with an adjacent join or aggregation.
    The join therefore uses temporary copies of the keys, which the optimizer cannot trace back
    to the originals.
    """
    if how == "marked":
        return skew_join(
            fact_df, dim_df.withColumn(MATCHED, F.lit(True)), on, "left", nulls_match
        )
    fact_keys = [on] if isinstance(on, str) else list(on)
    dim_keys = list(on.values()) if isinstance(on, Mapping) else fact_keys
    temp_keys = [f"_join_{key}" for key in fact_keys]

    def with_temp_keys(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.selectExpr(
            "*", *(f"greatest({k}, {k}) AS {c}" for k, c in zip(keys, temp_keys))
        )

    keyed_dim_df = with_temp_keys(dim_df, dim_keys).drop(*dim_keys)
    if nulls_match:
        # Spark derives its own keys for null-safe equality, so the fact side needs no copies.
        conditions = [
            F.col(key).eqNullSafe(F.col(temp))
            for key, temp in zip(fact_keys, temp_keys)
        ]
        return fact_df.join(keyed_dim_df, conditions, how).drop(*temp_keys)
    return (
        with_temp_keys(fact_df, fact_keys)
        .join(keyed_dim_df, temp_keys, how)
        .drop(*temp_keys)
    )


def find_skewed_keys(
    df: DataFrame, key: Column | str, weight: Column | int = 1
) -> SaltCounts:
    """Return the salt count for each skewed key, using exact row counts weighted by `weight`.

    The salt count depends on the key's share of rows and the number of shuffle partitions. Each
    skewed key exceeds `TASK_SHARE_PER_SALT` of a mean task, so there are fewer than two such keys
    per partition.
    """
    weight_sum = F.sum(F.lit(weight))
    key_counts = df.groupBy(F.xxhash64(key).alias("key")).agg(weight_sum.alias("rows"))
    num_buckets = get_shuffle_partitions(df.sparkSession) / TASK_SHARE_PER_SALT
    salts = F.ceil(num_buckets * F.col("rows") / df.agg(weight_sum).scalar())
    return dict(
        key_counts.select("key", salts.alias("salts"))
        .filter(F.col("salts") > 1)
        .collect()
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str | Sequence[str],
    salt_counts: SaltCounts | None,
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run a `skew_join`, salting the keys in `salt_counts` to spread their rows across tasks.

    A shuffled household row takes about a dozen bytes, so millions can land in one task before
    AQE treats the partition as skewed. Only the dimension rows of skewed keys are replicated.
    The result does not depend on which keys are salted. Composite keys appear in `salt_counts`
    under the hash of their struct.
    """
    if not salt_counts:
        return skew_join(fact_df, dim_df, key, how, nulls_match)
    keys = [key] if isinstance(key, str) else list(key)
    schema = {"_crowd": "bigint", "_salts": "int"}
    salt_lookup = F.broadcast(
        create_literal_df(fact_df.sparkSession, salt_counts.items(), schema)
    )
    key_hash = F.xxhash64(
        *(column(name).cast(fact_df.schema[name].dataType) for name in keys)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(salt_lookup, key_hash == F.col("_crowd"), "left")
        return joined_df.select(*map(column, df.columns), salt.alias("_salt"))

    # The partition ID spreads duplicate households across salts and is stable on task retry.
    id_cols = ["hid"] if "hid" in fact_df.columns else fact_df.columns
    row_hash = F.hash(*map(column, id_cols), F.spark_partition_id())
    return skew_join(
        with_salt(fact_df, F.pmod(row_hash, num_salts)),
        with_salt(dim_df, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, "_salt"],
        how,
        nulls_match,
    ).drop("_salt")
