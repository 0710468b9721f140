"""General DataFrame utilities: unions, small literal tables and merges of stored aggregates."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import InputError
from zonecast.functions.basics import totals
from zonecast.sources.schemas import to_ddl

MOST_LISTED = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a `select` expression that emits one row per record of columns or literals."""
    structs = [
        F.struct(*(F.lit(v).alias(k) for k, v in record.items())) for record in records
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, e.g. for labels or fitted values."""
    rows = list(rows)
    values = {name: [row[i] for row in rows] for i, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return create_literal_df(spark, [], columns)


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect a small result needed to build a query, such as the list of scenarios.

    Raises `InputError` if there are more than `MOST_LISTED` rows.
    """
    rows = df.limit(MOST_LISTED + 1).collect()
    if len(rows) > MOST_LISTED:
        raise InputError(f"the inputs have more than {MOST_LISTED} {description}")
    return rows


def replace_rows(stored: DataFrame, fresh: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace `stored` rows matching `keys` with `fresh`, deleting those with no replacement."""
    return stored.join(keys, keys.columns, "left_anti").unionByName(fresh)


def merge_sums(dfs: Sequence[DataFrame], *keys: str) -> DataFrame:
    """Merge partial aggregates by summing their non-key columns per key."""
    sums = totals(name for name in dfs[0].columns if name not in keys)
    return union_by_name(dfs).groupBy(*keys).agg(*sums)
