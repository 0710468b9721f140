"""Scratch tables for multi-step operators, and helpers to join results back to documents."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.basics import column, total
from zonecast.llm.support.expressions import digest, coalesce_empty, temp_column_name
from zonecast.operators.joins import skew_join
from zonecast.session import with_defaults
from zonecast.sources.files import delete_at_exit, delete_scratch
from zonecast.sources.scratch import new_scratch_path

MAX_BROADCAST_BYTES = 16 << 20
# A step's shuffle files are never read once its output is materialized, so clean them up
# without waiting for garbage collection.
_DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Workspace:
    """Scratch tables in shared storage, which truncate lineage and survive executor loss.

    A table is kept until it is released or the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folders: dict[DataFrame, str] = {}

    def store(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Materialize `df` and read it back. Filters on `partition_cols` use partition pruning."""
        folder = new_scratch_path(self.spark, "scratch")
        with with_defaults(self.spark, _DROP_SHUFFLES):
            _parquet_writer(df).save(folder, partitionBy=list(partition_cols) or None)
        return self._own(self.spark.read.schema(df.schema).parquet(folder), folder)

    def store_sorted(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Materialize `df` bucketed and sorted by `key`. It should have one partition per bucket.

        Spark can sort-merge join two such tables on `key` without a shuffle. The catalog entry
        only supplies the bucketing metadata, and dropping it leaves the files in place.
        """
        folder = new_scratch_path(self.spark, "scratch")
        table_name = f"zonecast_{uuid.uuid4().hex}"
        writer = _parquet_writer(df).bucketBy(num_buckets, key).sortBy(key)
        with with_defaults(self.spark, _DROP_SHUFFLES):
            writer.saveAsTable(table_name, path=folder)
        table = self.spark.table(table_name)
        self.spark.sql(f"DROP TABLE {table_name}")
        return self._own(table, folder)

    def release(self, *tables: DataFrame) -> None:
        """Delete tables stored by this workspace. They must not be read afterwards."""
        for table in tables:
            delete_scratch(self.spark, self._folders.pop(table))

    def release_all(self) -> None:
        """Release all remaining tables."""
        self.release(*self._folders)

    def _own(self, table: DataFrame, folder: str) -> DataFrame:
        delete_at_exit(self.spark, folder)
        self._folders[table] = folder
        return table


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    options = {"compression": "zstd", "parquet.block.size": 32 << 20}
    return df.write.format("parquet").options(**options)


def is_broadcastable(stored_df: DataFrame, row_bytes: Column | int) -> bool:
    """Return whether a materialized table's estimated size is at most `MAX_BROADCAST_BYTES`."""
    return stored_df.agg(total(F.lit(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(stored_df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a small table. Larger ones get the same result by shuffle join."""
    return (
        F.broadcast(stored_df) if is_broadcastable(stored_df, row_bytes) else stored_df
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct `text`, with its `digest` and number of `copies`.

    Partial aggregation combines duplicates before the shuffle, so they do not cause skew.
    """
    by_digest = docs.groupBy(digest("text").alias("digest"))
    return by_digest.agg(
        F.first(coalesce_empty("text")).alias("text"), F.count("*").alias("copies")
    )


def fetch_texts(docs: DataFrame, digests_df: DataFrame) -> DataFrame:
    """Join the columns of `deduplicate_texts` to a materialized table with one row per `digest`."""
    texts = docs.select("text")
    if is_broadcastable(digests_df, 48):
        join_keys = F.broadcast(digests_df.select("digest"))
        texts = texts.join(join_keys, digest("text") == F.col("digest"), "left_semi")
    return deduplicate_texts(texts).join(digests_df, "digest")


def look_up(
    df: DataFrame, table: DataFrame, keys: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Left join `table`, adding the matching row as the struct `output_col` (null if unmatched).

    `keys` maps the join keys of `table` to expressions over `df`; any of them may be skewed.
    Column names in `df` never collide with those in `table`.
    """
    key_aliases = {key: temp_column_name() for key in keys}
    value_struct = F.struct(
        *(column(field) for field in table.columns if field not in keys)
    )
    return skew_join(
        df.withColumns({key_aliases[key]: value for key, value in keys.items()}).drop(
            output_col
        ),
        table.select(
            *(column(key).alias(key_aliases[key]) for key in keys),
            value_struct.alias(output_col),
        ),
        list(key_aliases.values()),
        "left",
    ).drop(*key_aliases.values())
