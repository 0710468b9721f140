"""Read and write Parquet tables, either in full or one partition at a time."""

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonecast.sources.files import child, is_complete
from zonecast.sources.publication import replacing

_PARTITION_COLUMN = "part"
# Some clusters turn the `_SUCCESS` marker off, but restarts rely on it.
_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_table(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write or overwrite a table and read it back. `codec` defaults to the session's setting."""
    df.write.mode("overwrite").option(_MARK_SUCCESS_KEY, True).parquet(
        path, compression=codec
    )
    return read_with_schema_of(df, path)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish a table via staging and read it back. A failure leaves the previous one intact."""
    with replacing(df.sparkSession, path) as staging_path:
        write_table(df, staging_path)
    return read_with_schema_of(df, path)


def read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    """Read the table at `path` using the schema of `df`, which it is assumed to match."""
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_if_missing(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at `path`, building and writing it unless an earlier run completed it."""
    return (
        spark.read.parquet(path)
        if is_complete(spark, path)
        else write_table(build(), path)
    )


def write_partitioned(df: DataFrame, path: str, by: str) -> DataFrame:
    """Publish a table partitioned by the string column `by`, and read it back."""
    with replacing(df.sparkSession, path) as staging_path:
        writer = df.withColumn(_PARTITION_COLUMN, _label(F.col(by))).write.partitionBy(
            _PARTITION_COLUMN
        )
        writer.option("partitionOverwriteMode", "static").parquet(staging_path)
    return read_partitioned(df.sparkSession, path, schema=df.schema)


def partition_path(path: str, partition: str) -> str:
    """Return a partition's path. Writing there overwrites it, even with an empty DataFrame."""
    prefix = re.sub("[^A-Za-z0-9]", "_", partition)[:40]
    return child(
        path,
        f"{_PARTITION_COLUMN}={prefix}_{hashlib.sha256(partition.encode()).hexdigest()[:16]}",
    )


def read_partitioned(
    spark: SparkSession,
    path: str,
    partition: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table written by `write_partitioned`, pruning to `partition` if given."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if partition is not None:
        df = df.filter(F.col(_PARTITION_COLUMN) == _label(F.lit(partition)))
    return df.drop(_PARTITION_COLUMN)


def _label(value: Column) -> Column:
    """Build a path-safe partition value. The hash suffix prevents file system name collisions."""
    prefix = F.substring(F.regexp_replace(value, "[^A-Za-z0-9]", "_"), 1, 40)
    return F.concat_ws("_", prefix, F.substring(F.sha2(value, 256), 1, 16))
