"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for each expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes, most of them reused across stages and batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

TUNING_DEFAULTS = {
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # AQE regenerates the plan description after every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
}


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session and apply tuning defaults to unset options.

    If `master` is omitted, it is determined by `spark-submit`.
    """
    builder = SparkSession.builder.appName("zonecast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_OPTIONS, **(options or {})}).getOrCreate()
    for key, value in TUNING_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def with_defaults(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `options` that are not already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes a task reads from a splittable file."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle.

    Results are returned in the order of `actions`. If any action fails, the first error is raised
    after all of them have finished.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
