"""Helpers for processing micro-batches with exactly-once semantics."""

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.basics import column
from zonecast.session import with_defaults
from zonecast.sources.files import child
from zonecast.sources.snapshots import BatchStep, SnapshotStore

# Streams keep state for every household or zone pair, which is too much for the JVM heap.
ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def batch_stamp() -> Column:
    """Return the micro-batch timestamp, which is unique per batch and stable across replays."""
    return F.current_timestamp()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each `key`. Requires the "update" output mode.

    Unlike streaming `dropDuplicates`, an aggregation combines duplicates before the shuffle, so
    a hot key does not overload a single task.
    """
    first_values = [
        F.first(column(name)).alias(name) for name in stream_df.columns if name != key
    ]
    return (
        stream_df.withColumn("_arrived", batch_stamp())
        .groupBy(key)
        .agg(
            *first_values,
            F.min("_arrived").alias("_first"),
            F.max("_arrived").alias("_last")
        )
        .filter(F.col("_first") == F.col("_last"))
        .select(*map(column, stream_df.columns))
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `process_batch`, which must be idempotent.

    With a trigger `interval`, such as "1 minute", the query runs until stopped. Without one,
    it processes all available data and terminates. State is kept in RocksDB unless the session
    configures its own state store.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", child(out_dir, "checkpoint"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # A streaming query copies the session config when it starts.
    with _QUERY_START_LOCK, with_defaults(
        stream_df.sparkSession, ROCKSDB_STATE_OPTIONS
    ):
        return writer.start()


def start_snapshot_stream(
    store: SnapshotStore,
    stream_df: DataFrame,
    step: BatchStep,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that commits one snapshot per batch using `step(batch_df, previous, draft)`."""

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = store.latest()
        if previous.notes.get("batch_id", -1) >= batch_id:
            # A replayed batch is already committed, but must be read to restore the query state.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.draft(previous, batch_id=batch_id) as draft:
            step(batch_df, previous, draft)

    return for_each_batch(stream_df, commit_batch, store.folder, interval, output_mode)
