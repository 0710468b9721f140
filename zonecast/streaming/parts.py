"""Streaming ingestion of Parquet part files whose schemas are not known in advance."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from zonecast.sources import files
from zonecast.sources.inputs import to_stream_path
from zonecast.sources.intake import IngestionTable
from zonecast.streaming.batches import for_each_batch

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_parts(
    path: str, table: IngestionTable, files_per_batch: int, interval: str | None = None
) -> StreamingQuery:
    """Load each part file that arrives at `path` into the ingestion table exactly once.

    Spark's file source applies one schema to all files, so only file paths are streamed, at
    most `files_per_batch` at a time. The files are then read with batch scans, which split large
    files across tasks without a shuffle. Files must appear atomically, e.g. through a rename.
    """
    spark = table.spark
    source_dir = posixpath.dirname(path) if files.is_file(spark, path) else path
    reader = spark.readStream.schema(_FILE_LISTING_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    paths_df = reader.load(to_stream_path(spark, path), "binaryFile").select("path")

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # If any file name contains a glob character, the file source lists the other files twice.
        table.load(
            sorted({row.path for row in batch_df.collect()}), batch_id, source_dir
        )

    return for_each_batch(paths_df, load_batch, table.folder, interval)
