"""Parallel reader for CSV files with line breaks in quoted fields.

Spark reads a multiline file in a single task, because a task starting mid-file cannot know whether
it is inside quotes. This module first computes each split's final quote state for both possible
initial states. Chaining these summaries, one row per split, resolves the actual initial states.
Each split then assembles its own records, and only records that span splits are shuffled.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import InputError
from zonecast.sources import csv_lines, files
from zonecast.sources.scratch import materialize

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(csv_lines)

# A quote is only special at the start of a field, so `5" pipe` does not open a quoted field.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"[^,]*+|[^,"][^,]*+)?'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"

_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
    "spark.sql.execution.arrow.maxRecordsPerBatch",
    "spark.sql.execution.arrow.maxBytesPerBatch",
)
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def find_multiline_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the files that have a line ending inside quotes, using a single parallel scan."""
    lines_df = spark.read.text(files.escape_globs(paths)).filter(
        _has_unclosed_quote(F.col("value"))
    )
    uris = lines_df.select("_metadata.file_path").distinct().collect()
    multiline_uris = {files.identity(uri) for (uri,) in uris}
    return [
        path for path in paths if files.identity(path, encoded=False) in multiline_uris
    ]


def read_multiline_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read raw records into a `text` column, skipping headers. Records must end in LF or CRLF."""
    text = F.col("value")
    lines_df = _with_fixed_splits(spark).read.text(
        files.escape_globs(paths), lineSep="\n"
    )
    lines_df = lines_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        _has_unclosed_quote(text).alias("opens"),
        (
            ~text.contains('"')
            | F.concat(F.lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN)
        ).alias("stays"),
        text.alias("text"),
    )
    states = spark.sparkContext.broadcast(_resolve_split_states(lines_df))
    fragments_df = lines_df.mapInArrow(
        lambda batches: csv_lines.join_lines(batches, states.value), csv_lines.PIECES
    )
    fragments_df = materialize(fragments_df, spark)

    sorted_texts = F.sort_array(F.collect_list(F.struct("start", "text")))["text"]
    merged_df = (
        fragments_df.dropna()
        .groupBy("file", "seam")
        .agg(F.array_join(sorted_texts, "\n").alias("text"))
    )
    records_df = (
        fragments_df.filter(F.isnull("seam"))
        .select("text")
        .union(merged_df.select("text"))
    )
    trimmed_text = F.rtrim("text", F.lit("\r")).alias("text")
    return records_df.filter(F.col("text").rlike(r"\S")).select(trimmed_text)


def _has_unclosed_quote(line: Column) -> Column:
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)


def _resolve_split_states(lines_df: DataFrame) -> csv_lines.SplitStates:
    """Resolve quote states by chaining the split summaries in file order.

    The boundary id is incremented for each split in which a record ends.
    """
    transitions_df = lines_df.filter(F.col("opens") | ~F.col("stays")).drop("text")
    summaries = transitions_df.mapInArrow(
        csv_lines.summarise, csv_lines.SUMMARY
    ).collect()
    states = defaultdict(list)
    for file, start, ends_in_quotes, has_record_end in sorted(summaries):
        _, in_quotes, boundary_id = states[file][-1] if states[file] else (0, False, 0)
        states[file].append(
            (start, ends_in_quotes[in_quotes], boundary_id + has_record_end[in_quotes])
        )
    if unclosed := [file for file, file_states in states.items() if file_states[-1][1]]:
        raise InputError(f"a quoted field is never closed in {unclosed}")
    return dict(states)


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Create a session whose file splits are stable across scans, even if executors are added or lost."""
    session = spark.newSession()
    for key in _SIZE_CONFIG_KEYS:
        session.conf.set(key, spark.conf.get(key))
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    session.conf.set(_MIN_PARTITIONS_KEY, min_partitions)
    return session
