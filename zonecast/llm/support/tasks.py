"""Helpers for running Arrow and NumPy code inside Spark tasks, in blocks of bounded size."""

import functools
import io
import itertools
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import zonecast
from zonecast.sources.files import delete_at_exit, qualify_path, write_bytes
from zonecast.sources.scratch import new_scratch_path

BLOCK_BYTES = 1 << 18
# A worker holds several copies of each batch, so Spark's 64 MB default uses too much memory.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_library(spark)


@functools.cache
def _ship_library(spark: SparkSession) -> None:
    """Make zonecast importable on executors, regardless of where the application was started."""
    package_dir = Path(zonecast.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive, which Spark has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = qualify_path(spark, new_scratch_path(spark, "library") + ".zip")
    write_bytes(spark, path, buffer.getvalue())
    delete_at_exit(spark, path)
    spark.sparkContext.addPyFile(path)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields one list or array per column of `schema`."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns) and len(columns[0]):
                arrays = [
                    _to_arrow_array(values, f.type)
                    for values, f in zip(columns, arrow_schema)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `func` to blocks of whole rows, sized so that their `text` fits in the CPU cache."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for row_slice in iter_text_blocks(batch["text"]):
                yield func(batch[row_slice])

    return map_partitions(df, run, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from `func`, which takes Arrow arrays and returns one value per row."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        return _to_arrow_array(func(*columns), arrow_type)

    # Mark as nondeterministic, or Spark inlines the call into every filter and projection using it.
    return F.arrow_udf(run, return_type).asNondeterministic()


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a column into row slices whose texts start in the same block of `block_bytes`."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    block_starts = find_run_starts(
        (np.cumsum(lengths) - lengths) // block_bytes
    ).tolist()
    return map(slice, block_starts, [*block_starts[1:], len(texts)])


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int = 512
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` into blocks of about `target_rows`, never splitting a group."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = find_run_starts(batch[key].to_numpy())
        split_points = group_starts[
            find_run_starts(group_starts // target_rows)
        ].tolist()
        yield from (batch[start:end] for start, end in itertools.pairwise(split_points))
        remainder = batch[split_points[-1] :]
    if remainder is not None:
        yield remainder


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
