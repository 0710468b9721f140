"""Inspect large numbers of files on the executors, reading only their headers or footers."""

import csv
import hashlib
import io
import json
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import dropwhile
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many files, opening them from the driver is cheaper than starting Python workers.
MAX_DRIVER_FILES = 16

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

FileInspector = Callable[[FileSystem, str], str]


def peek(
    spark: SparkSession, paths: Sequence[str], inspector: FileInspector
) -> list[str | None]:
    """Apply `inspector` to each file, returning None for files that need Spark's own readers."""

    def try_inspect(path: str) -> str | None:
        try:
            return inspector(*FileSystem.from_uri(quote(path, safe=":/@")))
        except (pa.ArrowException, OSError, UnicodeDecodeError, csv.Error):
            return None

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(map(try_inspect, batch["path"].to_pylist()), pa.string())
            yield batch.append_column("found", results)

    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    results_by_path = dict(
        paths_df.mapInArrow(inspect_batches, "path string, found string").collect()
    )
    return [results_by_path[path] for path in paths]


def csv_header(system: FileSystem, path: str) -> str:
    """Return the column names of a plain or compressed CSV file as a JSON list."""
    with io.TextIOWrapper(system.open_input_stream(path), "utf-8") as lines:
        return json.dumps(parse_header(line.rstrip("\n") for line in lines))


def parse_header(lines: Iterable[str]) -> list[str]:
    """Return the fields of the first non-blank record, if any. Quoted fields may span lines."""
    cleaned_lines = (line.removeprefix(_BYTE_ORDER_MARK) + "\n" for line in lines)
    return next(csv.reader(dropwhile(str.isspace, cleaned_lines)), [])


def schema_digest(system: FileSystem, path: str) -> str:
    """Hash a Parquet file's column names and types, ignoring column order."""
    schema = pq.read_metadata(path, filesystem=system).schema
    fields = sorted(
        (leaf.path, leaf.physical_type, str(leaf.logical_type)) for leaf in schema
    )
    return hashlib.sha256(repr(fields).encode()).hexdigest()
