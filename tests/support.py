"""Helpers for building small inputs and for comparing results."""

import csv
import io
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from zonecast.sources.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_data_dir(name: str) -> str:
    """Return the path of a prepared input dataset under `TEST_DATA_DIR`."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(columns: Mapping[str, str], rows: Sequence[Sequence]) -> pa.Table:
    """Build a typed Arrow table from rows, padding short rows with nulls."""
    padded_rows = [(*row, *[None] * len(columns)) for row in rows]
    return pa.table(
        {
            name: pa.array([row[i] for row in padded_rows], ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(columns.items())
        }
    )


def frame(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a schema string such as "taz bigint, emp int"."""
    columns = dict(field.split() for field in schema.split(","))
    return spark.createDataFrame(make_arrow_table(columns, rows))


def write_inputs(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write rows, in schema column order, as Parquet inputs; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        if name != "land_area":
            pq.write_table(
                make_arrow_table(columns, tables.get(name, [])),
                folder / f"{name}.parquet",
            )
    return str(folder)


def list_csv_files(path: Path) -> list[Path]:
    """List the files of a CSV output: either the single file or its sorted part files."""
    return [path] if path.is_file() else sorted(path.glob("part-*"))


def read_csv_rows(path: Path) -> list[dict[str, str]]:
    """Read the records of a CSV output in order, using the standard library CSV reader."""
    buffers = (
        io.StringIO(part.read_bytes().decode(), newline="")
        for part in list_csv_files(path)
    )
    return [row for buffer in buffers for row in csv.DictReader(buffer)]


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would otherwise assume there are no NaN values.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(folder).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only `columns`."""
    table = _to_arrow(result)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = _sort_table(_to_arrow(actual))
    expected = _sort_table(_to_arrow(expected))
    assert _columns(actual) == _columns(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif name == "vehicles":
            # Implementations of `exp` differ in the last bit, so allow one ULP.
            # Below 2**52 this still requires exactly equal counts.
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), "nulls of vehicles differ"
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            assert (
                abs(actual_col - expected_col) <= np.spacing(expected_col.astype(float))
            ).all(), "vehicles differ"
        else:
            assert actual_col.equals(expected_col), f"values of {name} differ"


def run_concurrently(
    cases: Mapping[str, Callable[[], object]],
) -> Callable[[str], object]:
    """Run named cases in a thread pool, since on small tables they spend most of the time waiting.

    Returns a function that takes a case name and returns its result or re-raises its exception.
    """
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(case) for name, case in cases.items()}
    return lambda name: futures[name].result()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session options, restoring them on exit."""
    original_options = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_cols = [
        column.cast(pa.float32(), safe=False)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {f"key{i}": column for i, column in enumerate(non_float_cols + float_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
