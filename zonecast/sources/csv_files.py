"""Read and write CSV files with a header row."""

import csv
import io
import json
import posixpath
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import InputError
from zonecast.functions.basics import column, nan_to_null, quoted
from zonecast.sources import csv_records, files
from zonecast.sources.compressed import decompress_large_files
from zonecast.sources.conversion import locate_columns
from zonecast.sources.peeking import MAX_DRIVER_FILES, csv_header, parse_header, peek
from zonecast.sources.publication import replacing
from zonecast.sources.schemas import to_ddl

_DIALECT_OPTIONS = {"escape": '"'}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Gzip is not splittable, so keep part files small. Higher levels cost far more than they save.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 250_000,
}
_SPECIAL_VALUE_OPTIONS = {"nanValue": "NA", "positiveInf": "inf", "negativeInf": "-inf"}
# Spark's reader rejects `17.0` as an integer. Any int fits a double exactly; bigint ids need strings.
_READ_TYPES = {"int": "double", "bigint": "string", "boolean": "string"}
_MAX_INLINE_CHECKS = 3
# Candidate types for schema inference, narrowest first, and the patterns that match their values.
_INFERRED_TYPES = ("bigint", "decimal(38,0)", "double", "string")
_INTEGER_PATTERN = r"\A[+-]?[0-9]++(\.0)?\z"
_NUMBER_PATTERN = (
    r"\A([+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?|-?inf|[+-]?Infinity)\z"
)

Header = tuple[str, ...]


def publish_csv(
    df: DataFrame, path: str, one_file: bool = False, compressed: bool = False
) -> DataFrame:
    """Stage a table with `store_csv`, publish it to `path` and read it back.

    Existing data at `path` is replaced only after the write completes, so a failure leaves it intact.
    """
    with replacing(df.sparkSession, path) as staging_path:
        store_csv(df, staging_path, one_file, compressed)
    return read_written_csv(df.sparkSession, path, dict(df.dtypes))


def store_csv(
    df: DataFrame, path: str, one_file: bool = False, compressed: bool = False
) -> None:
    """Write CSV with headers to a new directory, or to a single uncompressed file if `one_file`.

    Part files are gzipped if `compressed`. Nulls become empty fields; ids, doubles and infinities
    round-trip exactly. The sort order of `df` is preserved, with part files ordered by name. Even
    for a single file, executors sort and format the rows. Only the final concatenation is serial,
    which is acceptable for zone-level tables.
    """
    spark = df.sparkSession
    writer = df.write.options(**_DIALECT_OPTIONS, **_NO_TRIM_OPTIONS)
    if not one_file:
        writer.options(**(_GZIP_OPTIONS if compressed else {})).csv(path, header=True)
        return
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    temp_dir = files.child(posixpath.dirname(path), f"_parts-{uuid.uuid4().hex}")
    try:
        writer.csv(temp_dir, compression="none")
        names = [
            name for name in files.entries(spark, temp_dir) if name.startswith("part-")
        ]
        parts = [
            files.child(temp_dir, name) for name in sorted(names, key=_natural_sort_key)
        ]
        files.concatenate(spark, path, header.getvalue(), parts)
    finally:
        files.delete_scratch(spark, temp_dir)


def read_written_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read `store_csv` output that has exactly these columns, about twice as fast as `CsvFiles`.

    Part files with string columns are not split: each is read by one task, just as it was written.
    """
    multiline = "string" in columns.values() or _is_multiline_header(columns)
    if multiline and files.is_file(spark, path):
        return CsvFiles(spark, path).read(columns, multiline=True, exact_text=True)
    options = {"mode": "FAILFAST", "enforceSchema": False, "header": True}
    escaped_paths = files.escape_globs([path])
    return spark.read.csv(
        escaped_paths,
        to_ddl(columns),
        multiLine=multiline,
        **options,
        **_DIALECT_OPTIONS,
    )


class CsvFiles:
    """Reader for a table stored across CSV files or directories.

    Spark applies a schema by position, but files from other tools can have any column order, so
    headers are read first. Integers may end in `.0`. Empty fields, `NA` and `NaN` are read as null;
    any other value that is invalid for its type fails the job. Paths are literal, not globs.
    Quoted column names may span multiple lines, as in spreadsheet exports.
    """

    def __init__(self, spark: SparkSession, *paths: str) -> None:
        if missing := [path for path in paths if not files.exists(spark, path)]:
            raise InputError(f"missing input files: {missing}")
        if incomplete := [
            path for path in paths if files.is_partially_written(spark, path)
        ]:
            raise InputError(f"the job that writes {incomplete} has not finished")
        self._spark = spark
        self._layouts = _group_by_header(spark, paths)
        if not self._layouts:
            raise InputError(f"no CSV header found in {list(paths)}")

    @property
    def shared_columns(self) -> list[str]:
        """Column names common to all files, using the first file's casing and order."""
        lowercase_headers = [
            {name.lower() for name in header} for header in self._layouts
        ]
        first_header = next(iter(self._layouts))
        return [
            name
            for name in first_header
            if name and all(name.lower() in names for names in lowercase_headers)
        ]

    def may_hold_text(self, schema: Mapping[str, str]) -> bool:
        """Return whether any file has a column that `schema` omits or declares as a string."""
        non_string_cols = {
            name.lower() for name, dtype in schema.items() if dtype != "string"
        }
        return any(
            name.lower() not in non_string_cols
            for header in self._layouts
            for name in header
        )

    def infer_types(self, names: Sequence[str]) -> dict[str, str]:
        """Infer the narrowest type for each named column in a single full scan.

        Empty fields match any type. Integers keep full precision, widening to decimal beyond 64
        bits and to string beyond 38 digits. Any non-numeric value makes the column a string.
        """
        if not names:
            return {}
        raw_df = self.read(
            dict.fromkeys(names, "string"), multiline=True, exact_text=True
        )
        max_ranks = raw_df.agg(
            *(F.max(_narrowest_type_index(column(name))) for name in names)
        ).first()
        return {
            name: _INFERRED_TYPES[rank or 0] for name, rank in zip(names, max_ranks)
        }

    def read(
        self,
        columns: Mapping[str, str],
        multiline: bool = False,
        where: Mapping[str, int] | None = None,
        exact_text: bool = False,
        optional: Collection[str] = (),
    ) -> DataFrame:
        """Read `columns` with the given types, matching each file's header case-insensitively.

        `multiline` allows line breaks in quoted fields, at the cost of an extra scan to find them;
        files are read in parallel either way. `where` specifies equality filters, which are pushed
        down to the scan and applied before type conversion. `exact_text` preserves a literal `NA`
        in string columns. `optional` columns are null for files that do not contain them.
        """
        dfs = []
        for header, paths in self._layouts.items():
            available = {name.lower() for name in header}
            null_cols = {
                n: F.lit(None).cast(columns[n])
                for n in optional
                if n.lower() not in available
            }
            present_cols = {
                name: dtype for name, dtype in columns.items() if name not in null_cols
            }
            positions = locate_columns(header, present_cols, paths[0])
            raw_df = self._fields(
                header, positions, present_cols, multiline, "" if exact_text else "NA"
            )
            for name, value in (where or {}).items():
                raw_df = raw_df.filter(column(name) == value)
            typed_df = _cast_fields(raw_df, present_cols)
            if null_cols:
                typed_df = typed_df.withColumns(null_cols).select(*map(column, columns))
            dfs.append(typed_df)
        return reduce(DataFrame.unionByName, dfs)

    def read_leading(self, columns: Mapping[str, str]) -> DataFrame:
        """Read the leading columns by position as `columns`, ignoring header names and extras."""
        dfs = []
        for header, paths in self._layouts.items():
            if len(header) < len(columns):
                raise InputError(f"{paths[0]} has fewer than {len(columns)} columns")
            multiline = len(header) > len(columns) or "string" in columns.values()
            raw_df = self._fields(header, range(len(columns)), columns, multiline, "NA")
            dfs.append(_cast_fields(raw_df, columns))
        return reduce(DataFrame.unionByName, dfs)

    @cached_property
    def _splittable(self) -> dict[Header, list[str]]:
        """File paths by header, with large compressed files replaced by decompressed copies."""
        all_paths = [path for paths in self._layouts.values() for path in paths]
        decompressed = decompress_large_files(self._spark, all_paths)
        return {
            header: [decompressed.get(p, p) for p in paths]
            for header, paths in self._layouts.items()
        }

    @cached_property
    def _by_line_breaks(self) -> dict[Header, tuple[list[str], DataFrame | None]]:
        """Map each header to (paths with one record per line, records from multiline files)."""
        all_paths = [path for paths in self._splittable.values() for path in paths]
        all_multiline = set(csv_records.find_multiline_files(self._spark, all_paths))
        by_header = {}
        for header, paths in self._splittable.items():
            multiline_paths = [path for path in paths if path in all_multiline]
            records_df = (
                csv_records.read_multiline_records(self._spark, multiline_paths)
                if multiline_paths
                else None
            )
            by_header[header] = [
                path for path in paths if path not in all_multiline
            ], records_df
        return by_header

    def _fields(
        self,
        header: Header,
        positions: Iterable[int],
        columns: Mapping[str, str],
        multiline: bool,
        null_value: str,
    ) -> DataFrame:
        dtypes = dict(zip(positions, columns.values(), strict=True))
        read_types = {i: _READ_TYPES.get(dtype, dtype) for i, dtype in dtypes.items()}
        names = list(map(quoted, header))
        if len({name.lower() for name in header if name}) < len(header):
            names = [f"field{i}" for i in range(len(header))]
        schema = ", ".join(
            f"{name} {read_types.get(i, 'string')}" for i, name in enumerate(names)
        )
        options = {
            **_DIALECT_OPTIONS,
            **_SPECIAL_VALUE_OPTIONS,
            "mode": "FAILFAST",
            "nullValue": null_value,
        }
        paths, records_df = self._splittable[header], None
        if multiline or _is_multiline_header(header):
            paths, records_df = self._by_line_breaks[header]
        escaped_paths = files.escape_globs(paths)
        dfs = (
            [self._spark.read.csv(escaped_paths, schema, header=True, **options)]
            if paths
            else []
        )
        if records_df is not None:
            dfs.append(
                records_df.select(
                    F.inline(F.array(F.from_csv("text", schema, options)))
                )
            )
        return (
            reduce(DataFrame.union, dfs)
            .select([names[i] for i in dtypes])
            .toDF(*columns)
        )


def _natural_sort_key(name: str) -> list[int]:
    return [int(digits) for digits in re.findall("[0-9]+", name)]


def _narrowest_type_index(text: Column) -> Column:
    """Return the index of the first type in `_INFERRED_TYPES` that fits a field, or null if empty."""
    integer_rank = (
        F.when(_strip_decimal_suffix(text).try_cast(_INFERRED_TYPES[0]).isNotNull(), 0)
        .when(text.try_cast(_INFERRED_TYPES[1]).isNotNull(), 1)
        .otherwise(3)
    )
    return (
        F.when(text.rlike(_INTEGER_PATTERN), integer_rank)
        .when(text.rlike(_NUMBER_PATTERN), 2)
        .when(text != "", 3)
    )


def _cast_fields(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cast raw CSV fields to their declared types.

    For wide files, integer columns are packed into an array and cast in a loop. Inlining the check
    for each column would make the generated method too large for the JVM to compile.
    """
    casts = {
        name: nan_to_null(name) for name, dtype in columns.items() if dtype == "double"
    }
    for name in (name for name, dtype in columns.items() if dtype == "boolean"):
        casts[name] = F.when(column(name) != "NA", column(name).cast("boolean"))
    for dtype, convert in (("int", _exact_int), ("bigint", _exact_bigint)):
        names = [name for name in columns if columns[name] == dtype]
        if len(names) <= _MAX_INLINE_CHECKS:
            casts.update({name: convert(column(name), F.lit(name)) for name in names})
        else:
            values = F.zip_with(F.array(*map(column, names)), F.lit(names), convert)
            df = df.withColumn(f"_{dtype}s", values)
            casts.update({name: F.get(f"_{dtype}s", i) for i, name in enumerate(names)})
    return df.withColumns(casts).select(*map(column, columns))


def _exact_int(number: Column, name: Column) -> Column:
    integer = number.try_cast("int")
    return F.when(integer.eqNullSafe(nan_to_null(number)), integer).otherwise(
        _raise_cast_error(number, name)
    )


def _exact_bigint(text: Column, name: Column) -> Column:
    integer = _strip_decimal_suffix(text).try_cast("bigint")
    return F.when(text != "NA", F.coalesce(integer, _raise_cast_error(text, name)))


def _strip_decimal_suffix(text: Column) -> Column:
    return F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)


def _raise_cast_error(value: Column, name: Column) -> Column:
    return F.raise_error(
        F.format_string("%s holds a value that does not fit: %s", name, value)
    )


def _is_multiline_header(header: Iterable[str]) -> bool:
    return any("\n" in name for name in header)


def _group_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[Header, list[str]]:
    """Group files by header. Part files from one Spark job share a header, so only one is opened."""
    file_groups = files.group_by_write_job(
        spark.read.text(files.escape_globs(paths)).inputFiles()
    )
    headers = _read_headers(spark, [group[0] for group in file_groups])
    by_header = defaultdict(list)
    for group, header in zip(file_groups, headers):
        if header:
            by_header[tuple(header)] += group
    return dict(by_header)


def _read_headers(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Read each file's header, using executors for many files and falling back to the driver."""

    def read_on_driver(path: str) -> list[str]:
        with files.opened_lines(spark, path) as lines:
            try:
                return parse_header(lines)
            except csv.Error as error:
                raise InputError(
                    f"the header of {path} does not end: {error}"
                ) from error

    json_headers = (
        peek(spark, paths, csv_header)
        if len(paths) > MAX_DRIVER_FILES
        else [None] * len(paths)
    )
    return [
        json.loads(header) if header else read_on_driver(path)
        for path, header in zip(paths, json_headers)
    ]
