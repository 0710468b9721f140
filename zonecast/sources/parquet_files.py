"""Read Parquet tables whose part files were written by different tools and differ in schema."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import InputError
from zonecast.functions.basics import column
from zonecast.session import run_concurrently
from zonecast.sources import files
from zonecast.sources.conversion import is_numeric_type, with_types
from zonecast.sources.peeking import MAX_DRIVER_FILES, peek, schema_digest

_NO_FOOTER = "CANNOT_READ_FILE_FOOTER"


class ParquetFiles:
    """A Parquet file, or a folder of part files that may differ in column order, case or type.

    Spark reads a folder with a single schema and fails if, for example, a count is an integer in
    one file and a double in another. Files are therefore grouped by their footer schema, and each
    group is scanned separately. Grouping does not read or shuffle any rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        try:
            df = spark.read.parquet(*files.escape_globs([path]))
        except AnalysisException as error:
            raise InputError(
                f"no Parquet table at {path}: {error.getCondition()}"
            ) from error
        job_groups = files.group_by_write_job(df.inputFiles())
        schema_groups = (
            group_parts_by_schema(spark, job_groups)
            if len(job_groups) > 1
            else job_groups
        )
        if len(schema_groups) > 1:
            self._layouts = {
                paths[0]: open_parts(spark, paths, path) for paths in schema_groups
            }
        else:
            self._layouts = {path: df}

    def read(
        self,
        columns: Mapping[str, str],
        where: Mapping[str, int] | None = None,
        optional: Collection[str] = (),
    ) -> DataFrame:
        """Read all part files, casting columns with `with_types` and keeping duplicates.

        `where` maps columns to required values. These filters are pushed down to the scan of
        every file that stores the column as a numeric type.
        """
        dfs = []
        for source, df in self._layouts.items():
            numeric_cols = {
                name.lower() for name, dtype in df.dtypes if is_numeric_type(dtype)
            }
            predicates = {
                name: column(name) == value for name, value in (where or {}).items()
            }
            for name in [name for name in predicates if name.lower() in numeric_cols]:
                df = df.filter(predicates.pop(name))
            typed_df = with_types(df, columns, source, optional)
            dfs.append(reduce(DataFrame.where, predicates.values(), typed_df))
        return reduce(DataFrame.unionByName, dfs)


def open_parts(
    spark: SparkSession, paths: Sequence[str], folder: str | None = None
) -> DataFrame:
    """Scan files that share a schema, discovering partitions such as `peak=AM` under `folder`."""
    try:
        return _with_base_path(spark.read, folder).parquet(*files.escape_globs(paths))
    except Py4JJavaError as error:
        if _NO_FOOTER not in str(error):
            raise
        raise InputError(f"{paths[0]} is cut off or is no Parquet file") from error


def damaged_parts(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Collection[str],
    folder: str | None = None,
) -> list[str]:
    """Return the files for which decoding `columns` yields fewer rows than the footer reports.

    All `paths` must share a schema. A transient storage error can also truncate a scan, so suspect
    files are read again and only count as corrupt if the same number of rows is missing.
    """

    def count_rows_by_file(df: DataFrame, *extra_aggs: Column) -> dict[str, int]:
        uri_col = df.metadataColumn("_metadata")["file_path"]
        counts = df.groupBy(uri_col).agg(F.count("*"), *extra_aggs).collect()
        return {files.identity(row[0]): row[1] for row in counts}

    def count_missing_rows(candidates: Sequence[str]) -> dict[str, int]:
        footer_df = open_parts(spark, candidates, folder)
        reader = spark.read.schema(footer_df.schema).option("ignoreCorruptFiles", True)
        readable_df = _with_base_path(reader, folder).parquet(
            *files.escape_globs(candidates)
        )
        value_cols = [
            column(name)
            for name in readable_df.columns
            if name.lower() in selected_cols
        ]
        decoded = count_rows_by_file(
            readable_df, F.bit_xor(F.xxhash64(F.lit(0), *value_cols))
        )
        missing = {
            uri: n - decoded.get(uri, 0)
            for uri, n in count_rows_by_file(footer_df).items()
        }
        return {
            p: n
            for p in candidates
            if (n := missing.get(files.identity(p, encoded=False)))
        }

    selected_cols = {name.lower() for name in columns}
    first_pass = count_missing_rows(paths)
    second_pass = count_missing_rows(list(first_pass)) if first_pass else {}
    return [path for path, count in second_pass.items() if count == first_pass[path]]


def group_parts_by_schema(
    spark: SparkSession, groups: list[list[str]]
) -> list[list[str]]:
    """Merge groups of paths whose first files have the same columns and types.

    For many groups, executors first hash the footer schemas so that Spark reads only one footer
    per distinct hash. A group without a readable footer is not merged, and fails when opened.
    """
    if len(groups) > MAX_DRIVER_FILES:
        first_paths = [paths[0] for paths in groups]
        digests = peek(spark, first_paths, schema_digest)
        groups = _merge_groups(
            groups, [digest or path for digest, path in zip(digests, first_paths)]
        )

    def get_schema_key(path: str) -> tuple | str:
        try:
            return tuple(sorted(open_parts(spark, [path]).dtypes))
        except InputError:
            return path

    tasks = [partial(get_schema_key, paths[0]) for paths in groups]
    batches = (
        tasks[i : i + MAX_DRIVER_FILES] for i in range(0, len(tasks), MAX_DRIVER_FILES)
    )
    return _merge_groups(
        groups, [key for batch in batches for key in run_concurrently(spark, *batch)]
    )


def _with_base_path(reader: DataFrameReader, folder: str | None) -> DataFrameReader:
    return reader.option("basePath", folder) if folder else reader


def _merge_groups(groups: Sequence[list[str]], keys: Sequence) -> list[list[str]]:
    merged = defaultdict(list)
    for key, paths in zip(keys, groups, strict=True):
        merged[key] += paths
    return list(merged.values())
