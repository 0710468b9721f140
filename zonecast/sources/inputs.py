"""Locate and read the Parquet and CSV tables in the input directory."""

import posixpath
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from zonecast.errors import InputError, SettingsError
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources import files
from zonecast.sources.csv_files import CsvFiles
from zonecast.sources.parquet_files import ParquetFiles
from zonecast.sources.schemas import SKIM_FILES, TABLE_SCHEMAS, to_ddl, declared_types
from zonecast.sources.tile_files import TileFiles, is_tiled

_CSV_EXTENSIONS = (".csv", ".csv.gz")

StoredTable = CsvFiles | ParquetFiles | TileFiles


class InputFolder:
    """Reads input tables with their declared schemas and rejects those with missing columns.

    A table is the file or directory `<table>.parquet`, `<table>.csv` or `<table>.csv.gz`,
    unless the `files` setting overrides its path. Only the requested columns have to exist.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._locations = settings.files
        self._retyped = settings.retyped
        self._opened: dict[str, StoredTable] = {}
        if unknown := sorted(self._locations.keys() - {*TABLE_SCHEMAS, *SKIM_FILES}):
            raise SettingsError(f"files are given for unknown tables: {unknown}")

    def find(self, table: str) -> str | None:
        """Return a table's path, or None if it does not exist."""
        if table in self._locations:
            names = [self._locations[table]]
        elif table in SKIM_FILES:
            return None
        else:
            names = [table + extension for extension in (".parquet", *_CSV_EXTENSIONS)]
        paths = (files.resolve_path(self.folder, name) for name in names)
        return next((path for path in paths if files.exists(self.spark, path)), None)

    def path(self, table: str) -> str:
        """Return a required table's path, raising `InputError` if it does not exist."""
        if path := self.find(table):
            return path
        raise InputError(
            f"no input {self._locations.get(table, table)!r} in {self.folder}"
        )

    def paths(self, *tables: str) -> list[str]:
        """Return the paths of the given tables, skipping any that do not exist."""
        return [path for path in map(self.find, tables) if path]

    def open(self, table: str) -> StoredTable:
        """Return a table's reader, cached so that file headers or footers are read only once."""
        if table not in self._opened:
            self._opened[table] = open_table(self.spark, self.path(table))
        return self._opened[table]

    def read(
        self, table: str, *columns: str, optional: Collection[str] = (), **where: int
    ) -> DataFrame:
        """Read `columns` (default: all declared), casting each file to the declared schema.

        `optional` columns are null for files that do not contain them. `where` specifies equality
        filters, which are pushed down to the scan for both Parquet and CSV.
        """
        types = self._retyped(declared_types(table, columns))
        source = self.open(table)
        if isinstance(source, TileFiles):
            raise InputError(f"only a matrix can be stored as tiles, not {table}")
        if isinstance(source, ParquetFiles):
            return source.read(types, where, optional)
        multiline = source.may_hold_text(self._retyped(TABLE_SCHEMAS[table]) | types)
        return source.read(types, multiline, where, optional=optional)

    def zone_values(self, table: str, value_col: str) -> DataFrame:
        """Read a zone table's zone id and primary value as `taz` and `value_col`.

        For CSV files these are the first two columns, regardless of their header names.
        """
        leading_cols = self._retyped(dict(list(TABLE_SCHEMAS[table].items())[:2]))
        if isinstance(source := self.open(table), CsvFiles):
            return source.read_leading(leading_cols).toDF("taz", value_col)
        return self.read(table, *leading_cols).toDF("taz", value_col)

    def land_area(self) -> DataFrame:
        """Read each zone's land area from the `land_area` table, falling back to `zones`."""
        if "land_area" in self._locations or self.find("land_area"):
            return self.zone_values("land_area", "land_area")
        return self.read("zones", "id", "land_area").toDF("taz", "land_area")

    def stream(self, table: str, *columns: str, files_per_batch: int) -> DataFrame:
        """Read a Parquet table as a file stream with its declared schema.

        The files must already use the declared types. Otherwise, load them through an
        `IngestionTable` first.
        """
        path = self.path(table)
        pattern = to_stream_path(self.spark, path)
        types = self._retyped(declared_types(table, columns))
        names = [
            n for n in files.entries(self.spark, path) if not n.startswith((".", "_"))
        ]
        if wildcard_names := [
            name for name in names if files.escape_glob(name) != name
        ]:
            # Glob characters in a name make the file source read other files in its batch twice.
            raise InputError(
                f"a stream cannot take the wildcard in the name of {wildcard_names[0]!r}"
            )
        if names:
            # An explicit schema reads missing columns as null, so validate the existing files first.
            self.read(table, *columns)
        reader = self.spark.readStream.schema(to_ddl(types))
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a Parquet path as a directory or glob, since file streams reject plain file paths."""
    if is_csv(path):
        raise InputError(f"only Parquet tables can be read as a stream: {path}")
    folder, name = posixpath.split(path)
    return files.child(folder, "{" + name + "}") if files.is_file(spark, path) else path


def is_csv(path: str) -> bool:
    """Return whether `path` has a CSV extension."""
    return path.lower().rstrip("/").endswith(_CSV_EXTENSIONS)


def open_table(spark: SparkSession, path: str) -> StoredTable:
    """Create a reader for `path`, inferring the format from its name."""
    if is_tiled(path):
        return TileFiles(spark, path)
    return CsvFiles(spark, path) if is_csv(path) else ParquetFiles(spark, path)
