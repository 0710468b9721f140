"""A typed table that ingests Parquet files of varying schemas, with a per-file ingestion ledger."""

import posixpath
import uuid
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import InputError, SettingsError
from zonecast.functions.basics import nan_to_null
from zonecast.operators.relational import (
    create_empty_df,
    create_literal_df,
    union_by_name,
)
from zonecast.session import run_concurrently
from zonecast.sources import files
from zonecast.sources.conversion import first_cast_error, with_types
from zonecast.sources.documents import read_manifest, write_document
from zonecast.sources.files import child
from zonecast.sources.parquet_files import (
    group_parts_by_schema,
    damaged_parts,
    open_parts,
)
from zonecast.sources.schemas import to_ddl

ROWS, LEDGER = "rows.parquet", "ledger.parquet"
LEDGER_COLUMNS = {
    "part": "string",
    "loaded_rows": "bigint",
    "fault": "string",
    "batch": "bigint",
}

_START = -1
_UNREADABLE = "FAILED_READ_FILE"
_DAMAGED = "the part has pages that cannot be decoded"


class LedgerEntry(NamedTuple):
    """The ingestion result for a part file: its loaded row count, or why it was rejected."""

    part: str
    loaded_rows: int = 0
    fault: str | None = None


class IngestionTable:
    """A table and its ingestion ledger, stored in one folder. Supports one writer at a time.

    Every data file has the declared `columns`, with NaN replaced by null, and is published by an
    atomic rename, so streaming queries can read `table_path`. Each part file is loaded in full or
    not at all. A file is rejected if it is not valid Parquet, has corrupt pages, is missing a
    column that is not `optional`, or contains a value that cannot be cast. Rejected files are left
    in place and the ledger records the reason. To retry one, redeliver it under a new name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        optional: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.table_path = child(folder, ROWS)
        self._columns = dict(columns)
        self._optional = optional
        self.load([], _START, folder)

    def table(self) -> DataFrame:
        """Return all rows loaded so far, including duplicates."""
        return self.spark.read.schema(to_ddl(self._columns)).parquet(self.table_path)

    def ledger(self) -> DataFrame:
        """Return one row per processed part file, with the `LEDGER_COLUMNS` schema."""
        return self.spark.read.schema(to_ddl(LEDGER_COLUMNS)).parquet(
            child(self.folder, LEDGER)
        )

    def load(self, parts: Sequence[str], batch: int, source: str) -> None:
        """Idempotently ingest a numbered batch of part files located under `source`.

        The data and ledger are staged, a manifest records the staging folder, and only then are
        the files moved. A failure before the manifest is written leaves the table and ledger
        unchanged; after that point, a replay moves any remaining files.
        """
        spark = self.spark
        manifest_path = child(self.folder, "receipts", f"{batch}.json")
        batch_spec = {"parts": sorted(parts), "columns": self._columns}
        if manifest := read_manifest(spark, manifest_path):
            if changed := [
                key for key in batch_spec if batch_spec[key] != manifest[key]
            ]:
                raise SettingsError(
                    f"{self.folder} has taken in other {changed}; use a new folder"
                )
            self._reveal(child(self.folder, manifest["staging"]))
            return
        try:
            staging_dir = self._staged(parts, [], batch, source)
        except (Py4JJavaError, PySparkException) as error:
            # Corrupt files are rare, so only check for them after a scan fails.
            if _UNREADABLE not in str(error) or not (
                corrupt := self._damaged(parts, source)
            ):
                raise
            staging_dir = self._staged(
                sorted({*parts} - {*corrupt}), corrupt, batch, source
            )
        write_document(
            spark,
            manifest_path,
            {**batch_spec, "staging": posixpath.basename(staging_dir)},
        )
        self._reveal(staging_dir)
        files.delete_scratch(spark, staging_dir)

    def _damaged(self, parts: Sequence[str], source: str) -> list[str]:
        corrupt = []
        for paths in group_parts_by_schema(self.spark, [[part] for part in parts]):
            # Files without a readable footer get their ledger entry during staging.
            with suppress(InputError):
                corrupt += damaged_parts(self.spark, paths, self._columns, source)
        return corrupt

    def _staged(
        self, parts: Sequence[str], corrupt: Sequence[str], batch: int, source: str
    ) -> str:
        """Stage the rows of `parts` and a ledger that also covers `corrupt`; return the folder."""
        spark = self.spark
        dfs = [create_empty_df(self.spark, self._columns)]
        entries = [LedgerEntry(part, fault=_DAMAGED) for part in corrupt]
        for paths in group_parts_by_schema(spark, [[part] for part in parts]):
            try:
                valid_df, group_entries = self._sound_rows(
                    open_parts(spark, paths, source), paths
                )
            except InputError as error:
                entries += [LedgerEntry(path, fault=str(error)) for path in paths]
            else:
                dfs.append(valid_df)
                entries += group_entries
        cleaned_cols = {
            name: nan_to_null(name)
            for name, dtype in self._columns.items()
            if dtype == "double"
        }
        batch_df = union_by_name(dfs).withColumns(cleaned_cols)
        ledger_df = create_literal_df(
            spark, [(*entry, batch) for entry in entries], LEDGER_COLUMNS
        )
        staging_dir = child(self.folder, f"_staging-{uuid.uuid4().hex}")
        try:
            run_concurrently(
                spark,
                partial(batch_df.write.parquet, child(staging_dir, ROWS)),
                partial(
                    ledger_df.coalesce(1).write.parquet, child(staging_dir, LEDGER)
                ),
            )
        except BaseException:
            files.delete_scratch(spark, staging_dir)
            raise
        return staging_dir

    def _sound_rows(
        self, raw_df: DataFrame, paths: Sequence[str]
    ) -> tuple[DataFrame, list[LedgerEntry]]:
        """Return typed rows from the valid files of one schema group, and a ledger entry per file.

        Validation only scans columns whose stored type might fail to cast.
        """
        cast_columns = partial(
            with_types, types=self._columns, source="the part", optional=self._optional
        )
        typed_df = cast_columns(raw_df)
        uri_col = raw_df.metadataColumn("_metadata")["file_path"]
        aggs = F.count("*"), F.min(first_cast_error(raw_df, self._columns))
        stats = raw_df.groupBy(uri_col).agg(*aggs).collect()
        results = {
            files.identity(uri): (0 if error else count, error)
            for uri, count, error in stats
        }
        entries = [
            LedgerEntry(p, *results.get(files.identity(p, encoded=False), ()))
            for p in paths
        ]
        invalid_uris = [uri for uri, _, error in stats if error]
        return (
            cast_columns(raw_df.filter(~uri_col.isin(invalid_uris)))
            if invalid_uris
            else typed_df
        ), entries

    def _reveal(self, staging: str) -> None:
        """Publish staged files, moving the ledger last so it never reports unpublished rows."""
        for table in (ROWS, LEDGER):
            source_dir = child(staging, table)
            target_dir = child(self.folder, table)
            for name in files.entries(self.spark, source_dir):
                if name.startswith("part-"):
                    files.move(
                        self.spark, child(source_dir, name), child(target_dir, name)
                    )
