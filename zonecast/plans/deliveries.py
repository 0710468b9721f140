"""Ingest person files into a typed table, a quarantine table and a file ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import InputError
from zonecast.operators.joins import skew_join
from zonecast.session import run_concurrently
from zonecast.sources import files, person_files
from zonecast.sources.parquet import write_table

PERSON_STORE = "delivered_persons"


class PersonStore:
    """Person, quarantine and ledger tables, each with one `load=<number>` partition per load.

    The ledger is written last and commits the load. A partial load is therefore invisible to
    readers and is overwritten by the next one. Files already in the ledger are skipped.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def load(self, raw_lines: DataFrame) -> None:
        """Ingest the files in `raw_lines` that have not been loaded yet."""
        load_id = self.finished_loads()
        if load_id:
            raw_lines = skew_join(raw_lines, self.ledger(), "file_id", "left_anti")
        staging_path = files.child(self.folder, "latest_lines")
        parsed_lines = write_table(person_files.parse_lines(raw_lines), staging_path)
        if load_id and parsed_lines.isEmpty():
            return
        run_concurrently(
            self.spark,
            lambda: self._write(
                "persons", load_id, person_files.loaded_persons(parsed_lines)
            ),
            lambda: self._write(
                "quarantine", load_id, person_files.get_rejected_lines(parsed_lines)
            ),
        )
        self._write("ledger", load_id, person_files.file_ledger(parsed_lines))

    def persons(self) -> DataFrame:
        """Return all valid, typed records with their source file and line number."""
        return self._read("persons")

    def quarantine(self) -> DataFrame:
        """Return all rejected lines with their rejection reason."""
        return self._read("quarantine")

    def ledger(self) -> DataFrame:
        """Return one row per ingested file with its load results."""
        return self._read("ledger")

    def finished_loads(self) -> int:
        """Return the number of committed loads."""
        names = files.entries(self.spark, files.child(self.folder, "ledger"))
        partition_count = sum(name.startswith("load=") for name in names)
        if partition_count and not files.is_complete(
            self.spark, self._path("ledger", partition_count - 1)
        ):
            return partition_count - 1
        return partition_count

    def _path(self, table: str, load_id: int) -> str:
        return files.child(self.folder, table, f"load={load_id}")

    def _write(self, table: str, load_id: int, df: DataFrame) -> None:
        write_table(df, self._path(table, load_id))

    def _read(self, table: str) -> DataFrame:
        if not (committed_loads := self.finished_loads()):
            raise InputError(f"no person files have been loaded into {self.folder}")
        df = self.spark.read.parquet(files.child(self.folder, table))
        return df.filter(F.col("load") < committed_loads).drop("load")
