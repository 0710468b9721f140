"""Snapshots of Parquet tables that are committed together atomically, once per batch.

Each batch writes its tables alongside the current ones and then writes a manifest. Readers use the
latest manifest, so an interrupted batch is never visible and can simply be retried. Snapshots
rotate through a fixed number of folders, which bounds storage use.

A table that is too large to rewrite for each batch is stored as a log instead. Each batch appends
a layer, and layers are compacted like carries in a binary counter: after n batches there are at
most log n layers, and each row has been rewritten at most log n times.
"""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from zonecast.errors import InputError
from zonecast.sources.documents import read_manifest, write_document
from zonecast.sources.files import child

RETAINED_SNAPSHOTS = 3

_MANIFEST_FILE = "receipt.json"


@dataclass
class Snapshot:
    """The state of the tables after one batch, with ingestion progress recorded in `notes`."""

    spark: SparkSession
    folder: str
    number: int
    notes: dict[str, Any]
    schemas: dict[str, Any] = field(default_factory=dict)
    logs: dict[str, dict[str, Any]] = field(default_factory=dict)

    def read(self, table: str) -> DataFrame:
        """Read a table from this snapshot."""
        schema = StructType.fromJson(self.schemas[table])
        return self.spark.read.schema(schema).parquet(child(self.folder, table))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table to this uncommitted snapshot and read it back."""
        df.write.mode("overwrite").parquet(child(self.folder, table))
        self.schemas[table] = df.schema.jsonValue()
        return self.read(table)

    def layers(self, log: str) -> list[DataFrame]:
        """Return a log's layers, newest first, or an empty list if nothing has been appended."""
        if log not in self.logs:
            return []
        batch_count = self.logs[log]["batches"]
        schema = StructType.fromJson(self.logs[log]["schema"])
        levels = [
            level
            for level in range(batch_count.bit_length())
            if batch_count >> level & 1
        ]
        reader = self.spark.read.schema(schema)
        return [
            reader.parquet(self._layer(log, batch_count, level)) for level in levels
        ]

    def append(
        self, log: str, df: DataFrame, compact: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append a batch to a log, applying `compact` to its union with the layers being merged."""
        batch_count = self.logs.get(log, {}).get("batches", 0) + 1
        level = (batch_count & -batch_count).bit_length() - 1
        layer = compact(reduce(DataFrame.unionByName, self.layers(log)[:level], df))
        layer.write.mode("overwrite").parquet(self._layer(log, batch_count, level))
        self.logs = {
            **self.logs,
            log: {"batches": batch_count, "schema": layer.schema.jsonValue()},
        }

    def _layer(self, log: str, batch_count: int, level: int) -> str:
        """Return a layer's path.

        Each level alternates between two folders so that earlier snapshots stay readable.
        """
        slot = batch_count >> (level + 1) & 1
        return child(posixpath.dirname(self.folder), log, f"level-{level}-{slot}")


# Takes a batch of rows and the previous snapshot, and writes the tables of the next one.
BatchStep = Callable[[DataFrame, Snapshot, Snapshot], None]


class SnapshotStore:
    """Manages the snapshots in one folder. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._slots = [
            child(folder, f"snapshot-{slot}") for slot in range(RETAINED_SNAPSHOTS)
        ]

    def latest(self) -> Snapshot | None:
        """Return the latest committed snapshot, if any."""
        manifests = {
            slot: read_manifest(self.spark, child(slot, _MANIFEST_FILE))
            for slot in self._slots
        }
        snapshots = [
            Snapshot(self.spark, slot, **manifest)
            for slot, manifest in manifests.items()
            if manifest
        ]
        return max(snapshots, key=lambda snapshot: snapshot.number, default=None)

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest committed snapshot."""
        if latest := self.latest():
            return latest.read(table)
        raise InputError(f"nothing is stored in {self.folder} yet")

    @contextmanager
    def draft(self, previous: Snapshot | None, **notes: Any) -> Iterator[Snapshot]:
        """Yield the snapshot following `previous`, and commit it if the block succeeds."""
        version = previous.number + 1 if previous else 0
        slot = self._slots[version % RETAINED_SNAPSHOTS]
        logs = previous.logs if previous else {}
        snapshot = Snapshot(self.spark, slot, version, notes, logs=logs)
        yield snapshot
        manifest = {
            name: getattr(snapshot, name)
            for name in ("number", "notes", "schemas", "logs")
        }
        write_document(self.spark, child(snapshot.folder, _MANIFEST_FILE), manifest)
