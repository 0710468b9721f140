"""Transactional publishing: either all outputs replace their previous versions or none do.

Outputs are first written to a staging folder inside the output folder. Once all are complete, the
commit moves the previous files to a backup folder and then renames the new ones into place, so old
and new versions are never mixed. If a rename fails, the commit is rolled back. The renames are
journaled first, so the next run can roll them back if the process is killed mid-commit.

Previous versions are never deleted. They stay in `_replaced`, by timestamp, until removed manually.
Only one application may write to a folder at a time. Where a rename is a copy, as on most object
stores, publishing costs an extra pass over the files.
"""

import posixpath
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from zonecast.sources import files
from zonecast.sources.documents import read_manifest, write_document

BACKUP_DIR = "_replaced"

_STAGING_PREFIX = "_staging-"
_JOURNAL_FILE = "_journal.json"
_rename_lock = threading.Lock()


class OutputTransaction:
    """A set of staged outputs that are committed to one folder together."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._label = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )
        self._staging = files.child(folder, _STAGING_PREFIX + self._label)
        self._staged: dict[str, str] = {}

    def stage(self, name: str) -> str:
        """Register an output and return its staging path.

        On commit, the output staged last is backed up first and published last.
        """
        unique_name = f"{uuid.uuid4().hex[:8]}-{posixpath.basename(name.rstrip('/'))}"
        return self._staged.setdefault(name, files.child(self._staging, unique_name))

    def path(self, name: str) -> str:
        """Return an output's staging path if it is staged, otherwise its final path."""
        return self._staged.get(name) or files.child(self._folder, name)

    def _commit(self) -> None:
        spark = self._spark
        backup_dir = files.child(self._folder, BACKUP_DIR, self._label)
        if unwritten := [
            name for name, path in self._staged.items() if not files.exists(spark, path)
        ]:
            raise FileNotFoundError(
                f"the outputs {unwritten} were staged but not written"
            )
        publish_moves = [
            (path, files.child(self._folder, name))
            for name, path in self._staged.items()
        ]
        backup_moves = [
            (target, files.child(backup_dir, name.strip("/").replace("/", "_")))
            for name, (_, target) in zip(self._staged, publish_moves)
            if files.exists(spark, target)
        ]
        moves = [
            [files.qualify_path(spark, p) for p in move]
            for move in backup_moves[::-1] + publish_moves
        ]
        if len(moves) > 1:
            write_document(
                spark, files.child(self._staging, _JOURNAL_FILE), {"moves": moves}
            )
        for source, target in moves:
            files.move(spark, source, target)
        self._staged = {}

    def _close(self) -> None:
        _rollback(self._spark, self._staging)
        files.delete_scratch(self._spark, self._staging)


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[OutputTransaction]:
    """Yield a transaction that commits to `folder` on success and rolls back on error."""
    recover(spark, str(folder))
    transaction = OutputTransaction(spark, str(folder))
    try:
        yield transaction
        with _rename_lock:
            transaction._commit()
    finally:
        with _rename_lock:
            transaction._close()


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a single output, and publish it to `path` on success."""
    folder, name = posixpath.split(str(path).rstrip("/"))
    with publishing(spark, folder or ".") as transaction:
        yield transaction.stage(name)


def recover(spark: SparkSession, folder: str) -> None:
    """Restore a folder's previous outputs if the last run was killed mid-commit."""
    with _rename_lock:
        for name in files.entries(spark, folder):
            if name.startswith(_STAGING_PREFIX):
                _rollback(spark, files.child(folder, name))


def _rollback(spark: SparkSession, staging_dir: str) -> None:
    """Undo the journaled renames unless all of them completed, then clear the journal."""

    def is_done(move: Sequence[str]) -> bool:
        return files.exists(spark, move[1]) and not files.exists(spark, move[0])

    journal_path = files.child(staging_dir, _JOURNAL_FILE)
    if moves := read_manifest(spark, journal_path).get("moves"):
        if files.exists(spark, moves[-1][0]):
            for source, target in filter(is_done, reversed(moves)):
                files.move(spark, target, source)
        write_document(spark, journal_path, {"moves": []})
