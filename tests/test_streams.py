"""Tests that streaming matches batch results regardless of arrival order, batching and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.support import (
    assert_same_table,
    rows_of,
    run_sql,
    session_options,
    write_inputs,
)
from zonecast import Settings, Study
from zonecast.jobs import streams, streams_sql
from zonecast.plans.deliveries import PersonStore
from zonecast.sources.schemas import PERSON
from zonecast.sources.snapshots import SnapshotStore
from zonecast.streaming import persons

ONE_FILE_PER_BATCH = Settings(files_per_batch=1)


class IncrementalInput:
    """A copy of an input directory where the given tables arrive in three shuffled chunks."""

    def __init__(self, source: str, folder: Path, *tables: str) -> None:
        self.source = Path(source)
        self.folder = folder
        self.tables = tables
        file_names = [f"{table}.parquet" for table in tables]
        shutil.copytree(source, folder, ignore=shutil.ignore_patterns(*file_names))
        for file_name in file_names:
            (folder / file_name).mkdir()

    def deliver(self, *chunk_ids: int) -> str:
        for table in self.tables:
            rows = pq.read_table(self.source / f"{table}.parquet")
            shuffled_indices = np.random.default_rng(0).permutation(rows.num_rows)
            for chunk_id in chunk_ids:
                target = self.folder / f"{table}.parquet" / f"{chunk_id}.parquet"
                pq.write_table(
                    rows.take(shuffled_indices[chunk_id::3]),
                    target.with_name("_arriving"),
                )
                target.with_name("_arriving").rename(target)
        return str(self.folder)


def delete_last_commit(out_dir: Path) -> None:
    """Simulate a crash between writing and committing the last batch, forcing a replay."""
    (commits_dir,) = out_dir.rglob("commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "arriving"),
    [
        ("stream_person_files", ["person_files"]),
        ("stream_accessibility", ["road_skims", "transit_skims"]),
        ("stream_zone_population", ["household_updates"]),
        ("stream_update_counts", ["household_updates"]),
    ],
)
def test_stream_output_matches_batch_as_files_arrive(
    spark, awkward, tmp_path, name, arriving
):
    job = getattr(streams, name)
    sql = getattr(streams_sql, name.upper())
    inputs = IncrementalInput(awkward, tmp_path / "in", *arriving)
    out_dir = tmp_path / "out"

    for chunk_ids in ([0, 1], [2]):
        data_dir = inputs.deliver(*chunk_ids)
        assert_same_table(
            job(spark, data_dir, out_dir, ONE_FILE_PER_BATCH), run_sql(data_dir, sql)
        )
        delete_last_commit(out_dir)


def test_households_are_scored_exactly_once_across_restarts(spark, awkward, tmp_path):
    inputs = IncrementalInput(awkward, tmp_path / "in", "person_records")
    out_dir = tmp_path / "out"
    for chunk_ids in ([0, 1], [2]):
        source = Study.open(spark, inputs.deliver(*chunk_ids), ONE_FILE_PER_BATCH)
        stream_df = source.stream("person_records", *PERSON)
        persons.score_households(
            stream_df, Study.open(spark, awkward), str(out_dir)
        ).awaitTermination()
        delete_last_commit(out_dir)

    expected = run_sql(awkward, streams_sql.STREAM_SCORE_HOUSEHOLDS)
    assert_same_table(persons.read_scores(spark, str(out_dir)), expected)


def test_running_totals_do_not_double_count_replayed_batches(spark, awkward, tmp_path):
    inputs = IncrementalInput(awkward, tmp_path / "in", "person_records")
    out_dir = tmp_path / "out"
    store = SnapshotStore(spark, str(out_dir))
    for chunk_ids in ([0, 1], [2]):
        source = Study.open(spark, inputs.deliver(*chunk_ids), ONE_FILE_PER_BATCH)
        stream_df = source.stream("person_records", *PERSON)
        persons.maintain_zone_totals(
            stream_df, Study.open(spark, awkward), store
        ).awaitTermination()
        delete_last_commit(out_dir)

    assert_same_table(
        store.read(persons.TOTALS), run_sql(awkward, streams_sql.STREAM_ZONE_TOTALS)
    )


def test_second_peak_period_retracts_previously_counted_employment(spark, tmp_path):
    road_skims = [(30, 10, "base", "AM", 18), (30, 10, "base", "PM", 18)]
    tables = {**samples.village(), "road_skims": road_skims, "transit_skims": []}
    inputs = IncrementalInput(
        write_inputs(tmp_path / "all", **tables), tmp_path / "in", "road_skims"
    )

    def get_shares_after(*chunk_ids):
        return rows_of(
            streams.stream_accessibility(spark, inputs.deliver(*chunk_ids), tmp_path)
        )[0]

    assert get_shares_after() == (10, 0, 0, 0)
    assert get_shares_after(0) == (10, 0.6, 0.6, 0)
    assert get_shares_after(1) == (10, 0, 0.6, 0)


def test_ledger_is_empty_before_first_file_arrives(spark, village, tmp_path):
    data_dir = IncrementalInput(village, tmp_path / "in", "person_files").deliver()

    assert streams.stream_person_files(spark, data_dir).count() == 0


def test_days_are_utc_in_any_session_time_zone(spark, awkward):
    with session_options(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        counts_df = streams.stream_update_counts(spark, awkward)
        assert_same_table(counts_df, run_sql(awkward, streams_sql.STREAM_UPDATE_COUNTS))


def test_long_running_stream_picks_up_new_files(spark, awkward, tmp_path):
    inputs = IncrementalInput(awkward, tmp_path / "in", "person_files")
    store = PersonStore(spark, str(tmp_path / "out"))
    stream_df = Study.open(spark, inputs.deliver(0)).stream("person_files")
    query = persons.load_files(stream_df, store, interval="200 milliseconds")
    try:
        query.processAllAvailable()
        inputs.deliver(1, 2)
        # The first call may return on a directory listing that began before the files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert_same_table(store.ledger(), run_sql(awkward, streams_sql.STREAM_PERSON_FILES))


def test_uses_rocksdb_state_store_by_default(spark, awkward, tmp_path):
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    streams.stream_update_counts(spark, awkward, tmp_path)

    assert "RocksDBStateStoreProvider" in next(tmp_path.rglob("offsets/0")).read_text()
