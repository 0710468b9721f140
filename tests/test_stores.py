"""Tests for incrementally updated tables: idempotency, out-of-order batches and restarts."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.samples import PERSON_HEADER, feed_timestamp
from tests.support import (
    make_arrow_table,
    assert_same_table,
    frame,
    rows_of,
    run_sql,
    session_options,
    run_concurrently,
    write_inputs,
)
from zonecast import Settings, SettingsError, Study
from zonecast.cli import JOBS
from zonecast.jobs import households, ownership, streams
from zonecast.jobs.households_sql import HOUSEHOLD_UPDATES_MERGE
from zonecast.jobs.ownership_sql import ZONE_TOTALS_REFRESH
from zonecast.plans import refresh
from zonecast.plans.deliveries import PersonStore
from zonecast.plans.household_store import HouseholdStore
from zonecast.sources import person_files
from zonecast.sources.schemas import TABLE_SCHEMAS
from zonecast.sources.snapshots import SnapshotStore


def fail_on_nth_call(n, function):
    """Wrap `function` so that its nth call raises `InterruptedError`."""
    calls = []

    def wrapper(*args):
        calls.append(args)
        if len(calls) == n:
            raise InterruptedError
        return function(*args)

    return wrapper


def test_file_load_is_idempotent(spark, tmp_path, monkeypatch):
    def make_files_df(*file_ids):
        # Each synthetic file has one valid line and one truncated line.
        rows = [
            (n, f"{n}.csv", f"{PERSON_HEADER}\n{n},1,1,1,2,1,9\n{n},2,1")
            for n in file_ids
        ]
        return frame(spark, "file_id bigint, file_name string, csv_text string", rows)

    store = PersonStore(spark, str(tmp_path))
    with session_options(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        store.load(make_files_df(1, 1, 2))
    store.load(make_files_df(2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            person_files, "file_ledger", fail_on_nth_call(1, person_files.file_ledger)
        )
        store.load(make_files_df(2, 3))
    assert rows_of(store.persons(), "hid") == [(1,), (2,)]

    store.load(make_files_df(1, 3, 4))
    for table in (store.persons(), store.quarantine(), store.ledger()):
        assert rows_of(table, "file_id") == [(1,), (2,), (3,), (4,)]


def test_merge_is_idempotent_and_order_independent(spark, awkward, tmp_path):
    study = Study.open(spark, awkward)
    store = HouseholdStore(study.households, str(tmp_path))
    for remainder in (2, 0, 2, 1, 0):
        batch_df = study.inputs.read("household_updates").filter(
            f"update_id % 3 = {remainder}"
        )
        previous = store.snapshots.latest()
        with store.snapshots.draft(previous) as draft:
            store.merge(batch_df, previous, draft)

    assert_same_table(
        store.households(draft), run_sql(awkward, HOUSEHOLD_UPDATES_MERGE)
    )


def test_rerun_merges_only_when_feed_has_new_updates(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", **samples.village())

    def run_merge(*updates):
        feed = make_arrow_table(TABLE_SCHEMAS["household_updates"], updates)
        pq.write_table(feed, tmp_path / "in" / "household_updates.parquet")
        merged_df = households.household_updates_merge(
            spark, data_dir, tmp_path / "out", batches=1
        )
        return dict(rows_of(merged_df, "hid", "last_update_id"))

    delete = (1, 1, feed_timestamp(5), feed_timestamp(5), True)
    late_stale_update = (
        2,
        1,
        feed_timestamp(1),
        feed_timestamp(9),
        False,
        1,
        1001,
        1,
        1,
        1,
    )
    backdated_insert = (
        3,
        99,
        feed_timestamp(2),
        feed_timestamp(3),
        False,
        1,
        1001,
        1,
        1,
        1,
    )

    assert 1 not in run_merge(delete)
    assert 1 not in run_merge(delete, late_stale_update)
    run_merge(delete, late_stale_update)
    assert (
        SnapshotStore(spark, str(tmp_path / "out" / households.MERGE_STORE))
        .latest()
        .number
        == 1
    )
    assert run_merge(delete, late_stale_update, backdated_insert)[99] == 3


def test_refresh_resumes_after_failure_rescores_neighbours_and_drops_empty_zones(
    spark, tmp_path, monkeypatch
):
    tables = samples.village()
    tables["block_crosswalk"].append((5001, 10, 1))
    large_unzoned_household = (
        9,
        50,
        feed_timestamp(1),
        feed_timestamp(1),
        False,
        5,
        5001,
        200_000,
        0,
        1,
    )
    deletes = [
        (hid, hid, feed_timestamp(2), feed_timestamp(8), True) for hid in (4, 5, 6)
    ]
    updates = [large_unzoned_household, *deletes]
    data_dir = write_inputs(tmp_path / "in", **tables, household_updates=updates)
    out_dir = tmp_path / "out"

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            refresh, "replace_rows", fail_on_nth_call(2, refresh.replace_rows)
        )
        ownership.zone_totals_refresh(spark, data_dir, out_dir, batches=2)
    interrupted_store = SnapshotStore(spark, str(out_dir / ownership.REFRESH_STORE))
    assert rows_of(interrupted_store.read(refresh.CHANGED_ZONES)) == [(10,)]
    assert rows_of(interrupted_store.read(refresh.TOTALS), "taz", "hh_veh0") == [
        (10, 3),
        (20, 2),
    ]

    totals_df = ownership.zone_totals_refresh(spark, data_dir, out_dir, batches=2)
    assert rows_of(totals_df, "taz") == [(10,)]
    assert_same_table(totals_df, run_sql(data_dir, ZONE_TOTALS_REFRESH))
    with pytest.raises(SettingsError, match="started with other .'low_income_cutoff'."):
        ownership.zone_totals_refresh(
            spark, data_dir, out_dir, Settings(low_income_cutoff=1)
        )


FIXED_INPUTS = {
    "household_updates_merge": "person_records",
    "zone_totals_refresh": "person_records",
    "stream_zone_population": "person_records",
    "stream_update_counts": "block_lookup",
    "stream_accessibility": "employment",
    "stream_zone_totals": "road_skims",
    "stream_score_households": "block_groups",
}


@pytest.fixture(scope="module")
def started(spark, tmp_path_factory):
    def run_job(name, job_dir):
        JOBS[name](
            spark, write_inputs(job_dir / "in", **samples.village()), job_dir / "out"
        )
        return job_dir

    return run_concurrently(
        {n: partial(run_job, n, tmp_path_factory.mktemp(n)) for n in FIXED_INPUTS}
    )


@pytest.mark.parametrize("name", FIXED_INPUTS)
def test_resume_fails_when_static_input_changes(spark, started, name):
    job_dir = started(name)
    path = job_dir / "in" / f"{FIXED_INPUTS[name]}.parquet"
    pq.write_table(pq.read_table(path)[:1], path)

    with pytest.raises(SettingsError, match="started with other .'input files'."):
        JOBS[name](spark, job_dir / "in", job_dir / "out")


@pytest.mark.parametrize(
    "job", [ownership.zone_totals_refresh, streams.stream_zone_population]
)
def test_small_batch_avoids_full_table_rewrite(spark, tmp_path, job):
    tables = samples.village()
    tables["person_records"] += [(n, 1, 3, 3000 + n, 1, 1, 1) for n in range(100, 400)]
    tables["block_lookup"] += [(3000 + n, 30) for n in range(100, 400)]
    tables["block_crosswalk"] += [(3000 + n, 30, 1) for n in range(100, 400)]
    data_dir = write_inputs(tmp_path / "in", **tables)
    feed_dir = tmp_path / "feed"
    out_dir = tmp_path / "out"
    feed_dir.mkdir()

    def run_batch(batch_id, hids):
        updates = [
            (
                1000 * batch_id + n,
                n,
                feed_timestamp(batch_id),
                feed_timestamp(batch_id),
                True,
            )
            for n in hids
        ]
        batch = make_arrow_table(TABLE_SCHEMAS["household_updates"], updates)
        pq.write_table(batch, feed_dir / f"{batch_id}.parquet")
        job(
            spark,
            data_dir,
            out_dir,
            Settings(files={"household_updates": str(feed_dir)}),
        )
        return set(out_dir.rglob("part-*.parquet"))

    run_batch(1, range(100, 250))
    existing_files = run_batch(2, [1])
    new_files = run_batch(3, [4]) - existing_files
    assert 0 < sum(pq.read_metadata(path).num_rows for path in new_files) < 30
