"""Test exactly-once streaming ingestion of part files with varying schemas into one typed table.

All rows and errors are synthetic.
"""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.event_log import recorded
from tests.samples import NAN
from tests.support import rows_of
from tests.test_streams import delete_last_commit
from zonecast import InputError, Settings, SettingsError, Study
from zonecast.jobs import streams
from zonecast.sources import files, intake
from zonecast.sources.intake import IngestionTable
from zonecast.sources.peeking import MAX_DRIVER_FILES
from zonecast.streaming.parts import ingest_parts

COLUMNS = {"taz": "bigint", "jobs": "int", "area": "double"}
LARGE_ID = 2**53 + 1


def deliver(folder, name, **columns):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path.as_uri()


def get_part_outcomes(sink):
    entries = rows_of(sink.ledger(), "part", "loaded_rows", "fault")
    return {
        part.rpartition("/")[2]: (row_count, error)
        for part, row_count, error in entries
    }


def test_ingestion_handles_schema_drift_and_skips_invalid_parts(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def run_ingestion():
        sink = IngestionTable(spark, str(output_dir), COLUMNS, optional=["area"])
        ingest_parts(str(input_dir), sink, files_per_batch=5).awaitTermination()
        return sink

    deliver(
        input_dir,
        "plain",
        taz=[1, 1],
        jobs=pa.array([5, 5], pa.int32()),
        area=[0.5, 0.5],
    )
    assert rows_of(run_ingestion().table()) == [(1, 5, 0.5)] * 2
    delete_last_commit(output_dir)

    deliver(input_dir, "doubles [2]", area=[NAN, 2.0], JOBS=[NAN, 7.0], taz=[2, 3])
    deliver(input_dir, "a fraction", area=[1.0, 1.0], JOBS=[1.0, 1.5], taz=[8, 9])
    deliver(input_dir, "text", taz=[f"{LARGE_ID}.0"], jobs=["NA"], remark=["late"])
    deliver(input_dir, "no jobs", taz=[9])
    deliver(input_dir, "nested", taz=[9], jobs=[[1]])
    deliver(
        input_dir, "no rows", taz=pa.array([], pa.int8()), jobs=pa.array([], pa.int8())
    )
    (input_dir / "cut off").write_bytes((input_dir / "plain").read_bytes()[:-9])
    sink = run_ingestion()

    expected_rows = [
        (1, 5, 0.5),
        (1, 5, 0.5),
        (2, None, None),
        (3, 7, 2.0),
        (LARGE_ID, None, None),
    ]
    assert rows_of(sink.table()) == expected_rows
    outcomes = get_part_outcomes(sink)
    expected_counts = {"plain": 2, "doubles [2]": 2, "text": 1, "no rows": 0}
    expected_errors = {
        "a fraction": "jobs holds a value that does not fit: 1.5",
        "no jobs": "lacks the columns ['jobs']",
        "nested": "stores jobs as array",
        "cut off": "is no Parquet file",
    }
    assert sink.ledger().count() == len(expected_counts) + len(expected_errors)
    assert {
        name: row_count for name, (row_count, error) in outcomes.items() if not error
    } == expected_counts
    assert all(
        outcomes[name][0] == 0 and error in outcomes[name][1]
        for name, error in expected_errors.items()
    )
    assert not list(output_dir.glob("_staging*"))


@pytest.mark.parametrize("fatal_step", range(4))
def test_load_is_exactly_once_after_failure_at_any_step(
    spark, tmp_path, monkeypatch, fatal_step
):
    input_dir, calls = tmp_path / "in", []
    parts = [
        deliver(input_dir, "a", taz=[1], jobs=[2]),
        deliver(input_dir, "b", taz=[3], jobs=[4.0]),
    ]
    sink = IngestionTable(spark, str(tmp_path / "out"), COLUMNS, optional=["area"])

    def inject_failure(func):
        def wrapper(*args):
            calls.append(func)
            if len(calls) == fatal_step + 1:
                raise InterruptedError
            func(*args)

        return wrapper

    monkeypatch.setattr(intake, "write_document", inject_failure(intake.write_document))
    monkeypatch.setattr(files, "move", inject_failure(files.move))
    with pytest.raises(InterruptedError):
        sink.load(parts, 0, str(input_dir))
    assert sink.ledger().isEmpty()

    for _ in range(2):
        sink.load(parts, 0, str(input_dir))
    assert rows_of(sink.table()) == [(1, 2, None), (3, 4, None)]
    assert rows_of(sink.ledger(), "loaded_rows") == [(1,), (1,)]


def test_validation_of_many_parts_scans_only_drifted_columns(spark, tmp_path):
    input_dir = tmp_path / "in"
    zones = range(MAX_DRIVER_FILES + 4)
    for taz in zones:
        deliver(input_dir, f"taz={taz}/part", jobs=[float(taz)], area=[0.25])
    sink = IngestionTable(spark, str(tmp_path / "out"), COLUMNS)
    with recorded(spark, tmp_path / "log") as log:
        ingest_parts(str(input_dir), sink, files_per_batch=100).awaitTermination()

    assert rows_of(sink.table()) == [(taz, taz, 0.25) for taz in zones]
    assert log.row_shuffles("jobs#") == [0, 0] and len(log.scans("area#")) == 1
    assert not log.scans("content#")


def test_resume_rejects_changed_schema_or_batch_contents(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    input_dir = tmp_path / "in"
    part_a, part_b = (
        deliver(input_dir, name, taz=[1], jobs=[1], area=[1.0]) for name in "ab"
    )
    sink = IngestionTable(spark, output_dir, COLUMNS)
    assert sink.table().isEmpty() and sink.ledger().isEmpty()
    sink.load([part_a], 0, str(input_dir))

    with pytest.raises(SettingsError, match="parts"):
        sink.load([part_b], 0, str(input_dir))
    with pytest.raises(SettingsError, match="columns"):
        IngestionTable(spark, output_dir, {**COLUMNS, "jobs": "double"})


def test_file_stream_rejects_wildcard_names_that_would_duplicate_rows(spark, tmp_path):
    deliver(tmp_path / "group_quarters.parquet", "copy [2]", taz=[10], gq_pop=[1])

    with pytest.raises(InputError, match="wildcard"):
        Study.open(spark, tmp_path).stream("group_quarters")


def test_stream_parts_loads_named_table_with_configured_types(spark, tmp_path):
    deliver(tmp_path, "group_quarters.parquet", gq_pop=[1.5], taz=[10])
    settings = Settings(column_types={"gq_pop": "double"})
    loaded_df = streams.stream_parts(
        spark, tmp_path, settings=settings, table="group_quarters"
    )

    assert rows_of(loaded_df) == [(10, 1.5)]
    with pytest.raises(SettingsError, match="quarters"):
        streams.stream_parts(spark, tmp_path, table="quarters")


def corrupt_column_chunk(path, row_group, column):
    """Overwrite the start of a column's data pages in one row group, leaving the footer intact."""
    offset = pq.read_metadata(path).row_group(row_group).column(column).data_page_offset
    with open(path, "r+b") as part_file:
        part_file.seek(offset)
        part_file.write(b"\xff" * 24)


@pytest.mark.parametrize(
    "column", [1, 2], ids=["a converted column", "a copied column"]
)
def test_part_with_corrupt_pages_is_skipped_without_blocking_others(
    spark, tmp_path, column
):
    input_dir = tmp_path / "in"
    deliver(input_dir, "sound", taz=[1], jobs=[2.0], area=[0.5], remark=["a"])
    table = pa.table(
        {"taz": [7] * 9, "jobs": [1.0] * 9, "area": [1.0] * 9, "remark": ["b"] * 9}
    )
    for name, chunk in {
        "early": (0, column),
        "late [1]": (2, column),
        "unused": (1, 3),
    }.items():
        pq.write_table(table, input_dir / name, row_group_size=3)
        corrupt_column_chunk(input_dir / name, *chunk)
    (input_dir / "cut off").write_bytes(b"PAR1")
    sink = IngestionTable(spark, str(tmp_path / "out"), COLUMNS)
    ingest_parts(str(input_dir), sink, files_per_batch=9).awaitTermination()

    assert rows_of(sink.table()) == [(1, 2, 0.5), *[(7, 1, 1.0)] * 9]
    outcomes = get_part_outcomes(sink)
    assert (outcomes["sound"], outcomes["unused"]) == ((1, None), (9, None))
    assert (
        outcomes["early"]
        == outcomes["late [1]"]
        == (0, "the part has pages that cannot be decoded")
    )
    assert "is no Parquet file" in outcomes["cut off"][1]


def test_part_with_transient_read_failure_is_loaded_on_replay(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    parts = [deliver(input_dir, "a", taz=[1], jobs=[2], area=[0.5])]
    original_bytes = (input_dir / "a").read_bytes()
    original_damaged_parts = intake.damaged_parts
    corrupt_column_chunk(input_dir / "a", 0, 2)

    def restore_then_check(*args):
        (input_dir / "a").write_bytes(original_bytes)
        return original_damaged_parts(*args)

    monkeypatch.setattr(intake, "damaged_parts", restore_then_check)
    sink = IngestionTable(spark, str(tmp_path / "out"), COLUMNS)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        sink.load(parts, 0, str(input_dir))
    sink.load(parts, 0, str(input_dir))

    assert rows_of(sink.table()) == [(1, 2, 0.5)] and get_part_outcomes(sink) == {
        "a": (1, None)
    }
