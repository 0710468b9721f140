"""Tests for the files that jobs write in addition to the DataFrame they return."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.support import (
    assert_same_table,
    read_csv_rows,
    rows_of,
    run_sql,
    session_options,
    write_inputs,
)
from zonecast import Settings
from zonecast.jobs import landuse, ownership, reports, runs, specifications
from zonecast.jobs.ownership_sql import ZONE_TOTALS
from zonecast.plans.deliveries import PersonStore

TOTALS_FILE = "zone_totals.csv"
FORECAST_TOTALS_FILE = "forecast_zone_totals.csv"


def test_totals_are_sorted_across_part_files_and_overwrite_stale_output(
    spark, prepared, tmp_path
):
    totals_dir = tmp_path / TOTALS_FILE
    totals_dir.mkdir()
    (totals_dir / "part-stale.csv").write_text("taz\n1\n")
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = ownership.zone_totals(
            spark, prepared, tmp_path, Settings(single_files="none")
        )

    assert len(list(totals_dir.glob("part-*"))) > 1
    assert [(int(row["taz"]),) for row in read_csv_rows(totals_dir)] == rows_of(
        totals_df, "taz"
    )


def test_invalid_crosswalk_rows_are_quarantined_with_reason(spark, tmp_path):
    crosswalk_rows = [
        (1001, 10, 0.2),
        (1001, None, 0.5),
        (1001, 77, 0.5),
        (1002, 20, samples.NAN),
    ]
    data_dir = write_inputs(
        tmp_path / "in", **{**samples.village(), "block_crosswalk": crosswalk_rows}
    )

    repaired_rows = rows_of(landuse.crosswalk_repair(spark, data_dir, tmp_path))
    assert repaired_rows[:2] == [(1001, 10, 1, False), (1002, 10, 1, True)]
    assert rows_of(
        pq.read_table(tmp_path / landuse.UNUSABLE_TABLE), "taz", "reason"
    ) == [
        (None, "no_zone"),
        (20, "bad_factor"),
        (77, "unknown_zone"),
    ]


def test_invalid_specification_is_reported_and_returns_no_rows(spark, tmp_path, caplog):
    terms = [("mine", 1, "intercept", 0.1), ("mine", 2, "parking", 0.2)]
    data_dir = write_inputs(tmp_path / "in", **samples.village(), model_specs=terms)

    assert specifications.custom_specification(spark, data_dir, tmp_path).count() == 0
    (invalid_term,) = read_csv_rows(tmp_path / specifications.OFFENDING_TERMS_FILE)
    assert (invalid_term["term"], invalid_term["status"]) == ("parking", "no_column")
    assert specifications.OFFENDING_TERMS_FILE in caplog.text


def test_forecast_writes_both_totals_files_and_quarantine(spark, tmp_path):
    # Synthetic delivery whose second record is truncated.
    delivery = (
        1,
        "new.csv",
        samples.FEED_START,
        f"{samples.PERSON_HEADER}\n9,1,1,1001,1,0,50000\n9,2",
    )
    data_dir = write_inputs(
        tmp_path / "in", **samples.village(), person_files=[delivery]
    )
    changes_df = runs.growth_forecast_run(spark, data_dir, tmp_path)

    assert rows_of(changes_df, "taz", "hh_veh3p", "change_veh3p") == [
        (10, 2, 1),
        (20, 0, 0),
    ]
    first_rows = [
        read_csv_rows(tmp_path / name)[0]
        for name in (TOTALS_FILE, FORECAST_TOTALS_FILE)
    ]
    assert [row["hh_veh3p"] for row in first_rows] == ["1.0", "2.0"]
    quarantine_df = PersonStore(spark, str(tmp_path / "growth")).quarantine()
    assert rows_of(quarantine_df) == [(1, 3, "new.csv", "9,2", "field_count")]


def test_supports_string_ids_fractional_employment_and_partitioned_skims(
    spark, village, tmp_path
):
    data_dir = write_inputs(tmp_path, **samples.village())
    for path in tmp_path.glob("*.parquet"):
        table = pq.read_table(path)
        columns = dict(zip(table.column_names, table.columns))
        for name in columns.keys() & {"hid", "block_id"}:
            columns[name] = pc.binary_join_element_wise(
                "id", columns[name].cast("string"), "-"
            )
        pq.write_table(pa.table(columns), path)
    road_skims = pq.read_table(tmp_path / "road_skims.parquet")
    pq.write_to_dataset(
        road_skims, tmp_path / "road", partition_cols=["scenario", "peak"]
    )
    (tmp_path / "jobs.csv").write_text(
        "zone,jobs\n10,100.25\n20,299.75\n30,600\n40,1000\n"
    )
    settings = Settings(
        files={"road_skims": "road", "employment": "jobs.csv"},
        column_types={"hid": "string", "block_id": "string", "tot_emp": "double"},
    )

    totals_df = runs.ownership_run(spark, data_dir, settings=settings)
    assert_same_table(totals_df, run_sql(village, ZONE_TOTALS))


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (runs.ownership_run, 0),
        (reports.model_input_profile, 10),
        (reports.sensitivity_sweep, 20),
        (reports.survey_validation, 16),
    ],
)
def test_empty_inputs_return_expected_row_count(spark, tmp_path, job, rows):
    assert len(job(spark, write_inputs(tmp_path)).collect()) == rows
