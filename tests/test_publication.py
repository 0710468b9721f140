"""Tests for atomic publication of outputs and row count reconciliation in their receipts."""

import csv
import json
import random
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.event_log import recorded
from tests.support import read_csv_rows, rows_of, session_options, write_inputs
from zonecast import OutputFiles, Settings, Specification, SpecificationError, Study
from zonecast.jobs import ownership
from zonecast.jobs import runs as jobs
from zonecast.plans import runs
from zonecast.plans.handover import publish_deliverables
from zonecast.sources import files
from zonecast.sources.csv_files import publish_csv
from zonecast.sources.publication import BACKUP_DIR, publishing, recover

OUTPUT_NAMES = ("a.csv", "deep/b.csv", "receipt.csv")
FOUR_VEHICLE_SETTINGS = Settings(specification=Specification(intercept=1.5))
# Scoring fails for every household, but only after the measures and inputs have been written.
FAILING_SETTINGS = Settings(specification=Specification(intercept=1000))
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_visible_files(folder):
    """Return the contents of all non-hidden files under the folder, keyed by relative path."""
    all_paths = (
        path.relative_to(folder) for path in folder.rglob("*") if path.is_file()
    )
    hidden_prefixes = ("_", ".")
    visible_paths = (
        path
        for path in all_paths
        if not any(part.startswith(hidden_prefixes) for part in path.parts)
    )
    return {str(path): (folder / path).read_bytes() for path in visible_paths}


def publish(spark, folder, text, names=OUTPUT_NAMES):
    with publishing(spark, str(folder)) as publication:
        for name in names:
            files.write_text(spark, publication.stage(name), text)


def make_incomplete_village():
    """Omit zone 10's group quarters and block 1001's crosswalk rows, and add a null area factor."""
    tables = samples.village()
    crosswalk_rows = [*tables["block_crosswalk"][1:], (2001, 30, None)]
    return {
        **tables,
        "group_quarters": tables["group_quarters"][1:],
        "block_crosswalk": crosswalk_rows,
    }


@pytest.mark.parametrize("fatal_move", range(5))
def test_failure_or_crash_at_any_rename_rolls_back_to_previous_files(
    spark, tmp_path, monkeypatch, fatal_move
):
    output_dir = tmp_path / "out"
    crash_dir = tmp_path / "copy"
    original_move = files.move
    move_calls = []
    publish(spark, output_dir, "old", OUTPUT_NAMES[1:])
    before = read_visible_files(output_dir)

    def move_with_injected_failure(*args):
        move_calls.append(args)
        if len(move_calls) == fatal_move + 1:
            shutil.copytree(output_dir, crash_dir)
            raise InterruptedError
        original_move(*args)

    monkeypatch.setattr(files, "move", move_with_injected_failure)
    with pytest.raises(InterruptedError):
        publish(spark, output_dir, "new")
    assert read_visible_files(output_dir) == before and not list(
        output_dir.glob("_staging*")
    )

    after_crash = read_visible_files(crash_dir)
    assert len(set(after_crash.values())) <= 1 and (
        "receipt.csv" not in after_crash or after_crash == before
    )
    (journal,) = crash_dir.glob("_staging*/_journal.json")
    files.write_text(
        spark,
        str(journal),
        journal.read_text().replace(str(output_dir), str(crash_dir)),
    )
    recover(spark, str(crash_dir))
    assert read_visible_files(crash_dir) == before
    for text in ("newer", "newest"):
        publish(spark, crash_dir, text)
        assert read_visible_files(crash_dir) == dict.fromkeys(
            OUTPUT_NAMES, text.encode()
        )


def test_publish_backs_up_previous_outputs_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    publish(spark, tmp_path, "old")
    publish(spark, tmp_path, "new")
    (backup_dir,) = (tmp_path / BACKUP_DIR).iterdir()

    assert read_visible_files(tmp_path) == {
        "notes.txt": b"mine",
        **dict.fromkeys(OUTPUT_NAMES, b"new"),
    }
    assert list(read_visible_files(backup_dir).values()) == [b"old"] * 3


def test_missing_staged_output_preserves_existing_files(spark, tmp_path):
    publish(spark, tmp_path, "old")
    with pytest.raises(FileNotFoundError), publishing(
        spark, str(tmp_path)
    ) as publication:
        publication.stage(OUTPUT_NAMES[0])

    assert read_visible_files(tmp_path) == dict.fromkeys(OUTPUT_NAMES, b"old")


@pytest.mark.parametrize("one_file", [False, True])
def test_csv_write_failing_on_last_row_preserves_existing_output(
    spark, tmp_path, one_file
):
    path = str(tmp_path / "numbers.csv")
    published_df = publish_csv(spark.range(3), path, one_file)
    failing_df = spark.range(0, 99, 1, 4).selectExpr(
        "if(id < 98, id, raise_error('late')) AS id"
    )

    with pytest.raises(Exception, match="late"):
        publish_csv(failing_df, path, one_file)
    assert rows_of(published_df) == [(0,), (1,), (2,)]
    assert rows_of(publish_csv(published_df.filter("id > 1"), path, not one_file)) == [
        (2,)
    ]


def test_totals_file_is_sorted_and_readable_without_spark(spark, prepared, tmp_path):
    with session_options(spark, NO_COALESCE_CONF):
        totals_df = ownership.zone_totals(spark, prepared, tmp_path)
    with open(tmp_path / "zone_totals.csv", newline="") as csv_file:
        zones = [(int(row["taz"]),) for row in csv.DictReader(csv_file)]

    assert len(zones) > 4 and zones == rows_of(totals_df, "taz")


def test_published_run_is_replaced_atomically(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", **make_incomplete_village())
    output_dir = tmp_path / "out"
    output_files = OutputFiles(totals="for trips.csv")
    receipt_df = jobs.published_run(
        spark,
        data_dir,
        output_dir,
        replace(FOUR_VEHICLE_SETTINGS, outputs=output_files),
    )

    assert rows_of(receipt_df, *receipt_df.columns[:5]) == [
        ("activity_density", 4, 1, 3, 0),
        ("employment_accessibility", 4, 1, 3, 0),
        ("household_features", 8, 2, 7, 3 * 2 + 22),
        ("intersection_density", 3, 1, 2, 0),
        ("split_households", 7, 2, 10, 3 * 18),
        ("zone_totals", 10, 3, 2, 0),
    ]
    control_totals = dict(rows_of(receipt_df, "output_name", "control_total"))
    assert (control_totals["intersection_density"], control_totals["zone_totals"]) == (
        253,
        19,
    )
    assert {path.name for path in output_dir.iterdir() if path.is_dir()} == {
        output_files.model_inputs,
        output_files.results,
    }

    before = read_visible_files(output_dir)
    write_inputs(tmp_path / "in", **samples.village())
    with pytest.raises(SpecificationError):
        jobs.published_run(
            spark, data_dir, output_dir, replace(FAILING_SETTINGS, outputs=output_files)
        )
    assert read_visible_files(output_dir) == before

    jobs.published_run(
        spark, data_dir, output_dir, Settings(outputs=output_files, single_files="all")
    )
    assert (
        len(read_visible_files(output_dir)) == 7
        and len(read_csv_rows(output_dir / output_files.results)) == 8
    )
    assert [
        row["rows_lost"] for row in read_csv_rows(output_dir / output_files.receipt)
    ] == list("101210")


def test_empty_input_publishes_headers_and_zero_counts(spark, tmp_path):
    receipt_df = jobs.published_run(spark, write_inputs(tmp_path / "in"), tmp_path)

    assert [row[1:] for row in rows_of(receipt_df)] == [(0, 0, 0, 0, 0)] * 6
    assert (tmp_path / "activity_density.csv").read_text() == "taz,actden,jobpop\n"


def test_totals_file_is_byte_identical_regardless_of_partitioning(spark, tmp_path):
    blocks = range(5000, 5250)
    tables = {
        **samples.village(),
        "person_records": [
            (block, 1, 1, block, 1 + block % 2, 1, 50000) for block in blocks
        ],
        "block_lookup": [(block, 10) for block in blocks],
        "block_crosswalk": [(block, 10, 0.1) for block in blocks],
    }
    data_dir = Path(write_inputs(tmp_path / "in", **tables))
    ownership.zone_totals(spark, data_dir, tmp_path / "whole")

    permutation = random.Random(1).sample(range(len(blocks)), len(blocks))
    for name in ("person_records", "block_crosswalk"):
        shuffled = pq.read_table(data_dir / f"{name}.parquet").take(permutation)
        pq.write_to_dataset(
            shuffled, data_dir / name, max_rows_per_file=37, row_group_size=37
        )
    multi_file_settings = Settings(
        files={name: name for name in ("person_records", "block_crosswalk")}
    )
    with session_options(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "11"}
    ):
        ownership.zone_totals(
            spark, data_dir, tmp_path / "divided", multi_file_settings
        )

    assert read_visible_files(tmp_path / "whole") == read_visible_files(
        tmp_path / "divided"
    )
    assert (
        read_csv_rows(tmp_path / "whole" / "zone_totals.csv")[0]["hhsize_cat1"]
        == "12.0"
    )


def test_stage_receipts_count_dropped_rows_without_extra_scans(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", **make_incomplete_village())
    output_dir = tmp_path / "out"
    with recorded(spark, tmp_path / "log") as log:
        runs.run_model(Study.open(spark, data_dir), str(output_dir))
    receipts = [
        json.loads(path.read_text())
        for path in (output_dir / "receipts").glob("*.json")
    ]

    assert {
        name: counts for receipt in receipts for name, counts in receipt["rows"].items()
    } == {
        "road_composite": {"rows_in": 32, "rows_lost": 14, "rows_out": 9},
        "transit_composite": {"rows_in": 32, "rows_lost": 14, "rows_out": 9},
        "accessibility": {"rows_in": 4, "rows_lost": 1, "rows_out": 3},
        "streets": {"rows_in": 3, "rows_lost": 1, "rows_out": 2},
        "density": {"rows_in": 4, "rows_lost": 1, "rows_out": 3},
        "model_inputs": {"rows_in": 8, "rows_lost": 2, "rows_out": 7},
        "results": {"rows_in": 7, "rows_lost": 2, "rows_out": 10},
        "totals": {"rows_in": 10, "rows_lost": 3, "rows_out": 2},
    }
    expected_scans = {
        "person_num": 2,
        "gq_pop": 1,
        "area_fct": 3,
        "sfips": 1,
        "FileScan csv [hid": 1,
    }
    expected_scans |= {"scenario#": 2}
    assert {
        marker: len(log.scans(marker)) for marker in expected_scans
    } == expected_scans


def test_published_run_counts_rows_without_extra_scans(spark, village, tmp_path):
    with recorded(spark, tmp_path / "log") as log:
        jobs.published_run(spark, village, tmp_path / "out")

    assert [len(log.scans(marker)) for marker in ("rpa#", "geoid10#")] == [1, 1]


def test_region_and_streets_overrides_are_used_without_input_counts(
    spark, village, tmp_path
):
    study = Study.open(spark, village)
    custom_study = study.using(
        region=study.region.filter("taz = 10"), streets=study.streets.filter("false")
    )
    counts = rows_of(
        publish_deliverables(custom_study, str(tmp_path)),
        "output_name",
        "rows_in",
        "rows_out",
    )

    assert {
        ("employment_accessibility", None, 1),
        ("intersection_density", None, 0),
    } <= {*counts}


def test_failed_model_run_preserves_previous_outputs(spark, village, tmp_path):
    jobs.model_run(spark, village, tmp_path)
    before = read_visible_files(tmp_path)

    with pytest.raises(SpecificationError):
        jobs.model_run(
            spark, village, tmp_path, replace(FAILING_SETTINGS, low_income_cutoff=1)
        )
    assert read_visible_files(tmp_path) == before


def test_forecast_year_is_reported_only_if_outputs_are_consistent(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", **samples.village())
    output_dir = tmp_path / "out"
    forecast_path = tmp_path / "later.csv"
    forecast_path.write_text(f"{samples.PERSON_HEADER}\n1,1,1,1001,1,0,50000\n")
    populations = {"2020": "person_records.parquet", "2040": str(forecast_path)}

    def run_and_get_2040_rows(settings, only=None):
        report_df = jobs.forecast_years_run(
            spark, data_dir, output_dir, settings, populations, only
        )
        return rows_of(
            report_df.filter("forecast = '2040'"), "taz", "households", "fleet"
        )

    assert run_and_get_2040_rows(Settings(), ["2040"]) == [(10, 1, 3)]
    forecast_path.write_text(f"{samples.PERSON_HEADER}\n5,1,2,2001,5,4,125000\n")
    with pytest.raises(SpecificationError):
        run_and_get_2040_rows(FAILING_SETTINGS, ["2040"])
    assert run_and_get_2040_rows(Settings(), ["2020"]) == [(10, 1, 3)]
    assert run_and_get_2040_rows(Settings(direction="outbound"), ["2020"]) == []
