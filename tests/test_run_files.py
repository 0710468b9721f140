"""Tests for runs with user-defined file names, layouts and columns."""

import shutil
from dataclasses import replace

import pytest

from tests import samples
from tests.samples import PERSON_HEADER
from tests.support import (
    assert_same_table,
    list_csv_files,
    read_csv_rows,
    rows_of,
    run_sql,
    write_inputs,
)
from zonecast import (
    InputError,
    OutputFiles,
    Settings,
    SettingsError,
    Specification,
    Study,
)
from zonecast.jobs import ownership, runs_sql
from zonecast.jobs import runs as jobs
from zonecast.plans import runs


def write_lines(path, header, rows):
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]
    path.write_text("\n".join([header, *lines]) + "\n")


def copy_without_skims(source, folder):
    return shutil.copytree(
        source, folder, ignore=shutil.ignore_patterns("*_skims.parquet")
    )


def get_modification_times(folder):
    parts = (
        (table, part)
        for table in folder.glob("*.csv")
        for part in list_csv_files(table)
    )
    return {(table.name, part.name): part.stat().st_mtime_ns for table, part in parts}


def test_forecast_years_share_output_dir_and_one_year_reruns_without_skims(
    spark, tmp_path
):
    data_dir = write_inputs(tmp_path / "in", **samples.village())
    output_dir = tmp_path / "out"
    write_lines(tmp_path / "later.csv", PERSON_HEADER, [(1, 1, 1, 1001, 1, 0, 50000)])
    populations = {
        "2020": "person_records.parquet",
        "2040": str(tmp_path / "later.csv"),
    }
    settings = Settings(outputs=OutputFiles(totals="zones_{forecast}.csv"))

    report_df = jobs.forecast_years_run(
        spark, data_dir, output_dir, settings, populations
    )
    columns = ("forecast", "taz", "households", "fleet")
    assert rows_of(report_df, *columns) == [
        ("2020", 10, 3, 6),
        ("2020", 20, 3, 1),
        ("2040", 10, 1, 3),
    ]

    before = get_modification_times(output_dir)
    write_lines(tmp_path / "later.csv", PERSON_HEADER, [(5, 1, 2, 2001, 5, 4, 125000)])
    data_dir = copy_without_skims(data_dir, tmp_path / "no_skims")
    report_df = jobs.forecast_years_run(
        spark, data_dir, output_dir, settings, populations, only=["2040"]
    )
    assert rows_of(report_df, *columns) == [
        ("2020", 10, 3, 6),
        ("2020", 20, 3, 1),
        ("2040", 20, 1, 0),
    ]
    assert {
        table
        for (table, _), _ in get_modification_times(output_dir).items() - before.items()
    } == {
        "2040_activity_density.csv",
        "2040_model_inputs.csv",
        "2040_household_results.csv",
        "zones_2040.csv",
    }
    with pytest.raises(InputError, match="neither skims nor"):
        jobs.forecast_years_run(
            spark, data_dir, tmp_path / "empty", settings, populations
        )


def test_model_inputs_are_assembled_from_edited_measure_files(spark, village, tmp_path):
    data_dir = copy_without_skims(village, tmp_path / "in")
    output_files = OutputFiles(streets="streets.csv")
    write_lines(
        data_dir / output_files.accessibility, "TAZ,pctemp10a", [(10, 0.5), (77, 0.25)]
    )
    write_lines(data_dir / output_files.density, "actden,taz", [("inf", 10.0)])
    with pytest.raises(InputError, match="streets.csv"):
        ownership.assemble_model_inputs(
            spark, data_dir, tmp_path, Settings(outputs=output_files)
        )
    write_lines(data_dir / output_files.streets, "geoid,intden", [(1, 9)])
    with pytest.raises(InputError, match="blockgroup_id"):
        ownership.assemble_model_inputs(
            spark, data_dir, tmp_path, Settings(outputs=output_files)
        )

    write_lines(
        data_dir / output_files.streets, "trees,blockgroup_id,intden", [(4, 1, None)]
    )
    inputs_df = ownership.assemble_model_inputs(
        spark, data_dir, tmp_path, Settings(outputs=output_files)
    )
    assert inputs_df.columns[-4:] == ["intden", "pctemp10a", "actden", "trees"]
    assert rows_of(inputs_df, "hid", "taz", *inputs_df.columns[-4:]) == [
        (None, 77, None, 0.25, None, None),
        *((hid, 10, None, 0.5, samples.INF, 4) for hid in (1, 2, 3)),
    ]


def test_per_peak_files_and_precomputed_composites_produce_same_totals(
    spark, village, tmp_path
):
    data_dir = copy_without_skims(village, tmp_path / "in")
    tables = samples.village()
    skim_files = {}
    for mode, cores in (("road", "Drive"), ("transit", "Ride,Wait")):
        for peak in ("AM", "PM"):
            skim_rows = [
                (*times, dest, origin)
                for origin, dest, _, row_peak, *times in tables[f"{mode}_skims"]
                if row_peak == peak
            ]
            skim_files[f"{mode}_{peak.lower()}"] = f"{peak} {mode}.csv"
            write_lines(
                data_dir / f"{peak} {mode}.csv",
                f"{cores},destination,origin",
                skim_rows,
            )
    settings = Settings(
        files=skim_files,
        core_names={"congtime": "Drive", "total_ivtt": "Ride", "total_ovtt": "Wait"},
        composite_names={"congtime": "Mean"},
        outputs=OutputFiles(road_composite="car.csv", transit_composite="bus.csv"),
    )
    expected = run_sql(village, runs_sql.OWNERSHIP_RUN)
    output_dir = tmp_path / "out"

    with pytest.raises(InputError, match="congtime"):
        jobs.ownership_run(
            spark, data_dir, output_dir, replace(settings, core_names={})
        )
    incomplete_files = {**skim_files, "road_pm": "absent.csv"}
    with pytest.raises(InputError, match="absent.csv"):
        jobs.ownership_run(
            spark, data_dir, output_dir, replace(settings, files=incomplete_files)
        )
    assert_same_table(
        jobs.ownership_run(spark, data_dir, output_dir, settings), expected
    )
    assert list(read_csv_rows(output_dir / "car.csv")[0])[2:] == [
        "am_congtime",
        "pm_congtime",
        "Mean",
    ]

    composite_files = {
        "road_composite": str(output_dir / "car.csv"),
        "transit_composite": str(output_dir / "bus.csv"),
    }
    study = Study.open(spark, data_dir, replace(settings, files=composite_files))
    assert runs.run_model(study, str(output_dir)) == ["preprocess", "model"]
    assert_same_table(runs.read_final_output(study, str(output_dir)), expected)
    assert_same_table(study.totals, expected)


def test_extra_columns_pass_through_to_results_and_can_be_aggregated(
    spark, village, tmp_path
):
    rows = [(1, 1002, 10, 2, " Ash ", 4, "NA"), (2, 1001, 10, 3, None, None, "007")]
    write_lines(tmp_path / "own.csv", "HID,block_id,taz,Persons,town,bikes,note", rows)
    settings = Settings(
        specification=Specification(intercept=0),
        totals_key="town",
        totals_columns=("persons", "bikes", "vehicles"),
    )
    path = str(tmp_path / "own.csv")
    jobs.model_run(spark, village, tmp_path, settings, path)

    results = read_csv_rows(tmp_path / settings.outputs.results)
    assert sorted((r["hid"], r["bikes"], r["note"]) for r in results) == [
        ("1", "2.0", "NA"),
        ("1", "2.0", "NA"),
        ("2", "0.0", "007"),
    ]
    assert read_csv_rows(tmp_path / settings.outputs.totals) == [
        {"town": " Ash ", "persons": "2.0", "bikes": "4.0", "vehicles": "1.0"},
        {"town": "0", "persons": "3.0", "bikes": "0.0", "vehicles": "1.0"},
    ]
    for invalid_override in ({"totals_key": "county"}, {"totals_columns": ("county",)}):
        with pytest.raises(SettingsError, match="county"):
            jobs.model_run(
                spark, village, tmp_path, replace(settings, **invalid_override), path
            )


def test_rejects_duplicate_or_invalid_output_names():
    for invalid_names in (
        {"totals": "model_inputs.csv"},
        {"totals": ""},
        {"totals": ".."},
    ):
        with pytest.raises(SettingsError, match="name of its own"):
            OutputFiles(**invalid_names)
