"""Tests for staged runs: output files, validation and resume behavior."""

from dataclasses import replace

import pyarrow.csv
import pytest

from tests import samples
from tests.support import (
    make_arrow_table,
    assert_same_table,
    read_csv_rows,
    rows_of,
    run_sql,
    write_inputs,
)
from zonecast import (
    InputError,
    Settings,
    SettingsError,
    Specification,
    SpecificationError,
    Study,
)
from zonecast.jobs import estimation, runs_sql
from zonecast.jobs import runs as jobs
from zonecast.plans import forecasts, runs
from zonecast.sources.documents import load_specification
from zonecast.sources.parquet import read_partitioned
from zonecast.sources.schemas import TABLE_SCHEMAS

OUTPUT_FILES = Settings().outputs
FOUR_VEHICLE_SETTINGS = Settings(specification=Specification(intercept=1.5))


def stop(*_):
    raise InterruptedError


def test_run_resumes_and_reruns_only_stale_stages(
    spark, village, tmp_path, monkeypatch
):
    study = Study.open(spark, village)
    out_dir = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(runs, "ordered_totals", stop)
        runs.run_model(study, out_dir)

    assert runs.run_model(study, out_dir) == ["model"]
    assert runs.run_model(study, out_dir) == []
    next((tmp_path / OUTPUT_FILES.model_inputs).glob("part-*")).write_text(
        "hid,blockgr"
    )
    assert runs.run_model(study, out_dir) == ["preprocess", "model"]
    assert_same_table(
        runs.read_final_output(study, out_dir), run_sql(village, runs_sql.OWNERSHIP_RUN)
    )

    assert runs.run_model(
        Study.open(spark, village, FOUR_VEHICLE_SETTINGS), out_dir
    ) == ["model"]
    totals = [
        (row["taz"], row["hh_veh3p"])
        for row in read_csv_rows(tmp_path / OUTPUT_FILES.totals)
    ]
    assert totals == [("10", "3.0"), ("20", "3.0")]
    assert [
        len(row) for row in read_csv_rows(tmp_path / OUTPUT_FILES.model_inputs)
    ] == [28] * 7
    assert [len(row) for row in read_csv_rows(tmp_path / OUTPUT_FILES.results)] == [
        35
    ] * 8


def test_csv_inputs_give_same_totals_and_changed_input_triggers_rerun(
    spark, village, tmp_path
):
    for name, rows in samples.village().items():
        table = make_arrow_table(TABLE_SCHEMAS[name], rows)
        headers = [
            column.upper().replace("AREA_FCT", "pop_share")
            for column in table.column_names
        ]
        pyarrow.csv.write_csv(table.rename_columns(headers), tmp_path / f"{name}.csv")
    settings = Settings(split_factor="pop_share")
    out_dir = str(tmp_path / "out")

    totals_df = jobs.ownership_run(spark, tmp_path, out_dir, settings)
    assert_same_table(totals_df, run_sql(village, runs_sql.OWNERSHIP_RUN))
    (tmp_path / "group_quarters.csv").write_text("zone,people\n10,0\n")
    assert runs.run_model(Study.open(spark, tmp_path, settings), out_dir) == [
        "preprocess",
        "model",
    ]


@pytest.mark.parametrize(
    ("settings", "error", "complaint"),
    [
        (None, SettingsError, "settings are missing"),
        (Settings(split_factor="pop_share"), InputError, "pop_share"),
        (Settings(files={"block_groups": "absent.csv"}), InputError, "absent.csv"),
        (Settings(transit_thresholds=(45,)), SpecificationError, "pctemp30t"),
    ],
)
def test_invalid_config_fails_before_writing_output(
    spark, village, tmp_path, settings, error, complaint
):
    with pytest.raises(error, match=complaint):
        jobs.ownership_run(spark, village, tmp_path, settings)

    assert not list(tmp_path.iterdir())


def test_stages_run_independently_and_aggregation_can_be_disabled(
    spark, village, tmp_path
):
    with pytest.raises(InputError, match="no composite skim"):
        jobs.preprocess_run(spark, village, tmp_path / "inputs", skim_dir=str(tmp_path))
    runs.export_skims(Study.open(spark, village), str(tmp_path))
    jobs.preprocess_run(spark, village, tmp_path / "inputs", skim_dir=str(tmp_path))
    inputs_path = str(tmp_path / "inputs" / OUTPUT_FILES.model_inputs)
    jobs.model_run(spark, village, tmp_path / "on", FOUR_VEHICLE_SETTINGS, inputs_path)
    jobs.model_run(
        spark,
        village,
        tmp_path / "off",
        replace(FOUR_VEHICLE_SETTINGS, aggregate=False),
        inputs_path,
    )

    enabled_rows, disabled_rows = (
        read_csv_rows(tmp_path / name / OUTPUT_FILES.results) for name in ("on", "off")
    )
    assert sorted(map(str, enabled_rows)) == sorted(map(str, disabled_rows))
    assert (tmp_path / "on" / OUTPUT_FILES.totals).exists()
    assert not (tmp_path / "off" / OUTPUT_FILES.totals).exists()

    custom_settings = replace(
        FOUR_VEHICLE_SETTINGS,
        totals_key="blockgroup_id",
        totals_columns=("vehicles", "persons"),
    )
    report_df = jobs.model_run(
        spark, village, tmp_path / "on", custom_settings, inputs_path
    )
    assert rows_of(report_df) == [(1, 5, 3, 12), (2, 3, 3, 12)]
    assert read_csv_rows(tmp_path / "on" / OUTPUT_FILES.totals) == [
        {"blockgroup_id": "1", "vehicles": "12.0", "persons": "6.0"},
        {"blockgroup_id": "2", "vehicles": "12.0", "persons": "16.0"},
    ]

    jobs.model_run(
        spark,
        village,
        tmp_path / "on",
        replace(FOUR_VEHICLE_SETTINGS, aggregate=False),
        inputs_path,
    )
    assert read_csv_rows(tmp_path / "on" / OUTPUT_FILES.totals) == []


def test_scenarios_resume_and_are_overwritten_individually(
    spark, tmp_path, monkeypatch
):
    tables = samples.village()
    tables["transit_skims"].append((10, 20, "tram", "AM", 3, 1))
    data_dir = write_inputs(tmp_path / "in", **tables)
    out_dir = str(tmp_path / "out")
    study = Study.open(spark, data_dir)
    compute_totals = forecasts._scenario_totals

    def interrupt_on_tram(study, names):
        return stop() if "tram" in names else compute_totals(study, names)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(forecasts, "_scenario_totals", interrupt_on_tram)
        jobs.scenario_batch_run(spark, data_dir, out_dir, scenarios_per_pass=1)
    assert forecasts.run_scenarios(study, out_dir, None, rerun=False, per_pass=4) == [
        "tram"
    ]
    expected = run_sql(data_dir, runs_sql.SCENARIO_BATCH_RUN)
    assert_same_table(forecasts.read_scenario_results(study, out_dir), expected)

    rerun_df = jobs.scenario_batch_run(
        spark, data_dir, out_dir, FOUR_VEHICLE_SETTINGS, scenarios=["tram"]
    )
    assert rows_of(rerun_df, "scenario", "taz", "hh_veh3p") == [
        ("base", 10, 1),
        ("base", 20, 0),
        ("tram", 10, 3),
        ("tram", 20, 3),
    ]
    with pytest.raises(SettingsError, match="monorail"):
        jobs.scenario_batch_run(spark, data_dir, out_dir, scenarios=["monorail"])


def test_scenarios_are_recomputed_for_new_model_and_empty_population(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", **samples.village())
    out_dir = str(tmp_path / "out")
    assert rows_of(jobs.scenario_batch_run(spark, data_dir, out_dir), "hh_veh3p") == [
        (0,),
        (1,),
    ]
    recomputed_df = jobs.scenario_batch_run(
        spark, data_dir, out_dir, FOUR_VEHICLE_SETTINGS
    )
    assert rows_of(recomputed_df, "hh_veh3p") == [(3,), (3,)]

    write_inputs(tmp_path / "in", **{**samples.village(), "person_records": []})
    assert (
        rows_of(jobs.scenario_batch_run(spark, data_dir, out_dir, scenarios=["base"]))
        == []
    )
    assert not forecasts.run_scenarios(
        Study.open(spark, data_dir), out_dir, None, rerun=False, per_pass=4
    )


def test_fitted_model_runs_but_fails_on_unscorable_zero_area_zone(spark, tmp_path):
    tables = samples.village()
    survey_rows = [
        (*row, 40, None, "own", 1 if row[0] < 4 else 3)
        for row in tables["person_records"]
    ]
    data_dir = write_inputs(
        tmp_path / "in", **{**tables, "person_records": survey_rows}
    )
    initial_settings = Settings(
        specification=Specification.from_coefficients({"k": 0, "actden": 0})
    )
    estimation.fit_poisson_model(spark, data_dir, tmp_path, initial_settings)
    fitted_spec = load_specification(
        spark, str(tmp_path / estimation.FITTED_SPECIFICATION_FILE)
    )

    report_df = jobs.model_run(spark, data_dir, tmp_path, specification=fitted_spec)
    assert rows_of(report_df, "taz", "fleet") == [(10, 3), (20, 9)]
    tables["zones"][1] = (20, "METRO", "Ash", 0)
    with pytest.raises(SpecificationError, match=r"zone 20 by actden \(1 in all\)"):
        jobs.model_run(
            spark, write_inputs(tmp_path / "in", **tables), specification=fitted_spec
        )


def test_region_partition_can_be_read_independently(spark, village, tmp_path):
    jobs.all_regions_run(spark, village, tmp_path)
    other_region_df = read_partitioned(
        spark, str(tmp_path / forecasts.REGION_TABLE), "OTHER"
    )

    assert rows_of(other_region_df) == [(40, "OTHER", 1, 1, 1, 0, 0, 1, 0)]
