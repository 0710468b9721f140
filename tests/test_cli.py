"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from tests.support import rows_of
from zonecast.cli import JOBS, main
from zonecast.sources.csv_files import CsvFiles

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


def run(job, data_dir, out_dir, *arguments):
    return main(
        [
            "run",
            job,
            "--data",
            str(data_dir),
            "--out",
            str(out_dir),
            *map(str, arguments),
        ]
    )


def test_list_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]

    assert JOBS.keys() <= {entry[0] for entry in entries if len(entry) == 2}


def test_job_runs_with_settings_and_specification_files(spark, village, tmp_path):
    settings_args = ("--settings", EXAMPLES_DIR / "settings.yml")
    specification_args = ("--specification", EXAMPLES_DIR / "specification.yml")

    assert (
        run("zone_totals", village, tmp_path, *settings_args, *specification_args) == 0
    )
    totals = CsvFiles(spark, str(tmp_path / "zone_totals.csv"))
    assert rows_of(totals.read({"taz": "bigint", "hh_veh2": "double"})) == [
        (10, 1),
        (20, 2),
    ]


def test_report_accepts_options_and_writes_output(spark, village, tmp_path):
    assert (
        run("accessibility_curve", village, tmp_path, "--option", "thresholds=[12]")
        == 0
    )
    curve = CsvFiles(spark, str(tmp_path / "accessibility_curve.csv"))

    assert rows_of(curve.read({"threshold": "int"})) == [(12,)] * 6


@pytest.mark.parametrize(
    ("job", "arguments", "complaint"),
    [
        ("zone_total", (), "no job"),
        ("skim_asymmetry", ("--option", "rate=2"), "takes ['ratio']"),
        ("zone_totals", ("--settings", "absent.yml"), "no such file"),
        ("zone_totals", (), "no input"),
    ],
)
def test_errors_print_message_and_return_nonzero_exit_code(
    spark, tmp_path, capsys, job, arguments, complaint
):
    assert run(job, tmp_path, tmp_path, *arguments) == 1
    assert complaint in capsys.readouterr().err
