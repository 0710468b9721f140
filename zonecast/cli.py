"""Command-line interface: `python -m zonecast list` and `python -m zonecast run JOB ...`."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from zonecast.errors import SettingsError, ZonecastError
from zonecast.jobs import (
    accessibility,
    estimation,
    households,
    landuse,
    ownership,
    reports,
    runs,
    skims,
    specifications,
    steps,
    streams,
)
from zonecast.session import start_session
from zonecast.settings import Settings
from zonecast.sources.csv_files import publish_csv
from zonecast.sources.documents import load_settings, load_specification
from zonecast.sources.files import child

Job = Callable[..., DataFrame]

JOB_MODULES = (
    runs,
    ownership,
    skims,
    accessibility,
    landuse,
    households,
    specifications,
    reports,
    estimation,
    streams,
    steps,
)
JOBS: dict[str, Job] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_RESERVED_PARAMS = {"spark", "data_dir", "out_dir", "settings", "specification"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_job_list())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("zonecast").setLevel(logging.INFO)
    try:
        _run_job(args)
    except ZonecastError as error:
        print(f"zonecast: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "zonecast", description="Household vehicle ownership jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", help="a name from `zonecast list`")
    run_parser.add_argument("--data", required=True, help="folder of input tables")
    run_parser.add_argument("--out", required=True, help="folder for the outputs")
    run_parser.add_argument("--settings", help="settings file, JSON or YAML")
    run_parser.add_argument(
        "--specification", help="model specification that overrides the settings'"
    )
    run_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--option",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="a further argument of the job; the value is JSON or plain text",
    )
    return parser


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _format_job_list() -> str:
    lines = []
    for module in JOB_MODULES:
        lines += ["", _get_doc_summary(module)]
        module_jobs = {
            name: job for name, job in JOBS.items() if job.__module__ == module.__name__
        }
        lines += [
            f"  {name:30}{_get_doc_summary(job)}" for name, job in module_jobs.items()
        ]
    return "\n".join(lines[1:])


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _run_job(args: argparse.Namespace) -> None:
    """Run a job, saving its result as `<job>.csv` unless the job writes its own output."""
    if args.job not in JOBS:
        raise SettingsError(f"there is no job {args.job!r}; see `zonecast list`")
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    allowed_options = sorted(parameters.keys() - _RESERVED_PARAMS)
    options = dict(args.option)
    if unknown := sorted(options.keys() - allowed_options):
        raise SettingsError(
            f"{args.job} has no options {unknown}; it takes {allowed_options}"
        )

    spark = start_session(args.master)
    if "settings" in parameters:
        options["settings"] = _settings(spark, args, parameters["settings"].default)
    if "out_dir" in parameters:
        result_df = job(spark, args.data, args.out, **options)
    else:
        result_df = publish_csv(
            job(spark, args.data, **options), child(args.out, f"{args.job}.csv")
        )
    result_df.show()


def _settings(
    spark: SparkSession, args: argparse.Namespace, default: Settings
) -> Settings:
    settings = load_settings(spark, args.settings) if args.settings else default
    if args.specification:
        return replace(
            settings, specification=load_specification(spark, args.specification)
        )
    return settings
