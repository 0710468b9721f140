"""Test that every job with a reference SQL query matches DuckDB's result for that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_table, run_sql
from zonecast.cli import JOBS


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job.__name__.upper(), None
    )


REFERENCE_SQL_BY_JOB = {
    name: sql for name, job in JOBS.items() if (sql := get_reference_sql(job))
}


@pytest.mark.parametrize(
    "name", [pytest.param(n, marks=pytest.mark.job(n)) for n in REFERENCE_SQL_BY_JOB]
)
def test_job_matches_reference_sql(run, tables, name):
    assert_same_table(run.table, run_sql(tables, REFERENCE_SQL_BY_JOB[name]))
