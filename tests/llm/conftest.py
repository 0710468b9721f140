"""Fixtures for the results of the corpus jobs on the prepared dataset."""

import pytest

from tests.support import run_concurrently
from zonecast.llm.__main__ import JOBS


@pytest.fixture(scope="session")
def job_rows(spark, prepared):
    """Return a function that looks up a job's output rows by job name."""
    return run_concurrently(
        {n: lambda n=n: JOBS[n](spark, prepared).collect() for n in JOBS}
    )
