"""Shared fixtures: the Spark session, input table directories, and job results."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from tests import samples
from tests.support import get_data_dir, write_inputs
from zonecast import start_session
from zonecast.cli import JOBS

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # Test queries are too short-lived to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


class JobRun(NamedTuple):
    table: pa.Table
    out_dir: Path


@pytest.fixture(scope="session")
def spark():
    session = start_session("local[*]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def village(tmp_path_factory):
    """A dataset of four zones and eight households, small enough to verify by hand."""
    return write_inputs(tmp_path_factory.mktemp("village"), **samples.village())


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A small dataset of edge-case values."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **samples.awkward())


@pytest.fixture(scope="session")
def prepared():
    """The prepared dataset with the smallest scale factor."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session", params=["prepared", "awkward"])
def tables(request):
    """Parametrise job tests over the prepared and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def job_runs(request, spark, tables, tmp_path_factory):
    """Run the selected tests' jobs concurrently, since they are mostly idle on small tables."""
    markers = (item.get_closest_marker("job") for item in request.session.items)
    job_names = dict.fromkeys(marker.args[0] for marker in markers if marker)
    output_root = tmp_path_factory.mktemp("outputs")

    def run_job(name):
        writes_output = "out_dir" in inspect.signature(JOBS[name]).parameters
        kwargs = {"out_dir": output_root / name} if writes_output else {}
        return JobRun(JOBS[name](spark, tables, **kwargs).toArrow(), output_root / name)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture
def run(request, job_runs):
    """Return the result of the job named by the test's `job` marker for the current `tables`."""
    return job_runs[request.node.get_closest_marker("job").args[0]].result()
