"""Check each intermediate table of a run on the village sample against hand-computed rows."""

from functools import partial

import pytest

from tests import samples
from tests.support import rows_of, run_concurrently, write_inputs
from zonecast.cli import JOBS
from zonecast.jobs import steps

# Maps each job name to its expected row count, followed by a sample of expected rows.
EXPECTED_RESULTS = {
    "region_zones": (3, (10,), (20,), (30,)),
    "scenario_cells": (
        64,
        (10, 20, "base", "AM", 9, None, None),
        (40, 20, "base", "PM", None, 0.5, 0.5),
    ),
    "region_cells": (36, (30, 20, "base", "PM", 26, None, None)),
    "peak_times": (16, (10, 20, 9, 11, 15, 15, 15, 15), (30, 10, 7, 9, *[None] * 4)),
    "average_road_times": (16, (10, 30, 31), (40, 10, 1)),
    "average_transit_times": (16, (20, 10, 45), (30, 10, None)),
    "export_travel_times": (16, (20, 30, 29, 31, 10, 10, 10, 10, 30, 20)),
    "delivered_jobs": (4, (10, 100), (40, 1000)),
    "zone_jobs": (3, (10, 100), (20, 300), (30, 600)),
    "regional_jobs": (1, (1000,)),
    "cells_within_reach": (9, (10, 10, 0, 0, 0), (10, 20, 1, 1, 1), (20, 10, 0, 1, 0)),
    "road_cell_jobs": (9, (30, 10, 8, 600, 10)),
    "reachable_jobs": (3, (10, 600, 900, 0), (20, 100, 700, 700)),
    "job_shares": (3, (20, 0.1, 0.7, 0.7, 1000)),
    "zone_measures": (
        3,
        (10, 0.6, 0.9, 0, 0.207, 0.013903),
        (30, 0.6, 0.9, 0.3, None, None),
    ),
    "population_pieces": (5, (1002, 20, 0.5, 1, 2.5, 1.5), (2001, 20, 1, 3, 16, 9)),
    "density_terms": (
        3,
        (10, 3.5, 0, 100, 0.5, 0.207),
        (20, 18.5, 50, 300, 0.004, 92.125),
    ),
    "balance_terms": (3, (10, 3.5, 0, 100, 0.013903)),
    "state_block_groups": (2, (1, 25, 1, 2, 3, 4, 5)),
    "intersection_terms": (2, (2, 10, 20, 30, 40, 50, 150)),
    "four_way_terms": (2, (1, 3, 5, 8)),
    "forecast_persons": (26, (6, 7, 2, 2001, 7, 2, -500), (9, 1, 1, 1001, 1, 0, 50000)),
    "household_records": (8, (6, 2, 2001, 7, 2, -500)),
    "export_households": (8, (8, 9, 9001, 1, 1, 20000)),
    "size_flags": (8, (2, 2, 0, 1, 0, 0, 0), (6, 7, 0, 0, 0, 0, 1)),
    "worker_flags": (8, (1, 0, 1, 0, 0, 0), (5, 4, 0, 0, 0, 1)),
    "low_income_flag": (8, (2, 34999, 1), (3, 35000, 0), (6, -500, 1)),
    "income_band_flags": (8, (3, 35000, 0, 1, 0, 0), (6, -500, 0, 0, 0, 0)),
    "household_zones": (8, (7, 3001, 40), (8, 9001, None)),
    "household_streets": (8, (4, 2, 150, 80), (7, 3, None, None)),
    "household_accessibility": (
        7,
        (4, 2001, 20, 0.1, 0.7, 0.7),
        (None, None, 30, 0.6, 0.9, 0.3),
    ),
    "household_density": (6, (1, 1001, 10, 0.207, 0.013903)),
    "filled_inputs": (7, (*[0] * 6, 30, *[0] * 16, 0.6, 0.9, 0.3, 0, 0)),
    "log_means": (7, (1, 10, 0.944588), (0, 30, -0.09156)),
    "vehicle_counts": (7, (1, 10, 3), (5, 20, 0)),
    "vehicle_flags": (7, (1, 10, 0, 0, 0, 1), (3, 10, 0, 0, 1, 0)),
    "class_probabilities": (7, (2, 10, 0.304918, 0.362155, 0.215068, 0.117859)),
    "household_fragments": (9, (1, 1001, 10, 3, 0.5), (2, 1002, 10, 1, 0.5)),
    "fragment_counts": (
        9,
        (2, 10, *(0, 0.5, 0, 0, 0), *(0, 0.5, 0, 0), *(0.5, 0, 0, 0), *(0, 0.5, 0, 0)),
    ),
    "unrounded_totals": (
        2,
        (10, *(1.5, 1, 1, 0, 0), *(1.5, 1, 1, 0), *(1, 2.5, 0, 0), *(0, 1, 1, 1.5)),
    ),
    "rounding_effects": (34, (10, "hhsize_cat1", 1.5, 2), (10, "hhinc_cat2", 2.5, 2)),
    "vehicle_totals": (2, (10, 0, 1, 1, 2), (20, 2, 1, 0, 0)),
}


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    """Run every step job on an extended village sample.

    Adds one person through a feed file, and a crosswalk row with a null zone for the first
    household's block.
    """
    tables = samples.village()
    tables["block_crosswalk"].append((1001, None, 0.5))
    person_file = (
        1,
        "new.csv",
        samples.FEED_START,
        f"{samples.PERSON_HEADER}\n9,1,1,1001,1,0,50000",
    )
    data_dir = write_inputs(
        tmp_path_factory.mktemp("steps"), **tables, person_files=[person_file]
    )

    def run_job(name):
        return rows_of(JOBS[name](spark, data_dir))

    return run_concurrently({name: partial(run_job, name) for name in EXPECTED_RESULTS})


def test_every_step_has_expected_results():
    assert EXPECTED_RESULTS.keys() == {
        name for name, job in JOBS.items() if job.__module__ == steps.__name__
    }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_step_output_matches_expected_rows(rows, name):
    expected_count, *expected_rows = EXPECTED_RESULTS[name]

    assert len(rows(name)) == expected_count
    assert [
        row for row in expected_rows if pytest.approx(row, abs=1e-5) not in rows(name)
    ] == []
