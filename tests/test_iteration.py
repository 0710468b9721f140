"""Test iterative skim jobs against pure-Python references, and non-convergence handling."""

import math
from collections import Counter
from itertools import count

import pytest

from tests.support import frame, rows_of, run_sql
from zonecast import ConvergenceError
from zonecast.jobs import estimation
from zonecast.jobs.landuse_sql import ZONE_POPULATION
from zonecast.jobs.skims_sql import ROAD_SKIM_COMPOSITE
from zonecast.operators.gap_fill import fill_gaps


def reference_gap_fill(cells):
    times = {cell[:4]: cell[4] for cell in cells if cell[2] != cell[3]}
    known = {key: t for key, t in times.items() if t is not None and 0 < t < math.inf}
    gaps = {key: (None, None) for key, t in times.items() if t is None or not t >= 0}
    zones = {key[3] for key in times}
    for iteration in count(1):
        filled = {}
        for scenario, peak, origin, destination in gaps.keys() - known.keys():
            legs = [
                ((scenario, peak, origin, z), (scenario, peak, z, destination))
                for z in zones
            ]
            if path_times := [
                known[a] + known[b] for a, b in legs if a in known and b in known
            ]:
                filled[scenario, peak, origin, destination] = min(path_times)
        if not filled:
            return sorted((*key, *result) for key, result in gaps.items())
        known.update(filled)
        gaps.update({key: (time, iteration) for key, time in filled.items()})


@pytest.mark.job("road_skim_gap_fill")
def test_gap_fill_matches_brute_force_search(run, tables):
    cells = run_sql(
        tables, "SELECT scenario, peak, origin, destination, congtime FROM road_skims"
    )

    assert rows_of(run.table) == reference_gap_fill(rows_of(cells))


def test_filled_gaps_are_reused_in_later_passes_and_never_overwritten(spark):
    chain = [(zone, zone + 1, 1.0) for zone in range(5)]
    detour = [(0, 9, 50.0), (9, 4, 50.0)]
    gaps = [(0, 2, None), (0, 3, math.nan), (0, 4, -99.0), (0, 5, None), (5, 0, None)]
    ignored = [(1, 1, None), (5, 9, 0.0), (9, 0, 1.0)]
    cells = [("base", "AM", *cell) for cell in chain + detour + gaps + ignored]
    schema = "scenario string, peak string, origin bigint, destination bigint, congtime double"

    assert [row[2:] for row in rows_of(fill_gaps(frame(spark, schema, cells)))] == [
        (0, 2, 2, 1),
        (0, 3, 3, 2),
        (0, 4, 100, 1),
        (0, 5, 101, 2),
        (5, 0, None, None),
    ]


@pytest.mark.job("balanced_accessibility")
def test_balanced_accessibility_matches_ten_reference_iterations(run, tables):
    sql = f"""
        SELECT origin, destination, pow(0.5, congtime / 15), hh_workers, tot_emp
        FROM ({ROAD_SKIM_COMPOSITE})
        JOIN ({ZONE_POPULATION}) ON taz = origin JOIN employment ON id = destination
        WHERE congtime > 0 AND congtime <= 60 AND hh_workers > 0 AND tot_emp > 0
    """
    od_pairs = rows_of(run_sql(tables, sql))
    demand = {pair[1]: 1 for pair in od_pairs}
    for _ in range(10):
        access = Counter()
        for origin, destination, weight, _, jobs in od_pairs:
            access[origin] += weight * jobs / demand[destination]
        demand = Counter()
        for origin, destination, weight, workers, _ in od_pairs:
            demand[destination] += weight * workers / access[origin]
    workers_by_zone = {pair[0]: pair[3] for pair in od_pairs}
    weighted_mean = sum(access[zone] * workers_by_zone[zone] for zone in access) / sum(
        workers_by_zone.values()
    )

    actual = dict(rows_of(run.table))
    assert actual == pytest.approx(
        {zone: value / weighted_mean for zone, value in access.items()}, rel=1e-9
    )


@pytest.mark.parametrize(
    ("module", "job"),
    [
        ("newton", estimation.fit_poisson_model),
        ("area_types", estimation.zone_area_types),
    ],
)
def test_raises_convergence_error_after_max_passes(
    spark, awkward, monkeypatch, module, job
):
    monkeypatch.setattr(f"zonecast.estimation.{module}.MAX_PASSES", 1)

    with pytest.raises(ConvergenceError, match="after 1 passes"):
        job(spark, awkward)
