"""Test reports and audits against hand-computed results, with one edge case per rule."""

import math

import pytest

from tests import samples
from tests.samples import NAN
from tests.support import rows_of, run_concurrently, write_inputs
from zonecast.cli import JOBS

T, F = True, False
LOG_MEANS = {10: (0.944588, 0.172028, 0.610388), 20: (-0.283265, -0.803865, -0.885565)}


def odd_village():
    """Return the village sample with data quality issues added.

    The issues do not affect its accessibility, density or scores.
    """
    tables = samples.village()
    survey_responses = {1: 5, 2: 0, 3: -1, 5: 0, 7: 1}
    ages = {(5, 1): 65, (5, 2): 64, (5, 3): 18, (5, 4): 17, (5, 5): -1, (6, 1): None}
    tables["person_records"] = [
        (
            *row,
            ages.get(row[:2], 40),
            row[1] <= row[5],
            "own",
            survey_responses.get(row[0]),
        )
        for row in tables["person_records"]
    ] + [
        (9, 2, 6, None, 2, 1, NAN, 40, T),
        (9, 3, 7, 7001, 2, 1, 5),
        *[(10, 1, None, None, None, 0, None)] * 2,
        (11, 1, 8, 8001, 1, 1, 1),
        (12, 1, 8, 8002, 1, 0, 1),
    ]
    tables["employment"] = [
        (10, 100, 50, None, 0),
        (20, 300, 150, 30, 0),
        (30, 600, None, 10, 0),
        (40, 1000, 9, 9, 9),
    ]
    tables["road_skims"].remove((10, 10, "base", "PM", 0))
    tables["transit_skims"] += [
        (10, 20, "tram", "AM", 3, 1),
        (30, 10, "tram", "AM", 4, 4),
        (30, 10, "tram", "PM", 4, 4),
        (99, 10, "tram", "PM", -1, NAN),
    ]
    tables["block_lookup"] += [(4001, 10), (8001, None), (8002, 99)]
    tables["block_crosswalk"] += [
        (4001, 30, 0.5),
        (4001, 20, 0.5),
        (4002, 30, 0.4),
        (4003, None, 1),
        (4004, 30, 1),
    ]
    tables["model_specs"] = [
        ("bad", 2, "Workers", 1),
        ("bad", 1, "k", 0),
        ("flat", 1, "k", 0.7),
        ("half", 1, "k", None, "x"),
        ("half", 2, "workers", 1),
        ("rich", 1, "k", 0),
        ("rich", 2, "hh_inc", 0.001),
    ]
    return tables


def weight(minutes):
    return 0.5 ** (minutes / 15)


def decay_accessibility_row(taz, road, transit):
    return taz, road, transit, transit / road


def class_probabilities(log_mean):
    mean = math.exp(log_mean)
    pmf = [math.exp(-mean) * mean**count / math.factorial(count) for count in range(3)]
    return *pmf, 1 - sum(pmf)


EXPECTED_VEHICLES = sum(
    math.exp(value) for values in LOG_MEANS.values() for value in values
)
LOW_INCOME_SHARE = math.exp(LOG_MEANS[10][1]) / sum(map(math.exp, LOG_MEANS[10]))

# Per job: the expected row count, followed by all rows or a subset that exercises its rules.
EXPECTED_RESULTS = {
    "accessibility_by_income": (
        5,
        (0, 1, 0.7, 0.7, 0.7, 0),
        (1, 1, 0.9, 0, 0, 1),
        (2, 2, 0.9, 0, 0, 1),
        (3, 1, 0.7, 0.7, 0.7, 0),
        (4, 1, 0.7, 0.7, 0.7, 0),
    ),
    "accessibility_curve": (
        72,
        (10, "road", 5, 0, 0),
        (10, "transit", 40, 0, 0),
        (10, "transit", 45, 300, 0.3),
        (30, "road", 5, 600, 0.6),
        (30, "road", 30, 900, 0.9),
        (30, "road", 35, 1000, 1),
    ),
    "sector_accessibility": (
        9,
        (10, "service", 0, 0.75, 0),
        (20, "service", 0.25, 0.25, 0.25),
        (30, "service", 0, 0.75, 0.75),
        (10, "retail", 0.25, 1, 0),
        (20, "retail", 0, 0.25, 0.25),
        (30, "retail", 0.25, 1, 0.75),
        (30, "basic", None, None, None),
    ),
    "peak_accessibility": (
        6,
        (10, "AM", 0.6, 0.9, 0),
        (10, "PM", 0.6, 0.9, 0),
        (20, "AM", 0.1, 0.7, 0.7),
        (20, "PM", 0, 0.7, 0.7),
        (30, "AM", 0.6, 1, 0.3),
        (30, "PM", 0.6, 0.6, 0.3),
    ),
    "scenario_accessibility": (
        9,
        ("tram", 10, "pctemp30a", 0, 900, 0, -0.9),
        ("tram", 10, "pctemp30t", 600, 0, 0.6, 0.6),
        ("tram", 20, "pctemp30t", 0, 600, 0.1, -0.6),
        ("tram", 30, "pctemp30t", 0, 300, 0, -0.3),
    ),
    "decay_accessibility": (
        3,
        decay_accessibility_row(10, 300 * weight(12) + 600 * weight(8), 37.5),
        decay_accessibility_row(
            20, 100 * weight(10) + 600 * weight(25), 25 + 600 * weight(28)
        ),
        decay_accessibility_row(
            30, 100 * weight(31) + 75 + 600 * weight(5), 300 * weight(20)
        ),
    ),
    "competitive_accessibility": (
        3,
        (10, 10.5, 200),
        (20, 1.5, 700 / 10.5),
        (30, 10.5, 200 + 700 / 10.5),
    ),
    "minutes_to_jobs": (
        18,
        (10, "road", 500, 31, 900),
        (10, "road", 1000, None, None),
        (20, "transit", 500, 20, 600),
        (30, "road", 500, 5, 600),
        (30, "road", 1000, 25, 1000),
        (30, "transit", 500, None, None),
    ),
    "intrazonal_times": (
        3,
        (10, 10.25, T, 0.6, 1),
        (20, 10.5, T, 0.1, 1),
        (30, 5, F, 0.6, 0.9),
    ),
    "skim_audit": (
        10,
        ("base", "AM", "congtime", 16, 0, 9, 0, 0, 0, 4, 114 / 7, 30),
        ("tram", "PM", "total_ivtt", 2, 0, 0, 1, 1, 2, 4, 4, 4),
        ("tram", "PM", "total_ovtt", 2, 1, 0, 0, 1, 2, 4, 4, 4),
    ),
    "skim_asymmetry": (1, ("road", 10, 30, 31, 8, 3.875)),
    "strict_skim_composite": (
        9,
        (10, 10, None, 0, T, F),
        (10, 20, 10, 30, F, F),
        (30, 10, 8, None, F, F),
    ),
    "crosswalk_audit": (
        11,
        (1002, 2, 2, 1, 2, "ok"),
        (4001, 2, 2, 1, 0, "zone_conflict"),
        (4002, 1, 1, 0.4, 0, "bad_sum"),
        (4003, 1, 0, 1, 0, "bad_piece"),
        (4004, 1, 1, 1, 0, "no_lookup"),
        (9001, 0, 0, 0, 1, "no_split"),
    ),
    "dominant_zone_lookup": (
        7,
        (1002, 10, 0.5, 10, T),
        (4001, 20, 0.5, 10, F),
        (4002, 30, 0.4, None, F),
    ),
    "zone_coverage_audit": (
        5,
        (10, T, T, T, T, T, T, T, T, T),
        (30, T, T, T, T, T, F, T, T, T),
        (40, T, F, T, T, T, T, T, T, T),
        (99, F, F, F, F, F, T, F, F, T),
    ),
    "household_roster_audit": (
        3,
        (9, 2, 0, T, F, F, T),
        (10, 1, 1, F, T, F, F),
        (11, 1, 0, F, F, T, F),
    ),
    "household_rebuild": (
        12,
        (6, 2, 2001, 7, 2, -500),
        (9, 7, 7001, 2, 1, 5),
        (10, None, None, 1, 0, None),
        (11, 8, 8001, 1, 0, 1),
    ),
    "household_attrition": (
        6,
        ("kept", 6, 22, 6 / 12),
        ("no_block", 2, 0, 2 / 12),
        ("no_zone", 1, 1, 1 / 12),
        ("not_in_lookup", 1, 1, 1 / 12),
        ("outside_region", 1, 2, 1 / 12),
        ("unknown_zone", 1, 1, 1 / 12),
    ),
    "custom_category_totals": (
        4,
        (10, 3, *(1, 1, 1, 0, 0, 0, 0), *(1, 1, 1), *(0, 2, 1, 0, 0), 2),
        (20, 3, *(0, 0, 0, 1, 1, 0, 1), *(0, 0, 3), *(0, 0, 1, 1, 0), 1),
    ),
    "specification_check": (
        7,
        ("bad", 1, "k", None, "intercept", F),
        ("bad", 2, "Workers", "Workers", "no_column", F),
        ("flat", 1, "k", None, "intercept", T),
        ("half", 1, "k", None, "no_coefficient", F),
        ("half", 2, "workers", None, "unmapped", F),
        ("rich", 2, "hh_inc", "hh_inc", "ok", T),
    ),
    "specification_comparison": (
        7,
        ("flat", 0, 2, 2, 2 / 6),
        ("flat", 1, 2, 2, 2 / 6),
        ("flat", 2, 2, 1, 1 / 6),
        ("flat", 3, 2, 1, 1 / 6),
        ("rich", 0, 1, 1, 1 / 3),
        ("rich", 1, 3, 1, 1 / 3),
        ("rich", 2, 3, 1, 1 / 3),
    ),
    "fleet_rollup": (
        4,
        ("zone", "10", 3, 6, 6, 0, 2, 1),
        ("zone", "20", 3, 16, 1, 2, 1 / 3, 1 / 16),
        ("town", "Ash", 6, 22, 7, 2, 7 / 6, 7 / 22),
        ("region", "METRO", 6, 22, 7, 2, 7 / 6, 7 / 22),
    ),
    "market_segments": (
        6,
        (10, 1, 0, 2, 3, 1),
        (10, 2, 1, 1, 1, 1),
        (10, 3, 2, 2, 2, 1),
        (20, 4, 3, 3, 1, 1),
        (20, 5, 2, -1, 0, 1),
        (20, 5, 3, 4, 0, 1),
    ),
    "vehicle_sufficiency": (2, (10, 0, 0, 3, 0), (20, 2, 1, 0, 8)),
    "ownership_by_density": (
        2,
        (1, 3, 0.207, 0.207, 2, 0),
        (6, 3, 92.125, 92.125, 1 / 3, 2 / 3),
    ),
    "transit_gap_zones": (0,),
    "model_input_profile": (
        10,
        ("workers", 0, 0, 6, 1, 0, 4, 2, math.sqrt(10 / 6)),
        ("intden", 0, 0, 6, 0, 15, 150, 82.5, 67.5),
        ("pctemp30t", 0, 0, 6, 3, 0, 0.7, 0.35, 0.35),
    ),
    "term_contributions": (
        28,
        (10, "intden", 15, -0.0096, -0.0096),
        (10, "dum_income", 1 / 3, -0.2752 / 3, -0.2752 * LOW_INCOME_SHARE),
    ),
    "sensitivity_sweep": (
        20,
        *(
            (name, 100, 2, 2, 1, 1, 7, EXPECTED_VEHICLES)
            for name in ("hh_inc", "actden", "intden", "pctemp30t")
        ),
        (
            "hh_inc",
            50,
            2,
            3,
            1,
            0,
            5,
            EXPECTED_VEHICLES - 4.412900 * (1 - math.exp(-0.2752)),
        ),
    ),
    "survey_validation": (
        16,
        (0, 0, 1, 0.5, 1),
        (0, 1, 1, 0.5, 1),
        (0, 2, 0, 0, None),
        (1, 1, 0, None, 0),
        (3, 3, 1, 1, 1),
    ),
    "class_probabilities": (
        7,
        (5, 20, *class_probabilities(-0.803865)),
        (0, 30, *class_probabilities(-0.091560)),
    ),
    "custom_model_totals": (
        2,
        (10, *(1, 1, 1, 0, 0), *(1, 1, 1, 0), *(1, 2, 0, 0), *(1, 1, 1, 1)),
        (20, *(0, 0, 0, 1, 2), *(0, 0, 1, 2), *(0, 0, 1, 1), *(2, 1, 0, 0)),
    ),
    "person_results": (
        5,
        (10, "adult", 6, 0, 0, 0),
        (20, "adult", 12, 8, 3, 8 / 12),
        (20, "child", 1, 1, 1, 1),
        (20, "senior", 1, 1, 1, 1),
        (20, "unknown", 2, 2, 1, 1),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd_village"), **odd_village())


@pytest.fixture(scope="module")
def rows(spark, folder):
    return run_concurrently(
        {
            name: lambda n=name: rows_of(JOBS[n](spark, folder))
            for name in EXPECTED_RESULTS
        }
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_rows(rows, name):
    expected_count, *expected_rows = EXPECTED_RESULTS[name]

    assert len(rows(name)) == expected_count
    assert [
        row for row in expected_rows if pytest.approx(row, abs=1e-5) not in rows(name)
    ] == []


def test_accessibility_curve_matches_metrics_at_their_thresholds(rows):
    shares = {row[:3]: row[4] for row in rows("accessibility_curve")}
    metrics = [("road", 10), ("road", 30), ("transit", 30)]

    assert [[shares[(taz, *metric)] for metric in metrics] for taz in (10, 20, 30)] == [
        [0.6, 0.9, 0.0],
        [0.1, 0.7, 0.7],
        [0.6, 0.9, 0.3],
    ]


def test_competitive_accessibility_allocates_all_jobs(rows):
    workers = {10: 1.5, 20: 10.5, 30: 0}
    allocated_jobs = sum(
        jobs_per_worker * workers[taz]
        for taz, _, jobs_per_worker in rows("competitive_accessibility")
    )

    assert allocated_jobs == pytest.approx(1000)


def test_contributions_plus_intercept_equal_average_log_mean(rows):
    for taz, log_means in LOG_MEANS.items():
        total_contribution = sum(
            row[3] for row in rows("term_contributions") if row[0] == taz
        )
        assert total_contribution - 0.09 == pytest.approx(sum(log_means) / 3, abs=1e-6)


def test_input_profile_counts_every_household_in_every_column(rows):
    assert {sum(row[1:4]) for row in rows("model_input_profile")} == {6}


def test_vehicle_deficient_zone_is_transit_gap_only_with_low_accessibility(
    spark, folder
):
    gaps_df = JOBS["transit_gap_zones"](spark, folder, transit="pctemp10a")

    assert rows_of(gaps_df) == [(20, "Ash", 1, 3, 0.1)]


def test_each_fleet_change_is_attributed_to_one_cause(spark, tmp_path):
    changes = [
        (1, T),
        (2, F, 2, 2001, 2, 1, 34999),
        (3, F, 1, 1002, 3, 2, 35000),
        (4, F, 2, 2001, 4, 3, 100),
        (8, F, 1, 1001, 1, 1, 20000),
        (50, F, 1, 1001, 1, 0, 50000),
        (51, T),
    ]
    feed = [
        (hid, hid, samples.feed_timestamp(1), samples.feed_timestamp(1), *values)
        for hid, *values in changes
    ]
    data_dir = write_inputs(tmp_path, **samples.village(), household_updates=feed)

    assert rows_of(JOBS["fleet_change_causes"](spark, data_dir)) == [
        (10, "added", 0, 1, 0, 3, 3),
        (10, "moved", 1, 1, 1, 1, 0),
        (10, "removed", 1, 0, 3, 0, -3),
        (10, "unchanged", 1, 1, 2, 2, 0),
        (20, "moved", 0, 1, 0, 1, 1),
        (20, "revised", 1, 1, 1, 1, 0),
        (20, "unchanged", 2, 2, 0, 0, 0),
    ]
