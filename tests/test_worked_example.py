"""End-to-end model tests on the small village dataset, with hand-calculated expected results."""

import pytest

from tests.support import rows_of
from zonecast import Settings, Study


def approx_rows(rows):
    return [pytest.approx(row, abs=1e-6) for row in rows]


@pytest.fixture(scope="module")
def study(spark, village):
    return Study.open(spark, village)


def test_inbound_accessibility_counts_employment_at_origins(study):
    expected = [(10, 0.6, 0.9, 0.0), (20, 0.1, 0.7, 0.7), (30, 0.6, 0.9, 0.3)]
    assert rows_of(study.accessibility) == expected


def test_outbound_accessibility_counts_employment_at_destinations(spark, village):
    outbound_df = Study.open(
        spark, village, Settings(direction="outbound")
    ).accessibility
    assert rows_of(outbound_df) == [
        (10, 0.3, 0.3, 0.3),
        (20, 0.0, 0.7, 0.6),
        (30, 0.7, 1.0, 0.3),
    ]


def test_column_names_are_derived_from_thresholds(spark, village):
    settings = Settings(road_thresholds=(7.5, 31), transit_thresholds=())
    shares_df = Study.open(spark, village, settings).accessibility

    assert shares_df.columns == ["taz", "pctemp7.5a", "pctemp31a"]
    assert rows_of(shares_df) == [(10, 0.0, 0.9), (20, 0.0, 0.7), (30, 0.6, 1.0)]


def test_density_includes_only_zones_with_households(study):
    expected = [(10, 0.207, 0.013903), (20, 92.125, 0.087345), (40, 0.2505, 0.0008)]
    assert rows_of(study.density) == approx_rows(expected)


def test_streets_are_filtered_by_state(spark, village, study):
    assert rows_of(study.streets) == [(1, 15, 8), (2, 150, 80)]
    assert rows_of(Study.open(spark, village, Settings(state=33)).streets) == [
        (3, 5, 2)
    ]


def test_scores_include_placeholder_row_for_empty_zone(study):
    assert rows_of(study.scored, "hid", "taz", "log_veh", "vehicles") == approx_rows(
        [
            (0, 30, -0.091560, 1),
            (1, 10, 0.944588, 3),
            (2, 10, 0.172028, 1),
            (3, 10, 0.610388, 2),
            (4, 20, -0.283265, 1),
            (5, 20, -0.803865, 0),
            (6, 20, -0.885565, 0),
        ]
    )


def test_totals_assign_fragments_to_household_zone(study):
    assert rows_of(study.totals) == [
        (10, *(1, 1, 1, 0, 0), *(1, 1, 1, 0), *(1, 2, 0, 0), *(0, 1, 1, 1)),
        (20, *(0, 0, 0, 1, 2), *(0, 0, 1, 2), *(0, 0, 1, 1), *(2, 1, 0, 0)),
    ]


def test_reallocated_totals_round_half_to_even(spark, village):
    assert rows_of(
        Study.open(spark, village, Settings(zone_from="crosswalk")).totals
    ) == [
        (10, *(1, 0, 0, 0, 0), *(1, 0, 0, 0), *(0, 2, 0, 0), *(0, 0, 0, 1)),
        (20, *(0, 0, 0, 1, 2), *(0, 0, 2, 2), *(0, 0, 1, 1), *(2, 2, 0, 0)),
    ]


def test_overriding_unknown_step_raises(study):
    with pytest.raises(TypeError, match="housholds"):
        study.using(housholds=study.households)
