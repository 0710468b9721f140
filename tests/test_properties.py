"""Property-based tests for invariants that must hold for any input."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.support import frame, rows_of
from zonecast.modes import ROAD, Metric
from zonecast.operators import allocation, crosswalk
from zonecast.operators.accessibility import employment_accessibility

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


@few_examples
@given(
    times=arrays(
        float, (5, 5), elements=st.sampled_from([0, -99, 4, 10, 10.5, 30, 31, np.nan])
    ),
    jobs=arrays(int, 5, elements=st.integers(1, 1000)),
    direction=st.sampled_from(["inbound", "outbound"]),
)
def test_accessibility_matches_matrix_product(spark, times, jobs, direction):
    skim_rows = [(*od_pair, time) for od_pair, time in np.ndenumerate(times)]
    shares_df = employment_accessibility(
        frame(spark, "origin bigint, destination bigint, congtime double", skim_rows),
        frame(spark, "taz bigint, emp bigint", list(enumerate(jobs))),
        [Metric(ROAD, 10), Metric(ROAD, 30)],
        direction,
    )

    zone_times = times.T if direction == "inbound" else times
    expected = [
        ((zone_times != 0) & (zone_times <= limit)) @ jobs / jobs.sum()
        for limit in (10, 30)
    ]
    assert rows_of(shares_df) == list(zip(range(5), *expected))


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(1, 4), st.integers(1, 4), st.floats(-1, 2)), min_size=6
    )
)
def test_repaired_crosswalk_factors_sum_to_one_per_block(spark, crosswalk_rows):
    zones_df = frame(spark, "taz bigint", [(1,), (2,), (3,)])
    lookup_df = frame(
        spark, "block_id bigint, taz bigint", [(block, 1) for block in range(1, 5)]
    )
    raw_df = frame(
        spark, "block_id bigint, taz bigint, area_fct double", crosswalk_rows
    )
    repaired_df = crosswalk.repair_crosswalk(
        crosswalk.validate_pieces(raw_df, zones_df), lookup_df, zones_df
    )

    weights = dict(rows_of(allocation.sum_area_factors(repaired_df, ["block_id"])))
    assert weights == pytest.approx(dict.fromkeys(range(1, 5), 1))


@few_examples
@given(
    arrays(float, (12, 3), elements=st.integers(0, 80).map(lambda eighths: eighths / 8))
)
def test_controlled_rounding_preserves_row_totals_with_bounded_error(spark, sums):
    rows = [(taz, *row) for taz, row in enumerate(sums)]
    df = frame(spark, "taz bigint, a double, b double, c double", rows)
    rounded_rows = rows_of(allocation.controlled_rounding(df, "taz", [["a", "b", "c"]]))

    rounded_sums = np.array([row[-1] for row in rounded_rows]).reshape(sums.shape)
    assert (abs(rounded_sums - sums) < 1).all()
    assert (rounded_sums.sum(axis=1) == np.rint(sums.sum(axis=1))).all()
