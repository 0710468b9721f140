"""Test that sums are bit-for-bit reproducible regardless of row order and partitioning."""

import math
import random

import pytest

from tests.samples import INF, NAN
from tests.support import frame, rows_of
from zonecast.modes import ROAD, Metric
from zonecast.operators import accessibility, allocation, landuse


def partitioning_variants(spark, schema, rows):
    """Yield DataFrames of the same rows with different row orders and partition counts."""
    for num_partitions in (1, 2, 13):
        shuffled = random.Random(num_partitions).sample(rows, len(rows))
        yield frame(spark, schema, shuffled).repartition(num_partitions)


def get_identical_result(results):
    first, *others = map(rows_of, results)
    assert all(repr(other) == repr(first) for other in others)
    return first


def test_sums_are_as_accurate_as_fsum(spark):
    rng = random.Random(5)
    groups = {
        "tenths": [0.1] * 25,
        "shares": [rng.random() for _ in range(3000)],
        "mixed": [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 11) for _ in range(3000)],
        "cancelling": [1e15, 0.3, -1e15, 0.3],
        "huge": [1e300],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    dfs = partitioning_variants(spark, "name string, x double", rows)
    sums = dict(
        get_identical_result(allocation.sum_by(df, ["name"], ["x"]) for df in dfs)
    )

    expected = {name: math.fsum(values) for name, values in groups.items()}
    assert sums == pytest.approx(expected, rel=3e-16, abs=0)
    assert sums["tenths"] == 2.5


def test_sums_propagate_infinity_and_skip_missing_values(spark):
    groups = {
        1: [INF, 0.1, None],
        2: [-INF, NAN, 7.5],
        3: [None, NAN],
        4: [INF, -INF, 1],
    }
    rows = [(taz, value) for taz, values in groups.items() for value in values]
    dfs = partitioning_variants(spark, "taz int, x double", rows)
    sums = get_identical_result(allocation.sum_by(df, ["taz"], ["x"]) for df in dfs)

    assert repr(sums) == repr([(1, INF), (2, -INF), (3, 0.0), (4, NAN)])


def test_population_and_accessibility_are_reproducible(spark):
    rng, zones = random.Random(6), range(400)
    values = [(zone, rng.random()) for zone in zones]
    blocks_df = spark.range(400).selectExpr(
        "id block_id", "3 households", "7 hh_pop", "2 hh_workers"
    )
    skim_df = spark.range(0, 400, 2).selectExpr(
        "id origin", "0L destination", "5D congtime"
    )

    def compute_population(crosswalk_df):
        return landuse.zone_population(
            blocks_df, crosswalk_df.selectExpr("*", "10 AS taz")
        )

    def compute_job_shares(jobs_df):
        return accessibility.employment_accessibility(
            skim_df, jobs_df, [Metric(ROAD, 10)]
        )

    crosswalk_dfs = partitioning_variants(
        spark, "block_id int, area_fct double", values
    )
    (zone,) = get_identical_result(map(compute_population, crosswalk_dfs))
    shares = get_identical_result(
        map(
            compute_job_shares,
            partitioning_variants(spark, "taz bigint, emp double", values),
        )
    )
    total, even_zone_total = (
        math.fsum(value for _, value in values[::step]) for step in (1, 2)
    )
    assert zone[2] == pytest.approx(7 * total, rel=1e-15)
    assert shares[0][1] == pytest.approx(even_zone_total / total, rel=1e-15)
