"""Tests that approximate percentiles, distinct counts and samples stay within error bounds."""

import math

import numpy as np
import pytest

from tests.support import frame, rows_of, run_sql
from zonecast.jobs import reports
from zonecast.jobs.ownership_sql import RESIDENT_SCORES
from zonecast.operators.sampling import draw_sample


def assert_rank_error_within_tolerance(estimates, groups, percentiles):
    values_by_key = {tuple(key): np.array(values) for *key, values in rows_of(groups)}
    estimates = rows_of(estimates)
    assert [row[:-2] for row in estimates] == [
        (*key, p) for key in values_by_key for p in percentiles
    ]
    for *key, percentile, size, estimate in estimates:
        values = values_by_key[tuple(key)]
        assert size == len(values) and estimate in values
        assert (values < estimate).sum() <= size * (percentile + 0.5) / 100
        assert (values <= estimate).sum() >= size * (percentile - 0.5) / 100


@pytest.mark.job("travel_time_quantiles")
def test_travel_time_percentiles(run, tables):
    sql = """
        SELECT travel_mode, scenario, peak, list(t) FROM (
            SELECT 'road' AS travel_mode, scenario, peak, congtime AS t FROM road_skims
            UNION ALL SELECT 'transit', scenario, peak, total_ivtt + total_ovtt FROM transit_skims
        ) WHERE isfinite(t) AND t > 0 GROUP BY ALL
    """
    estimates = run.table
    assert_rank_error_within_tolerance(
        estimates, run_sql(tables, sql), (10, 25, 50, 75, 90, 99)
    )


@pytest.mark.job("income_break_quantiles")
def test_income_quartiles(run, tables):
    sql = """
        SELECT rpa, list(hh_inc)
        FROM person_records JOIN block_lookup USING (block_id) JOIN zones ON id = taz
        WHERE person_num = 1 AND isfinite(hh_inc) AND hh_inc >= 0 AND rpa IS NOT NULL GROUP BY rpa
    """
    estimates = run.table
    assert_rank_error_within_tolerance(estimates, run_sql(tables, sql), (25, 50, 75))


@pytest.mark.job("distinct_households_estimate")
def test_distinct_household_counts_are_within_five_percent(run, tables):
    sql = """
        WITH touch AS (
            FROM person_records JOIN block_crosswalk USING (block_id) JOIN zones ON id = taz
        )
        SELECT 'town', town, count(DISTINCT hid), count(DISTINCT block_id)
        FROM touch WHERE town IS NOT NULL GROUP BY town
        UNION ALL
        SELECT 'region', rpa, count(DISTINCT hid), count(DISTINCT block_id)
        FROM touch WHERE rpa IS NOT NULL GROUP BY rpa
    """
    expected = [
        (level, name, pytest.approx(household_count, rel=0.05, abs=3), block_count)
        for level, name, household_count, block_count in rows_of(run_sql(tables, sql))
    ]
    assert rows_of(run.table) == expected


@pytest.mark.job("sampled_vehicle_shares")
def test_stratified_sample_takes_ten_percent_per_zone_and_weights_to_population(
    spark, run, tables
):
    sql = f"SELECT DISTINCT hid, taz, vehicles FROM ({RESIDENT_SCORES})"
    population = run_sql(tables, sql).to_pandas()
    shares = run.table.to_pandas()
    sample = spark.read.parquet(str(run.out_dir / reports.SAMPLE_TABLE)).toPandas()

    zone_sizes = population.groupby("taz").size()
    assert sample.hid.is_unique and len(sample.merge(population)) == len(sample)
    assert dict(sample.groupby("taz").size()) == dict(np.ceil(zone_sizes / 10))
    np.testing.assert_allclose(sample.groupby("taz").weight.sum(), zone_sizes)
    assert set(zip(shares.population, shares.sample_size)) == {
        (len(population), len(sample))
    }
    assert shares.share.sum() == pytest.approx(1)
    exact_shares = [
        (population.vehicles.clip(upper=3) == level).mean()
        for level in shares.vehicle_class
    ]
    np.testing.assert_allclose(
        shares.share, exact_shares, atol=2.5 / math.sqrt(len(sample))
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    households_df = frame(
        spark, "hid bigint, taz bigint", [(hid, hid % 3) for hid in range(200)]
    )

    def sample_ids(df, seed):
        return rows_of(draw_sample(df, one_in=10, seed=seed), "hid")

    assert (
        sample_ids(households_df, 1)
        == sample_ids(households_df.repartition(5), 1)
        != sample_ids(households_df, 2)
    )
