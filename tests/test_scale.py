"""Tests for query plans with broadcast joins disabled and a third of the rows on one skewed key."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.event_log import recorded
from tests.support import assert_same_table, frame, rows_of, run_sql, session_options
from zonecast import InputError, Settings, Specification, Study
from zonecast.jobs import (
    accessibility,
    accessibility_sql,
    ownership,
    reports,
    reports_sql,
)
from zonecast.jobs.skims_sql import ROAD_SKIM_COMPOSITE
from zonecast.modes import ROAD
from zonecast.operators import allocation
from zonecast.operators.households import join_on_location, location_key
from zonecast.operators.joins import find_skewed_keys, salted_join, skew_join
from zonecast.operators.ranking import with_row_number, with_running_total
from zonecast.plans import runs
from zonecast.sources.csv_files import publish_csv

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def cluster(spark):
    with session_options(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_skew_join_splits_skewed_key_between_aggregations_on_join_key(cluster, plan_of):
    block_col = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).alias("block")
    )
    households_df = cluster.range(0, 60_000, numPartitions=8).select(
        block_col, F.xxhash64("id").alias("hid")
    )
    weights_df = cluster.range(1000).groupBy((F.col("id") % 500).alias("block")).count()

    def aggregate_and_explain(joined_df):
        aggregated_df = joined_df.groupBy("block").agg(F.sum("count"), F.max("hid"))
        return sorted(aggregated_df.collect()), plan_of(aggregated_df)

    baseline_rows, baseline_plan = aggregate_and_explain(
        households_df.join(weights_df, "block")
    )
    rows, plan = aggregate_and_explain(skew_join(households_df, weights_df, "block"))
    assert rows == baseline_rows
    assert "skew=true" in plan and "skew=true" not in baseline_plan


def test_skewed_and_null_keys_are_salted_without_aqe(cluster):
    block_col = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END").alias(
        "block_id"
    )
    duplicated_hid_col = F.expr("CASE id % 6 WHEN 0 THEN 0 ELSE id END").alias("hid")
    households_df = cluster.range(0, 30_000, numPartitions=32).select(
        duplicated_hid_col, block_col
    )
    crosswalk_df = cluster.range(600).select(
        (F.col("id") % 400).alias("block_id"), "id"
    )

    with session_options(cluster, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            households_df,
            crosswalk_df,
            "block_id",
            find_skewed_keys(households_df, "block_id"),
            "left",
        )
        partition_ids = (
            joined_df.select(F.spark_partition_id().alias("task")).toPandas().task
        )
        assert_same_table(
            joined_df,
            households_df.join(crosswalk_df, "block_id", "left").select(
                joined_df.columns
            ),
        )
    assert partition_ids.value_counts(normalize=True).max() < 0.15


def test_region_too_large_to_broadcast_gives_same_results(
    cluster, awkward, monkeypatch
):
    broadcast_times_df = Study.open(cluster, awkward).travel_times
    monkeypatch.setattr("zonecast.plans.study.MAX_BROADCAST_ZONES", 3)
    study = Study.open(cluster, awkward)

    assert_same_table(study.travel_times, broadcast_times_df)
    assert_same_table(study.composite(ROAD), run_sql(awkward, ROAD_SKIM_COMPOSITE))
    expected = run_sql(awkward, accessibility_sql.EMPLOYMENT_ACCESSIBILITY)
    assert_same_table(study.accessibility, expected)


def test_scenario_list_over_collect_limit_is_rejected(spark, awkward, monkeypatch):
    monkeypatch.setattr("zonecast.operators.relational.MOST_LISTED", 3)

    with pytest.raises(InputError, match="more than 3 scenarios"):
        Study.open(spark, awkward).scenario_names()


def test_string_keys_join_and_null_keys_never_match(spark):
    households_df = frame(
        spark, "block string, hid int", [("a", 1), (None, 2), ("A", 3)]
    )
    lookup_df = frame(spark, "id string, taz int", [("a", 10), (None, 20)])

    joined_df = skew_join(households_df, lookup_df, {"block": "id"}, "left")
    assert rows_of(joined_df) == [(None, 2, None), ("A", 3, None), ("a", 1, 10)]


def test_running_totals_carry_across_partitions(cluster):
    rows = [(0 if n % 3 else n % 40, n, n % 7) for n in range(3000)]
    df = frame(cluster, "team int, n int, weight int", rows)
    result_df = with_running_total(df, "weight", order=["n"], by=["team"])

    expected = []
    for team in range(40):
        team_rows = [row for row in rows if row[0] == team]
        running_totals = list(accumulate(weight for *_, weight in team_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(team_rows, running_totals)
        ]
    assert rows_of(result_df) == expected


def test_ranking_single_large_group_uses_multiple_partitions(cluster):
    ranked_df = with_row_number(cluster.range(16_000), order=["id"])
    ranked_pdf = ranked_df.select(
        F.spark_partition_id().alias("task"), "id", "rank"
    ).toPandas()

    assert (ranked_pdf["rank"] == ranked_pdf.id + 1).all()
    assert ranked_pdf.task.value_counts().max() < 16_000 / 3


def test_skewed_block_is_allocated_proportionally(cluster):
    households_df = cluster.range(10_000).select(
        F.col("id").alias("hid"), F.lit(1).alias("block_id")
    )
    crosswalk_rows = [(1, 10, 0.3), (1, 20, 0.00001), (1, 30, 0.6), (1, None, 5)]
    crosswalk_df = frame(
        cluster, "block_id int, taz bigint, area_fct double", crosswalk_rows
    )

    by_zone = allocation.allocate_whole_households(households_df, crosswalk_df).groupBy(
        "taz"
    )
    assert rows_of(by_zone.agg(F.min("hid"), F.count("*"))) == [
        (10, 0, 3333),
        (30, 3333, 6667),
    ]


def test_block_spanning_many_zones_allocates_each_household_once(cluster):
    households_df = cluster.range(5000).select(
        F.col("id").alias("hid"), F.lit(1).alias("block_id")
    )
    shares = {taz: 0.1 * (1 + taz % 7) for taz in range(3000)}
    crosswalk_rows = [(1, taz, share) for taz, share in shares.items()]
    crosswalk_df = frame(
        cluster, "block_id int, taz bigint, area_fct double", crosswalk_rows
    )
    allocated_pdf = allocation.allocate_whole_households(
        households_df, crosswalk_df
    ).toPandas()

    assert sorted(allocated_pdf.hid) == list(range(5000))
    counts = allocated_pdf.taz.value_counts()
    households_per_share = 5000 / sum(shares.values())
    assert all(
        abs(counts.get(taz, 0) - share * households_per_share) <= 1
        for taz, share in shares.items()
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (accessibility.minutes_to_jobs, accessibility_sql.MINUTES_TO_JOBS),
        (reports.ownership_by_density, reports_sql.OWNERSHIP_BY_DENSITY),
    ],
    ids=["minutes", "deciles"],
)
def test_results_do_not_depend_on_partitioning(cluster, awkward, job, sql):
    assert_same_table(job(cluster, awkward), run_sql(awkward, sql))


def test_additional_thresholds_do_not_add_scans(spark, village, plan_of):
    settings = Settings(road_thresholds=(5, 10, 15, 20), transit_thresholds=(20, 40))
    plan = plan_of(Study.open(spark, village, settings).accessibility)

    assert plan.count("road_skims.parquet") == plan.count("transit_skims.parquet") == 1
    assert plan.count("EqualTo(scenario,base)") == 2


def test_totals_scan_persons_once_with_column_pruning_and_no_python_udfs(
    cluster, village, tmp_path
):
    with recorded(cluster, tmp_path / "log") as log:
        ownership.zone_totals(cluster, village, tmp_path)

    assert (
        log.row_shuffles("person_num")
        == log.row_shuffles("EqualTo(person_num,1)")
        == [0]
    )
    assert not re.search("tenure|Python|Arrow|Cartesian|NestedLoop", str(log.plans))


@pytest.mark.parametrize(
    "job", [ownership.household_features, ownership.split_households]
)
def test_households_are_read_twice_and_shuffled_once(cluster, village, tmp_path, job):
    with recorded(cluster, tmp_path / "log") as log:
        job(cluster, village, tmp_path)

    assert log.row_shuffles("person_num") == [0, 1]


def test_salt_count_scales_with_key_frequency_and_shuffle_partitions(cluster):
    key_counts_df = frame(
        cluster, "key int, n int", [(0, 320), (1, 60), *((k, 10) for k in range(2, 64))]
    )

    assert sorted(find_skewed_keys(key_counts_df, "key", F.col("n")).values()) == [
        2,
        11,
    ]
    with session_options(cluster, {"spark.sql.shuffle.partitions": "40"}):
        assert sorted(find_skewed_keys(key_counts_df, "key", F.col("n")).values()) == [
            5,
            26,
        ]


@pytest.mark.parametrize(
    "terms", [{"dum_income": -1, "persons": 0.2}, {"hh_inc": 1e-5}], ids=str
)
def test_cohort_totals_match_per_household_totals(spark, awkward, terms):
    settings = Settings(
        specification=Specification.from_coefficients({"k": 0, **terms})
    )
    study = Study.open(spark, awkward, settings)
    study = study.using(
        households=study.households.where("hh_inc IS NULL OR hh_inc < 1e6")
    )

    assert study.has_block_zero
    expected_df = allocation.sum_by(study.results, ["taz"], settings.counted_columns)
    assert_same_table(study.sums, expected_df)


def test_model_input_file_is_scanned_once_and_skewed_block_is_distributed(
    cluster, village, tmp_path
):
    inputs_df = cluster.range(8000).selectExpr(
        "id AS hid", "1002 AS block_id", "10 AS taz"
    )
    publish_csv(inputs_df, str(tmp_path / "inputs.csv"))
    settings = Settings(
        specification=Specification(intercept=0), totals_columns=("vehicles",)
    )
    study = Study.open(cluster, village, settings)
    no_skew_join_conf = {"spark.sql.adaptive.skewJoin.enabled": "false"}
    with session_options(cluster, no_skew_join_conf), recorded(
        cluster, tmp_path / "log"
    ) as log:
        runs.apply_model(study, str(tmp_path / "inputs.csv"), str(tmp_path))

    file_sizes = [
        part.stat().st_size
        for part in (tmp_path / settings.outputs.results).glob("part*")
    ]
    assert len(log.scans("FileScan csv")) == 1
    assert max(file_sizes) < 0.2 * sum(file_sizes)


def test_skewed_location_with_null_block_group_is_joined_across_partitions(cluster):
    households_df = cluster.range(8000).selectExpr(
        "id AS hid", "1001L AS block_id", "if(id = 0, 1L, NULL) AS blockgroup_id"
    )
    location_rows = [(1001, None, 10), (1001, 0, 20), (1001, 1, 30)]
    locations_df = frame(
        cluster, "block_id bigint, blockgroup_id bigint, taz bigint", location_rows
    )

    with session_options(cluster, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_on_location(
            households_df, locations_df, find_skewed_keys(households_df, location_key())
        )
        result_pdf = joined_df.select(
            "taz", F.spark_partition_id().alias("task")
        ).toPandas()
    assert result_pdf.taz.value_counts().to_dict() == {10: 7999, 30: 1}
    assert result_pdf.task.value_counts(normalize=True).max() < 0.3
