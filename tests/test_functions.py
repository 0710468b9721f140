"""Test edge cases of the model's formulas."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.samples import INF, NAN
from tests.support import frame, rows_of, session_options
from zonecast import Settings, Specification, SpecificationError
from zonecast.functions import categories, landuse, poisson, travel
from zonecast.functions.basics import flag
from zonecast.modes import ROAD
from zonecast.operators import accessibility, allocation, scoring


def evaluate(spark, schema, rows, *expressions):
    results = [
        tuple(row) for row in frame(spark, schema, rows).select(*expressions).collect()
    ]
    return results if len(expressions) > 1 else [value for (value,) in results]


def evaluate_on_doubles(spark, values, *expressions):
    return evaluate(spark, "x double", [(value,) for value in values], *expressions)


def test_zero_and_missing_times_are_not_within_threshold(spark):
    times = [0, -1, 30, 30.001, NAN, None, INF]
    assert evaluate_on_doubles(
        spark, times, flag(travel.is_within_threshold("x", 30))
    ) == [0, 1, 1, 0, 0, 0, 0]


def test_missing_peak_counts_as_zero_or_propagates_null(spark):
    averages = [travel.peak_average(ROAD, policy) for policy in ("zero", "propagate")]
    peaks = [(20, 10), (20, None), (None, None)]

    actual = evaluate(spark, "am_congtime double, pm_congtime double", peaks, *averages)
    assert actual == [(15, 15), (10, None), (None, None)]


def test_last_count_flag_has_no_upper_bound(spark):
    flags = categories.count_flags("x", ["one", "two", "more"], start=1).values()
    no_flags = (0, 0, 0)
    assert evaluate_on_doubles(spark, [1, 6, 0, None, NAN], *flags) == [
        (1, 0, 0),
        (0, 0, 1),
        no_flags,
        no_flags,
        no_flags,
    ]


def test_income_band_boundaries(spark):
    bands = categories.band_flags("x", ["low", "high"], [35000, 9999999]).values()
    incomes = [-1, 0, 35000, 9999999, None, NAN]

    actual = evaluate_on_doubles(
        spark, incomes, categories.below_flag("x", 35000), *bands
    )
    assert actual == [(1, 0, 0), (1, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_density_with_zero_or_missing_area(spark):
    density = landuse.activity_per_area(F.col("people"), F.lit(0), F.col("area"))
    zones = [(3000, 2), (5, 0), (-5, 0), (0, 0), (5, None), (5, NAN), (None, 0)]

    actual = evaluate(spark, "people double, area double", zones, density)
    assert actual == [1.5, INF, -INF, None, None, None, None]


def test_job_population_balance(spark):
    balance = landuse.job_population_balance(
        F.col("homes"), F.col("quarters"), F.col("jobs")
    )
    zones = [(80, 20, 20), (0, 0, 0), (0, 0, 9), (5, -5, 0), (5, None, 1)]

    actual = evaluate(
        spark, "homes double, quarters bigint, jobs bigint", zones, balance
    )
    assert actual == [1, 0, 0, None, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("log_mean", [44, 1000, NAN])
def test_vehicle_count_overflow_raises_or_returns_null(spark, ansi, log_mean):
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_on_doubles(
            spark, [log_mean, -INF], poisson.try_vehicle_count("x")
        ) == [None, 0]
        with pytest.raises(PySparkException, match="no 64-bit vehicle count"):
            evaluate_on_doubles(spark, [log_mean], poisson.vehicle_count("x"))


def test_intercept_only_model_can_predict_top_class(spark):
    settings = Settings(specification=Specification.from_coefficients({"const": 1.5}))
    scored_df = scoring.score(frame(spark, "hid bigint", [(None,)]), settings)

    assert rows_of(scored_df) == [(0, 1.5, 4, 0, 0, 0, 1)]


def test_scoring_requires_input_columns_rule_and_output_flags(spark):
    input_df = frame(spark, "hid bigint", [])

    with pytest.raises(SpecificationError, match="actden"):
        scoring.score(input_df, Settings())
    with pytest.raises(SpecificationError, match="needs a scoring rule"):
        scoring.score(input_df, Settings(), rule=None)
    with pytest.raises(SpecificationError, match="hh_veh3p"):
        scoring.score(input_df, Settings(), rule=lambda df, _: df)


def test_totals_round_half_to_even_and_skip_null_keys(spark):
    rows = [("a", 0.5), ("b", 1.5), ("c", 2), ("c", 0.5), ("d", None), (None, 9)]
    sums_df = allocation.sum_by(
        frame(spark, "tract string, x double", rows), ["tract"], ["x"]
    )

    assert rows_of(allocation.round_totals(sums_df, ["x"])) == [
        ("a", 0),
        ("b", 2),
        ("c", 2),
        ("d", 0),
    ]


def test_infinite_area_factor_does_not_affect_other_categories(spark):
    df = frame(
        spark,
        "taz int, a int, b int, area_fct double",
        [(1, 1, 0, INF), (1, 0, 1, 0.5)],
    )
    sums_df = allocation.sum_by(
        allocation.apply_area_weights(df, ["a", "b"]), ["taz"], ["a", "b"]
    )

    assert rows_of(sums_df) == [(1, INF, 0.5)]


def test_employment_rejects_duplicate_zones_within_region(spark):
    region_df = frame(spark, "taz bigint", [(1,), (2,)])

    def build_zone_jobs(*rows):
        return accessibility.zone_jobs(
            region_df, frame(spark, "taz bigint, emp bigint", rows)
        )

    assert rows_of(build_zone_jobs((1, 5), (9, 1), (9, 1))) == [(1, 5), (2, 0)]
    with pytest.raises(PySparkException, match="repeats zone 1"):
        build_zone_jobs((1, 5), (1, None)).collect()
