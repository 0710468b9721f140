"""Test fitted models and weights against NumPy reference implementations and holdout accuracy."""

import math
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import frame, rows_of, run_sql
from zonecast import load_specification
from zonecast.estimation import calibration, regression, uncertainty
from zonecast.estimation.area_types import area_types
from zonecast.estimation.choice import ChoiceModel
from zonecast.estimation.income import predict_income
from zonecast.jobs import estimation, ownership
from zonecast.jobs.households_sql import HOUSEHOLD_RECORDS
from zonecast.jobs.landuse_sql import ACTIVITY_DENSITY
from zonecast.jobs.ownership_sql import RESIDENT_SCORES
from zonecast.jobs.reports_sql import SURVEY_RESPONSES
from zonecast.jobs.steps_sql import ZONE_MEASURES
from zonecast.specification import DEFAULT_SPECIFICATION

TERMS = DEFAULT_SPECIFICATION.columns
PROBABILITY_COLUMNS = ["p_veh0", "p_veh1", "p_veh2", "p_veh3p"]
AREA_FACTORS_SQL = "SELECT block_id, area_fct FROM block_crosswalk"
TRAINING_SCHEMA = "hid bigint, survey_vehicles int, x double, z double"


@cache
def residents(tables):
    sql = f"SELECT DISTINCT * FROM ({RESIDENT_SCORES}) LEFT JOIN ({SURVEY_RESPONSES}) USING (hid)"
    return run_sql(tables, sql).to_pandas()


@cache
def statewide(tables):
    sql = f"""
        SELECT DISTINCT h.*, rpa, actden, survey_vehicles FROM ({HOUSEHOLD_RECORDS}) h
        JOIN block_lookup USING (block_id) JOIN zones ON id = taz AND rpa IS NOT NULL
        LEFT JOIN ({ACTIVITY_DENSITY}) USING (taz) LEFT JOIN ({SURVEY_RESPONSES}) USING (hid)
    """
    return run_sql(tables, sql).to_pandas()


def filter_finite_rows(pdf, columns):
    return pdf[np.isfinite(pdf[columns].to_numpy(float)).all(axis=1)]


def training_rows(tables):
    return filter_finite_rows(residents(tables), [*TERMS, "survey_vehicles"])


def design(pdf, terms):
    return np.column_stack([np.ones(len(pdf)), pdf[terms].to_numpy(float)])


def deviance(pdf, terms, coefficients):
    y = pdf.survey_vehicles.to_numpy()
    mean = np.exp(design(pdf, terms) @ coefficients)
    return np.mean(2 * (y * np.log(np.where(y > 0, y / mean, 1)) - y + mean))


def fit_irls(pdf, terms):
    x = design(pdf, terms)
    y = pdf.survey_vehicles.to_numpy()
    log_mean = np.log(y + 0.5)
    for _ in range(25):
        sqrt_weights = np.exp(log_mean / 2)
        working_response = log_mean + y / sqrt_weights**2 - 1
        coefficients = np.linalg.lstsq(
            x * sqrt_weights[:, None], working_response * sqrt_weights
        )[0]
        log_mean = x @ coefficients
    return coefficients


def min_deviance(pdf, terms):
    return deviance(pdf, terms, fit_irls(pdf, terms))


def min_log_loss(pdf, terms):
    """Return the minimum log loss, using gradient descent with momentum on orthonormal features."""
    left_vectors, singular_values, _ = np.linalg.svd(
        design(pdf, terms), full_matrices=False
    )
    x = left_vectors[:, singular_values > 1e-9 * singular_values[0]]
    one_hot_labels = np.eye(4)[pdf.survey_vehicles.clip(upper=3).astype(int)]
    weights = velocity = np.zeros((x.shape[1], 4))
    for _ in range(5000):
        probs = np.exp(x @ weights)
        probs /= probs.sum(axis=1, keepdims=True)
        velocity = 0.98 * velocity - x.T @ (probs - one_hot_labels)
        weights = weights + velocity
    return -np.mean(np.log((probs * one_hot_labels).sum(axis=1)))


@pytest.mark.job("fit_poisson_model")
def test_poisson_fit_minimizes_deviance_and_saves_specification(spark, run, tables):
    train_pdf = training_rows(tables)
    fit = run.table.to_pandas().sort_values("term_no")

    assert list(fit.term) == ["intercept", *TERMS]
    assert set(fit.training_rows) == {len(train_pdf)}
    fit_deviance = deviance(train_pdf, TERMS, fit.coefficient.to_numpy())
    assert list(fit.mean_deviance) == pytest.approx([fit_deviance] * 15)
    assert fit_deviance == pytest.approx(min_deviance(train_pdf, TERMS), rel=1e-7)
    saved_spec = load_specification(
        spark, str(run.out_dir / estimation.FITTED_SPECIFICATION_FILE)
    )
    assert [saved_spec.intercept, *(t.coefficient for t in saved_spec.terms)] == list(
        fit.coefficient
    )


@pytest.mark.job("fit_regional_models")
def test_regional_fits_minimize_deviance_for_each_large_region(run, tables):
    terms = list(estimation.REGIONAL_TERMS)
    households = statewide(tables).assign(dum_income=lambda pdf: pdf.hh_inc < 35000)
    regions = dict(
        list(filter_finite_rows(households, [*terms, "survey_vehicles"]).groupby("rpa"))
    )
    fits = rows_of(run.table)

    assert [fit[0] for fit in fits] == sorted(
        name for name, pdf in regions.items() if len(pdf) >= 50
    )
    for name, row_count, *coefficients, fit_deviance in fits:
        assert row_count == len(regions[name])
        assert fit_deviance == pytest.approx(
            deviance(regions[name], terms, coefficients)
        )
        assert fit_deviance == pytest.approx(
            min_deviance(regions[name], terms), rel=1e-7
        )


@pytest.mark.job("cross_validate_model")
def test_cross_validation_matches_per_fold_fits(run, tables):
    pdf = training_rows(tables)
    term_sets = {"constant": [], "household": TERMS[:8], "full": TERMS}
    results = rows_of(run.table)

    assert len(results) == 15
    for name, fold, train_count, test_count, train_deviance, test_deviance in results:
        train = pdf[pdf.hid % 5 != fold]
        test = pdf[pdf.hid % 5 == fold]
        terms = term_sets[name]
        coefficients = fit_irls(train, terms)
        assert (train_count, test_count) == (len(train), len(test))
        assert train_deviance == pytest.approx(
            deviance(train, terms, coefficients), rel=1e-7
        )
        assert test_deviance == pytest.approx(
            deviance(test, terms, coefficients), rel=1e-3
        )


@pytest.mark.parametrize(
    "values",
    [
        pytest.param(lambda n: (n % 4, n % 3, 2.0 * (n % 3)), id="collinear"),
        pytest.param(lambda n: (n % 4, 0.0, 5.0), id="constant"),
        pytest.param(lambda n: (n % 4, float(n % 4 == 0), n % 3), id="separated"),
        pytest.param(
            lambda n: (n % 4 if n else 900, 1.0 if n else 1e6, n * 1e-6), id="outlier"
        ),
    ],
)
def test_poisson_fit_handles_ill_conditioned_features(spark, values):
    train_df = frame(
        spark, TRAINING_SCHEMA, [(n, *values(n)) for n in range(40)]
    ).repartition(3)
    fit = regression.fit_poisson(train_df, ["x", "z"])

    assert np.isfinite(fit.coefficients).all()
    assert fit.mean_deviance == pytest.approx(
        min_deviance(train_df.toPandas(), ["x", "z"])
    )


def test_fit_is_skipped_when_all_vehicle_counts_are_zero(spark):
    train_df = frame(spark, TRAINING_SCHEMA, [(0, 0, 1.0), (1, 0, 2.0), (2, 3, 1.0)])

    assert regression.fit_poisson(train_df.where("hid < 2"), ["x"]) is None
    assert rows_of(regression.cross_validate(train_df, {"flat": []}, 5), "fold") == [
        (0,),
        (1,),
    ]


@pytest.mark.job("fit_vehicle_class_model")
def test_choice_model_minimizes_log_loss(run, tables):
    probs = run.table.to_pandas().set_index("hid")
    train_pdf = training_rows(tables)

    assert sorted(probs.index) == sorted(
        filter_finite_rows(residents(tables), TERMS).hid
    )
    np.testing.assert_allclose(probs[PROBABILITY_COLUMNS].sum(axis=1), 1)
    labels = train_pdf.survey_vehicles.clip(upper=3).astype(int)
    label_probs = probs.loc[train_pdf.hid, PROBABILITY_COLUMNS].to_numpy()[
        np.arange(len(train_pdf)), labels
    ]
    assert -np.log(label_probs).mean() == pytest.approx(
        min_log_loss(train_pdf, TERMS), rel=1e-4
    )


def test_saved_choice_model_scores_without_retraining(
    spark, prepared, village, tmp_path
):
    estimation.fit_vehicle_class_model(spark, prepared, tmp_path)
    model_path = str(tmp_path / estimation.CHOICE_MODEL_FILE)

    assert estimation.fit_vehicle_class_model(spark, village).count() == 0
    assert (
        estimation.fit_vehicle_class_model(
            spark, village, saved_model=model_path
        ).count()
        == 6
    )
    totals_df = ownership.custom_model_totals(
        spark, village, rule=ChoiceModel.load(spark, model_path).rule
    )
    assert rows_of(totals_df, "taz") == [(10,), (20,)]


def test_choice_model_assigns_zero_probability_to_unseen_classes(spark):
    train_df = frame(
        spark, TRAINING_SCHEMA, [(n, 7 if n % 4 else 1, 1.0) for n in range(8)]
    )
    probs_df = ChoiceModel.fit(train_df, ["x"], 3).with_probabilities(
        train_df, PROBABILITY_COLUMNS
    )

    assert rows_of(probs_df, *PROBABILITY_COLUMNS)[0] == pytest.approx(
        (0, 0.25, 0, 0.75), abs=1e-5
    )


def test_bootstrap_standard_errors_match_sandwich_estimator(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=1500)
    y = rng.poisson(np.exp(0.4 + 0.3 * x))
    train_df = frame(
        spark, TRAINING_SCHEMA, list(zip(range(1500), y.tolist(), x.tolist()))
    )
    point_estimate, *replicates = regression.bootstrap(
        train_df, ["x"], replicates=200, seed=1
    )

    design_matrix = np.column_stack([np.ones(len(x)), x])
    mean = np.exp(design_matrix @ point_estimate)
    inverse_hessian = np.linalg.inv((design_matrix.T * mean) @ design_matrix)
    covariance = (
        inverse_hessian
        @ ((design_matrix.T * (y - mean) ** 2) @ design_matrix)
        @ inverse_hessian
    )
    np.testing.assert_allclose(
        np.std(replicates, axis=0), np.sqrt(np.diag(covariance)), rtol=0.15
    )


def test_intervals_are_percentiles_of_replicate_totals(spark):
    households = [
        (1, 0.0, 1.0),
        (1, 1.0, 0.5),
        (1, 1.0, 1.0),
        (2, 2.0, 1.0),
        (2, math.inf, 1.0),
    ]
    fits = [np.array([0.1 * step, 0.45 - 0.2 * step]) for step in range(-3, 8)]
    weighted_df = frame(spark, "taz bigint, x double, area_fct double", households)

    for taz, vehicle_class, *actual in rows_of(
        uncertainty.compute_total_intervals(weighted_df, ["x"], fits, 3, 0.8)
    ):
        point_estimate, *replicates = [
            sum(
                w
                for z, x, w in households
                if (z, min(np.rint(np.exp(a + b * x)), 3)) == (taz, vehicle_class)
            )
            for a, b in fits
        ]
        bounds = np.percentile(replicates, [10, 90])
        assert actual == pytest.approx(
            [point_estimate, *bounds, np.std(replicates, ddof=1), 10]
        )


def test_uncertainty_intervals_are_centered_on_point_estimates(spark, prepared):
    allocations = run_sql(
        prepared, f"FROM ({RESIDENT_SCORES}) JOIN ({AREA_FACTORS_SQL}) USING (block_id)"
    )
    allocations = allocations.to_pandas()
    coefficients = fit_irls(training_rows(prepared), TERMS)
    classes = np.rint(
        np.exp((design(allocations, TERMS) * coefficients).sum(axis=1))
    ).clip(max=3)
    expected = allocations.area_fct.groupby([allocations.taz, classes]).sum()
    actual = estimation.zone_totals_uncertainty(
        spark, prepared, replicates=30
    ).toPandas()

    assert list(actual.households) == [
        expected.get(key, 0) for key in zip(actual.taz, actual.vehicle_class)
    ]
    assert len(actual) == 4 * allocations.taz.nunique()
    assert (
        actual.households.between(actual.lower_bound, actual.upper_bound).mean() > 0.9
    )
    assert (actual.upper_bound > actual.lower_bound).mean() > 0.5


@pytest.mark.job("calibrate_intercept")
def test_calibration_finds_smallest_shift_that_reaches_target(run, tables):
    households = residents(tables)
    bands = dict(
        list(
            households.groupby(
                sum(n * households[f"hhinc_cat{n}"] for n in range(1, 5))
            )
        )
    )
    results = rows_of(run.table)

    assert [row[0] for row in results] == [
        band for band, pdf in bands.items() if pdf.survey_vehicles.count()
    ]
    for band, target, mean_before, shift, mean_after in results:
        means = [
            np.rint(np.exp(bands[band].log_veh + s)).mean()
            for s in (0, shift, shift - 1e-4)
        ]
        assert target == pytest.approx(bands[band].survey_vehicles.mean())
        assert [mean_before, mean_after] == pytest.approx(means[:2])
        assert means[2] < target <= means[1]


def test_calibration_at_search_bounds(spark):
    rows = [
        (0, 0.0, None),
        (1, 0.0, 0),
        (2, 0.0, 21),
        (3, -math.inf, 1),
        (4, -3.69310, 1),
    ]
    households_df = frame(spark, "income_band int, log_veh double, reported int", rows)

    assert rows_of(calibration.calibrate_intercept_shifts(households_df, limit=3)) == [
        (1, 0, 1, -3, 0),
        (2, 21, 1, None, None),
        (3, 1, 0, None, None),
        (4, 1, 0, 3, 1),
    ]


@pytest.mark.job("survey_raking")
def test_raking_matches_row_level_iterative_proportional_fitting(run, tables):
    households = statewide(tables).query(
        "persons >= 1 and workers >= 0 and 0 <= hh_inc < 9999999"
    )
    households = households.assign(
        members=households.persons.clip(upper=5),
        earners=households.workers.clip(upper=3),
        band=np.digitize(households.hh_inc, [35000, 75000, 125000]),
    )
    weight = households.survey_vehicles.notna().astype(float)
    for dimension in ["members", "earners", "band"] * 20:
        grouped = weight.groupby([households.rpa, households[dimension]])
        weight = (weight * grouped.transform("size") / grouped.transform("sum")).fillna(
            0
        )
    expected = (
        households.assign(weight=weight)
        .dropna(subset="survey_vehicles")
        .sort_values("hid")
    )

    actual = run.table.to_pandas().sort_values("hid")
    assert (list(actual.hid), list(actual.rpa)) == (
        list(expected.hid),
        list(expected.rpa),
    )
    np.testing.assert_allclose(actual.weight, expected.weight, rtol=1e-9)


@pytest.mark.job("impute_income")
def test_imputed_income_is_as_accurate_as_group_mean_baseline(run, tables):
    sql = f"SELECT DISTINCT * FROM ({HOUSEHOLD_RECORDS}) ORDER BY hid"
    households = run_sql(tables, sql).to_pandas()
    actual = run.table.sort_by("hid").to_pandas()

    assert list(actual.hid) == list(households.hid)
    assert (np.isfinite(actual.predicted_inc) & (actual.predicted_inc > 0)).all()
    assert list(actual.imputed) == list(households.hh_inc.isna())
    assert list(actual.filled_inc) == list(
        households.hh_inc.fillna(actual.predicted_inc)
    )
    labeled = filter_finite_rows(households, ["hh_inc"]).query("hh_inc > 0")
    log_income = np.log(labeled.hh_inc)
    is_holdout = labeled.hid % 5 == 0
    group = labeled.workers.clip(upper=3).fillna(99)
    baseline_pred = group.map(log_income[~is_holdout].groupby(group).mean()).fillna(
        log_income[~is_holdout].mean()
    )
    model_pred = np.log(actual.predicted_inc[labeled.index])
    rmse = [
        np.sqrt(((pred - log_income)[is_holdout] ** 2).mean())
        for pred in (model_pred, baseline_pred)
    ]
    assert rmse[0] <= 1.02 * rmse[1]


def test_holdout_incomes_do_not_leak_into_predictions(spark):
    schema = "hid bigint, blockgroup_id bigint, persons int, workers int, hh_inc double"
    households_df = frame(
        spark, schema, [(1, 1, 2, 1, 40000.0), (5, 1, 2, 1, 9e9), (6, None, None, None)]
    )

    predictions_df = predict_income(households_df, may_train=F.col("hid") != 5)
    assert [
        value for (value,) in rows_of(predictions_df, "predicted_inc")
    ] == pytest.approx([40000] * 3)
    assert (
        rows_of(predict_income(households_df, F.lit(False)), "predicted_inc")
        == [(None,)] * 3
    )


@pytest.mark.job("zone_area_types")
def test_area_type_clusters_converge_and_are_tighter_than_density_quantiles(
    run, tables
):
    zones = run_sql(
        tables, f"FROM ({ZONE_MEASURES}) WHERE actden >= 0 ORDER BY actden, taz"
    )
    zones = (
        zones.to_pandas()
        .set_index("taz")
        .assign(density=lambda pdf: np.log1p(pdf.actden))
    )
    features = ["density", "jobpop", "pctemp30a", "pctemp30t"]
    points = filter_finite_rows(zones, features)[features]
    points = (points - points.mean()) / points.std(ddof=0)
    clusters = pd.Series(dict(rows_of(run.table)))

    assert sorted(clusters.index) == sorted(points.index)
    clusters = clusters[points.index].to_numpy()
    centroids = points.groupby(clusters).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.density.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) + 1 == clusters) >= 0.95

    def compute_inertia(labels):
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(clusters) <= compute_inertia(
        np.sort(np.arange(len(points)) % 5)
    )


@pytest.mark.parametrize(
    ("densities", "expected"),
    [
        ([4], [1]),
        ([1] * 6 + [9] * 3 + [5], [1] * 6 + [3] * 3 + [2]),
        ([1] * 30 + [2, 4, 8, 16], [1] * 30 + [2, 3, 4, 5]),
    ],
)
def test_area_types_with_few_distinct_points(spark, densities, expected):
    rows = [(taz, density, 0.5) for taz, density in enumerate(densities)]
    zones_df = frame(spark, "taz bigint, actden double, jobpop double", rows)

    assert rows_of(area_types(zones_df, ["jobpop"], types=5)) == list(
        enumerate(expected)
    )
