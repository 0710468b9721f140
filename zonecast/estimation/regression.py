"""Poisson regression of reported vehicle counts: pooled, regional, cross-validated, bootstrapped.

`training_df` must have one row per surveyed household, with `hid`, `survey_vehicles` and
finite values in all term columns.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.estimation import newton
from zonecast.estimation.likelihoods import poisson
from zonecast.functions.basics import array_literal, column, is_finite
from zonecast.operators.joins import skew_join
from zonecast.operators.relational import collect_bounded, create_literal_df
from zonecast.sources.scratch import materialize
from zonecast.specification import Specification, Term

_DRAW_RESOLUTION = 8192
_REPLICATE_TOLERANCE = 1e-7


def filter_finite_terms(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Keep the rows in which every term is finite."""
    return df.filter(reduce(and_, map(is_finite, terms), F.lit(True)))


def fit_poisson(training_df: DataFrame, terms: Sequence[str]) -> newton.Fit | None:
    """Fit a single model on all rows. Return None if no household reports a vehicle."""
    return _fit_all_rows(_materialize_training(training_df, terms), terms)


def to_specification(fit: newton.Fit, terms: Sequence[str]) -> Specification:
    """Convert a fit to a `Specification` for use in a model run."""
    intercept, *slopes = fit.coefficients.tolist()
    return Specification(
        intercept, tuple(Term(t, t, slope) for t, slope in zip(terms, slopes))
    )


def fit_by_region(
    training_df: DataFrame, terms: Sequence[str], min_rows: int
) -> DataFrame:
    """Return one row of coefficients per `rpa` with at least `min_rows` rows and one vehicle."""
    spark = training_df.sparkSession
    df = _materialize_training(training_df, terms, "rpa")
    regions = collect_bounded(
        df.groupBy("rpa")
        .agg(F.count("*").alias("rows"), F.avg("survey_vehicles").alias("mean"))
        .filter((F.col("rows") >= min_rows) & (F.col("mean") > 0)),
        "planning regions with enough surveyed households",
    )
    model_ids_df = create_literal_df(
        spark,
        enumerate(region.rpa for region in regions),
        {"model": "int", "rpa": "string"},
    )
    examples_df = materialize(
        _build_examples(skew_join(df, model_ids_df, "rpa"), F.array("model"), terms)
    )
    initial_values = {
        m: _initial_coefficients(region.mean, terms) for m, region in enumerate(regions)
    }
    results = [
        (regions[m].rpa, fit.rows, *fit.coefficients.tolist(), fit.mean_deviance)
        for m, fit in newton.fit(examples_df, poisson, initial_values).items()
    ]
    fields = dict.fromkeys(
        ["intercept", *(f"b_{t}" for t in terms), "mean_deviance"], "double"
    )
    return create_literal_df(
        spark, results, {"rpa": "string", "training_rows": "bigint", **fields}
    )


def cross_validate(
    training_df: DataFrame, term_sets: Mapping[str, Sequence[str]], num_folds: int
) -> DataFrame:
    """Run k-fold cross-validation and return the train and test deviance per term set and fold.

    Households are assigned to folds by `hid` modulo `num_folds`. All models are fitted in the
    same passes over the data.
    """
    terms = list(
        dict.fromkeys(term for term_set in term_sets.values() for term in term_set)
    )
    df = _materialize_training(training_df, terms).withColumn(
        "fold", F.pmod("hid", num_folds)
    )
    fold_stats = (
        df.groupBy("fold").agg(F.count("*"), F.sum("survey_vehicles")).collect()
    )
    total_rows = sum(r[1] for r in fold_stats)
    total_vehicles = sum(r[2] for r in fold_stats)
    training_means = {
        fold: (total_vehicles - vehicles) / (total_rows - count)
        for fold, count, vehicles in fold_stats
        if vehicles < total_vehicles
    }
    models = dict(enumerate(product(term_sets, sorted(training_means))))
    initial_values = {
        m: _initial_coefficients(training_means[fold], terms)
        for m, (_, fold) in models.items()
    }
    free_masks = {
        m: np.array([True, *(term in term_sets[name] for term in terms)])
        for m, (name, _) in models.items()
    }

    def build_split(is_test: bool) -> DataFrame:
        model_ids = [
            F.when((F.col("fold") == f) == is_test, m) for m, (_, f) in models.items()
        ]
        return _build_examples(df, F.array_compact(F.array(*model_ids)), terms)

    fits = newton.fit(build_split(is_test=False), poisson, initial_values, free_masks)
    scores = newton.evaluate(
        build_split(is_test=True), poisson, {m: fits[m].coefficients for m in fits}
    )
    results = [
        (
            *models[m],
            fits[m].rows,
            scores[m].rows,
            fits[m].mean_deviance,
            scores[m].mean_deviance,
        )
        for m in models
    ]
    schema = {
        "term_set": "string",
        "fold": "int",
        "train_rows": "bigint",
        "test_rows": "bigint",
        "train_deviance": "double",
        "test_deviance": "double",
    }
    return create_literal_df(training_df.sparkSession, results, schema)


def bootstrap(
    training_df: DataFrame, terms: Sequence[str], replicates: int, seed: int
) -> list[np.ndarray]:
    """Return the full-sample coefficients, followed by those of each bootstrap replicate.

    Uses the Poisson bootstrap: each replicate includes each household a Poisson(1) number of
    times. This is the large-sample limit of sampling with replacement and needs no coordination
    between tasks.
    """
    df = _materialize_training(training_df, terms)
    if (full_fit := _fit_all_rows(df, terms)) is None:
        return []
    replicate_ids = F.transform(
        F.sequence(F.lit(1), F.lit(replicates)),
        lambda i: F.array_repeat(i, _poisson_draw(F.xxhash64(F.lit(seed), "hid", i))),
    )
    # Each row feeds all replicates, so repartition to use every core even for a small sample.
    repartitioned_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "hid"
    )
    resampled_df = materialize(
        _build_examples(repartitioned_df, F.flatten(replicate_ids), terms)
    )
    initial_values = dict.fromkeys(range(1, replicates + 1), full_fit.coefficients)
    fits = newton.fit(
        resampled_df, poisson, initial_values, tolerance=_REPLICATE_TOLERANCE
    )
    return [full_fit.coefficients, *(fit.coefficients for fit in fits.values())]


def _fit_all_rows(df: DataFrame, terms: Sequence[str]) -> newton.Fit | None:
    mean = df.agg(F.avg("survey_vehicles")).first()[0]
    if not mean:
        return None
    examples_df = _build_examples(df, F.array(F.lit(0)), terms)
    return newton.fit(examples_df, poisson, {0: _initial_coefficients(mean, terms)})[0]


def _poisson_draw(hash_col: Column) -> Column:
    """Map a hash to a Poisson(1) sample using a lookup table of evenly spaced quantiles."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(20)])
    quantiles = np.searchsorted(
        cdf, (np.arange(_DRAW_RESOLUTION) + 0.5) / _DRAW_RESOLUTION
    )
    lookup_table = array_literal(quantiles.tolist(), "array<int>")
    return F.get(lookup_table, F.pmod(hash_col, _DRAW_RESOLUTION).cast("int"))


def _materialize_training(
    df: DataFrame, terms: Sequence[str], *extra_cols: str
) -> DataFrame:
    col_names = dict.fromkeys(["hid", "survey_vehicles", *terms, *extra_cols])
    return materialize(df.select(*map(column, col_names)))


def _build_examples(
    df: DataFrame, model_ids: Column, terms: Sequence[str]
) -> DataFrame:
    return newton.examples(df, model_ids, F.col("survey_vehicles"), terms)


def _initial_coefficients(mean: float, terms: Sequence[str]) -> np.ndarray:
    return np.array([math.log(mean), *[0.0] * len(terms)])
