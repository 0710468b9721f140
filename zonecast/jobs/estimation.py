"""Jobs that fit and calibrate models on regional data."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import NoTrainingRows
from zonecast.estimation import calibration, raking, regression, uncertainty
from zonecast.estimation.area_types import area_types
from zonecast.estimation.choice import ChoiceModel
from zonecast.estimation.income import predict_income
from zonecast.estimation.ml_stages import VehicleClassEstimator
from zonecast.estimation.saved_models import UNSCORED, ModelRule, load_model, save_model
from zonecast.functions.categories import below_flag, flagged_class
from zonecast.operators.households import (
    category_flags,
    deduplicate_households,
    is_surveyed,
)
from zonecast.operators.relational import create_empty_df, create_literal_df
from zonecast.operators.scoring import prepare_inputs
from zonecast.plans import runs
from zonecast.plans.outputs import run_outputs
from zonecast.plans.study import Study
from zonecast.session import run_concurrently
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources.documents import write_document
from zonecast.sources.files import child, resolve_path
from zonecast.sources.model_inputs import counted_types, model_input_types
from zonecast.sources.scratch import materialize, output_folder, output_path

FITTED_SPECIFICATION_FILE = "fitted_specification.json"
CHOICE_MODEL_FILE = "vehicle_class_model.json"
SAVED_MODEL_FOLDER = "vehicle_model"

REGIONAL_TERMS = ("persons", "workers", "dum_income", "actden")


def fit_poisson_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refit the specification on surveyed households and write it for use in a model run."""
    study = Study.open(spark, data_dir, settings)
    terms = settings.specification.columns
    rows = []
    if fitted := regression.fit_poisson(
        _prepare_model_inputs(study, study.surveyed), terms
    ):
        document = regression.to_specification(fitted, terms).to_document()
        write_document(
            spark, output_path(spark, out_dir, FITTED_SPECIFICATION_FILE), document
        )
        coefficients = enumerate(document["coeffs"].items(), start=1)
        rows = [
            (term_no, *term, fitted.rows, fitted.mean_deviance)
            for term_no, term in coefficients
        ]
    schema = {
        "term_no": "int",
        "term": "string",
        "coefficient": "double",
        "training_rows": "bigint",
        "mean_deviance": "double",
    }
    return create_literal_df(spark, rows, schema)


def fit_regional_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    min_rows: int = 50,
) -> DataFrame:
    """Fit a reduced model per planning region to check whether one specification fits them all."""
    study = Study.open(spark, data_dir, settings)
    zones = study.zones("rpa").dropna().join(study.density, "taz")
    households = study.place(study.surveyed, zones).withColumn(
        "dum_income", below_flag("hh_inc", settings.low_income_cutoff)
    )
    training_df = regression.filter_finite_terms(households, REGIONAL_TERMS)
    return regression.fit_by_region(training_df, REGIONAL_TERMS, min_rows)


def cross_validate_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    term_sets: Mapping[str, Sequence[str]] | None = None,
    folds: int = 5,
) -> DataFrame:
    """Compare sets of model terms using k-fold cross-validation.

    The default sets are intercept only, the specification's household flags, and all its terms.
    """
    study = Study.open(spark, data_dir, settings)
    terms = settings.specification.columns
    flags = category_flags(settings)
    household_terms = [term for term in terms if term in flags]
    term_sets = term_sets or {
        "constant": [],
        "household": household_terms,
        "full": terms,
    }
    extra_terms = [
        term
        for term_set in term_sets.values()
        for term in term_set
        if term not in terms
    ]
    training_df = regression.filter_finite_terms(
        _prepare_model_inputs(study, study.surveyed), extra_terms
    )
    return regression.cross_validate(training_df, term_sets, folds)


def fit_vehicle_class_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    saved_model: str | None = None,
) -> DataFrame:
    """Fit and save a vehicle class choice model, then score every household.

    If a `saved_model` path is given, load that model and skip training.
    """
    study = Study.open(spark, data_dir, settings)
    top_class = settings.top_vehicle_class
    probability_cols = [name.replace("hh_", "p_", 1) for name in settings.vehicle_flags]
    if saved_model:
        model = ChoiceModel.load(spark, saved_model)
    else:
        training_df = _prepare_model_inputs(study, study.surveyed)
        model = ChoiceModel.fit(training_df, settings.specification.columns, top_class)
        if model is None:
            probability_types = dict.fromkeys(probability_cols, "double")
            return create_empty_df(
                spark, {"hid": "bigint", "taz": "bigint", **probability_types}
            )
        model.save(spark, output_path(spark, out_dir, CHOICE_MODEL_FILE))
    features = _prepare_model_inputs(study, deduplicate_households(study.households))
    return model.with_probabilities(features, probability_cols).select(
        "hid", "taz", *probability_cols
    )


def apply_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    model: str = SAVED_MODEL_FOLDER,
    population: str | DataFrame | None = None,
) -> DataFrame:
    """Score a population with a saved Spark ML model, and write its results and unrounded totals.

    `model` is a path or a name within `data_dir`; see `ModelRule` for the supported models.
    `population` is a person file or a household DataFrame and defaults to the study's households.
    No model is fitted and no survey responses are read. In addition to the vehicle classes, the
    totals include `households` and `unscored` counts.
    """
    study = Study.open(spark, data_dir, _with_class_totals(settings))
    if population is not None:
        is_dataframe = isinstance(population, DataFrame)
        study = study.using(
            households=population if is_dataframe else study.households_in(population)
        )
    return _score_and_publish(
        study, resolve_path(str(data_dir), str(model)), output_folder(spark, out_dir)
    )


def saved_model_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit and save the vehicle class model, then reload it and score the updated households.

    Returns the same totals as `apply_saved_model`, or an empty DataFrame if there are no training
    rows.
    """
    study = Study.open(spark, data_dir, _with_class_totals(settings))
    output_dir = output_folder(spark, out_dir)
    accessibility, updated_households = run_concurrently(
        spark,
        lambda: materialize(study.accessibility),
        lambda: study.households_after(F.lit(True)),
    )
    study = study.using(accessibility=accessibility)
    estimator = VehicleClassEstimator(
        inputCols=list(settings.specification.columns),
        outputCols=list(settings.vehicle_flags),
        labelCol="survey_vehicles",
    )
    try:
        model = estimator.fit(_prepare_model_inputs(study, study.surveyed))
    except NoTrainingRows:
        return create_empty_df(
            spark, counted_types(study.settings, [settings.totals_key])
        )
    save_model(spark, model, child(output_dir, SAVED_MODEL_FOLDER))
    return _score_and_publish(
        study.using(households=updated_households),
        child(output_dir, SAVED_MODEL_FOLDER),
        output_dir,
    )


def zone_totals_uncertainty(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    replicates: int = 100,
    confidence: float = 0.9,
    seed: int = 1,
) -> DataFrame:
    """Compute bootstrap intervals for each zone's vehicle-class totals under the refitted model."""
    study = Study.open(spark, data_dir, settings)
    terms = settings.specification.columns
    fits = regression.bootstrap(
        _prepare_model_inputs(study, study.surveyed), terms, replicates, seed
    )
    top_class = settings.top_vehicle_class
    return uncertainty.compute_total_intervals(
        study.weighted, terms, fits, top_class, confidence
    )


def calibrate_intercept(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    limit: float = 3,
) -> DataFrame:
    """Find the intercept shift per income band that makes predictions match the reported mean."""
    study = Study.open(spark, data_dir, settings)
    # Flag surveyed households first: after zero-filling, unsurveyed ones appear to have reported 0.
    households = study.households_with("survey_vehicles").withColumn(
        "asked", is_surveyed()
    )
    scored_df = study.score(deduplicate_households(households)).select(
        flagged_class(settings.income_flags, start=1, default=0).alias("income_band"),
        "log_veh",
        F.when(F.col("asked"), F.col("survey_vehicles")).alias("reported"),
    )
    return calibration.calibrate_intercept_shifts(scored_df, limit)


def survey_raking(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    sweeps: int = 20,
) -> DataFrame:
    """Rake survey weights to each planning region's marginal totals by size, workers and income."""
    study = Study.open(spark, data_dir, settings)
    flags = category_flags(settings)
    flag_groups = {
        "size_class": settings.size_flags,
        "worker_class": settings.worker_flags,
        "income_class": settings.income_flags,
    }
    class_exprs = {
        class_col: flagged_class(map(flags.get, names), 0)
        for class_col, names in flag_groups.items()
    }

    def classify_households(households: DataFrame) -> DataFrame:
        classified_df = households.withColumns(class_exprs).dropna(
            subset=list(class_exprs)
        )
        return study.place(classified_df, study.zones("rpa").dropna())

    population = classify_households(deduplicate_households(study.households))
    return raking.rake(
        population, classify_households(study.surveyed), list(class_exprs), sweeps
    )


def impute_income(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    hold_out: int = 5,
) -> DataFrame:
    """Predict income for every household and impute the missing values.

    Households whose `hid` is divisible by `hold_out` form a holdout set for evaluating accuracy.
    """
    study = Study.open(spark, data_dir, settings)
    is_training_row = F.col("hid") % hold_out != 0
    skewed_keys = study.crowded_by("blockgroup_id")
    return predict_income(
        deduplicate_households(study.households), is_training_row, skewed_keys
    ).select(
        "hid",
        "hh_inc",
        "predicted_inc",
        F.coalesce("hh_inc", "predicted_inc").alias("filled_inc"),
        F.isnull("hh_inc").alias("imputed"),
    )


def zone_area_types(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    measures: Sequence[str] = ("jobpop", "pctemp30a", "pctemp30t"),
    types: int = 5,
) -> DataFrame:
    """Cluster the region's zones into area types, from rural to downtown."""
    return area_types(
        Study.open(spark, data_dir, settings).zone_measures, measures, types
    )


def _prepare_model_inputs(study: Study, households: DataFrame) -> DataFrame:
    """Return zero-filled model inputs for in-region `households` whose terms are all finite."""
    specification = study.settings.specification
    inputs = prepare_inputs(study.locate(households), specification)
    return regression.filter_finite_terms(inputs, specification.columns)


def _with_class_totals(settings: Settings) -> Settings:
    totals_columns = ("households", UNSCORED, *settings.vehicle_flags)
    return replace(settings, aggregate=True, totals_columns=totals_columns)


def _score_and_publish(study: Study, model: str, out_dir: str) -> DataFrame:
    """Score the region's households with a saved model and publish the results and totals."""
    spark, settings = study.spark, study.settings
    rule = ModelRule(load_model(spark, model, settings))
    # Dry-run on an empty DataFrame to catch missing feature columns before reading any input.
    rule(create_empty_df(spark, model_input_types(settings)), settings)
    features = (
        study.for_splitting(rule)
        .locate(study.households)
        .withColumn("households", F.lit(1))
    )
    with run_outputs(study, out_dir) as outputs:
        runs.write_results(study, features, outputs, rule, rounded=False)
    return outputs.read("totals")
