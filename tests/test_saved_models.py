"""Tests for fitting, saving, loading and scoring with Spark ML models, through to zone totals."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from tests import samples
from tests.event_log import recorded
from tests.support import (
    assert_same_table,
    read_csv_rows,
    frame,
    rows_of,
    run_sql,
    write_inputs,
)
from zonecast import InputError, Settings, SpecificationError
from zonecast.errors import NoTrainingRows
from zonecast.estimation.choice import ChoiceModel
from zonecast.estimation.ml_stages import (
    PoissonMeanModel,
    VehicleClassEstimator,
    VehicleClassModel,
)
from zonecast.estimation.saved_models import ModelRule, load_model, save_model
from zonecast.jobs import estimation, households_sql, ownership_sql

SETTINGS = Settings()
VEHICLE_CLASSES = list(SETTINGS.vehicle_flags)


@pytest.mark.job("saved_model_run")
def test_updated_households_are_scored_with_saved_model(spark, run, tables):
    (model,) = PipelineModel.load(
        str(run.out_dir / estimation.SAVED_MODEL_FOLDER)
    ).stages
    features_query = ownership_sql.features_sql(households_sql.HOUSEHOLD_UPDATES_MERGE)
    inputs_query = ownership_sql.zero_fill_sql(
        f"FROM ({features_query}) WHERE hid IS NOT NULL"
    )
    sql = f"SELECT i.*, area_fct FROM ({inputs_query}) i JOIN block_crosswalk USING (block_id)"
    fragments_pdf = run_sql(tables, sql).to_pandas()

    features = fragments_pdf[model.getInputCols()].to_numpy(float)
    is_finite = np.isfinite(features).all(axis=1)
    coefficients = np.array(model.getOrDefault("coefficients"))
    utilities = coefficients[:, 0] + features[is_finite] @ coefficients[:, 1:].T
    exp_utilities = np.exp(utilities - utilities.max(axis=1, keepdims=True))
    scores_pdf = fragments_pdf[["taz"]].assign(households=1.0, unscored=~is_finite)
    scores_pdf[VEHICLE_CLASSES] = 0.0
    observed_classes = [
        VEHICLE_CLASSES[count] for count in model.getOrDefault("classes")
    ]
    scores_pdf.loc[is_finite, observed_classes] = exp_utilities / exp_utilities.sum(
        axis=1, keepdims=True
    )
    expected = (
        scores_pdf.set_index("taz")
        .mul(fragments_pdf.area_fct.to_numpy(), axis=0)
        .groupby("taz")
        .sum()
    )

    assert run.table.column_names == ["taz", *expected.columns]
    np.testing.assert_allclose(
        rows_of(run.table), expected.reset_index().astype(float), atol=1e-9
    )
    assert len(read_csv_rows(run.out_dir / SETTINGS.outputs.results)) == len(
        fragments_pdf
    )


def test_save_load_round_trip_preserves_probabilities(spark, tmp_path):
    survey_rows = [
        (0, 0),
        (0, 0),
        (0, 0),
        (0, 9),
        (1, 0),
        (1, 3),
        (1, None),
        (1, -1),
        (samples.INF, 0),
    ]
    survey_df = frame(spark, "workers double, cars int", survey_rows)
    estimator = VehicleClassEstimator(
        inputCols=["workers"], outputCols=VEHICLE_CLASSES, labelCol="cars"
    )
    Pipeline(stages=[estimator]).save(str(tmp_path / "recipe"))
    fitted_model = Pipeline.load(str(tmp_path / "recipe")).fit(survey_df)
    save_model(spark, fitted_model, str(tmp_path / "model"))

    input_df = frame(spark, "workers double", [(0,), (1,)])
    probabilities = rows_of(
        load_model(spark, str(tmp_path / "model"), SETTINGS).transform(input_df)
    )
    assert probabilities == rows_of(fitted_model.transform(input_df))
    np.testing.assert_allclose(
        probabilities, [(0, 0.75, 0, 0, 0.25), (1, 0.5, 0, 0, 0.5)], atol=1e-3
    )
    with pytest.raises(NoTrainingRows):
        estimator.fit(survey_df.where("cars < 0"))


def test_saved_default_specification_matches_reference_totals(spark, village, tmp_path):
    save_model(
        spark, PoissonMeanModel.of(SETTINGS.specification), str(tmp_path / "model")
    )
    with recorded(spark, tmp_path / "log") as log:
        totals_df = estimation.apply_saved_model(
            spark, village, tmp_path, model=tmp_path / "model"
        )
    expected = run_sql(
        village, ownership_sql.unrounded_totals_sql(ownership_sql.SPLIT_HOUSEHOLDS)
    )

    assert_same_table(
        totals_df.select("taz", *VEHICLE_CLASSES),
        expected.select(["taz", *VEHICLE_CLASSES]),
    )
    assert not log.scans("survey_vehicles")


def test_builtin_classifier_scores_alternate_population(spark, tmp_path):
    training_df = spark.range(6).selectExpr(
        "id workers", "0D actden", "double(id) label"
    )
    assembler = VectorAssembler(inputCols=["workers", "actden"], outputCol="features")
    model = Pipeline(stages=[assembler, DecisionTreeClassifier()]).fit(training_df)
    tables = samples.village()
    tables["zones"][1] = (20, "METRO", "Ash", 0)
    data_dir = write_inputs(tmp_path, **tables)
    save_model(spark, model, str(tmp_path / estimation.SAVED_MODEL_FOLDER))
    lines = [
        samples.PERSON_HEADER,
        "1,1,1,1001,5,5,9",
        "2,1,1,1002,2,1,9",
        "3,1,2,2001,1,1,9",
    ]
    (tmp_path / "later.csv").write_text("\n".join(lines))

    totals_df = estimation.apply_saved_model(
        spark, data_dir, tmp_path / "out", population="later.csv"
    )
    assert rows_of(totals_df) == [(10, 2, 0, 0, 1, 0, 1), (20, 1, 1, 0, 0, 0, 0)]


def test_invalid_models_are_rejected_before_writing_output(spark, village, tmp_path):
    def apply_model(name):
        estimation.apply_saved_model(
            spark, village, tmp_path / "out", model=tmp_path / name
        )

    with pytest.raises(InputError, match="no model has been saved"):
        apply_model("absent")
    ChoiceModel(["parking"], [0, 1], [[0, 0], [1, 1]]).save(
        spark, str(tmp_path / "own.json")
    )
    with pytest.raises(SpecificationError, match="parking"):
        apply_model("own.json")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("term", "complaint"), [("parking", "parking"), ("id", "no prediction")]
)
def test_pipeline_with_missing_input_or_no_prediction_is_rejected(
    spark, term, complaint
):
    rule = ModelRule(VectorAssembler(inputCols=[term], outputCol="features"))

    with pytest.raises(SpecificationError, match=complaint):
        rule(spark.range(1), SETTINGS)


def test_infinite_feature_leaves_household_unscored_even_with_zero_coefficient(spark):
    model = VehicleClassModel.of(
        ChoiceModel(["actden"], [1], [[0, 0]]), VEHICLE_CLASSES
    )
    scored_df = ModelRule(model)(
        frame(spark, "actden double", [(2,), (samples.INF,)]), SETTINGS
    )

    assert rows_of(scored_df) == [
        (2, 0, 1, 0, 0, 0),
        (samples.INF, None, None, None, None, 1),
    ]
