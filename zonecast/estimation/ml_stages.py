"""Spark ML wrappers for the zonecast models, which can be persisted in any `Pipeline`."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasOutputCols,
    HasPredictionCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.errors import NoTrainingRows
from zonecast.estimation.choice import ChoiceModel
from zonecast.estimation.regression import filter_finite_terms
from zonecast.functions.basics import nan_to_null
from zonecast.functions.poisson import weighted_sum
from zonecast.specification import Specification


class _PersistableStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that keep all state in params. `inputCols` holds the model terms."""

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**kwargs)


class VehicleClassModel(_PersistableStage, Model, HasOutputCols):
    """A multinomial logit that adds the probabilities of 0, 1, ... vehicles as `outputCols`."""

    classes = Param(
        Params._dummy(),
        "classes",
        "the vehicle classes seen in training",
        TypeConverters.toListInt,
    )
    coefficients = Param(
        Params._dummy(),
        "coefficients",
        "per class, the intercept and one slope per term",
        TypeConverters.toListListFloat,
    )

    @classmethod
    def of(cls, choice_model: ChoiceModel, output_cols: list[str]) -> VehicleClassModel:
        """Create a stage from a fitted `ChoiceModel`."""
        fitted_params = {
            "classes": choice_model.classes,
            "coefficients": choice_model.coefficients,
        }
        return cls(
            inputCols=choice_model.terms, outputCols=output_cols, **fitted_params
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted_params = map(self.getOrDefault, (self.classes, self.coefficients))
        choice_model = ChoiceModel(self.getInputCols(), *fitted_params)
        return choice_model.with_probabilities(dataset, self.getOutputCols())


class VehicleClassEstimator(_PersistableStage, Estimator, HasOutputCols, HasLabelCol):
    """Fits a `VehicleClassModel` to the vehicle counts in `labelCol`; the last class is open-ended.

    Rows with a missing or negative label, or a non-finite term, are excluded from training.
    """

    def _fit(self, dataset: DataFrame) -> VehicleClassModel:
        terms = self.getInputCols()
        output_cols = self.getOutputCols()
        label = nan_to_null(self.getLabelCol())
        labelled_df = dataset.filter(label >= 0).withColumn(
            "survey_vehicles", F.floor(label)
        )
        choice_model = ChoiceModel.fit(
            filter_finite_terms(labelled_df, terms), terms, len(output_cols) - 1
        )
        if choice_model is None:
            raise NoTrainingRows(
                f"no row with finite terms has a count in {self.getLabelCol()}"
            )
        return VehicleClassModel.of(choice_model, output_cols)


class PoissonMeanModel(_PersistableStage, Model, HasPredictionCol):
    """A Poisson regression model that adds the expected vehicle count as `predictionCol`."""

    coefficients = Param(
        Params._dummy(),
        "coefficients",
        "the intercept and one slope per term",
        TypeConverters.toListFloat,
    )

    @classmethod
    def of(cls, specification: Specification) -> PoissonMeanModel:
        """Create a stage from a `Specification`."""
        terms = specification.terms
        coefficients = [specification.intercept, *(term.coefficient for term in terms)]
        return cls(inputCols=[term.column for term in terms], coefficients=coefficients)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        intercept, *slopes = self.getOrDefault(self.coefficients)
        mean = F.exp(
            weighted_sum(intercept, zip(self.getInputCols(), slopes, strict=True))
        )
        return dataset.withColumn(self.getPredictionCol(), mean)
