"""Save and load Spark ML models, and adapt them for use as a run's scoring rule."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import InputError, SpecificationError
from zonecast.estimation.choice import ChoiceModel
from zonecast.estimation.ml_stages import VehicleClassModel
from zonecast.functions.basics import (
    column,
    flag,
    holds,
    is_finite,
    nan_to_null,
    or_zero,
)
from zonecast.functions.categories import count_flags
from zonecast.settings import Settings
from zonecast.sources import files
from zonecast.sources.publication import replacing

UNSCORED = "unscored"

_INPUT_PARAMETERS = ("inputCol", "inputCols")


def save_model(spark: SparkSession, model: Transformer, path: str) -> None:
    """Save a model as a `PipelineModel` directory. A failed write keeps the previous model."""
    with replacing(spark, path) as staging_path:
        (model if isinstance(model, PipelineModel) else PipelineModel([model])).save(
            staging_path
        )


def load_model(spark: SparkSession, path: str, settings: Settings) -> Transformer:
    """Load a saved `PipelineModel`, or a fitted choice model from a JSON file.

    Loading a pipeline imports the classes it references, so only load from trusted sources.
    """
    if files.exists(spark, path) and files.is_file(spark, path):
        return VehicleClassModel.of(
            ChoiceModel.load(spark, path), list(settings.vehicle_flags)
        )
    if not files.exists(spark, files.child(path, "stages")):
        raise InputError(f"no model has been saved at {path}")
    return PipelineModel.load(path)


@dataclass(frozen=True)
class ModelRule:
    """Adapter that uses a Spark ML model as a scoring rule.

    The last stage must add the vehicle flags itself, be a classifier whose probabilities of
    0, 1, ... vehicles are used as the flags, or be a regressor whose prediction is rounded to
    `vehicles`. Rows with a non-finite term or model output are marked `unscored` and get null
    flags. The model's intermediate columns are dropped.
    """

    model: Transformer

    @property
    def is_row_formula(self) -> bool:
        """Whether all stages are `VehicleClassModel`. Others may be slow or drop rows/columns."""
        return all(
            type(stage) is VehicleClassModel for stage in _flatten_stages(self.model)
        )

    def __call__(self, inputs: DataFrame, settings: Settings) -> DataFrame:
        flag_names = settings.vehicle_flags
        inputs = inputs.drop(*flag_names)
        try:
            predictions_df = self.model.transform(inputs)
        except (AnalysisException, IllegalArgumentException) as error:
            reason = str(error).splitlines()[0]
            raise SpecificationError(
                f"the model does not fit its inputs: {reason}"
            ) from error
        outputs = self._answers(predictions_df, flag_names)
        float_cols = {
            name for name, dtype in inputs.dtypes if dtype in ("double", "float")
        }
        checked_cols = [
            *(term for term in self._terms() if term in float_cols),
            *flag_names,
        ]
        is_scored = holds(reduce(Column.__and__, map(is_finite, checked_cols)))
        masked_outputs = {name: F.when(is_scored, column(name)) for name in outputs}
        selected_cols = dict.fromkeys([*inputs.columns, *outputs, UNSCORED])
        result_df = predictions_df.withColumns(outputs).withColumns(
            {**masked_outputs, UNSCORED: flag(~is_scored)}
        )
        return result_df.select(*map(column, selected_cols))

    def _answers(
        self, predictions_df: DataFrame, names: Sequence[str]
    ) -> dict[str, Column]:
        if set(names) <= set(predictions_df.columns):
            return {name: column(name) for name in names}
        *_, last_stage = _flatten_stages(self.model)
        if probability_col := _get_param(last_stage, "probabilityCol"):
            return _class_probability_columns(
                vector_to_array(column(probability_col)), names
            )
        if prediction_col := _get_param(last_stage, "predictionCol"):
            mean = nan_to_null(prediction_col)
            vehicles = F.when(mean < 0, 0).otherwise(F.rint(mean).try_cast("bigint"))
            flags = count_flags(vehicles, names, start=0)
            masked_flags = {
                name: F.when(vehicles.isNotNull(), value)
                for name, value in flags.items()
            }
            return {"vehicles": vehicles, **masked_flags}
        raise SpecificationError(
            f"the model gives no probabilities, no prediction and not {names}"
        )

    def _terms(self) -> list[str]:
        param_values = (
            _get_param(s, name)
            for s in _flatten_stages(self.model)
            for name in _INPUT_PARAMETERS
        )
        term_lists = (
            [value] if isinstance(value, str) else value
            for value in param_values
            if value
        )
        return list(dict.fromkeys(term for terms in term_lists for term in terms))


def _class_probability_columns(
    probabilities: Column, names: Sequence[str]
) -> dict[str, Column]:
    """Split probabilities into class columns. Missing classes get 0; the last sums the tail."""
    *exact_names, top_name = names
    exact_probs = {
        name: or_zero(F.get(probabilities, i)) for i, name in enumerate(exact_names)
    }
    tail_probs = F.slice(probabilities, len(names), F.size(probabilities))
    return {
        **exact_probs,
        top_name: F.aggregate(tail_probs, F.lit(0.0), lambda acc, x: acc + x),
    }


def _flatten_stages(model: Transformer) -> Iterator[Transformer]:
    if not isinstance(model, PipelineModel):
        yield model
        return
    for stage in model.stages:
        yield from _flatten_stages(stage)


def _get_param(stage: Transformer, name: str):
    return (
        stage.getOrDefault(name)
        if stage.hasParam(name) and stage.isDefined(name)
        else None
    )
