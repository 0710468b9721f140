"""A multinomial logit model of the vehicle class, as an alternative to the Poisson model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import SpecificationError
from zonecast.estimation import newton
from zonecast.estimation.likelihoods import multinomial
from zonecast.functions.basics import column, nan_to_null
from zonecast.functions.categories import capped_class
from zonecast.functions.poisson import weighted_sum
from zonecast.settings import Settings
from zonecast.sources.documents import read_document, write_document
from zonecast.sources.scratch import materialize


@dataclass(frozen=True)
class ChoiceModel:
    """Utility coefficients (an intercept and one slope per term) for each class seen in training."""

    terms: list[str]
    classes: list[int]
    coefficients: list[list[float]]

    @classmethod
    def fit(
        cls, training_df: DataFrame, terms: Sequence[str], top_class: int
    ) -> ChoiceModel | None:
        """Fit an unregularised model to `survey_vehicles`, or return None if there are no rows."""
        label = capped_class("survey_vehicles", top_class).alias("chosen")
        labelled_df = materialize(training_df.select(label, *map(column, terms)))
        classes = sorted(
            row.chosen for row in labelled_df.select("chosen").distinct().collect()
        )
        if not classes:
            return None
        coefficients = np.zeros((len(classes), len(terms) + 1))
        if len(classes) > 1:
            class_index = F.array_position(F.lit(classes), F.col("chosen")) - 1
            examples_df = newton.examples(
                labelled_df, F.array(F.lit(0)), class_index, terms
            )
            fitted = newton.fit(
                examples_df, multinomial, {0: coefficients[1:].flatten()}
            )[0]
            coefficients[1:] = fitted.coefficients.reshape(len(classes) - 1, -1)
        return cls(list(terms), classes, coefficients.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChoiceModel:
        """Load a model written by `save`."""
        return cls(**read_document(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON."""
        write_document(spark, path, asdict(self))

    def with_probabilities(
        self, df: DataFrame, output_cols: Sequence[str]
    ) -> DataFrame:
        """Add the probabilities of 0, 1, ... vehicles as `output_cols`; unseen classes get 0."""
        if missing := [term for term in self.terms if term not in df.columns]:
            raise SpecificationError(f"terms without an input column: {missing}")
        utilities = [
            weighted_sum(
                intercept, [(t, slope) for t, slope in zip(self.terms, slopes) if slope]
            )
            for intercept, *slopes in self.coefficients
        ]
        # Stable softmax: subtract the maximum utility to avoid overflow. A class with infinite
        # utility gets all of the probability mass.
        max_utility = F.array_max("_utilities")
        utility_cols = [F.get("_utilities", i) for i in range(len(self.classes))]
        odds = [
            F.when(nan_to_null(u) == max_utility, 1.0).otherwise(F.exp(u - max_utility))
            for u in utility_cols
        ]
        odds_cols = [F.get("_odds", i) for i in range(len(self.classes))]
        probs = {
            label: col / sum(odds_cols) for label, col in zip(self.classes, odds_cols)
        }
        return (
            df.withColumn("_utilities", F.array(*utilities))
            .withColumn("_odds", F.array(*odds))
            .withColumns(
                {
                    name: nan_to_null(probs.get(label, F.lit(0.0)))
                    for label, name in enumerate(output_cols)
                }
            )
            .drop("_utilities", "_odds")
        )

    def rule(self, df: DataFrame, settings: Settings) -> DataFrame:
        """Apply the model as a scoring rule, filling the vehicle flag columns with probabilities."""
        return self.with_probabilities(df, settings.vehicle_flags)
