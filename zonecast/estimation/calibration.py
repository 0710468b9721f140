"""Intercept calibration to match predicted vehicles per household to the reported mean."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.poisson import rounded_mean
from zonecast.operators.relational import create_literal_df
from zonecast.sources.scratch import materialize

STEPS_PER_UNIT = 10_000

_PROBES_PER_PASS = 16


@dataclass
class _SearchBounds:
    """Lower and upper bounds on one income band's shift, in steps.

    `too_low` is the largest step known to fall short of the target and `enough` is the smallest
    known to reach it. Both start at the ends of the search range.
    """

    target: float
    mean_before: float
    too_low: int
    enough: int
    mean_after: float | None = None

    def probes(self) -> list[int]:
        stride = math.ceil((self.enough - self.too_low) / _PROBES_PER_PASS)
        return list(range(self.too_low + stride, self.enough, stride))

    def learn(self, step: int, mean: float) -> None:
        if not mean >= self.target:
            self.too_low = max(self.too_low, step)
        elif step < self.enough:
            self.enough, self.mean_after = step, mean

    def result(self) -> tuple[float | None, ...]:
        shift = None if self.mean_after is None else self.enough / STEPS_PER_UNIT
        return self.target, self.mean_before, shift, self.mean_after


def calibrate_intercept_shifts(households_df: DataFrame, limit: float) -> DataFrame:
    """Find the smallest shift within `limit` that reaches the reported mean, per `income_band`.

    `households_df` must have `income_band`, `log_veh` and `reported` (null unless surveyed).
    Rounded predictions are a non-decreasing step function of the shift, so it is found by
    search rather than in closed form. Each iteration evaluates several candidate shifts per
    band on the distinct predictions.
    """
    counts_df = materialize(
        households_df.groupBy("income_band", "log_veh").agg(
            F.count("*").alias("households"),
            F.count("reported").alias("surveyed"),
            F.sum("reported").alias("reported"),
        )
    )
    shifted_prediction = rounded_mean(F.col("log_veh") + F.col("step") / STEPS_PER_UNIT)
    predicted_mean = F.sum(shifted_prediction * F.col("households")) / F.sum(
        "households"
    )
    reported_mean = F.try_divide(F.sum("reported"), F.sum("surveyed"))
    by_band = counts_df.withColumn("step", F.lit(0)).groupBy("income_band")
    exclusive_bound = round(limit * STEPS_PER_UNIT) + 1
    searches = {
        band: _SearchBounds(
            target, mean_before, too_low=-exclusive_bound, enough=exclusive_bound
        )
        for band, target, mean_before in by_band.agg(
            reported_mean, predicted_mean
        ).collect()
        if target is not None
    }

    while probes := {
        band: steps for band, s in searches.items() if (steps := s.probes())
    }:
        band_steps = [
            F.when(F.col("income_band") == band, F.lit(steps))
            for band, steps in probes.items()
        ]
        candidates_df = counts_df.withColumn("step", F.explode(F.coalesce(*band_steps)))
        for band, step, mean in (
            candidates_df.groupBy("income_band", "step").agg(predicted_mean).collect()
        ):
            searches[band].learn(step, mean)

    result_cols = ("target_mean", "mean_before", "intercept_shift", "mean_after")
    schema = {"income_band": "int", **dict.fromkeys(result_cols, "double")}
    rows = [(band, *search.result()) for band, search in searches.items()]
    return create_literal_df(households_df.sparkSession, rows, schema)
