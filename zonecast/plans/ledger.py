"""Input, dropped and output row counts for a run, collected as its outputs are written.

Each metric uses an `Observation`, so it needs no extra scan or job. Attach observations just
before a write, where retried tasks are counted once and no downstream join can skip rows.
"""

import logging
import threading
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from zonecast.functions.basics import exact_total, quoted, total
from zonecast.operators.joins import MATCHED
from zonecast.sources.conversion import is_numeric_type

log = logging.getLogger(__name__)

# Household and geography identifiers, which are excluded from control totals.
ID_COLUMNS = ("hid", "blockgroup_id", "block_id", "taz")

_OBSERVATION_TIMEOUT_SECONDS = 120


class OutputMetrics:
    """Collects row counts per output, plus data quality metrics if `controls` is set."""

    def __init__(self, controls: bool = False) -> None:
        self._controls = controls
        self._observed: list[tuple[str, Observation]] = []
        self._entries: dict[str, dict] = defaultdict(dict)

    def count(self, output: str, df: DataFrame, **metrics: Column) -> DataFrame:
        """Attach named aggregates to `df`, to be recorded for `output` once it is written."""
        self._observed.append((output, observation := Observation()))
        return df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )

    def matched(
        self, output: str, joined_df: DataFrame, **metrics: Column
    ) -> DataFrame:
        """Return the join rows flagged as `MATCHED` and record the rest as `rows_lost`."""
        df = self.count(
            output, joined_df, **metrics, rows_lost=F.count_if(F.isnull(MATCHED))
        )
        return df.filter(MATCHED).drop(MATCHED)

    def merged(self, output: str, grouped_df: DataFrame, count_col: str) -> DataFrame:
        """Like `matched`, for aggregated rows whose input row count is in `count_col`."""
        lost_count = total(F.when(F.isnull(MATCHED), F.col(count_col)))
        observed_df = self.count(
            output, grouped_df, rows_in=total(count_col), rows_lost=lost_count
        )
        return observed_df.filter(MATCHED).drop(MATCHED, count_col)

    def kept(self, output: str, df: DataFrame, condition: Column) -> DataFrame:
        """Filter by `condition`, recording all rows as `rows_in` and dropped rows as `rows_lost`.

        This prevents predicate pushdown, which is acceptable for geography tables.
        """
        flagged_df = df.withColumn(MATCHED, F.when(condition, True))
        return self.matched(output, flagged_df, rows_in=F.count("*"))

    def written(self, output: str, df: DataFrame) -> DataFrame:
        """Record `rows_out` and, with `controls`, the null count and the sum of finite measures."""
        if not self._controls:
            return self.count(output, df, rows_out=F.count("*"))
        numeric_cols = (name for name, dtype in df.dtypes if is_numeric_type(dtype))
        measure_cols = [quoted(name) for name in numeric_cols if name not in ID_COLUMNS]
        finite_exprs = [
            f"if(abs(double({c})) < double('inf'), {c}, 0D)" for c in measure_cols
        ]
        null_flags = [f"int({quoted(name)} IS NULL)" for name in df.columns]
        return self.count(
            output,
            df.withColumn("_control", F.expr(" + ".join(["0D", *finite_exprs]))),
            rows_out=F.count("*"),
            empty_fields=F.expr(f"coalesce(sum({' + '.join(null_flags)}), 0)"),
            control_total=exact_total("_control"),
        ).drop("_control")

    def enter(self, output: str, **counts: int) -> None:
        """Record precomputed counts for `output`."""
        self._entries[output].update(counts)

    def entries(self) -> dict[str, dict]:
        """Return all metrics by output. Every observed DataFrame must already be written."""
        while self._observed:
            output, observation = self._observed.pop(0)
            self.enter(output, **_await_observation(observation))
        return dict(self._entries)


def _await_observation(observation: Observation) -> dict:
    """Wait for observed metrics with a timeout, as an overloaded driver may drop their event."""
    metrics = {}
    thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    thread.start()
    thread.join(_OBSERVATION_TIMEOUT_SECONDS)
    if not metrics:
        log.warning(
            "Spark did not report some row counts; they are left out of the receipt"
        )
    return metrics
