"""Write a run's outputs using the configured file names and formats."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from zonecast.modes import Mode
from zonecast.plans.ledger import OutputMetrics
from zonecast.plans.study import Study
from zonecast.sources import skim_files
from zonecast.sources.csv_files import read_written_csv, store_csv, publish_csv
from zonecast.sources.inputs import open_table
from zonecast.sources.publication import OutputTransaction, publishing
from zonecast.sources.scratch import output_path


class RunOutputs:
    """Outputs published in one transaction, keyed by `kind` (an `OutputFiles` field name)."""

    def __init__(
        self, study: Study, txn: OutputTransaction, metrics: OutputMetrics
    ) -> None:
        self.ledger = metrics
        self._spark = study.spark
        self._settings = study.settings
        self._publication = txn
        self._readers: dict[str, Callable[[str], DataFrame]] = {}

    def write(self, kind: str, df: DataFrame, compressed: bool = False) -> None:
        """Stage an output as CSV and count its rows. `compressed` applies only to part files."""
        path = self._publication.stage(self._name(kind))
        one_file = self._settings.is_one_file(kind)
        store_csv(self.ledger.written(kind, df), path, one_file, compressed)
        self._readers[kind] = partial(
            read_written_csv, self._spark, columns=dict(df.dtypes)
        )

    def write_composite(
        self,
        mode: Mode,
        cells_df: DataFrame,
        zones_df: DataFrame,
        compressed: bool = False,
    ) -> None:
        """Stage a mode's composite skim for `zones_df`, inferring the format from its file name."""
        kind = mode.composite_file
        settings = self._settings
        path = self._publication.stage(self._name(kind))
        observe_rows = partial(self.ledger.written, kind)
        skim_files.store_composite(
            cells_df, zones_df, path, settings, observe_rows, compressed
        )
        self._readers[kind] = lambda stored_path: skim_files.read_matrix(
            open_table(self._spark, stored_path),
            dict(cells_df.dtypes),
            settings.composite_names,
        )

    def path(self, kind: str) -> str:
        """Return an output's current path, whether staged or published."""
        return self._publication.path(self._name(kind))

    def read(self, kind: str) -> DataFrame:
        """Read an output from its current path. Call again after publishing, which moves it."""
        return self._readers[kind](self.path(kind))

    def _name(self, kind: str) -> str:
        return getattr(self._settings.outputs, kind)


@contextmanager
def run_outputs(
    study: Study, out_dir: str, controls: bool = False
) -> Iterator[RunOutputs]:
    """Yield a `RunOutputs` whose writes replace existing outputs only if the block succeeds."""
    with publishing(study.spark, out_dir) as txn:
        yield RunOutputs(study, txn, OutputMetrics(controls))


def write_output(
    study: Study,
    kind: str,
    df: DataFrame,
    out_dir: str | None,
    compressed: bool = False,
) -> DataFrame:
    """Publish a single CSV output and return the stored data."""
    path = output_path(study.spark, out_dir, getattr(study.settings.outputs, kind))
    return publish_csv(df, path, study.settings.is_one_file(kind), compressed)
