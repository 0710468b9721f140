"""Job accessibility computed incrementally from streams of skim cells."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.basics import column, exact_parts, total_from_parts
from zonecast.functions.travel import peak_average, reachability_flags
from zonecast.modes import MODES, OD_KEYS, PEAKS, Mode
from zonecast.operators.accessibility import job_shares, reachable_jobs
from zonecast.operators.relational import merge_sums, union_by_name
from zonecast.operators.skims import peak_times
from zonecast.plans.provenance import pin_provenance
from zonecast.plans.study import Study
from zonecast.settings import Settings
from zonecast.sources.files import child
from zonecast.sources.parquet import write_if_missing
from zonecast.sources.snapshots import Snapshot, SnapshotStore
from zonecast.streaming.batches import batch_stamp, start_snapshot_stream

ACCESSIBILITY = "accessibility"

_REACHABLE_JOBS = "reachable_jobs"


def maintain_accessibility(
    streams: Mapping[Mode, DataFrame],
    study: Study,
    store: SnapshotStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Update accessibility to reflect all skim cells so far, regardless of arrival order.

    Streaming state holds the peak travel times of each origin-destination (OD) pair. Each batch
    emits only the updated pairs and applies their deltas to the job counts. Jobs counted from
    one peak alone are therefore retracted if the other peak pushes the average over the
    threshold. Fractional job counts are split with `exact_parts`, so retractions introduce no
    rounding error.
    """
    settings = study.settings
    metric_names = [metric.name for metric in study.settings.metrics]
    pin_provenance(study, store.folder, "zones", "employment")
    jobs_df = job_counts_df = write_if_missing(
        study.spark, child(store.folder, "zone_jobs"), lambda: study.jobs
    )
    if dict(jobs_df.dtypes)["emp"] == "double":
        job_counts_df = jobs_df.select(
            "taz", F.posexplode(exact_parts("emp")).alias("place", "emp")
        )
    keys = job_counts_df.drop("emp").columns

    def write_accessibility(draft: Snapshot, reachable_df: DataFrame) -> None:
        totals_df = draft.write(_REACHABLE_JOBS, reachable_df)
        if "place" in keys:
            totals_df = totals_df.groupBy("taz").agg(
                *(total_from_parts(name, "place") for name in metric_names)
            )
        draft.write(ACCESSIBILITY, job_shares(totals_df, jobs_df, settings.metrics))

    if store.latest() is None:
        with store.draft(None) as initial_draft:
            zero_counts = [F.lit(0).cast("bigint").alias(name) for name in metric_names]
            write_accessibility(
                initial_draft, job_counts_df.select(*keys, *zero_counts)
            )

    def apply_deltas(pairs_df: DataFrame, previous: Snapshot, draft: Snapshot) -> None:
        changes_df = draft.write("changed_pairs", pairs_df)
        weights = {name: column(name) for name in metric_names}
        deltas_df = reachable_jobs(
            changes_df, job_counts_df, weights, settings.direction
        )
        write_accessibility(
            draft, merge_sums([previous.read(_REACHABLE_JOBS), deltas_df], *keys)
        )

    return start_snapshot_stream(
        store, _reachability_deltas(streams, settings), apply_deltas, interval, "update"
    )


def _reachability_deltas(
    streams: Mapping[Mode, DataFrame], settings: Settings
) -> DataFrame:
    """Return the change in reachability for each updated OD pair and metric.

    The delta is 1 if the pair becomes reachable, -1 if it becomes unreachable, and 0 otherwise.
    Flags are computed twice: with all of the pair's cells, and without those new in this batch.
    """
    cells_df = union_by_name(
        df.withColumn(f"{mode.name}_stamp", batch_stamp())
        for mode, df in streams.items()
    ).filter((F.col("scenario") == settings.scenario) & F.col("peak").isin(*PEAKS))
    first_seen_timestamps = [
        F.min(F.when(F.col("peak") == peak, F.col(f"{mode.name}_stamp"))).alias(
            mode.name + peak
        )
        for mode in MODES
        for peak in PEAKS
    ]
    previous_times = {
        name: F.when(F.col(mode.name + peak) != batch_stamp(), F.col(name))
        for mode in MODES
        for name, (peak, _) in mode.peak_columns.items()
    }
    averages = {mode.time: peak_average(mode, settings.missing_times) for mode in MODES}
    flags = reachability_flags(settings.metrics)
    return (
        cells_df.groupBy(*OD_KEYS)
        .agg(*peak_times(MODES), *first_seen_timestamps)
        .withColumns(averages)
        .withColumns(flags)
        .withColumns(previous_times)
        .withColumns(averages)
        .select(
            *OD_KEYS,
            *(
                (column(name) - old_flag).alias(name)
                for name, old_flag in flags.items()
            ),
        )
    )
