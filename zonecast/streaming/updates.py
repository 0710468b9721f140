"""Streaming jobs that process household updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.operators.joins import skew_join
from zonecast.operators.landuse import (
    block_population,
    aggregate_population,
    zone_population,
)
from zonecast.operators.relational import (
    merge_sums,
    create_empty_df,
    replace_rows,
    union_by_name,
)
from zonecast.operators.updates import daily_counts
from zonecast.plans.household_store import HouseholdStore
from zonecast.sources.files import child
from zonecast.sources.parquet import write_if_missing
from zonecast.sources.snapshots import Snapshot, SnapshotStore
from zonecast.streaming.batches import deduplicate_stream, start_snapshot_stream

POPULATION = "zone_population"
DAILY_COUNTS = "daily_counts"

_BLOCK_CHANGES = "block_changes"


def maintain_zone_population(
    updates_df: DataFrame,
    store: HouseholdStore,
    crosswalk_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update each zone's household, person and worker counts.

    Block counts are integers, so retracting a household introduces no rounding error.
    Each batch logs its block-level deltas and recomputes the allocation for the affected zones.
    """
    spark = store.snapshots.spark
    path = child(store.snapshots.folder, "starting_blocks")
    baseline_df = write_if_missing(
        spark, path, lambda: aggregate_population(store.starting, ["block_id"])
    )
    if store.snapshots.latest() is None:
        with store.snapshots.draft(None) as initial_draft:
            initial_draft.write(POPULATION, zone_population(baseline_df, crosswalk_df))

    def update_population(
        batch_df: DataFrame, previous: Snapshot, draft: Snapshot
    ) -> None:
        store.merge(batch_df, previous, draft)
        deltas_df = aggregate_population(
            store.changes(previous, draft), ["block_id"], F.col("sign")
        )
        deltas_df = draft.write(_BLOCK_CHANGES, deltas_df)
        draft.append(_BLOCK_CHANGES, deltas_df, block_population)
        zones_df = (
            skew_join(crosswalk_df, deltas_df, "block_id", "left_semi")
            .select("taz")
            .distinct()
        )
        zones_df = draft.write("changed_zones", zones_df)
        crosswalk_subset_df = draft.write(
            "pieces", skew_join(crosswalk_df, zones_df, "taz", "left_semi")
        )
        counts_df = union_by_name([baseline_df, *draft.layers(_BLOCK_CHANGES)])
        blocks_df = block_population(
            counts_df.join(crosswalk_subset_df, "block_id", "left_semi")
        )
        recomputed_df = zone_population(
            blocks_df.filter(F.col("households") > 0), crosswalk_subset_df
        )
        draft.write(
            POPULATION, replace_rows(previous.read(POPULATION), recomputed_df, zones_df)
        )

    return start_snapshot_stream(
        store.snapshots, updates_df, update_population, interval
    )


def maintain_daily_counts(
    updates_df: DataFrame,
    lookup_df: DataFrame,
    store: SnapshotStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the feed's daily counts, using streaming state to drop duplicates."""
    if store.latest() is None:
        with store.draft(None) as initial_draft:
            empty_df = create_empty_df(store.spark, dict(updates_df.dtypes))
            initial_draft.write(DAILY_COUNTS, daily_counts(empty_df, lookup_df))

    def update_counts(batch_df: DataFrame, previous: Snapshot, draft: Snapshot) -> None:
        counts_df = daily_counts(draft.write("new_updates", batch_df), lookup_df)
        draft.write(
            DAILY_COUNTS,
            merge_sums([previous.read(DAILY_COUNTS), counts_df], "change_date"),
        )

    return start_snapshot_stream(
        store,
        deduplicate_stream(updates_df, "update_id"),
        update_counts,
        interval,
        "update",
    )
