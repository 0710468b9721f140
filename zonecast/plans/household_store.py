"""A persisted household table that is updated incrementally in batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.operators import updates as revisions
from zonecast.operators.households import deduplicate_households
from zonecast.operators.relational import create_empty_df, union_by_name
from zonecast.sources.files import child
from zonecast.sources.parquet import write_if_missing
from zonecast.sources.schemas import declared_types
from zonecast.sources.scratch import materialize
from zonecast.sources.snapshots import BatchStep, Snapshot, SnapshotStore

_LATEST_UPDATES = "winning_updates"
_BATCH_LATEST_UPDATES = "batch_winners"


class HouseholdStore:
    """A merge-on-read store: an immutable base table and a log of each household's latest update.

    Batches only append to the log, so write volume is proportional to the batch size.
    Merging keeps the latest update per household, which makes it order-independent and
    idempotent.
    """

    def __init__(self, households: DataFrame, folder: str) -> None:
        spark = households.sparkSession
        path = child(folder, "starting_households.parquet")
        self.starting = write_if_missing(
            spark, path, lambda: deduplicate_households(households)
        )
        self.snapshots = SnapshotStore(spark, folder)

    def households(self, snapshot: Snapshot | None) -> DataFrame:
        """Return the household table as of a snapshot."""
        latest_updates = revisions.winning_updates(self._log(snapshot))
        return revisions.apply_updates(self.starting, latest_updates)

    def merge(
        self, updates: DataFrame, previous: Snapshot | None, draft: Snapshot
    ) -> None:
        """Deduplicate `updates` and append them to the log `draft` inherits from `previous`."""
        latest_updates = draft.write(
            _BATCH_LATEST_UPDATES, revisions.winning_updates(updates)
        )
        draft.append(_LATEST_UPDATES, latest_updates, revisions.winning_updates)

    def named_in(self, feed: DataFrame) -> DataFrame:
        """Materialize the base households that have an update in `feed`."""
        return materialize(self.starting.join(feed.select("hid"), "hid", "left_semi"))

    def changes(
        self,
        previous: Snapshot | None,
        draft: Snapshot,
        candidates: DataFrame | None = None,
    ) -> DataFrame:
        """Return the household records retracted and inserted by the merge into `draft`.

        The batch and its effective updates are materialized first so that Spark knows their size
        and, if they are small, joins them without shuffling the base table or the log. For large
        batches, pass `named_in(feed)` as `candidates` to avoid shuffling the full base table.
        """
        batch = draft.read(_BATCH_LATEST_UPDATES)
        prior_updates = revisions.winning_updates(
            self._log(previous).join(batch, "hid", "left_semi")
        )
        merged_updates = revisions.winning_updates(
            union_by_name([prior_updates, batch])
        )
        effective_updates = merged_updates.join(
            prior_updates, ["hid", "update_id"], "left_anti"
        )
        materialized_updates = draft.write("effective_updates", effective_updates)
        base_households = self.starting if candidates is None else candidates
        return revisions.build_household_changelog(
            base_households, prior_updates, materialized_updates
        )

    def take_in(
        self, feed: DataFrame, num_batches: int, process_batch: BatchStep | None = None
    ) -> None:
        """Process new rows from `feed` in `num_batches` equal intervals of `received_at`.

        `process_batch(updates, previous, draft)` defaults to `merge`. Each snapshot checkpoints a
        watermark to resume from after a restart. If late rows have since arrived behind the
        watermark, the feed is replayed from the start, and only the missed updates take effect.
        """
        process_batch = process_batch or self.merge
        previous = self.snapshots.latest()
        checkpoint = previous.notes if previous else {}
        watermark = checkpoint.get("received_until")
        rows_processed = checkpoint.get("rows_taken", 0)
        received_micros = F.unix_micros("received_at")
        pending = feed
        if (
            watermark is not None
            and feed.filter(received_micros <= watermark).count() == rows_processed
        ):
            pending = feed.filter(received_micros > watermark)
        else:
            rows_processed = 0

        min_received, max_received = pending.agg(
            F.min(received_micros), F.max(received_micros)
        ).first()
        if min_received is None:
            return
        interval = (max_received - min_received) // num_batches + 1
        for start in range(min_received, max_received + 1, interval):
            watermark = min(start + interval - 1, max_received)
            updates = pending.filter(received_micros.between(start, watermark))
            rows_processed += updates.count()
            with self.snapshots.draft(
                previous, received_until=watermark, rows_taken=rows_processed
            ) as draft:
                process_batch(updates, previous, draft)
            previous = draft

    def _log(self, snapshot: Snapshot | None) -> DataFrame:
        if snapshot and (layers := snapshot.layers(_LATEST_UPDATES)):
            return union_by_name(layers)
        schema = declared_types("household_updates", revisions.REVISION_COLUMNS)
        return create_empty_df(
            self.snapshots.spark, {**schema, **dict(self.starting.dtypes)}
        )
