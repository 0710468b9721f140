"""Streaming jobs that process person files and person records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonecast.operators.households import COHORT_SIZE, cohorts, household_records
from zonecast.operators.relational import create_empty_df, union_by_name
from zonecast.operators.scoring import score
from zonecast.plans import running_totals
from zonecast.plans.deliveries import PersonStore
from zonecast.plans.provenance import pin_provenance
from zonecast.plans.running_totals import accumulate_block_totals
from zonecast.plans.study import Study
from zonecast.session import run_concurrently
from zonecast.sources.files import child, exists
from zonecast.sources.model_inputs import model_input_types
from zonecast.sources.parquet import write_if_missing
from zonecast.sources.schemas import GEOGRAPHY_TABLES, SKIM_TABLES
from zonecast.sources.scratch import materialize
from zonecast.sources.snapshots import Snapshot, SnapshotStore
from zonecast.streaming.batches import (
    deduplicate_stream,
    start_snapshot_stream,
    for_each_batch,
)

TOTALS = running_totals.TOTALS
SCORES = "household_scores"
SCORE_COLUMNS = {
    "hid": "bigint",
    "taz": "bigint",
    "log_veh": "double",
    "vehicles": "bigint",
}


def load_files(
    deliveries_df: DataFrame, store: PersonStore, interval: str | None = None
) -> StreamingQuery:
    """Load person files as they arrive, using the store's ledger to skip duplicates and replays."""
    if not store.finished_loads():
        store.load(create_empty_df(store.spark, dict(deliveries_df.dtypes)))
    return for_each_batch(
        deliveries_df, lambda df, _: store.load(df), store.folder, interval
    )


def score_households(
    persons_df: DataFrame, study: Study, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append a prediction for each household in the region when its person 1 record first arrives.

    Households are deduplicated using streaming state. Each batch overwrites its own output
    partition, so replays are idempotent.
    """
    pinned_study = _with_pinned_measures(study, out_dir)

    def score_batch(households_df: DataFrame, batch_id: int) -> None:
        # Stateful queries run without adaptive query execution (AQE). Reading the batch back
        # through the main session restores it, so join strategies are chosen from runtime sizes.
        staging_path = child(out_dir, "latest_batch")
        households_df.write.mode("overwrite").parquet(staging_path)
        batch_df = study.spark.read.schema(households_df.schema).parquet(staging_path)
        scored_df = pinned_study.unstored(batch_df).score(batch_df)
        partition_path = child(out_dir, SCORES, f"batch={batch_id}")
        scored_df.select(*SCORE_COLUMNS).write.mode("overwrite").parquet(partition_path)

    new_households_df = deduplicate_stream(household_records(persons_df), "hid")
    return for_each_batch(new_households_df, score_batch, out_dir, interval, "update")


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the scores written so far by `score_households`."""
    path = child(out_dir, SCORES)
    if not exists(spark, path):
        return create_empty_df(spark, SCORE_COLUMNS)
    return spark.read.parquet(path).select(*SCORE_COLUMNS)


def maintain_zone_totals(
    persons_df: DataFrame,
    study: Study,
    store: SnapshotStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Update totals to match a batch run over all persons so far. See `accumulate_block_totals`."""
    pinned_study = _with_pinned_measures(study, store.folder)
    if store.latest() is None:
        with store.draft(None) as initial_draft:
            accumulate_block_totals(
                pinned_study, _initial_rows(pinned_study), None, initial_draft
            )

    def update_totals(
        households_df: DataFrame, previous: Snapshot, draft: Snapshot
    ) -> None:
        cohorts_df = draft.write(
            "batch_cohorts", cohorts(households_df, study.settings)
        )
        # Blank rows are already in the initial snapshot, so batches must not add them again.
        batch_study = pinned_study.using(cohorts=cohorts_df, has_block_zero=False)
        accumulate_block_totals(
            pinned_study, batch_study.scored_cohorts, previous, draft, times=COHORT_SIZE
        )

    return start_snapshot_stream(
        store, household_records(persons_df), update_totals, interval
    )


def _initial_rows(study: Study) -> DataFrame:
    """Return the scored rows before any household arrives: empty unless blank rows are counted."""
    inputs_df = create_empty_df(study.spark, model_input_types(study.settings))
    if study.has_block_zero:
        inputs_df = materialize(union_by_name([inputs_df, study.blank_rows]))
    return score(inputs_df, study.settings)


def _with_pinned_measures(study: Study, out_dir: str) -> Study:
    """Return the study with its location measures saved, so scoring is stable across restarts."""
    spark = study.spark
    study.require_model_columns()
    pin_provenance(study, out_dir, *SKIM_TABLES, *GEOGRAPHY_TABLES)
    zone_measures_df, streets_df = run_concurrently(
        spark,
        lambda: write_if_missing(
            spark, child(out_dir, "zone_measures"), lambda: study.zone_measures
        ),
        lambda: write_if_missing(
            spark, child(out_dir, "street_measures"), lambda: study.streets
        ),
    )
    block_tables = study.build("lookup", "crosswalk")
    return study.using(
        zone_measures=zone_measures_df, streets=streets_df, **block_tables
    )
