"""Incrementally refresh stored zone totals from household updates."""

from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.poisson import INVALID_COUNT_MESSAGE
from zonecast.operators.households import COHORT_SIZE, LOCATION_KEYS, cohorts
from zonecast.operators.joins import skew_join
from zonecast.operators.relational import merge_sums, replace_rows, union_by_name
from zonecast.plans.household_store import HouseholdStore
from zonecast.plans.provenance import pin_provenance
from zonecast.plans.study import Study
from zonecast.session import run_concurrently
from zonecast.sources.files import child
from zonecast.sources.parquet import write_if_missing
from zonecast.sources.schemas import GEOGRAPHY_TABLES, SKIM_TABLES
from zonecast.sources.snapshots import Snapshot

TOTALS = "zone_totals"
CHANGED_ZONES = "changed_zones"
MAX_BROADCAST_BLOCKS = 100_000

_MOVES = "cohort_changes"
_SHARED_BY_BATCHES = (
    "zone_attributes",
    "streets",
    "lookup",
    "crosswalk",
    "has_block_zero",
)


def refresh_totals(
    study: Study, change_feed: DataFrame, out_dir: str, batches: int
) -> DataFrame:
    """Apply the change feed and return the stored totals, which match a full recompute.

    A household is counted in its lookup zone and contributes to the density of its crosswalk
    zones. Each batch recomputes only the zones that either mapping links to a block a household
    left or entered, using the initial cohorts and a changelog of signed deltas. Totals and
    households are committed in the same snapshot, so they are always consistent.

    A large batch affects nearly every zone, so the cohorts are scanned only once. Densities come
    from the much smaller homes table, and the deltas are scored alongside the initial cohorts
    and cancel out during aggregation.
    """
    if (study.settings.totals_key, study.settings.zone_from) != ("taz", "household"):
        raise SettingsError("only totals by the household's own zone can be refreshed")
    spark = study.spark
    mappings = union_by_name([study.lookup, study.crosswalk]).select("block_id", "taz")
    shared_inputs = study.build(*_SHARED_BY_BATCHES)
    pin_provenance(study, out_dir, "person_records", *SKIM_TABLES, *GEOGRAPHY_TABLES)
    store, accessibility, block_zones = run_concurrently(
        spark,
        lambda: HouseholdStore(study.households, out_dir),
        lambda: write_if_missing(
            spark, child(out_dir, "accessibility"), lambda: study.accessibility
        ),
        lambda: write_if_missing(
            spark, child(out_dir, "block_zones"), mappings.dropna().distinct
        ),
    )
    base_study = study.using(accessibility=accessibility, **shared_inputs)
    settings = study.settings
    path = child(out_dir, "starting_cohorts")
    initial_cohorts = write_if_missing(
        spark, path, lambda: cohorts(store.starting, settings)
    )
    initial_study = base_study.using(cohorts=initial_cohorts)
    path = child(out_dir, "starting_homes")
    initial_homes = write_if_missing(spark, path, lambda: initial_study.cohort_homes)
    if store.snapshots.latest() is None:
        with store.snapshots.draft(None) as initial_snapshot:
            initial_snapshot.write(
                TOTALS, initial_study.using(cohort_homes=initial_homes).totals
            )

    @cache
    def get_updated_households() -> DataFrame:
        return store.named_in(change_feed)

    def merge_cohorts(cohorts_df: DataFrame) -> DataFrame:
        return cohorts(cohorts_df, settings, F.col(COHORT_SIZE))

    def process_batch(updates: DataFrame, previous: Snapshot, draft: Snapshot) -> None:
        store.merge(updates, previous, draft)
        changes = store.changes(previous, draft, get_updated_households())
        deltas = draft.write(_MOVES, cohorts(changes, settings, F.col("sign")))
        draft.append(_MOVES, deltas, merge_cohorts)
        zones = draft.write(
            CHANGED_ZONES,
            _lookup_related_keys(
                block_zones, deltas.select("block_id"), "block_id", "taz"
            ),
        )
        blocks = draft.write(
            "blocks", _lookup_related_keys(block_zones, zones, "taz", "block_id")
        )
        all_deltas = union_by_name(draft.layers(_MOVES))
        homes = union_by_name(
            [initial_homes, base_study.using(cohorts=all_deltas).cohort_homes]
        )
        homes = merge_sums(
            [homes.join(blocks, "block_id", "left_semi")], *LOCATION_KEYS
        )
        batch_study = base_study.using(
            cohort_homes=draft.write(
                "affected_homes", homes.filter(F.col("households") != 0)
            ),
            accessibility=accessibility.join(zones, "taz", "left_semi"),
        )
        # With too many blocks to broadcast, the join to the affected homes filters the cohorts.
        signed_cohorts = union_by_name([initial_cohorts, all_deltas])
        if blocks.count() <= MAX_BROADCAST_BLOCKS:
            signed_cohorts = skew_join(
                signed_cohorts, F.broadcast(blocks), "block_id", "left_semi"
            )

        def write_totals(cohorts_df: DataFrame) -> None:
            totals = batch_study.using(cohorts=cohorts_df).totals
            draft.write(TOTALS, replace_rows(previous.read(TOTALS), totals, zones))

        try:
            # Unlike flags, extra summed columns may be infinite and not cancel, so merge first.
            write_totals(
                merge_cohorts(signed_cohorts)
                if settings.totals_columns
                else signed_cohorts
            )
        except (PySparkException, Py4JJavaError) as error:
            if INVALID_COUNT_MESSAGE not in str(error):
                raise
            # Merge and retry: an unscorable cohort is not an error if all its households have left.
            write_totals(merge_cohorts(signed_cohorts))

    store.take_in(change_feed, batches, process_batch)
    return store.snapshots.read(TOTALS)


def _lookup_related_keys(
    mapping: DataFrame, keys: DataFrame, join_key: str, target_key: str
) -> DataFrame:
    return skew_join(mapping, keys, join_key, "left_semi").select(target_key).distinct()
