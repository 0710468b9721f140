"""Streaming jobs. Each maintains a table in its own subfolder of `out_dir` and returns it.

Without an `interval`, a job processes all available files and stops; rerunning it with the same
`out_dir` resumes where it left off. With a trigger `interval` such as "1 minute", it keeps running.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from zonecast.errors import SettingsError
from zonecast.modes import MODES
from zonecast.plans.deliveries import PERSON_STORE, PersonStore
from zonecast.plans.household_store import HouseholdStore
from zonecast.plans.provenance import pin_provenance
from zonecast.plans.study import Study
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources.intake import IngestionTable
from zonecast.sources.schemas import PERSON, TABLE_SCHEMAS
from zonecast.sources.scratch import output_path
from zonecast.sources.snapshots import SnapshotStore
from zonecast.streaming import parts, persons, skims, updates


def stream_parts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
    table: str = "person_records",
    optional: Sequence[str] = ("tenure",),
) -> DataFrame:
    """Incrementally ingest Parquet part files with varying schemas into one typed table.

    An invalid file is recorded in a ledger and does not block the others. The result is written to
    `<table>_intake/rows.parquet`, which any other job can use as input via the `files` setting.
    """
    if table not in TABLE_SCHEMAS:
        raise SettingsError(f"{table!r} is none of the tables {sorted(TABLE_SCHEMAS)}")
    source_path = Study.open(spark, data_dir, settings).inputs.path(table)
    folder = output_path(spark, out_dir, f"{table}_intake")
    target_table = IngestionTable(
        spark, folder, settings.retyped(TABLE_SCHEMAS[table]), optional
    )
    parts.ingest_parts(
        source_path, target_table, settings.files_per_batch, interval
    ).awaitTermination()
    return target_table.table()


def stream_person_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Ingest person files as they arrive, quarantine invalid rows and return a per-file ledger."""
    file_stream = Study.open(spark, data_dir, settings).stream("person_files")
    store = PersonStore(spark, output_path(spark, out_dir, PERSON_STORE))
    persons.load_files(file_stream, store, interval).awaitTermination()
    return store.ledger()


def stream_score_households(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Score households as person records arrive, using location features fixed at stream start."""
    study = Study.open(spark, data_dir, settings)
    folder = output_path(spark, out_dir, "streamed_scores")
    person_stream = study.stream("person_records", *PERSON, *settings.extra_columns)
    persons.score_households(person_stream, study, folder, interval).awaitTermination()
    return persons.read_scores(spark, folder)


def stream_zone_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running zone totals while a large person dataset is still arriving."""
    study = Study.open(spark, data_dir, settings)
    store = SnapshotStore(spark, output_path(spark, out_dir, "streamed_totals"))
    person_stream = study.stream("person_records", *PERSON, *settings.extra_columns)
    persons.maintain_zone_totals(
        person_stream, study, store, interval
    ).awaitTermination()
    return store.read(persons.TOTALS)


def stream_accessibility(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Update job accessibility as the skim cells for each peak arrive, in any order."""
    study = Study.open(spark, data_dir, settings)
    store = SnapshotStore(spark, output_path(spark, out_dir, "streamed_accessibility"))
    skim_streams = {mode: study.stream(mode.table) for mode in MODES}
    skims.maintain_accessibility(
        skim_streams, study, store, interval
    ).awaitTermination()
    return store.read(skims.ACCESSIBILITY)


def stream_zone_population(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain household, population and worker counts per zone from the household change feed."""
    study = Study.open(spark, data_dir, settings)
    folder = output_path(spark, out_dir, "streamed_population")
    pin_provenance(study, folder, "person_records", "block_crosswalk")
    store = HouseholdStore(study.households, folder)
    update_stream = study.stream("household_updates")
    updates.maintain_zone_population(
        update_stream, store, study.crosswalk, interval
    ).awaitTermination()
    return store.snapshots.read(updates.POPULATION)


def stream_update_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily counts of updates, deletes, late arrivals and updates that match no zone."""
    study = Study.open(spark, data_dir, settings)
    store = SnapshotStore(spark, output_path(spark, out_dir, "streamed_counts"))
    pin_provenance(study, store.folder, "block_lookup")
    columns = ("update_id", "changed_at", "received_at", "removed", "block_id")
    update_stream = study.stream("household_updates", *columns)
    updates.maintain_daily_counts(
        update_stream, study.lookup, store, interval
    ).awaitTermination()
    return store.read(updates.DAILY_COUNTS)
