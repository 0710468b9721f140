"""Jobs that load, validate and maintain the person and household tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.basics import is_finite, nan_to_null
from zonecast.operators import profiling, rosters
from zonecast.operators.households import category_totals
from zonecast.plans.deliveries import PERSON_STORE, PersonStore
from zonecast.plans.household_store import HouseholdStore
from zonecast.plans.provenance import pin_provenance
from zonecast.plans.study import Study
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources.files import child
from zonecast.sources.parquet import publish_table
from zonecast.sources.schemas import PERSON
from zonecast.sources.scratch import output_folder, output_path

LOADED_TABLE = "loaded_persons.parquet"
REBUILT_TABLE = "rebuilt_households.parquet"
MERGED_TABLE = "merged_households.parquet"
MERGE_STORE = "household_store"

FINER_CATEGORIES = replace(
    DEFAULT_SETTINGS,
    size_flags=("size1", "size2", "size3", "size4", "size5", "size6", "size7p"),
    worker_flags=("workers0", "workers1", "workers2p"),
    income_flags=("income1", "income2", "income3", "income4", "income5"),
    income_breaks=(25000, 50000, 100000, 200000, 9999999),
    low_income_cutoff=50000,
)


def load_person_parts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    optional: Sequence[str] = ("tenure",),
) -> DataFrame:
    """Load person part files with differing column order and types into one typed table.

    All rows are kept, NaN becomes null, and a part file may omit the `optional` columns. Any other
    missing column, or a value that does not fit its declared type, raises an error naming the
    column and leaves the existing table unchanged.
    """
    persons = Study.open(spark, data_dir, settings).inputs.read(
        "person_records", optional=optional
    )
    cleaned_doubles = {
        name: nan_to_null(name) for name, dtype in persons.dtypes if dtype == "double"
    }
    return publish_table(
        persons.withColumns(cleaned_doubles), output_path(spark, out_dir, LOADED_TABLE)
    )


def person_files_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest delivered person files into one typed table, regardless of their column order."""
    return _ingest_person_files(
        Study.open(spark, data_dir, settings), out_dir
    ).persons()


def person_files_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest delivered person files and return quarantined lines with their location and reason."""
    return _ingest_person_files(
        Study.open(spark, data_dir, settings), out_dir
    ).quarantine()


def household_roster_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find households that filtering to person 1 would drop, duplicate or misrepresent."""
    inputs = Study.open(spark, data_dir, settings).inputs
    return rosters.audit_rosters(inputs.read("person_records", *PERSON, "is_worker"))


def household_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write exactly one record per household, even when person 1 is missing or duplicated."""
    inputs = Study.open(spark, data_dir, settings).inputs
    rebuilt_df = rosters.rebuild_households(
        inputs.read("person_records", *PERSON, "is_worker")
    )
    return publish_table(rebuilt_df, output_path(spark, out_dir, REBUILT_TABLE))


def household_attrition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the households included in the totals and those dropped, by reason."""
    study = Study.open(spark, data_dir, settings)
    return rosters.summarize_attrition(
        study.households,
        study.lookup,
        study.zones("rpa"),
        study.crosswalk,
        settings.region,
    )


def household_updates_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    batches: int = 3,
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored household table."""
    study = Study.open(spark, data_dir, settings)
    output_dir = output_folder(spark, out_dir)
    pin_provenance(study, child(output_dir, MERGE_STORE), "person_records")
    store = HouseholdStore(study.households, child(output_dir, MERGE_STORE))
    store.take_in(study.inputs.read("household_updates"), batches)
    return publish_table(
        store.households(store.snapshots.latest()), child(output_dir, MERGED_TABLE)
    )


def custom_category_totals(
    spark: SparkSession, data_dir: str, settings: Settings = FINER_CATEGORIES
) -> DataFrame:
    """Count whole households per zone, statewide, using the categories defined in `settings`."""
    study = Study.open(spark, data_dir, settings)
    return category_totals(study.households, study.lookup, settings)


def income_break_quantiles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    percents: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Estimate household income percentiles per planning region, for choosing income breaks."""
    study = Study.open(spark, data_dir, settings)
    valid_income_df = study.households.filter(
        is_finite("hh_inc") & (F.col("hh_inc") >= 0)
    )
    incomes = study.place(valid_income_df, study.zones("rpa").dropna()).select(
        "rpa", F.col("hh_inc").alias("income_break")
    )
    return profiling.approximate_percentiles(
        incomes, ["rpa"], "income_break", percents, count_as="households"
    )


def distinct_households_estimate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct counts of households and inhabited blocks overlapping each town and region."""
    study = Study.open(spark, data_dir, settings)
    persons = study.inputs.read("person_records", "hid", "block_id")
    return profiling.approx_count_households(
        persons, study.crosswalk, study.zones("town", "rpa")
    )


def _ingest_person_files(study: Study, out_dir: str | None) -> PersonStore:
    store = PersonStore(study.spark, output_path(study.spark, out_dir, PERSON_STORE))
    store.load(study.person_files)
    return store
