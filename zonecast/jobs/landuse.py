"""Jobs that compute land-use measures and validate the underlying zone and block tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.basics import is_positive
from zonecast.modes import MODES, OD_KEYS
from zonecast.operators import crosswalk, profiling
from zonecast.plans.outputs import write_output
from zonecast.plans.study import Study
from zonecast.session import run_concurrently
from zonecast.settings import DEFAULT_SETTINGS, Settings
from zonecast.sources.parquet import read_with_schema_of, write_table
from zonecast.sources.publication import publishing
from zonecast.sources.scratch import output_folder

REPAIRED_TABLE = "repaired_crosswalk.parquet"
UNUSABLE_TABLE = "unusable_pieces.parquet"


def activity_density(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each zone's population plus jobs per unit of land area, and job-population balance."""
    study = Study.open(spark, data_dir, settings)
    return write_output(
        study, "density", study.unstored(study.households).density, out_dir
    )


def intersection_density(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write street connectivity measures for the block groups of one state."""
    study = Study.open(spark, data_dir, settings)
    return write_output(study, "streets", study.streets, out_dir)


def zone_population(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate households, people and workers from blocks to zones by area share, statewide."""
    study = Study.open(spark, data_dir, settings)
    return study.unstored(study.households).population


def zone_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join jobs, group quarters and land area per zone; CSV columns are read by position."""
    return Study.open(spark, data_dir, settings).zone_attributes


def crosswalk_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each block's split factors and whole-block zone, and count affected households."""
    study = Study.open(spark, data_dir, settings)
    return crosswalk.audit_blocks(study.crosswalk, study.lookup, study.blocks)


def crosswalk_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a crosswalk with factors normalized to sum to 1 per block; quarantine invalid rows."""
    study = Study.open(spark, data_dir, settings)
    output_dir = output_folder(spark, out_dir)
    validated_df = crosswalk.validate_pieces(study.crosswalk, study.zones())
    repaired_df = crosswalk.repair_crosswalk(validated_df, study.lookup, study.zones())
    with publishing(spark, output_dir) as publication:
        run_concurrently(
            spark,
            lambda: write_table(repaired_df, publication.stage(REPAIRED_TABLE)),
            lambda: write_table(
                validated_df.dropna(subset="reason"), publication.stage(UNUSABLE_TABLE)
            ),
        )
    return read_with_schema_of(repaired_df, publication.path(REPAIRED_TABLE))


def dominant_zone_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive the whole-block lookup from the crosswalk and compare it with the supplied one."""
    study = Study.open(spark, data_dir, settings)
    return crosswalk.find_dominant_zones(study.crosswalk, study.lookup)


def zone_coverage_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which inputs contain each zone, since a zone missing from one loses its measures."""
    study = Study.open(spark, data_dir, settings)
    is_present = F.lit(True)
    in_region = (F.col("rpa") == settings.region).alias("in_region")
    od_zones = F.explode(F.array(*OD_KEYS)).alias("taz")
    coverage_dfs = [
        study.zones("rpa").select("taz", is_present.alias("in_zones"), in_region),
        study.inputs.land_area().select(
            "taz", is_positive("land_area").alias("has_area")
        ),
        study.employment.select("taz", F.isnotnull("emp").alias("has_jobs")),
        study.group_quarters.select("taz", F.isnotnull("gq_pop").alias("has_gq")),
        study.lookup.select("taz", is_present.alias("in_lookup")),
        study.crosswalk.select("taz", is_present.alias("in_crosswalk")),
        *(
            study.cells(mode).select(od_zones, is_present.alias(f"in_{mode.name}"))
            for mode in MODES
        ),
    ]
    return profiling.zone_coverage(coverage_dfs)
