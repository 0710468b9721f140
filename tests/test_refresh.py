"""Tests for incremental refresh of stored totals: scans per batch and household deletes."""

from pyspark.sql import functions as F

from tests import samples
from tests.event_log import recorded
from tests.samples import feed_timestamp
from tests.support import assert_same_table, run_sql, session_options, write_inputs
from zonecast import Settings, Specification, Study
from zonecast.jobs import ownership
from zonecast.jobs.ownership_sql import ZONE_TOTALS_REFRESH
from zonecast.plans import refresh

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def recompute_totals(spark, data_dir, settings):
    study = Study.open(spark, data_dir, settings)
    return study.using(households=study.households_after(F.lit(True))).totals


def test_large_batch_scans_cohorts_once(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "MAX_BROADCAST_BLOCKS", 0)
    conf = {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    with session_options(spark, conf), recorded(spark, tmp_path / "log") as log:
        totals_df = ownership.zone_totals_refresh(spark, awkward, tmp_path, batches=3)

    assert_same_table(totals_df, run_sql(awkward, ZONE_TOTALS_REFRESH))
    assert len(log.scans("_cohorts]")) == 2 + 3
    assert len(log.scans("starting_households")) == 2


def test_deleted_household_does_not_cause_vehicle_count_overflow(spark, tmp_path):
    # The synthetic large household raises density enough to give household 5 over 2^63 vehicles.
    updates = [
        (1, 5, feed_timestamp(1), feed_timestamp(1), True),
        (2, 50, feed_timestamp(1), feed_timestamp(1), False, 2, 2001, 4000, 0, 1),
    ]
    data_dir = write_inputs(tmp_path, **samples.village(), household_updates=updates)
    study = Study.open(spark, data_dir)
    updated_study = study.using(households=study.households_after(F.lit(True)))
    coefficients = {
        "k": 0,
        "workers": 10,
        "actden": 5 / updated_study.density.filter("taz = 20").first().actden,
    }
    settings = Settings(specification=Specification.from_coefficients(coefficients))

    totals_df = ownership.zone_totals_refresh(
        spark, data_dir, settings=settings, batches=1
    )
    assert_same_table(totals_df, recompute_totals(spark, data_dir, settings))


def test_deleted_household_with_infinite_income_does_not_affect_totals(spark, tmp_path):
    tables = samples.village()
    tables["person_records"].append((50, 1, 1, 1001, 1, 1, samples.INF))
    data_dir = write_inputs(
        tmp_path,
        **tables,
        household_updates=[(1, 50, feed_timestamp(1), feed_timestamp(1), True)]
    )
    settings = Settings(totals_columns=("hh_inc",))

    totals_df = ownership.zone_totals_refresh(
        spark, data_dir, settings=settings, batches=1
    )
    assert_same_table(totals_df, recompute_totals(spark, data_dir, settings))
