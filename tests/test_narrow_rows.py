"""Tests that household rows stay narrow in intermediate tables and shuffles."""

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.event_log import recorded
from tests.support import (
    assert_same_table,
    read_csv_rows,
    frame,
    run_sql,
    session_options,
    write_inputs,
)
from zonecast import Settings, Specification, Study
from zonecast.errors import SpecificationError
from zonecast.jobs import estimation, ownership, ownership_sql, runs, runs_sql
from zonecast.operators import allocation, scoring
from zonecast.operators.packing import FlagPacker
from zonecast.plans.runs import apply_model
from zonecast.sources import scratch
from zonecast.sources.csv_files import publish_csv

NUM_NEW_HOUSEHOLDS = 2000
WORD_BYTES = 8


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    """Write the village dataset with extra synthetic households in its split block."""
    tables = samples.village()
    tables["person_records"] += [
        (100 + n, 1, 1, 1002, 1 + n % 5, 1, n) for n in range(NUM_NEW_HOUSEHOLDS)
    ]
    return write_inputs(tmp_path_factory.mktemp("town"), **tables)


@pytest.fixture
def cluster(spark):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark


@pytest.fixture
def shared(tmp_path, monkeypatch):
    """Redirect scratch tables to a shared directory that is isolated per test."""
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    return tmp_path / "shared"


def get_household_table_codecs(shared_dir):
    """Return the compression codecs of the household-level scratch tables."""
    footers = map(pq.read_metadata, shared_dir.glob("*/scratch-*/*.parquet"))
    household_footers = (
        footer for footer in footers if footer.num_rows and "hid" in footer.schema.names
    )
    return {footer.row_group(0).column(0).compression for footer in household_footers}


def test_flag_packing_round_trips_arbitrary_values(spark):
    rows = [
        (0, "a", 1, 0.5),
        (1, None, 1, 1),
        (None, "", 1, 0),
        (-1, "b", 2**31 - 1, None),
    ]
    df = frame(spark, "flag.a int, note string, flag`b int, share double", rows)
    packer = FlagPacker(df, ["flag.a", "flag`b", "share", "absent"])

    assert "flag.a" not in packer.pack(df).columns
    assert_same_table(packer.unpack(packer.pack(df)), df)


def test_flags_exceeding_bitmask_width_remain_columns(spark):
    df = spark.range(70).selectExpr(*(f"int(id = {n}) AS flag{n}" for n in range(70)))
    packer = FlagPacker(df, df.columns)

    assert_same_table(packer.unpack(packer.pack(df)), df)


def test_input_file_flags_are_packed_for_shuffle_with_custom_rule(
    cluster, town, tmp_path
):
    study = Study.open(cluster, town, Settings(extra_columns=("tenure", "age")))
    input_columns = publish_csv(study.features, str(tmp_path / "inputs.csv")).columns

    def custom_rule(inputs, settings):
        assert inputs.columns == input_columns
        return scoring.rounded_mean_rule(inputs, settings)

    with recorded(cluster, tmp_path / "log") as log:
        outputs = apply_model(
            study, str(tmp_path / "inputs.csv"), str(tmp_path), custom_rule
        )

    assert max(log.row_widths(NUM_NEW_HOUSEHOLDS)) <= 26 * WORD_BYTES
    results_df = (
        outputs.read("results").filter("tenure = '0' AND age = 0").drop("tenure", "age")
    )
    assert_same_table(results_df, run_sql(town, ownership_sql.SPLIT_HOUSEHOLDS))


def test_full_run_does_not_shuffle_prediction_columns(cluster, town, tmp_path):
    with recorded(cluster, tmp_path / "log") as log:
        totals_df = runs.ownership_run(cluster, town, tmp_path)

    assert max(log.row_widths(NUM_NEW_HOUSEHOLDS)) <= 20 * WORD_BYTES
    assert_same_table(totals_df, run_sql(town, runs_sql.OWNERSHIP_RUN))


def test_reassigned_fragment_is_scored_with_original_household_zone(
    spark, village, tmp_path
):
    spec = Specification.from_coefficients({"k": 0, "taz": 0.1})
    settings = Settings(
        specification=spec, zone_from="crosswalk", totals_columns=("vehicles",)
    )
    inputs_df = frame(spark, "hid bigint, block_id bigint, taz bigint", [(1, 1002, 10)])
    publish_csv(inputs_df, path := str(tmp_path / "inputs.csv"))

    results_df = apply_model(
        Study.open(spark, village, settings), path, str(tmp_path)
    ).read("results")
    assert sorted(results_df.select("taz", "log_veh").collect()) == [
        (10, 1.0),
        (20, 1.0),
    ]


def test_unscorable_row_is_reported_even_if_excluded_from_outputs(
    spark, village, tmp_path
):
    spec = Specification.from_coefficients({"k": 0, "persons": 1})
    study = Study.open(
        spark, village, Settings(specification=spec, totals_columns=("persons",))
    )
    rows = [(1, 1001, 10, 1), (2, 9001, 30, 1000)]
    inputs_df = frame(
        spark, "hid bigint, block_id bigint, taz bigint, persons int", rows
    )
    publish_csv(inputs_df, path := str(tmp_path / "inputs.csv"))

    with pytest.raises(SpecificationError, match="zone 30 by persons"):
        apply_model(study, path, str(tmp_path))
    assert not (tmp_path / study.settings.outputs.totals).exists()


def test_published_run_compresses_household_scratch_table(spark, town, shared):
    receipt_df = runs.published_run(spark, town)

    assert get_household_table_codecs(shared) == {"ZSTD"}
    assert_same_table(receipt_df, run_sql(town, runs_sql.PUBLISHED_RUN))


@pytest.mark.parametrize("how", ["inner", "marked"])
@pytest.mark.parametrize("zone_from", ["household", "crosswalk"])
def test_split_with_prejoined_pieces_matches_crosswalk_join(
    spark, awkward, zone_from, how
):
    study = Study.open(spark, awkward)
    prejoined_df = allocation.with_pieces(study.households, study.crosswalk, zone_from)

    assert prejoined_df.count() == study.households.count()
    assert_same_table(
        allocation.fragments(prejoined_df, study.crosswalk, zone_from, how=how),
        allocation.fragments(study.households, study.crosswalk, zone_from, how=how),
    )


def test_saved_model_shuffles_population_once(cluster, awkward, town, shared, tmp_path):
    estimation.saved_model_run(cluster, awkward, tmp_path)
    model_path = tmp_path / estimation.SAVED_MODEL_FOLDER
    with recorded(cluster, tmp_path / "log") as log:
        totals_df = estimation.apply_saved_model(cluster, town, model=model_path)

    assert len(log.row_widths(NUM_NEW_HOUSEHOLDS)) == 1
    assert get_household_table_codecs(shared) == {"ZSTD"}
    assert sorted(totals_df.select("taz", "households").collect()) == [
        (10, NUM_NEW_HOUSEHOLDS + 3),
        (20, 3),
    ]


def test_class_probabilities_shuffle_households_once(cluster, town, tmp_path):
    with recorded(cluster, tmp_path / "log") as log:
        totals_df = ownership.custom_model_totals(cluster, town, tmp_path)

    assert len(log.row_widths(NUM_NEW_HOUSEHOLDS)) == 1
    assert_same_table(totals_df, run_sql(town, ownership_sql.CUSTOM_MODEL_TOTALS))


def test_marked_and_unmarked_rules_write_same_output(spark, awkward, tmp_path):
    def unmarked_rule(inputs, settings):
        assert not [name for name in inputs.columns if name.startswith("_")]
        return scoring.probability_rule(inputs, settings)

    def run_and_read_outputs(rule):
        ownership.custom_model_totals(spark, awkward, tmp_path, rule=rule)
        output_files = Settings().outputs
        tables = (
            read_csv_rows(tmp_path / name)
            for name in (output_files.results, output_files.totals)
        )
        return [sorted(list(row.items()) for row in rows) for rows in tables]

    assert run_and_read_outputs(scoring.probability_rule) == run_and_read_outputs(
        unmarked_rule
    )
