"""Tests for tiled dense matrices against cell tables and NumPy. All travel times are synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.event_log import recorded
from tests.support import assert_same_table, frame, rows_of, run_sql, session_options
from zonecast import InputError, Settings, Study
from zonecast.jobs import accessibility_sql, runs_sql
from zonecast.modes import ROAD, Metric
from zonecast.operators.accessibility import tiled_accessibility
from zonecast.plans import runs
from zonecast.sources.tile_files import TileFiles, store_tiles

NUM_ZONES = 300
METRICS = [Metric(ROAD, 10), Metric(ROAD, 30)]
CELL_SCHEMA = "origin bigint, destination bigint, congtime double, a.b double"


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory):
    """Return zone IDs, jobs per zone, a dense asymmetric matrix and the path to its tiles."""
    rng = np.random.default_rng(1)
    path = str(tmp_path_factory.mktemp("dense") / "road.tiles")
    zone_ids = 7 * np.arange(NUM_ZONES) - 40
    jobs = rng.integers(0, 900, NUM_ZONES)
    times = rng.integers(-2, 60, (NUM_ZONES, NUM_ZONES)).astype(float)
    cells = {
        "origin": zone_ids.repeat(NUM_ZONES),
        "destination": np.tile(zone_ids, NUM_ZONES),
    }
    cells["congtime"] = times.ravel()
    zones_df = spark.createDataFrame(pa.table({"taz": zone_ids}))
    store_tiles(spark.createDataFrame(pa.table(cells)), zones_df, path, size=64)
    return zone_ids, jobs, times, path


@pytest.mark.parametrize("direction", ["inbound", "outbound"])
@pytest.mark.parametrize(
    "broadcast", [True, False], ids=["short vector", "long vector"]
)
def test_matrix_vector_product_matches_numpy(
    spark, dense, tmp_path, monkeypatch, direction, broadcast
):
    zone_ids, jobs, times, path = dense
    monkeypatch.setattr(
        "zonecast.operators.tiles.MAX_BROADCAST_VECTOR", NUM_ZONES - (not broadcast)
    )
    matrices = {ROAD: TileFiles(spark, path).matrix(["congtime"])}
    employment_df = spark.createDataFrame(pa.table({"taz": zone_ids, "emp": jobs}))
    no_auto_broadcast = session_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_auto_broadcast, recorded(spark, tmp_path / "log") as log:
        shares = rows_of(
            tiled_accessibility(matrices, employment_df, METRICS, direction)
        )

    directed_times = times if direction == "inbound" else times.T
    expected = [
        jobs @ ((directed_times != 0) & (directed_times <= m.minutes)) / jobs.sum()
        for m in METRICS
    ]
    assert shares == list(zip(zone_ids, *expected))
    assert log.row_shuffles("congtime") == [0 if broadcast else 1]
    assert log.shuffled_rows < 25 * NUM_ZONES


def test_sparse_cells_round_trip_through_tiles(spark, tmp_path):
    valid_cells = [
        (1, 1, 0.0, None),
        (1, 9, None, 2.5),
        (9, 2, -99.0, np.inf),
        (5, 4, 7.0, 8.0),
    ]
    cells_df = frame(
        spark, CELL_SCHEMA, [*valid_cells, (2, 2, None, None), (1, 77, 3.0, 3.0)]
    )
    store_tiles(cells_df, spark.range(1, 10).toDF("taz"), str(tmp_path), size=4)
    tile_files = TileFiles(spark, str(tmp_path))

    assert rows_of(tile_files.matrix(["congtime", "a.b"]).cells()) == sorted(
        valid_cells
    )
    with pytest.raises(InputError, match="totaltime"):
        tile_files.matrix(["totaltime"])


def test_duplicate_cell_fails_without_writing_matrix(spark, tmp_path):
    cells_df = frame(spark, CELL_SCHEMA, [(1, 2, 3.0), (1, 2, 4.0)])

    with pytest.raises(Exception, match="is repeated"):
        store_tiles(cells_df, spark.range(3).toDF("taz"), str(tmp_path))
    with pytest.raises(InputError, match="no tiled matrix"):
        TileFiles(spark, str(tmp_path)).matrix(["congtime"])


def test_tiled_run_writes_tiles_that_another_run_can_reuse(spark, awkward, tmp_path):
    settings = Settings(composite_names={"congtime": "Mean"}).tiled
    out_dir = str(tmp_path)
    study = Study.open(spark, awkward, settings)

    assert runs.run_model(study, out_dir) == ["skims", "preprocess", "model"]
    assert runs.run_model(study, out_dir) == []
    assert_same_table(
        runs.read_final_output(study, out_dir), run_sql(awkward, runs_sql.OWNERSHIP_RUN)
    )

    tile_paths = {
        f"{m}_composite": str(tmp_path / f"{m}_composite.tiles")
        for m in ("road", "transit")
    }
    outbound_study = Study.open(
        spark, awkward, replace(settings, files=tile_paths, direction="outbound")
    )
    expected = run_sql(awkward, accessibility_sql.OUTBOUND_ACCESSIBILITY)
    assert_same_table(runs.stored_accessibility(outbound_study, out_dir), expected)
    assert_same_table(outbound_study.accessibility, expected)
