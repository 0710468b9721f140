"""Tests for the Bloom filter and for filtering skims to a region too large to broadcast."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.event_log import recorded
from tests.support import assert_same_table, frame, rows_of, session_options
from zonecast import SettingsError, Study
from zonecast.modes import ROAD
from zonecast.operators import skims
from zonecast.operators.key_filter import BloomFilter
from zonecast.plans.outputs import run_outputs
from zonecast.plans.runs import write_skims


@pytest.mark.parametrize(("size", "most_strangers"), [(1, 10_000), (1024, 200)])
def test_no_false_negatives_and_numpy_matches_spark(spark, size, most_strangers):
    keys_df = spark.range(15_000).select("id", F.xxhash64("id").alias("hash"))
    bloom_filter = BloomFilter.of(keys_df.where("id < 5000"), F.col("hash"), size)
    result_pdf = keys_df.withColumn(
        "passes", bloom_filter.passes(spark, F.col("hash"))
    ).toPandas()

    assert (
        result_pdf.passes[:5000].all()
        and result_pdf.passes[5000:].sum() <= most_strangers
    )
    assert np.array_equal(
        bloom_filter.passes_array(result_pdf.hash.to_numpy()), result_pdf.passes
    )


def test_rejects_invalid_filter_size(spark):
    for size in (0, 3, 1 << 21):
        with pytest.raises(SettingsError):
            BloomFilter.of(spark.range(1), F.col("id"), size)


def test_prefilter_matches_ids_across_data_types(spark):
    zone_filter = skims.build_zone_bloom_filter(
        frame(spark, "taz string", [("007",), ("north",)])
    )
    numeric_df = frame(
        spark, "origin int, destination double", [(7, 7), (7, 8), (None, 7)]
    )
    string_df = frame(
        spark, "origin string, destination string", [("007", "north"), ("007", "south")]
    )

    assert rows_of(skims.prefilter_within_zones(numeric_df, zone_filter)) == [(7, 7)]
    assert rows_of(skims.prefilter_within_zones(string_df, zone_filter)) == [
        ("007", "north")
    ]


def test_cells_outside_large_region_are_not_shuffled(spark, tmp_path, monkeypatch):
    zones_df = spark.range(300).selectExpr(
        "id", "if(id % 10 = 0, 'METRO', 'OTHER') AS rpa"
    )
    skim_df = spark.range(300 * 300).selectExpr(
        "id DIV 300 origin",
        "id % 300 destination",
        "'base' scenario",
        "'AM' peak",
        "2D congtime",
    )
    zones_df.write.parquet(str(tmp_path / "zones.parquet"))
    skim_df.write.parquet(str(tmp_path / "road_skims.parquet"))
    monkeypatch.setattr("zonecast.plans.study.MAX_BROADCAST_ZONES", 3)
    no_broadcast = session_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcast, recorded(spark, tmp_path / "log") as log:
        od_pairs = rows_of(
            Study.open(spark, tmp_path).composite(ROAD), "origin", "destination"
        )

    assert od_pairs == [
        (origin, dest) for origin in range(0, 300, 10) for dest in range(0, 300, 10)
    ]
    assert log.shuffled_rows < 4 * len(od_pairs)


@pytest.mark.parametrize("most", [3, 1000], ids=["large region", "small region"])
def test_cells_outside_region_are_counted_without_shuffle(
    spark, tmp_path, monkeypatch, most
):
    zones_df = spark.range(300).selectExpr(
        "id", "if(id % 10 = 0, 'METRO', 'OTHER') AS rpa"
    )
    skim_df = spark.range(300 * 300).selectExpr(
        "nullif(id DIV 300, 7) origin",
        "id % 300 destination",
        "'base' scenario",
        "'AM' peak",
    )
    zones_df.union(zones_df).write.parquet(str(tmp_path / "zones.parquet"))
    skim_df.withColumn("congtime", F.lit(2.0)).write.parquet(
        str(tmp_path / "road_skims.parquet")
    )
    monkeypatch.setattr("zonecast.plans.study.MAX_BROADCAST_ZONES", most)
    study = Study.open(spark, tmp_path)
    with recorded(spark, tmp_path / "log") as log, run_outputs(
        study, tmp_path / "out"
    ) as outputs:
        write_skims(study, [ROAD], outputs, counted=True)

    expected_counts = {
        "rows_in": 300**2,
        "rows_lost": 300**2 - 30**2,
        "rows_out": 30**2,
    }
    assert outputs.ledger.entries() == {"road_composite": expected_counts}
    assert_same_table(outputs.read("road_composite"), study.composite(ROAD))
    assert len(log.scans("scenario#")) == 1 and log.shuffled_rows < 4 * 30**2
