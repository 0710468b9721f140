"""Test the Pfair guarantees of schedules and mixed DataFrames against a reference scheduler."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    read_prepared_rows,
    generate_text,
)
from tests.support import run_concurrently
from zonecast.llm import mixing, pfair
from zonecast.llm.jobs import source_mixture
from zonecast.llm.mixing import WHEN_EXHAUSTED, mix_sources
from zonecast.llm.pfair import Schedule

WEIGHTS = {"web": 5, "books": 3, "": 2}


def reference_schedule(weights, num_slots):
    """Yield the source assigned to each slot, using a linear scan over all sources."""
    exact_weights = {
        source: Fraction(repr(weight)) for source, weight in weights.items()
    }
    shares = {
        s: weight / sum(exact_weights.values()) for s, weight in exact_weights.items()
    }
    allocated = Counter()
    for slot in range(num_slots):
        released = [s for s in shares if math.floor(allocated[s] / shares[s]) <= slot]
        source = min(
            released,
            key=lambda s: (math.ceil((allocated[s] + 1) / shares[s]), -shares[s], s),
        )
        allocated[source] += 1
        yield source


def build_schedule_by_frame(schedule):
    """Return the schedule rows, initialising each frame from the `survey` results only."""
    frame_minima, tier_minima = [], defaultdict(dict)
    for frame in range(schedule.frames):
        frame_min, open_windows = schedule.survey(frame)
        frame_minima.append(frame_min)
        for tier, tier_min, last_frame in open_windows:
            for later_frame in range(frame + 1, last_frame + 1):
                tier_minima[later_frame][tier] = tier_min
    return [
        r
        for f in range(schedule.frames)
        for r in schedule.walk(f, tier_minima[f], np.array(frame_minima))
    ]


def assert_within_one_block_of_target(sequence, weights):
    """Assert that each source is less than one block from its target after every slot."""
    exact_weights = {
        source: Fraction(repr(weight)) for source, weight in weights.items()
    }
    total_weight = sum(exact_weights.values())
    counts = Counter()
    for num_slots, source in enumerate(sequence, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - weight * num_slots / total_weight) < 1
            for s, weight in exact_weights.items()
        )


def selected_slots(rows):
    return sorted(
        {(row["slot"], row["source"] or "") for row in rows if row["selected"]}
    )


def selected_blocks(rows):
    slots, sequence = zip(*selected_slots(rows))
    assert slots == tuple(range(len(slots)))
    return list(sequence)


def make_skewed_rows():
    sizes = {"web": 300, "books": 41, None: 30, "unwanted": 5}
    rows = [
        (n, f"text {n}", None, source)
        for source, size in sizes.items()
        for n in range(size)
    ]
    return rows + [
        (None, text, "en", "web")
        for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 60_000)]
    ]


@pytest.fixture(scope="module")
def mixed(spark):
    def run_mix(policy, num_partitions=3):
        docs_df = documents(spark, make_skewed_rows(), num_partitions).withColumn(
            "slot", F.lit("old")
        )
        return collect_in_input_order(
            mix_sources(docs_df, WEIGHTS, block_size=2, when_exhausted=policy)
        )

    with patch.object(pfair, "FRAME_SLOTS", 17):
        cases = {
            policy: lambda policy=policy: run_mix(policy) for policy in WHEN_EXHAUSTED
        }
        return run_concurrently(
            {**cases, "divided otherwise": lambda: run_mix("stop", 7)}
        )


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.integers(1, 9) | st.floats(0.01, 99), min_size=1, max_size=12),
    st.integers(1, 40),
)
def test_schedule_matches_reference_for_any_frame_size(weight_values, frame_slots):
    weights = {
        (w, weight_values[: i + 1].count(w)): w for i, w in enumerate(weight_values)
    }
    with patch.object(pfair, "FRAME_SLOTS", frame_slots):
        sequence = [
            row[:2]
            for row in build_schedule_by_frame(Schedule(Counter(weight_values), 150))
        ]

    assert sequence == list(reference_schedule(weights, 150))
    assert_within_one_block_of_target(sequence, weights)


def test_shares_stay_exact_beyond_a_trillion_slots():
    schedule = Schedule({0.9: 1, 0.05: 2}, 10**13)
    frame = 5_000_000
    rows = list(schedule.walk(frame, {}, np.zeros(frame, int)))

    assert rows[0][2] * 10 == rows[0][-1] * 9 == frame * pfair.FRAME_SLOTS * 9
    assert all(release <= slot < deadline for *_, release, deadline, slot in rows)


def test_explicit_weights_hold_until_source_is_exhausted(mixed):
    result = mixed("stop")
    assert len(result) == len(make_skewed_rows()) and result == mixed(
        "divided otherwise"
    )
    sequence = selected_blocks(result)
    assert [*sequence, "books"] == list(reference_schedule(WEIGHTS, len(sequence) + 1))
    assert_within_one_block_of_target(sequence, WEIGHTS)
    assert Counter(sequence)["books"] == 21
    selected_rows = [row for row in result if row["selected"]]
    assert len({(row["slot"], row["block_offset"]) for row in selected_rows}) == len(
        selected_rows
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in selected_rows)
    excluded_rows = [row for row in result if row["source"] == "unwanted"]
    assert {(r["slot"], r["selected"], r["target_weight"]) for r in excluded_rows} == {
        (None, False, 0)
    }


def test_exhausted_source_can_be_repeated_or_skipped(mixed):
    # There are 158 + 21 + 15 = 194 blocks and as many slots. The 21 "books" blocks fill 58 slots.
    expected = list(reference_schedule(WEIGHTS, 194))
    epoch_blocks = {
        (r["epoch"], r["block"]) for r in mixed("repeat") if r["source"] == "books"
    }

    assert selected_blocks(mixed("repeat")) == expected
    assert epoch_blocks == {divmod(i, 21) for i in range(58)}
    assert {row["row"] for row in mixed("repeat")} == set(
        range(len(make_skewed_rows()))
    )
    assert mixed("skip") == [row for row in mixed("repeat") if not row["epoch"]]


def test_weight_stays_exact_with_high_source_cardinality(spark, monkeypatch):
    monkeypatch.setattr(pfair, "FRAME_SLOTS", 30_000)
    source_expr = "if(id < 70000, string(id), 'main') source"
    docs_df = spark.range(160_000).selectExpr("id doc_id", "'' text", source_expr)
    weights = {"main": 630_000, **dict.fromkeys(map(str, range(70_000)), 1)}
    result_pdf = (
        mix_sources(docs_df, weights, block_size=1)
        .where("selected")
        .sort("slot")
        .toPandas()
    )

    assert result_pdf.slot.tolist() == list(range(100_000))
    is_main = result_pdf.source == "main"
    assert (
        set(result_pdf.target_weight[is_main]) == {0.9}
        and result_pdf.source[~is_main].is_unique
    )
    assert (abs(10 * is_main.cumsum() - 9 * (result_pdf.slot + 1)) < 10).all()


def test_large_corpus_uses_unrounded_weights(spark, monkeypatch):
    monkeypatch.setattr(pfair, "FRAME_SLOTS", 20_000)
    total = 140_073
    source_expr = (
        "CASE WHEN id < 500 THEN id WHEN id % 3 = 0 THEN -9 ELSE -1 - id % 8 END"
    )
    docs_df = spark.range(total).selectExpr(
        "id doc_id", "'' text", f"string({source_expr}) source"
    )
    columns = ["source", "block", "release", "slot", "deadline", "target_weight"]
    result = mix_sources(docs_df, block_size=1).select(columns).toArrow().to_pylist()
    assert sorted(row["slot"] for row in result) == list(range(total))
    counts = Counter(row["source"] for row in result)
    for source, block, release, slot, deadline, weight in (
        row.values() for row in result
    ):
        assert weight == counts[source] / total
        assert block * total // counts[source] == release <= slot
        assert slot < deadline == -(-(block + 1) * total // counts[source])


def test_heavily_duplicated_row_gets_consecutive_positions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_COPIES_PER_TASK", 7)
    docs_df = spark.range(100).selectExpr(
        "least(id, 40) doc_id", "'same' text", "'web' source"
    )
    result = mix_sources(docs_df).sort("slot", "block_offset").collect()
    positions = [i for i, row in enumerate(result) if row.doc_id == 40]

    assert [4 * row.slot + row.block_offset for row in result] == list(range(100))
    assert positions == list(range(positions[0], positions[0] + 60))


def test_blocks_can_be_measured_in_characters(spark):
    rows = [(n, "x" * (n % 30), "en", "ab"[n % 2]) for n in range(200)] + [
        (200, None, "en", "a")
    ]
    result = collect_in_input_order(
        mix_sources(documents(spark, rows), {"a": 1, "b": 1}, 100, F.col("n_chars"))
    )
    for source in "ab":
        source_rows = [row for row in result if row["source"] == source]
        spans = sorted(
            (100 * r["block"] + r["block_offset"], r["n_chars"] or 0)
            for r in source_rows
        )
        assert [start for start, _ in spans] == [0, *map(sum, spans[:-1])]


@pytest.mark.parametrize(
    "options",
    [
        {"weights": {"a": math.nan}},
        {"temperature": 0},
        {"slots": -1},
        {"when_exhausted": "wait"},
    ],
)
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError, match=next(iter(options))):
        mix_sources(documents(spark, []), **options)


def test_job_downweights_largest_of_few_sources(spark, tmp_path):
    # The square roots of the block counts are 8, 4 and 4, so "big" gets half of the 96 blocks.
    block_counts = {"big": 64, "a": 16, "b": 16}
    rows = [
        (n, "text", "en", source)
        for source, count in block_counts.items()
        for n in range(4 * count)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    sequence = selected_blocks(source_mixture(spark, tmp_path).collect())
    assert Counter(sequence) == {"big": 48, "a": 24, "b": 24}
    assert_within_one_block_of_target(sequence, {"big": 8, "a": 4, "b": 4})


def test_job_matches_reference(job_rows, prepared):
    rows = job_rows("source_mixture")
    sizes = Counter(row.source for row in rows if not row.epoch)
    block_counts = {source: -(-size // 4) for source, size in sizes.items()}
    weights = {source: math.sqrt(count) for source, count in block_counts.items()}

    assert sizes.total() == len(read_prepared_rows(prepared))
    assert selected_blocks(rows) == list(
        reference_schedule(weights, sum(block_counts.values()))
    )
