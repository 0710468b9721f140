"""Test the corpus pipeline, in which each stage consumes the output of the previous one."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
)
from tests.support import rows_of, session_options, run_concurrently
from zonecast.llm.byte_bpe import BytePairCodec
from zonecast.llm.support.tables import Workspace


def make_corrupted_text(seed):
    """Return deliberately corrupted synthetic text."""
    return generate_text(seed, 150).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [
        (n, generate_text(n, 150), "en", f"s{n % 10}" if n < 80 else "big")
        for n in range(280)
    ]
    rows += [(n, make_corrupted_text(n), "en", f"s{n % 10}") for n in range(300, 330)]
    rows += [
        (400, rows[0][1], "en", "s0"),
        (401, make_near_duplicate(rows[1][1], 1, 1), "en", "s1"),
    ]
    # The name and email address are fictitious.
    rows += [(500, f"{generate_text(500, 150)} Kimsey kim@example.org", "en", "s2")]
    labels_df = spark.range(0, 330, 2).selectExpr(
        "id AS doc_id", "int(id < 300) AS quality"
    )
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(str(path / "documents.parquet"))
    labels_df.write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_output_tokens_reflect_every_stage(spark, folder):
    tokens_df = corpus_pipeline.run(spark, folder)
    decoded = BytePairCodec(spark).decode(tokens_df).collect()
    texts = {row.doc_id: row.decoded.decode() for row in decoded}
    assert texts.pop(500) == f"{generate_text(500, 150)} [NAME] [EMAIL]"
    assert all(text == generate_text(doc_id, 150) for doc_id, text in texts.items())
    # Of 71 blocks of 4 rows, "big" is downsampled from 50 to 71 √50 / (√50 + 9 √2 + √3) = 23.3.
    # Sources with 2 blocks are upsampled to 4.7, so their documents appear two or three times.
    assert sorted(texts)[:80] == list(range(80)) and len(texts) in (
        80 + 4 * 23,
        80 + 4 * 24,
    )
    doc_counts = Counter(row.doc_id for row in decoded if row.source != "s2")
    assert all(
        count in ((2, 3) if doc_id < 80 else (1,))
        for doc_id, count in doc_counts.items()
    )


def test_mixed_order_is_preserved_after_storing_and_encoding(spark, folder):
    docs_df = documents(
        spark, [(n, generate_text(n, n), "en", f"s{n % 3}") for n in range(90)]
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_df = Workspace(spark).store(
            corpus_pipeline.balance_sources(spark, docs_df, folder)
        )
    token_rows = (
        corpus_pipeline.encode(spark, mixed_df, folder)
        .orderBy("shard", "position")
        .collect()
    )
    assert token_rows[-1].shard > 0
    assert [row.source for row in token_rows[:84]] == (
        ["s0"] * 4 + ["s1"] * 4 + ["s2"] * 4
    ) * 7


def make_edge_case_rows():
    """Return three rows with no ID, words or metadata, two identical rows and a very long row."""
    blank_rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS[:3]]
    return (
        blank_rows
        + [(2, generate_text(2, 150), "en", "web")] * 2
        + [(4, generate_text(4, 30_000), "en", "web")]
    )


@pytest.fixture(scope="module")
def stage_results(spark, folder):
    def run_stage(stage, rows):
        return Workspace(spark).store(stage(spark, documents(spark, rows), folder))

    return run_concurrently(
        {
            f"{name} {kind}": partial(run_stage, stage, rows)
            for name, stage in corpus_pipeline.STAGES
            for kind, rows in (("odd", make_edge_case_rows()), ("empty", []))
        }
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_cases_and_empty_input(spark, stage_results, name):
    result_df = stage_results(f"{name} odd")
    expected_indices = {
        "quality_classifier": [3, 4, 5],
        "near_duplicates": [0, 1, 2, 3, 5],
    }.get(name, range(6))
    expected = [make_edge_case_rows()[i] for i in expected_indices]
    if name == "byte_bpe":
        decoded = rows_of(BytePairCodec(spark).decode(result_df), "doc_id", "decoded")
        assert decoded == [
            (doc_id, (text or "").encode()) for doc_id, text, *_ in expected
        ]
    else:
        assert result_df.columns == corpus_pipeline.COLUMNS
        assert rows_of(result_df, *result_df.columns[:4]) == expected
    assert stage_results(f"{name} empty").collect() == []
