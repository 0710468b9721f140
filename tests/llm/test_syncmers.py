"""Tests for closed syncmer selection and fingerprint comparison."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_input_order,
    read_prepared_rows,
    generate_text,
)
from zonecast.llm.__main__ import main
from zonecast.llm.syncmers import (
    CHARACTER_ALPHABET,
    SyncmerScheme,
    align_fingerprints,
    fingerprint_similarity,
    with_fingerprints,
)


@pytest.mark.parametrize(
    "scheme",
    [
        SyncmerScheme(),
        SyncmerScheme(12, 3, CHARACTER_ALPHABET),
        SyncmerScheme(3, 1),
        SyncmerScheme(2, 1),
    ],
)
def test_anchors_are_kmers_with_minimal_smer_at_either_end(spark, scheme):
    text = generate_text(1, 300) + " ab" * 20
    k = scheme.k
    s = scheme.s
    symbols = list(text) if scheme.alphabet == CHARACTER_ALPHABET else text.split()
    smers_df = spark.createDataFrame(
        [symbols[i : i + s] for i in range(len(symbols) - s + 1)]
    )
    hashes = [
        row[0] % 2**64
        for row in smers_df.select(F.xxhash64(*smers_df.columns)).collect()
    ]
    expected = [
        start + k - 1
        for start in range(len(symbols) - k + 1)
        if min(hashes[start : start + k - s + 1])
        in (hashes[start], hashes[start + k - s])
    ]
    anchors = documents(spark, [(1, text)]).select(scheme.anchors("text")).first()[0]
    positions = [anchor.position for anchor in anchors]
    assert [pos for pos in positions if k - 1 <= pos < len(symbols)] == expected
    assert positions[0] == 0 and positions[-1] == len(symbols) + k - 2
    assert max(curr - prev for prev, curr in pairwise(positions)) <= k - s


def test_fingerprints_handle_edge_cases(spark):
    long_text = generate_text(2, 60_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, long_text + "x", "中文" * 50]
    rows = collect_in_input_order(
        with_fingerprints(documents(spark, [(None, text) for text in texts]))
    )
    fingerprints = [row["fingerprint"] for row in rows]
    assert fingerprints[:3] == ["", "", ""] and all(fingerprints[3:])
    assert (
        fingerprints[-4] == fingerprints[-3]
        and len(set(fingerprints)) == len(fingerprints) - 3
    )
    assert collect_in_input_order(with_fingerprints(documents(spark, []))) == []


def test_similarity_and_alignment(spark):
    passage = generate_text(3, 500)
    pairs = [
        (passage, passage),
        (
            f"{generate_text(4, 100)} {passage} {generate_text(5, 400)}",
            f"{generate_text(6, 500)} {passage}",
        ),
        (passage, generate_text(7, 500)),
        ("", None),
        ("", passage),
    ]
    texts_df = spark.createDataFrame(pairs, "one string, other string")
    fingerprints_df = texts_df.select(
        *(SyncmerScheme().fingerprint(name).alias(name) for name in texts_df.columns)
    )
    comparison_df = fingerprints_df.select(
        fingerprint_similarity(fingerprints_df.one, fingerprints_df.other),
        align_fingerprints(fingerprints_df.one, fingerprints_df.other),
    )
    similarities, (identical, shifted, *unrelated) = zip(*comparison_df.collect())
    assert similarities == (1, pytest.approx(1 / 3, abs=0.05), 0, 1, 0)
    assert (identical.shift, identical.first, identical.last) == (0, 0, 506)
    assert (
        shifted.shift == 400 and 107 <= shifted.first < 114 and 593 < shifted.last < 600
    )
    assert unrelated == [None, None, None]


def test_job_runs_from_cli(spark, prepared, tmp_path, monkeypatch):
    output_path = str(tmp_path / "fingerprints")
    monkeypatch.setattr(
        "sys.argv",
        ["", "document_fingerprints", "--data", prepared, "--out", output_path],
    )
    main()
    fingerprints = dict(spark.read.parquet(output_path).collect())
    rows = read_prepared_rows(prepared)
    pairs = {(tuple(text.split()), fingerprints[doc_id]) for doc_id, text in rows}
    assert len(pairs) == len(dict(pairs)) == len(set(fingerprints.values()))
