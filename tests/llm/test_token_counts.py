"""Tests for token counts against the tokenizer library run on full texts. All text is synthetic."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.event_log import recorded
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    collect_in_input_order,
    read_prepared_rows,
    generate_text,
)
from zonecast import InputError, SettingsError
from zonecast.llm import jobs
from zonecast.llm.length_table import LengthTable
from zonecast.llm.pre_tokens import WINDOW_BYTES, iter_pre_token_blocks, pre_tokenize
from zonecast.llm.token_counts import DEFAULT_TOKENIZER_FILE, TokenCounter

FRAGMENTS = [
    *"'''   \n\t\r\x00\x1c\x85\xa0\u2003\u3000\u180e\u200b\u0301.-<1½٣stdmSé中😀"
]
FRAGMENTS += ["re", "ve", "ll", "'s", "<|endoftext|>", "<|endoftext"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def counter(spark):
    return TokenCounter(spark)


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def reference_pre_tokens(tokenizer, texts):
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return [
        text[start:end].encode() for text in texts for _, (start, end) in split(text)
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_pre_tokens_match_reference(tokenizer, texts):
    assert pre_tokenize(pa.array(texts)).to_pylist() == reference_pre_tokens(
        tokenizer, texts
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), min_size=1
    ),
    st.integers(1, 24),
)
def test_pre_tokens_are_independent_of_window_boundaries(
    tokenizer, texts, window_bytes
):
    blocks = pa.chunked_array(iter_pre_token_blocks(pa.array(texts), window_bytes))

    assert blocks.to_pylist() == reference_pre_tokens(tokenizer, texts)


@pytest.mark.parametrize("unit", ["we're  here\n", "中文，没有空格。"])
def test_window_size_is_bounded_for_long_texts(unit):
    texts = pa.array(["short", unit * 200_000, ""])
    blocks = list(iter_pre_token_blocks(texts))

    assert pa.concat_arrays(blocks).equals(pre_tokenize(texts))
    assert max(block.total_values_length for block in blocks) <= WINDOW_BYTES


def test_pre_tokens_match_reference_across_unicode_scripts(tokenizer):
    code_points = [cp for cp in range(0x20000) if not 0xD800 <= cp < 0xE000]
    texts = ["".join(map(chr, random.Random(1).sample(code_points, len(code_points))))]

    assert pre_tokenize(pa.array(texts)).to_pylist() == reference_pre_tokens(
        tokenizer, texts
    )


def test_length_table_distinguishes_keys_by_length_and_trailing_bytes():
    keys = [b"a", b"a\0", b"\0", b"12345678", b"123456789", b"x" * 15]
    missing_keys = [b"a\0\0", b"x" * 16, b"x" * 271, b"x" * 14 + b"y", b"1234567"]
    table = LengthTable.of(pa.array(keys), np.arange(1, 7), slots=1000)

    assert table.look_up(pa.array(keys + missing_keys)).tolist() == [
        1,
        2,
        3,
        4,
        5,
        6,
        0,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("limits", [{}, {"table_bytes": 400}, {"sample_bytes": 0}])
def test_counts_match_reference_regardless_of_lookup_table_contents(
    spark, counter, tokenizer, limits
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=length)) for length in range(200)),
        "<|endoftext|>",
        "one  <|endoftext|><|endoftext|>'s end ",
        generate_text(1, 100_000),
        "they'll  say 中文<|endoftext|>" * 40_000,
        "x" * 50_000 + " " * 50_000 + "." * 50_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(7, "twice over")] * 2]
    docs = documents(spark, rows)
    docs = docs.withColumn("n_tokens", docs.lang)
    result = collect_in_input_order(
        counter.count(docs, counter.frequent_table(docs, **limits))
    )

    assert [row["n_tokens"] for row in result] == [
        reference_token_count(tokenizer, t) for _, t in rows
    ]
    assert any(row["n_table_hits"] for row in result) == ("sample_bytes" not in limits)


def test_small_lookup_table_keeps_most_frequent_pre_token(spark, counter):
    docs = documents(spark, [(1, " often" * 50 + " seldom once")])
    (row,) = collect_in_input_order(
        counter.count(docs, counter.frequent_table(docs, table_bytes=34))
    )

    assert (row["n_pre_tokens"], row["n_table_hits"]) == (52, 50)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, counter, rows):
    result = collect_in_input_order(counter.count(documents(spark, rows)))

    assert [row["n_tokens"] for row in result] == [0] * len(rows)


def test_rejects_invalid_tokenizers_and_oversized_lookup_tables(spark, counter):
    with pytest.raises(InputError, match="not byte-level"):
        TokenCounter(spark, tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(InputError, match="no tokenizer"):
        TokenCounter(spark, tokenizer_path("absent.json"))
    with pytest.raises(SettingsError):
        counter.frequent_table(documents(spark, []), table_bytes=1 << 30)


def test_job_counts_every_document_without_shuffle(
    spark, prepared, tokenizer, tmp_path
):
    with recorded(spark, tmp_path / "log") as log:
        rows = jobs.token_counts(spark, prepared).collect()
    expected = {
        i: (text, reference_token_count(tokenizer, text))
        for i, text in read_prepared_rows(prepared)
    }

    assert index_by_doc_id(rows, "n_bytes", "n_tokens", "over_limit") == {
        doc_id: (len(text.encode()), count, count > 512)
        for doc_id, (text, count) in expected.items()
    }
    assert [path.count("Exchange") for path in log.scans("text")] == [0, 0]
