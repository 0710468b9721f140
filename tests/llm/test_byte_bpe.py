"""Test that chunked BPE encoding matches tiktoken on whole texts and decodes losslessly."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    collect_in_input_order,
    read_prepared_rows,
    generate_text,
)
from zonecast.llm.byte_bpe import DEFAULT_RANK_FILE, PATTERN, BytePairCodec


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("chunk_chars", [1, 7, 16384])
def test_chunked_encoding_matches_tiktoken(spark, library, chunk_chars):
    rng = random.Random(chunk_chars)
    fragments = [" ", " ", "\n", "\t", "\u00a0", "\x85", "\x1c"]
    fragments += ["'", "s", "ll", "é", "12", "!", "😀", "the"]
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(1, 20_000)]
    texts += ["a" * 50_000, "x" + "\n" * 40_001 + "y  "]
    texts += ["".join(rng.choices(fragments, k=n % 40)) for n in range(800)]
    codec = BytePairCodec(spark, chunk_chars=chunk_chars)
    docs = documents(spark, [(n // 2 or None, text) for n, text in enumerate(texts)])
    actual = collect_in_input_order(codec.decode(codec.encode(docs)))
    assert [row["token_ids"] for row in actual] == [
        library.encode_ordinary(t or "") for t in texts
    ]
    assert [row["decoded"] for row in actual] == [
        (text or "").encode() for text in texts
    ]


def test_round_trips_whitespace_run_too_long_for_tiktoken(spark):
    text = "a" + " " * 1_500_000 + "b"
    codec = BytePairCodec(spark)
    [row] = collect_in_input_order(
        codec.decode(codec.encode(documents(spark, [(1, text)])))
    )
    assert row["decoded"] == text.encode()


def test_partial_utf8_character_decodes_to_raw_bytes(spark, library):
    token_ids = library.encode_ordinary("😀")[:1]
    tokens_df = spark.createDataFrame(
        [(token_ids,), (None,), ([],)], "token_ids array<int>"
    )
    decoded = [
        bytes(row.decoded) for row in BytePairCodec(spark).decode(tokens_df).collect()
    ]
    assert decoded == [b"\xf0\x9f\x98", b"", b""]


def test_empty_input_and_missing_rank_file(spark, tmp_path):
    codec = BytePairCodec(spark)
    assert (
        collect_in_input_order(codec.decode(codec.encode(documents(spark, [])))) == []
    )
    with pytest.raises(ValueError, match="no rank file"):
        BytePairCodec(spark, str(tmp_path / "absent.tiktoken"))


def test_token_round_trip_job_matches_tiktoken(job_rows, prepared, library):
    def build_expected_row(text):
        token_ids = library.encode_ordinary(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return len(token_ids), *(
            hashlib.sha256(payload).hexdigest() for payload in payloads
        )

    result = job_rows("token_round_trip")
    actual = index_by_doc_id(result, "n_tokens", "ids_sha256", "decoded_sha256")
    assert actual == {
        doc_id: build_expected_row(text)
        for doc_id, text in read_prepared_rows(prepared)
    }
