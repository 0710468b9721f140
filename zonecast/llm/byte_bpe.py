"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Each runs in a single pass without a shuffle. The vocabulary is read once and broadcast.
"""

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession

from zonecast.errors import InputError, SettingsError
from zonecast.functions.basics import column
from zonecast.llm.support.arrays import counts_to_bounds
from zonecast.llm.support.expressions import coalesce_empty
from zonecast.llm.support.tasks import make_arrow_udf
from zonecast.sources.files import child, exists, read_text

# The pre-tokenization pattern that the rank files were trained with.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
MAX_RANK_FILE_BYTES = 64 << 20

# Positions where a PATTERN match always ends, so splitting there does not change the tokens:
# before a whitespace run, and before the last character of a run that is followed by text.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})\p{White_Space}|\p{White_Space}(?=\P{White_Space})"
)
_TRAILING_SPACE = regex.compile(r"(?r)\p{White_Space}*")


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `chunk_chars` characters.

    Concatenating the tokens of the chunks gives the same result as encoding the whole text.
    """
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class BytePairCodec:
    """Byte-level BPE tokenizer that encodes and decodes DataFrame columns.

    `rank_file` has one base64 token and its rank per line. It defaults to `DEFAULT_RANK_FILE`
    in the directory given by the `TOKENIZER_DIR` environment variable. Special tokens are not
    supported: they are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        chunk_chars: int = 16384,
    ):
        if chunk_chars < 1:
            raise SettingsError("chunk_chars must be positive")
        self._spark = spark
        self._chunk_chars = chunk_chars
        self._ranks = spark.sparkContext.broadcast(_read_rank_file(spark, rank_file))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `token_ids`, the tiktoken encoding of the full `text` (empty if null or empty)."""
        ranks = self._ranks
        chunk_chars = self._chunk_chars
        encode_udf = make_arrow_udf(
            self._spark,
            lambda texts: _encode(ranks.value, texts, chunk_chars),
            "array<int>",
        )
        return docs.withColumn("token_ids", encode_udf(coalesce_empty("text")))

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add `decoded`, the raw bytes of `token_ids` (empty if null). Unknown IDs raise an error.

        The bytes are not converted to a string because a slice of IDs may end mid-character.
        """
        ranks = self._ranks
        decode_udf = make_arrow_udf(
            self._spark, lambda ids: _decode(ranks.value, ids), "binary"
        )
        return encoded.withColumn("decoded", decode_udf("token_ids"))

    def packed(self, token_ids: Column | str = "token_ids") -> Column:
        """Pack token IDs as little-endian uint32 values, the format that training jobs read."""
        return make_arrow_udf(self._spark, _pack_token_ids, "binary")(column(token_ids))


def _read_rank_file(spark: SparkSession, path: str | None) -> str:
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SettingsError("name a rank file, or its folder in TOKENIZER_DIR")
        path = child(
            "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"]), DEFAULT_RANK_FILE
        )
    if not exists(spark, path):
        raise InputError(f"no rank file at {path}")
    rank_lines = read_text(spark, path)
    if len(rank_lines) > MAX_RANK_FILE_BYTES:
        raise InputError(f"{path} is too large to be a vocabulary")
    return rank_lines


@functools.lru_cache(maxsize=2)
def _build_encoding(rank_lines: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    fields = rank_lines.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _encode_chunk(rank_lines: str, chunk: str, chunk_chars: int) -> list[int]:
    """Encode one chunk, handling long trailing whitespace separately.

    A whitespace run longer than `chunk_chars` can only occur at the end of a chunk. It is a
    single match, but can overflow the stack in the pattern's lookahead, so it is encoded alone.
    """
    tail_start = _TRAILING_SPACE.match(chunk).start()
    if len(chunk) - tail_start <= chunk_chars:
        return _build_encoding(rank_lines).encode_ordinary(chunk)
    head_ids = _build_encoding(rank_lines).encode_ordinary(chunk[:tail_start])
    return head_ids + _build_encoding(rank_lines, r"\s+").encode_ordinary(
        chunk[tail_start:]
    )


def _encode(rank_lines: str, texts: pa.Array, chunk_chars: int) -> pa.Array:
    token_arrays = [np.empty(0, np.int32)]
    token_counts = np.zeros(len(texts), np.int64)
    for row_idx, text in enumerate(texts):
        for chunk in split_at_safe_boundaries(text.as_py(), chunk_chars):
            token_arrays.append(
                np.array(_encode_chunk(rank_lines, chunk, chunk_chars), np.int32)
            )
            token_counts[row_idx] += len(token_arrays[-1])
    return pa.ListArray.from_arrays(
        counts_to_bounds(token_counts), np.concatenate(token_arrays)
    )


def _split_token_ids(token_ids: pa.Array) -> list[np.ndarray]:
    end_offsets = np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())
    return np.split(token_ids.flatten().to_numpy(), end_offsets)[:-1]


def _decode(rank_lines: str, token_ids: pa.Array) -> list[bytes]:
    encoding = _build_encoding(rank_lines)
    return [encoding.decode_bytes(ids.tolist()) for ids in _split_token_ids(token_ids)]


def _pack_token_ids(token_ids: pa.Array) -> list[bytes]:
    return [ids.astype("<u4").tobytes() for ids in _split_token_ids(token_ids)]
