"""Count tokens per text without a shuffle, skipping the tokenizer where possible.

A text's token count is the sum of its pre-tokens' counts, and a few pre-tokens make up most of any
corpus. Their counts are broadcast in a size-bounded lookup table. Table misses fall back to a
per-worker cache, and only cache misses reach the tokenizer. Both tiers are keyed by whole
pre-tokens, so the counts match the tokenizer's regardless of what is cached.
"""

import codecs
import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from zonecast.errors import InputError, SettingsError
from zonecast.llm.length_table import MAX_KEY_BYTES, SLOT_BYTES, LengthTable
from zonecast.llm.pre_tokens import iter_pre_token_blocks
from zonecast.llm.support.arrays import counts_to_bounds, flatten_bytes
from zonecast.llm.support.expressions import coalesce_empty, with_struct_fields
from zonecast.llm.support.tables import MAX_BROADCAST_BYTES
from zonecast.llm.support.tasks import make_arrow_udf, map_partitions, iter_text_blocks
from zonecast.sources.files import child, exists, read_text

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENIZER_BYTES = 64 << 20

_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_LENGTH = 128
_COUNT_COLUMNS = ("n_tokens", "n_pre_tokens", "n_table_hits")


class TokenCounter:
    """Counts tokens in DataFrames using a byte-level BPE tokenizer.

    `tokenizer_file` is a `tokenizers` JSON file. It defaults to `DEFAULT_TOKENIZER_FILE` in the
    directory given by the `TOKENIZER_DIR` environment variable. A special token that appears in a
    text counts as one token. No special tokens are added, and there is no truncation or padding.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None):
        self._spark = spark
        self._definition = spark.sparkContext.broadcast(
            _read_tokenizer_definition(spark, tokenizer_file)
        )

    def count(self, docs: DataFrame, table: LengthTable | None = None) -> DataFrame:
        """Add `n_tokens` and `n_pre_tokens` for each full `text`, regardless of length.

        `n_table_hits` counts the pre-tokens found in `table`, which defaults to the
        `frequent_table` of `docs`. All three counts are 0 for null or empty text. Rows are counted
        independently, so duplicates and null ids are preserved, and empty input gives empty output.
        Long texts are processed in windows, so beyond the text itself, task memory grows only with
        the longest pre-token.
        """
        definition = self._definition
        broadcast_table = self._spark.sparkContext.broadcast(
            table or self.frequent_table(docs)
        )

        def count_batch(texts: pa.Array) -> pa.Array:
            encoder = _get_encoder(definition.value)
            block_counts = [
                _count_tokens(texts[rows], broadcast_table.value, encoder)
                for rows in iter_text_blocks(texts)
            ]
            return pa.StructArray.from_arrays(
                list(np.hstack(block_counts)), _COUNT_COLUMNS
            )

        return_type = (
            "struct<" + ", ".join(f"{name}: long" for name in _COUNT_COLUMNS) + ">"
        )
        return with_struct_fields(
            docs,
            make_arrow_udf(self._spark, count_batch, return_type)(
                coalesce_empty("text")
            ),
        )

    def frequent_table(
        self,
        docs: DataFrame,
        table_bytes: int = 8 << 20,
        sample_rows: int = 20_000,
        sample_bytes: int = 32 << 20,
    ) -> LengthTable:
        """Build a token count table of the most frequent pre-tokens, reusable for other documents.

        Pre-tokens are ranked on the first `sample_rows` or `sample_bytes`, whichever is less. These
        limits cap the data read twice and collected to the driver, and affect only performance.
        """
        if not SLOT_BYTES <= table_bytes <= MAX_BROADCAST_BYTES:
            raise SettingsError(
                f"table_bytes must be from {SLOT_BYTES} to {MAX_BROADCAST_BYTES}"
            )
        num_slots = table_bytes // SLOT_BYTES
        sample = (
            docs.select(coalesce_empty("text").alias("text"))
            .coalesce(1)
            .limit(sample_rows)
        )
        find_top = functools.partial(
            _find_top_pre_tokens, quota=sample_bytes, count=num_slots // 2
        )
        pre_tokens = (
            map_partitions(sample, find_top, "piece binary")
            .toArrow()["piece"]
            .combine_chunks()
        )
        num_slots = min(num_slots, 4 * len(pre_tokens) + 1)
        return LengthTable.of(
            pre_tokens,
            _CachedEncoder(self._definition.value).lengths(pre_tokens),
            num_slots,
        )


class _CachedEncoder:
    """Tokenizer wrapper with an LRU cache of token counts per pre-token."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._specials = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        tokenize = tokenizer.model.tokenize
        alphabet = _build_byte_alphabet()

        def count_tokens(pre_token: bytes) -> int:
            return len(
                tokenize(codecs.charmap_decode(pre_token, "strict", alphabet)[0])
            )

        self._length = count_tokens
        self._cached_length = functools.lru_cache(_MAX_CACHE_ENTRIES)(count_tokens)

    def between_specials(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts on special tokens and return the flattened segments and per-text offsets."""
        if not self._specials:
            return texts, np.arange(len(texts) + 1)
        segments = pc.split_pattern_regex(texts, self._specials)
        return segments.flatten(), segments.offsets.to_numpy()

    def lengths(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token."""
        cached = self._cached_length
        uncached = self._length
        lengths = [
            cached(p) if len(p) <= _MAX_CACHED_LENGTH else uncached(p)
            for p in _to_bytes_list(pre_tokens)
        ]
        return np.array(lengths, np.int64)


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachedEncoder:
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    return _CachedEncoder(definition)


def _count_tokens(
    texts: pa.Array, table: LengthTable, encoder: _CachedEncoder
) -> np.ndarray:
    """Return the counts for a block of texts, with one array row per entry in `_COUNT_COLUMNS`."""
    segments, segment_bounds = encoder.between_specials(texts)
    text_bounds = flatten_bytes(segments)[1][segment_bounds]
    counts = np.zeros((len(_COUNT_COLUMNS), len(texts)), np.int64)
    counts[0] = np.diff(segment_bounds) - 1
    for pre_tokens in iter_pre_token_blocks(segments):
        byte_offsets = flatten_bytes(pre_tokens)[1]
        bounds = np.searchsorted(byte_offsets, text_bounds.clip(0, byte_offsets[-1]))
        lengths = table.look_up(pre_tokens)
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = encoder.lengths(pre_tokens.take(miss_indices))
        cumulative_hits = bounds - np.searchsorted(miss_indices, bounds)
        counts += np.diff([counts_to_bounds(lengths)[bounds], bounds, cumulative_hits])
        text_bounds = text_bounds - byte_offsets[-1]
    return counts


def _find_top_pre_tokens(
    batches: Iterator[pa.RecordBatch], quota: int, count: int
) -> Iterator[list]:
    """Yield the top `count` short pre-tokens in the first `quota` bytes, most frequent first."""
    sampled_chunks = []
    for pre_tokens in (
        block for batch in batches for block in iter_pre_token_blocks(batch["text"])
    ):
        bounds = flatten_bytes(pre_tokens)[1]
        sampled_chunks.append(
            pre_tokens.filter(
                (bounds[1:] <= quota) & (np.diff(bounds) <= MAX_KEY_BYTES)
            )
        )
        if (quota := quota - bounds[-1]) <= 0:
            break
    distinct, frequencies = (
        pa.chunked_array(sampled_chunks, pa.large_binary()).value_counts().flatten()
    )
    yield [
        distinct.take(pc.array_sort_indices(frequencies, order="descending")[:count])
    ]


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    """Convert via NumPy, which is much faster than `to_pylist` as it skips Arrow scalars."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself if visible, else the next from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


def _read_tokenizer_definition(spark: SparkSession, path: str | None) -> str:
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise SettingsError("name a tokenizer file, or its folder in TOKENIZER_DIR")
        tokenizer_dir = "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"])
        path = child(tokenizer_dir, DEFAULT_TOKENIZER_FILE)
    if not exists(spark, path):
        raise InputError(f"no tokenizer file at {path}")
    definition = read_text(spark, path)
    if len(definition) > MAX_TOKENIZER_BYTES:
        raise InputError(f"{path} is too large to be a tokenizer")
    if not _is_plain_byte_level(json.loads(definition)):
        raise InputError(
            f"{path} is not byte-level BPE that leaves its texts as they are"
        )
    return definition


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the tokenizer splits text like `pre_tokenize` and merges deterministically."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config.get("model") or {}
    added_tokens = config.get("added_tokens", [])
    options = ("single_word", "lstrip", "rstrip")
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not model.get("dropout")
        and not any(token.get(option) for token in added_tokens for option in options)
    )
