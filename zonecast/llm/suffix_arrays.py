"""Exact substring deduplication using a logarithmic number of sparse suffix arrays.

Each batch of documents gets a suffix array, which is merge-joined against the existing levels
to find long matches. Levels of equal size are then merged, like carries in a binary counter
(Bentley and Saxe, 1980). After n batches there are at most log n levels, and each suffix has
been rewritten at most log n times.

The arrays are sparse: each window of `min_length` bytes selects one suffix based only on its
content (its minimizer). Only these suffixes are indexed, truncated to a quarter of that length.
Equal windows select equal suffixes, so no duplicate is missed. The bytes around matching suffixes
are then compared by 64-bit fingerprint to determine exactly which substrings repeat.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.basics import or_zero
from zonecast.llm.support.arrays import (
    RollingHash,
    flatten_bytes,
    hash_windows,
    find_minimizer_runs,
    mix64,
    concat_ranges,
)
from zonecast.llm.support.expressions import (
    SPANS_TYPE,
    array_sum,
    digest,
    indices,
    let,
    merge_spans,
    coalesce_empty,
    temp_column_name,
    span,
)
from zonecast.llm.support.tables import (
    Workspace,
    broadcast_if_small,
    fetch_texts,
    look_up,
)
from zonecast.llm.support.tasks import (
    map_partitions,
    find_run_starts,
    iter_text_blocks,
    rebatch_by_key,
)
from zonecast.operators.joins import skew_join
from zonecast.operators.relational import union_by_name
from zonecast.session import get_shuffle_partitions

# Target number of occurrences of a suffix to compare in one slice (salt bucket).
SLICE_PLACES = 256
# Chunk size, in bytes, for suffix sampling.
PIECE_BYTES = 1 << 19


class IndexLevel(NamedTuple):
    """The suffix array of `batches` batches: one row per `suffix`, with `count` and one `place`.

    The other occurrences of a repeated suffix are already recorded in the index's matches.
    """

    batches: int
    suffixes: DataFrame


def remove_repeated_strings(
    docs: DataFrame, min_length: int = 400, batches: int = 4
) -> DataFrame:
    """Index `docs` in the given number of batches and apply `SuffixIndex.remove_repeats`.

    The texts are scanned three times: to sample suffixes, verify matches and remove repeats.
    """
    index = SuffixIndex(docs.sparkSession, min_length)
    index.add(docs, batches)
    cleaned = index.remove_repeats(docs)
    index.clear()
    return cleaned


class SuffixIndex:
    """An incremental suffix index. Its scratch tables do not outlive the Spark application."""

    def __init__(self, spark: SparkSession, min_length: int = 400):
        if min_length < 1:
            raise SettingsError("min_length must be positive")
        self.min_length = min_length
        self.levels: list[IndexLevel] = []
        self._space = Workspace(spark)
        self._buckets = get_shuffle_partitions(spark)
        self._texts: list[DataFrame] = []
        self._matches: list[DataFrame] = []

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Index documents in the given number of batches, scanning their texts once."""
        if batches < 1:
            raise SettingsError("batches must be positive")
        texts = docs.select("text").filter(F.octet_length("text") >= self.min_length)
        batch_col = F.pmod(F.hash("place.digest"), F.lit(batches))
        sampled = _sample_suffixes(texts, self.min_length).withColumn(
            "batch", batch_col
        )
        sampled = self._space.store(sampled, "batch")
        for batch_id in range(batches):
            self._add_batch(sampled.filter(F.col("batch") == batch_id))
        self._texts.append(texts)
        self._space.release(sampled)

    def _add_batch(self, sampled: DataFrame) -> None:
        """Index a batch of suffixes and record matches within it and against earlier batches."""
        agg_exprs = F.sum("count").alias("count"), F.min("place").alias("place")
        suffix_counts = sampled.groupBy("suffix").agg(*agg_exprs)
        suffix_array = self._sorted(suffix_counts.repartition(self._buckets, "suffix"))

        # All levels share the same bucketing and sort order, so these joins need no shuffle.
        level_matches = [
            level.suffixes.hint("merge").join(suffix_array, "suffix", "left_semi")
            for level in self.levels
        ]
        duplicates = self._space.store(
            union_by_name([suffix_array.filter(F.col("count") > 1), *level_matches])
        )
        indexed_matches = _places(duplicates)
        keys = broadcast_if_small(indexed_matches.select("key"), 16)
        batch_matches = skew_join(_places(sampled), keys, "key", "left_semi")
        self._matches.append(
            self._space.store(batch_matches.unionByName(indexed_matches))
        )
        self._space.release(duplicates)

        level_size, to_merge = 1, [suffix_array]
        while self.levels and self.levels[-1].batches == level_size:
            to_merge.append(self.levels.pop().suffixes)
            level_size *= 2
        if len(to_merge) > 1:
            suffix_array = self._sorted(reduce(_merge_suffix_arrays, to_merge))
            self._space.release(*to_merge)
        self.levels.append(IndexLevel(level_size, suffix_array))

    def repeats(self) -> DataFrame:
        """Return the `digest` and maximal repeated byte `spans` of each indexed text with repeats.

        Duplicate texts are compared once. A hot suffix is salted into slices, and a substring may
        occur in several of them, so each slice re-keys its distinct substrings by a much longer,
        more selective suffix. Slices of keys that are still hot re-key by the whole substring, so
        that equal keys imply equal substrings.
        """
        workspace, length = self._space, self.min_length
        occurrences = union_by_name(self._matches).distinct()
        hot_keys = _find_shared_keys(occurrences).filter(F.col("slices") > 1)
        occurrence_list = F.collect_list(
            F.struct("key", "slices", "first", "strings")
        ).alias("places")
        by_text = (
            skew_join(occurrences, hot_keys, "key", "left")
            .fillna({"slices": 1})
            .groupBy("digest")
        )
        candidates = workspace.store(by_text.agg(occurrence_list))

        chunks = _extract_context_bytes(
            fetch_texts(union_by_name(self._texts), candidates), length
        )
        round_results = []
        for depth in (length - length // 16, length):
            round_results.append(
                workspace.store(_compare_chunks(chunks, length, depth))
            )
            rekeyed = (
                round_results[-1]
                .filter(F.col("key").isNotNull())
                .withColumn("copies", F.lit(1))
            )
            chunks = skew_join(rekeyed, _find_shared_keys(rekeyed), "key")

        repeated = union_by_name(
            [chunks, *(df.filter(F.col("key").isNull()) for df in round_results)]
        )
        byte_span = span(
            F.col("first"), F.col("first") + F.col("strings") + (length - 1)
        )
        merged_spans = merge_spans(F.collect_list(byte_span)).alias("spans")
        result = workspace.store(repeated.groupBy("digest").agg(merged_spans))
        workspace.release(candidates, *round_results)
        return result

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove every byte covered by a repeated substring from already indexed documents.

        Substrings are `min_length` bytes of UTF-8 and never cross documents. All occurrences are
        removed, including the first, and duplicate rows count as occurrences. Adds the `removed`
        byte spans, their total length `n_removed`, and the remaining `kept_bytes`, which may
        contain partial UTF-8 characters. A null text yields empty bytes.
        """
        if not self._texts:
            raise SettingsError("add documents to the index first")
        temp_col = temp_column_name()
        repeats = broadcast_if_small(self.repeats(), 48 + 32 * F.size("spans"))
        removed = F.coalesce(F.col(temp_col)["spans"], F.array().cast(SPANS_TYPE))
        output_cols = {
            "removed": removed,
            "n_removed": array_sum(
                F.transform(removed, lambda s: s["end"] - s["start"])
            ),
            "kept_bytes": let(
                coalesce_empty("text").cast("binary"),
                lambda text_bytes: _remove_spans(text_bytes, removed),
            ),
        }
        joined = look_up(docs, repeats, {"digest": digest("text")}, temp_col)
        return joined.withColumns(output_cols).drop(temp_col)

    def clear(self) -> None:
        """Reset the index and free its storage. Previously returned results remain valid."""
        self._space.release(*(level.suffixes for level in self.levels), *self._matches)
        self.levels, self._texts, self._matches = [], [], []

    def _sorted(self, suffixes: DataFrame) -> DataFrame:
        return self._space.store_sorted(suffixes, "suffix", self._buckets)


def _merge_suffix_arrays(one: DataFrame, other: DataFrame) -> DataFrame:
    """Merge two suffix arrays with a bucketed sort-merge join."""
    joined = one.hint("merge").join(
        other.toDF("suffix", "more", "elsewhere"), "suffix", "full"
    )
    count = or_zero("count") + or_zero("more")
    return joined.select("suffix", count, F.coalesce("place", "elsewhere")).toDF(
        *one.columns
    )


def _sample_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Return each minimizer `suffix`, with the run of windows that selected it as `place`.

    Long texts are processed in overlapping chunks so that each window falls in exactly one.
    """
    depth = -(-length // 4)
    step = max(PIECE_BYTES, length)

    def sample_block(block: pa.RecordBatch) -> Iterator[list]:
        data, bounds = flatten_bytes(block["text"])
        for start in range(0, len(data) - length + 1, step):
            chunk = data[start : start + step + length - 1]
            chunk_bounds = bounds - start
            runs = find_minimizer_runs(
                chunk, chunk_bounds.clip(0, len(chunk)), length, depth
            )
            suffixes = np.lib.stride_tricks.sliding_window_view(chunk, depth)[
                runs.anchor
            ]
            runs, suffixes = runs.folded(suffixes.view(f"V{depth}").ravel())
            location = (
                block["digest"].take(runs.row),
                runs.first - chunk_bounds[runs.row],
                runs.windows,
            )
            yield [suffixes.tolist(), runs.occurrences, *location]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_slice in iter_text_blocks(batch["text"]):
                yield from sample_block(batch[row_slice])

    sampled = map_partitions(
        texts.select(digest("text").alias("digest"), "text"),
        sample_partition,
        "suffix binary, count long, digest binary, first int, strings int",
    )
    return sampled.select(
        "suffix", "count", F.struct("digest", "first", "strings").alias("place")
    )


def _places(suffixes: DataFrame) -> DataFrame:
    """Return occurrences with their suffix hash as `key`. Collisions only add comparisons."""
    return suffixes.select(F.xxhash64("suffix").alias("key"), "place.*")


def _find_shared_keys(places: DataFrame) -> DataFrame:
    """Return keys that occur more than once, with the number of `slices` to salt each into."""
    counts = places.groupBy("key").count().filter(F.col("count") > 1)
    return counts.select("key", F.ceil(F.col("count") / SLICE_PLACES).alias("slices"))


def _extract_context_bytes(texts: DataFrame, length: int) -> DataFrame:
    """Explode `places` into one row per occurrence, with the `bytes` that its windows cover."""

    def extract_chunks(text_bytes: Column) -> Column:
        def add_context(occurrence: Column) -> Column:
            chunk = F.substring(
                text_bytes,
                occurrence["first"] + 1,
                occurrence["strings"] + (length - 1),
            )
            return occurrence.withField("bytes", chunk)

        return F.transform("places", add_context)

    return texts.select(
        "digest", "copies", F.inline(let(F.col("text").cast("binary"), extract_chunks))
    )


def _compare_chunks(pieces: DataFrame, length: int, depth: int) -> DataFrame:
    """Repartition chunks by salted key and find duplicate substrings within each slice.

    Rows with a null `key` are runs of repeated substrings. The rest come from hot keys and are
    re-keyed by suffixes of `depth` bytes for the next round.
    """

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for block in rebatch_by_key(batches, "slice"):
            yield _find_repeated_strings(block, length)
            if (is_hot_key := block["slices"].to_numpy() > 1).any():
                yield _split_by_deeper_suffix(block.filter(is_hot_key), length, depth)

    salt = F.pmod(F.xxhash64("digest", "first"), F.col("slices"))
    salted = pieces.withColumn("slice", F.xxhash64("key", salt))
    return map_partitions(
        salted.repartition("slice").sortWithinPartitions("slice"),
        compare_partition,
        "digest binary, first int, strings int, key long, bytes binary",
    )


def _find_repeated_strings(block: pa.RecordBatch, length: int) -> list:
    data, bounds = flatten_bytes(block["bytes"])
    counts = block["strings"].to_numpy()
    row_ids = np.repeat(np.arange(len(counts)), counts)
    offsets = concat_ranges(bounds[:-1], counts)
    fingerprints = hash_windows(data, length)[offsets]
    order = np.argsort(fingerprints)
    frequencies = np.diff(find_run_starts(fingerprints[order]), append=len(order))
    is_repeated = (block["copies"].to_numpy() > 1)[row_ids]
    is_repeated[order[np.repeat(frequencies > 1, frequencies)]] = True

    hits = np.flatnonzero(is_repeated)
    run_starts = np.union1d(
        find_run_starts(hits - np.arange(len(hits))), find_run_starts(row_ids[hits])
    )
    location = _locate_in_text(
        block, bounds, row_ids[hits[run_starts]], offsets[hits[run_starts]]
    )
    return [
        *location,
        np.diff(run_starts, append=len(hits)),
        *[pa.nulls(len(run_starts))] * 2,
    ]


def _split_by_deeper_suffix(block: pa.RecordBatch, length: int, depth: int) -> list:
    """Re-split chunks by their minimizers of `depth` bytes and deduplicate the new chunks."""
    data, bounds = flatten_bytes(block["bytes"])
    hashes = mix64(hash_windows(data, depth))
    runs = find_minimizer_runs(data, bounds, length, depth)
    runs, keys = runs.folded(hashes[runs.anchor])
    ends = runs.first + runs.windows + (length - 1)
    chunk_hashes = RollingHash(hashes).between(runs.first, ends - (depth - 1))
    unique_idx = np.sort(np.unique(chunk_hashes, return_index=True)[1])
    chunks = (
        data[start:end].tobytes()
        for start, end in zip(runs.first[unique_idx], ends[unique_idx])
    )
    contents = list(chunks) if depth < length else pa.nulls(len(unique_idx))
    location = _locate_in_text(
        block, bounds, runs.row[unique_idx], runs.first[unique_idx]
    )
    return [
        *location,
        runs.windows[unique_idx],
        keys[unique_idx].view(np.int64),
        contents,
    ]


def _locate_in_text(
    block: pa.RecordBatch, bounds: np.ndarray, row_ids: np.ndarray, places: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    return (
        block["digest"].take(row_ids),
        block["first"].to_numpy()[row_ids] + places - bounds[row_ids],
    )


def _remove_spans(text_bytes: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted `spans`.

    The gaps are concatenated as strings, which works because Spark does not validate their UTF-8.
    """

    def extract_gap(i: Column) -> Column:
        start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)).cast("int")
        end = F.coalesce(F.get(spans, i)["start"], F.length(text_bytes)).cast("int")
        return F.substring(text_bytes, start + 1, end - start).cast("string")

    return F.concat_ws("", F.transform(indices(F.size(spans) + 1), extract_gap)).cast(
        "binary"
    )
