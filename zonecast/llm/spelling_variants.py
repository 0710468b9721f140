"""Group rare spellings in a corpus under frequent words at edit distance 1.

Letters are hashed to a small alphabet. A word has few neighbours in that alphabet, so all of
them are generated and joined with the reduced vocabulary. Two words that are one edit apart
have reduced forms that are equal or one edit apart, so no pair is missed. Every candidate pair
is then verified against the original words.

The texts are scanned once, to count words. All later stages scale with the vocabulary size.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.errors import SettingsError
from zonecast.functions.basics import or_zero
from zonecast.llm.reduced_words import ReducedWords
from zonecast.llm.support.expressions import find_matches, coalesce_empty
from zonecast.llm.support.tables import Workspace
from zonecast.llm.support.tasks import make_arrow_udf, map_partitions, iter_text_blocks
from zonecast.operators.joins import skew_join
from zonecast.operators.key_filter import BloomFilter


@dataclass(frozen=True)
class SpellingConfig:
    """Settings for tokenising words and selecting their preferred forms.

    Attributes:
        letters: Regular expression for one letter. A word is a maximal run, with A-Z lower-cased.
        min_length: Minimum word length in code points, since short words have too many neighbours.
        min_count: Minimum number of occurrences of a word.
        ratio: Minimum ratio of a preferred form's frequency to the word's frequency.
        symbols: Size of the reduced alphabet. Larger values give more neighbours and fewer candidates.
        crowd: Maximum number of words in a bucket (one reduced form) for direct pairwise comparison.

    `symbols` and `crowd` affect only performance.
    """

    letters: str = r"[A-Za-zÀ-ÿ]"
    min_length: int = 6
    min_count: int = 5
    ratio: float = 5
    symbols: int = 8
    crowd: int = 32

    def __post_init__(self) -> None:
        if min(self.min_length, self.min_count, self.symbols, self.crowd) < 1:
            raise SettingsError(
                "min_length, min_count, symbols and crowd must be positive"
            )
        if not self.ratio > 1:
            raise SettingsError(
                "ratio must be above 1, or forms could lead in a circle"
            )


def find_spelling_variants(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return one row per distinct word in `text`, with its preferred spelling; see `group_variants`.

    Null and empty texts have no words, duplicate rows are counted, long texts are not truncated,
    and no other column is read. The result is empty if the input has no words.
    """
    return group_variants(count_words(docs, config), config)


def count_words(
    docs: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return each `word` with its count `n`. Counts are partially aggregated before the shuffle."""
    tokens = find_matches(
        coalesce_empty("text"), f"{config.letters}{{{config.min_length},}}+"
    )
    token = F.col("run")
    # Skip the slow `translate` where possible, since most words are already lower case.
    lowercased = F.translate(token, string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(F.lower(token) == token, token).otherwise(lowercased)
    grouped = docs.select(F.explode(tokens).alias("run")).groupBy(word.alias("word"))
    return grouped.agg(F.count("*").alias("n")).filter(F.col("n") >= config.min_count)


def group_variants(
    counts: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Compute `n_near`, `form`, `form_n` and `root` for each distinct `word` with a positive `n`.

    Neighbours differ by one inserted, deleted or substituted code point. A word's `form` is its
    most frequent neighbour, with ties broken by code-point order, or null unless that neighbour is
    at least `ratio` times as frequent as the word. `root` is the last word in the chain of forms.
    """
    workspace = Workspace(counts.sparkSession)
    valid_counts = counts.select("word", "n").filter(
        F.col("word").isNotNull() & (F.col("n") > 0)
    )
    words = workspace.store(
        valid_counts.withColumn("bucket", _reduced_key(counts, config.symbols))
    )
    buckets = words.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("word").alias("word")
    )
    buckets = workspace.store(buckets)
    edges = workspace.store(_find_neighbour_buckets(buckets, config.symbols))

    skewed_buckets = buckets.filter(F.col("size") > config.crowd).select("bucket")
    forms = workspace.store(
        _select_preferred_forms(
            words, _find_near_pairs(words, edges, skewed_buckets), config.ratio
        )
    )
    workspace.release(words, buckets, edges)
    return forms.join(_roots(forms, config.ratio, workspace), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _reduced_key(words: DataFrame, alphabet_size: int) -> Column:
    def compute_keys(column: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                ReducedWords(column[b], alphabet_size).keys
                for b in iter_text_blocks(column)
            ]
        )

    return make_arrow_udf(words.sparkSession, compute_keys, "long")("word")


def _find_neighbour_buckets(buckets: DataFrame, alphabet_size: int) -> DataFrame:
    """Return the distinct (`bucket`, `near_bucket`) pairs whose reduced words are within one edit.

    Most neighbours are not in the vocabulary. A bounded-size Bloom filter prunes them before the shuffle.
    """
    bloom_filter = buckets.sparkSession.sparkContext.broadcast(
        BloomFilter.of(buckets, F.col("bucket"))
    )

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for block in iter_text_blocks(batch["word"]):
                reduced = ReducedWords(batch["word"][block], alphabet_size)
                shared_keys = reduced.keys[pc.greater(batch["size"][block], 1)]
                edge_tables = [
                    pa.table({"bucket": shared_keys, "near_bucket": shared_keys})
                ]
                for keys, neighbour_keys in reduced.neighbours():
                    mask = bloom_filter.value.passes_array(neighbour_keys) & (
                        neighbour_keys != keys
                    )
                    edge_tables.append(
                        pa.table(
                            {"bucket": keys[mask], "near_bucket": neighbour_keys[mask]}
                        )
                    )
                edges = pa.concat_tables(edge_tables).group_by(
                    edge_tables[0].column_names, use_threads=False
                )
                yield [
                    column.combine_chunks() for column in edges.aggregate([]).columns
                ]

    return map_partitions(
        buckets.select("word", "size"), generate_edges, "bucket long, near_bucket long"
    )


def _find_near_pairs(
    words: DataFrame, edges: DataFrame, skewed_buckets: DataFrame
) -> DataFrame:
    """Pair each `word` with every `near_word` at edit distance 1 and its count `near_n`."""
    if skewed_buckets.isEmpty():
        return _compare_buckets(words, edges)
    unskewed_words = skew_join(words, skewed_buckets, "bucket", "left_anti")
    return _compare_buckets(unskewed_words, edges).unionByName(
        _compare_skewed_buckets(words, edges, skewed_buckets)
    )


def _compare_buckets(words: DataFrame, edges: DataFrame) -> DataFrame:
    candidates = edges.join(_add_near_prefix(words), "near_bucket").join(
        words, "bucket"
    )
    return candidates.filter(_is_one_edit_apart()).select("word", "near_word", "near_n")


def _compare_skewed_buckets(
    words: DataFrame, edges: DataFrame, skewed_buckets: DataFrame
) -> DataFrame:
    """Find neighbouring word pairs that involve a skewed bucket, avoiding an all-pairs comparison.

    Words in skewed and neighbouring buckets are joined on their deletion variants: the word with at
    most one letter removed. Words one edit apart always share a variant, and few other pairs do.
    """
    neighbour_buckets = skew_join(
        edges, skewed_buckets, {"near_bucket": "bucket"}, "left_semi"
    ).select("bucket")

    def explode_deletions(buckets: DataFrame) -> DataFrame:
        positions = F.sequence(F.lit(1), F.length("word") + 1)
        deletion_hashes = F.transform(
            positions, lambda pos: F.xxhash64(F.overlay("word", F.lit(""), pos, 1))
        )
        bucket_words = skew_join(words, buckets, "bucket", "left_semi")
        return bucket_words.select(
            "word", "n", F.explode(F.array_distinct(deletion_hashes)).alias("rest")
        )

    candidates = skew_join(
        explode_deletions(neighbour_buckets.distinct()),
        _add_near_prefix(explode_deletions(skewed_buckets)),
        {"rest": "near_rest"},
    )
    symmetric_pairs = F.stack(
        F.lit(2), "word", "near_word", "near_n", "near_word", "word", "n"
    )
    pairs = candidates.filter(_is_one_edit_apart()).select(symmetric_pairs)
    return pairs.toDF("word", "near_word", "near_n").distinct()


def _add_near_prefix(words: DataFrame) -> DataFrame:
    return words.toDF(*(f"near_{name}" for name in words.columns))


def _is_one_edit_apart() -> Column:
    return (F.col("word") != F.col("near_word")) & (
        F.levenshtein("word", "near_word", 1) == 1
    )


def _select_preferred_forms(
    words: DataFrame, pairs: DataFrame, ratio: float
) -> DataFrame:
    sort_key = F.struct((-F.col("near_n")).alias("minus_n"), "near_word")
    neighbour_stats = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(sort_key).alias("best")
    )
    best_count = -F.col("best.minus_n")
    meets_ratio = best_count >= F.col("n") * ratio
    return words.join(neighbour_stats, "word", "left").select(
        "word",
        "n",
        or_zero("n_near").alias("n_near"),
        F.when(meets_ratio, F.col("best.near_word")).alias("form"),
        F.when(meets_ratio, best_count).alias("form_n"),
    )


def _roots(forms: DataFrame, ratio: float, workspace: Workspace) -> DataFrame:
    """Resolve the `root` of each `word` that has a preferred form, using pointer doubling.

    Each step multiplies the count by at least `ratio`, which bounds the chain length in advance.
    """
    max_count_ratio = forms.agg(F.max("form_n") / F.min("n")).first()[0] or ratio
    max_depth = math.ceil(math.log(max_count_ratio, ratio))
    roots = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    for iteration in range((max_depth - 1).bit_length()):
        ancestors = skew_join(roots, roots.toDF("root", "further"), "root", "left")
        next_roots = workspace.store(
            ancestors.select("word", F.coalesce("further", "root").alias("root"))
        )
        if iteration:
            workspace.release(roots)
        roots = next_roots
    return roots
