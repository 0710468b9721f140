"""Quality rules with adaptive thresholds per language and source, using only DataFrame functions.

`add_quality_signals` computes counts, `build_signal_sketches` summarises them, `compute_thresholds`
derives thresholds from quantiles, and `judge` joins those back to the documents. Sketches from
several batches can be stored and unioned to update thresholds without rescanning the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.basics import holds
from zonecast.llm import quantile_sketch
from zonecast.llm.support.expressions import (
    WORD_PATTERN,
    array_sum,
    indices,
    let,
    coalesce_empty,
    temp_column_name,
    with_struct_fields,
    words,
)
from zonecast.llm.support.tables import Workspace, broadcast_if_small, look_up
from zonecast.operators.joins import skew_join
from zonecast.operators.relational import explode_records

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class QualityRule:
    """A threshold on the ratio of two counts from `add_quality_signals`.

    A document is an outlier if it is more than `reach` interquartile ranges (IQR) outside its
    group's quartiles (Tukey's fences). Unlike a percentile cutoff, this drops nothing from a clean
    group. `least_spread` is the minimum IQR, since many signals are exactly 0 for most documents.
    A count may miss a threshold by up to `allowance`, which protects short texts from noise.
    """

    name: str
    count: str
    per: str
    least_spread: float
    allowance: int = 0
    two_sided: bool = False
    reach: float = 3.0


RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", 0.5, allowance=80, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", 0.03, allowance=2),
    QualityRule("capitals", "n_capitals", "word_chars", 0.08, allowance=20),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.1, allowance=1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.05, allowance=30),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    least_group: int = 100,
    keep_text: bool = True,
) -> DataFrame:
    """Evaluate documents with `text`, `lang` and `source` against thresholds fitted on all of them.

    Adds the columns from `add_quality_signals` and `judge`. Texts are read once and stored with
    their counts; if `keep_text` is false, only the counts are stored.
    """
    workspace = Workspace(docs.sparkSession)
    signals_df = workspace.store(
        add_quality_signals(docs)
        if keep_text
        else add_quality_signals(docs).drop("text")
    )
    sketches = workspace.store(build_signal_sketches(signals_df, rules))
    return judge(
        signals_df,
        workspace.store(compute_thresholds(sketches, rules, least_group)),
        rules,
    )


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules. All are 0 for a null or empty text.

    `n_words` and `word_chars` count words and their characters; `n_symbols` and `n_capitals` count
    symbols and uppercase letters; `n_lines` counts lines containing a word, and `n_dup_lines` those
    that duplicate an earlier line; `n_repeat_words` counts words covered by repeated 5-grams.
    `base_failed` flags texts too short or too repetitive to be useful in any group.
    """
    text = coalesce_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": _count_matching_chars(text, f"[{SYMBOLS}]+"),
            "n_capitals": _count_matching_chars(text, r"\p{Lu}+"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    signals = let(
        words(text),
        lambda tokens: let(lines, lambda lines: compute_counts(tokens, lines)),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return with_struct_fields(docs, signals).withColumn(
        "base_failed", (n_words < MIN_WORDS) | is_repetitive
    )


def build_signal_sketches(
    signals_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per `lang`, `source` and `rule`, excluding `base_failed` documents.

    A null language or source is grouped with the empty string.
    """
    ratios_df = signals_df.filter(~F.col("base_failed")).select(
        *(value.alias(name) for name, value in _group_key_columns().items()),
        explode_records(
            {"rule": r.name, "value": F.try_divide(r.count, r.per)} for r in rules
        ),
    )
    return quantile_sketch.sketch(ratios_df, F.col("value"), ["lang", "source", "rule"])


def compute_thresholds(
    sketches: DataFrame, rules: Sequence[QualityRule] = RULES, least_group: int = 100
) -> DataFrame:
    """Compute a struct of `low` and `high` thresholds for each rule, per `lang` and `source`.

    `sketches` may be a union of sketch tables. Groups with fewer than `least_group` documents fall
    back to the language's quartiles, or to the corpus quartiles if the language is also too small.
    """

    def compute_quartiles(name: str, *keys: str) -> DataFrame:
        merged_df = quantile_sketch.merge(sketches, keys)
        quartiles_df = quantile_sketch.estimate_quantiles(
            merged_df, keys, {"lower": 0.25, "upper": 0.75}
        )
        return quartiles_df.select(
            *keys, F.struct("count", "lower", "upper").alias(name)
        )

    stats_df = compute_quartiles("own", "lang", "source", "rule")
    stats_df = skew_join(
        stats_df, compute_quartiles("language", "lang", "rule"), ["lang", "rule"]
    )
    stats_df = stats_df.join(F.broadcast(compute_quartiles("corpus", "rule")), "rule")
    quartiles = (
        F.when(F.col("own.count") >= least_group, F.col("own"))
        .when(F.col("language.count") >= least_group, F.col("language"))
        .otherwise(F.col("corpus"))
    )

    def build_threshold_column(rule: QualityRule) -> Column:
        margin = rule.reach * F.greatest(
            quartiles["upper"] - quartiles["lower"], F.lit(rule.least_spread)
        )
        low = quartiles["lower"] - margin if rule.two_sided else F.lit(0.0)
        fences = F.struct(low.alias("low"), (quartiles["upper"] + margin).alias("high"))
        return F.max(F.when(F.col("rule") == rule.name, fences)).alias(rule.name)

    return stats_df.groupBy("lang", "source").agg(*map(build_threshold_column, rules))


def judge(
    signals_df: DataFrame,
    thresholds_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add `failed_rules` (rule names) and `kept` (true if all rules and the base checks pass).

    `thresholds_df` is a stored result of `compute_thresholds`. Groups missing from it fail no rules.
    """
    lookup_col = temp_column_name()
    row_bytes = F.octet_length(F.concat("lang", "source")) + 32 * (1 + len(rules))

    def flag_violation(rule: QualityRule) -> Column:
        count = F.col(rule.count)
        denominator = F.col(rule.per)
        threshold = F.col(lookup_col)[rule.name]
        low = threshold["low"] * denominator - rule.allowance
        high = threshold["high"] * denominator + rule.allowance
        return F.when(holds(~count.between(low, high)), rule.name)

    return (
        look_up(
            signals_df,
            broadcast_if_small(thresholds_df, row_bytes),
            _group_key_columns(),
            lookup_col,
        )
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(flag_violation, rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop(lookup_col)
    )


def _group_key_columns() -> dict[str, Column]:
    return {"lang": coalesce_empty("lang"), "source": coalesce_empty("source")}


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, which are compared by 64-bit hash."""

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(*(tokens[start + offset] for offset in range(REPEAT_WINDOW)))

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(starts, count_newly_covered))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        repeated_count = let(
            let(F.sort_array(ngrams), find_repeated_starts), count_covered_words
        )
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            repeated_count
        )

    return let(
        F.transform(indices(F.size(tokens) - REPEAT_WINDOW + 1), hash_ngram),
        count_from_hashes,
    )
