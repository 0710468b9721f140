"""Test quality metrics, quantile sketches and adaptive thresholds against exact references."""

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    collect_in_input_order,
    read_prepared_rows,
    generate_text,
)
from tests.support import get_data_dir
from zonecast.llm import jobs, quantile_sketch
from zonecast.llm.quality_rules import RULES, apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(symbol) for symbol in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def reference_keep_flags(docs, min_group_size):
    """Return the keep flag for each document, based on the exact quartiles of its group."""

    def group_keys(doc):
        return (doc["lang"] or "", doc["source"] or ""), (doc["lang"] or "",), ()

    def passes_rule(doc, rule):
        peers = next(
            docs_by_group[g]
            for g in group_keys(doc)
            if len(docs_by_group[g]) >= min_group_size or not g
        )
        values = sorted(peer[rule.count] / peer[rule.per] for peer in peers)
        q1, q3 = (
            values[math.ceil(quantile * len(values)) - 1] for quantile in (0.25, 0.75)
        )
        margin = rule.reach * max(q3 - q1, rule.least_spread)
        lower_bound = (q1 - margin) * doc[rule.per] if rule.two_sided else 0
        upper_bound = (q3 + margin) * doc[rule.per]
        return (
            lower_bound - rule.allowance
            <= doc[rule.count]
            <= upper_bound + rule.allowance
        )

    docs_by_group = defaultdict(list)
    for doc in docs:
        doc.update(zip(METRIC_COLUMNS, reference_metrics(doc["text"])))
        doc["n_capitals"] = sum(map(str.isupper, doc["text"]))
        doc["n_lines"] = sum(
            bool(line.split()) for line in doc["text"].encode().split(b"\n")
        )
        for group in () if doc["base_failed"] else group_keys(doc):
            docs_by_group[group].append(doc)
    return {
        d["doc_id"]: (not d["base_failed"] and all(passes_rule(d, r) for r in RULES),)
        for d in docs
    }


def test_keep_flags_match_exact_quartile_reference(spark):
    docs_df = jobs.read_table(spark, get_data_dir("sf0.01"))
    result = apply_quality_rules(docs_df, least_group=20, keep_text=False).collect()
    assert index_by_doc_id(result, "kept") == reference_keep_flags(
        docs_df.toArrow().to_pylist(), 20
    )
    assert any(row.failed_rules and not row.base_failed for row in result)


def test_metrics_match_reference_for_edge_cases(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000) + " " + generate_text(1, 500)]
    texts += ["a b c d e " * 2, "x\n\nx\n \n \nx\r\n"]
    texts += ["".join(rng.choices(["a ", "b\n", "#", "😀 "], k=n)) for n in range(120)]
    rows = [
        (n // 2 or None, text, *rng.choices([None, "x"], k=2))
        for n, text in enumerate(texts)
    ]
    result = collect_in_input_order(
        apply_quality_rules(documents(spark, rows + rows[-3:]))
    )
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in result] == [
        reference_metrics(text) for text in texts + texts[-3:]
    ]
    assert all(
        row["kept"] == (not row["base_failed"] and not row["failed_rules"])
        for row in result
    )


def test_thresholds_are_per_group_with_fallback_for_small_groups(spark):
    def make_markup_text(seed):
        return generate_text(seed, 80).replace(" ", "* ")

    rows = [(n, generate_text(n, 80), "en", "news") for n in range(200)]
    rows += [(n, make_markup_text(n), "en", "code") for n in range(200, 230)]
    rows += [
        (300, make_markup_text(0), "en", "news"),
        (301, make_markup_text(0), "en", "rare"),
    ]
    rows += [
        (302, make_markup_text(0), None, None),
        (303, generate_text(0, 80), None, None),
    ]
    result = collect_in_input_order(
        apply_quality_rules(documents(spark, rows), least_group=20)
    )
    rejected = {row["doc_id"]: row["failed_rules"] for row in result if not row["kept"]}
    assert rejected == dict.fromkeys([300, 301, 302], ["symbols"])


def test_merged_sketches_approximate_global_quantiles(spark):
    rng = random.Random(2)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    rows = [("all", n % 7, value) for n, value in enumerate(values)]
    df = spark.createDataFrame(rows, ["g", "part", "v"])
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, F.col("v"), ["g", "part"]), ["g"]
    )
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    result = quantile_sketch.estimate_quantiles(merged_df, ["g"], quantiles).first()
    assert result["count"] == 2000
    for name, quantile in quantiles.items():
        expected = sorted(values)[math.ceil(quantile * 2000) - 1]
        assert result[name] == pytest.approx(
            expected, rel=quantile_sketch.RELATIVE_ACCURACY
        )


def test_job_matches_reference_metrics_and_quality_labels(job_rows, prepared):
    result = index_by_doc_id(job_rows("rule_verdicts"), *METRIC_COLUMNS, "kept")
    assert {doc_id: row[:-1] for doc_id, row in result.items()} == {
        doc_id: reference_metrics(text) for doc_id, text in read_prepared_rows(prepared)
    }
    labels = pq.read_table(f"{prepared}/labels.parquet").to_pylist()
    labelled_rows = [(result[row["doc_id"]], row["quality"]) for row in labels]
    label_matches = [
        kept == bool(quality)
        for (*_, base_failed, kept), quality in labelled_rows
        if not base_failed
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)
