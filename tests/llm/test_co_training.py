"""Tests for the co-trained quality classifier, evaluated on documents with held-out labels."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    collect_in_input_order,
    generate_text,
)
from tests.support import get_data_dir
from zonecast.llm import jobs
from zonecast.llm.co_training import CoTrainingConfig, co_train
from zonecast.llm.quality_views import CONTENT_SIZE, extract_features


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_corrupted_text(seed):
    """Generate deliberately corrupted synthetic text."""
    return generate_text(seed, 80).upper().replace(" ", "!! ")


def reference_scores(features, labels, config):
    """Compute co-training scores locally with NumPy. A NaN label marks an unlabelled document."""
    is_labelled = ~np.isnan(labels)
    targets = labels[is_labelled]
    n_positive = labels[is_labelled].sum()
    smoothed_targets = np.where(
        targets,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(targets) - n_positive + 2),
    )

    def add_intercept(values):
        return np.column_stack([values, np.ones(len(values))])

    def sigmoid(log_odds):
        return 1 / (1 + np.exp(-log_odds))

    def fit_logistic(design, y, quadratic_term=0, linear_term=0):
        weights = np.zeros(design.shape[1])
        penalty = 0.03 * np.eye(design.shape[1]) + quadratic_term
        for _ in range(60):
            p = sigmoid(design @ weights)
            gradient = design.T @ (p - y) + penalty @ weights - linear_term
            weights -= (
                np.linalg.solve(design.T * (p - p * p) @ design + penalty, gradient) / 2
            )
        return weights

    def train_view(design, pseudo_labels):
        pseudo_scale = min(
            1, config.pseudo_weight * len(targets) / max(len(pseudo_labels), 1)
        )
        curvature = sum(
            np.outer(x, x) * np.tanh(m / 2) / (2 * m) for x, m, _ in pseudo_labels
        )
        pseudo_terms = pseudo_scale * curvature, pseudo_scale * sum(
            x * sign / 2 for x, _, sign in pseudo_labels
        )
        labelled = design[is_labelled]
        folds = np.arange(len(targets)) % 3
        fold_weights = [
            fit_logistic(labelled[folds != fold], targets[folds != fold], *pseudo_terms)
            for fold in range(3)
        ]
        held_out = add_intercept(
            [x @ fold_weights[fold] for x, fold in zip(labelled, folds)]
        )
        margins = design @ fit_logistic(labelled, targets, *pseudo_terms)
        calibration = fit_logistic(held_out, smoothed_targets)
        return margins, add_intercept(margins) @ calibration, held_out @ calibration

    def retrain_view(design, student, teacher):
        confident_rows = np.flatnonzero(
            ~is_labelled & (sigmoid(abs(teacher[1])) >= config.confidence)
        )
        return train_view(
            design,
            [
                (design[n], student[0][n], np.sign(teacher[1][n]))
                for n in confident_rows
            ],
        )

    designs = add_intercept(features[:, :CONTENT_SIZE]), add_intercept(
        features[:, CONTENT_SIZE:]
    )
    view_fits = [train_view(design, []) for design in designs]
    for _ in range(config.rounds):
        view_fits = list(map(retrain_view, designs, view_fits, view_fits[::-1]))
    _, log_odds, held_out = (
        add_intercept(np.column_stack(view_outputs)) for view_outputs in zip(*view_fits)
    )
    return sigmoid(log_odds @ fit_logistic(held_out, smoothed_targets)), sigmoid(
        log_odds[:, 0]
    )


def test_scores_match_reference_implementation(spark):
    data_dir = get_data_dir("sf0.01")
    config = CoTrainingConfig(rounds=2)
    docs = jobs.read_table(spark, data_dir)
    labels = jobs.read_table(spark, data_dir, "labels")
    scored_df = (
        co_train(docs.repartition(5), labels, config)
        .score(docs)
        .join(labels, "doc_id", "left")
    )
    table = scored_df.orderBy(F.xxhash64("doc_id", "text")).toArrow()
    features = extract_features(
        *(table[n].combine_chunks() for n in ("text", "source", "lang", "n_chars"))
    )
    expected = reference_scores(features, table["quality"].to_numpy(), config)
    actual = [table["quality_score"], table["content_score"]]
    np.testing.assert_allclose(actual, expected, atol=0.01)


def test_held_out_accuracy(spark):
    data_dir = get_data_dir("sf0.01")
    docs = jobs.read_table(spark, data_dir)
    labels = jobs.read_table(spark, data_dir, "labels")
    classifier = co_train(docs, labels.filter("doc_id % 2 = 0"))
    held_out = (
        classifier.score(docs).join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    )
    assert sum(row.kept == bool(row.quality) for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum((row.quality_score - row.quality) ** 2 for row in held_out) < 0.03 * len(
        held_out
    )
    assert len(classifier.exchanged) == 3 and all(
        min(pair) > 0 for pair in classifier.exchanged
    )


def test_content_view_learns_unlabelled_defect_from_metadata_pseudo_labels(spark):
    def make_digit_noise_text(seed):
        words = enumerate(generate_text(seed, 80).split(" "))
        return " ".join(word if n % 2 else f"{n}{word[2:]}7" for n, word in words)

    def add_title(text):
        return f"A title\n{text}"

    # All three page types share a size and layout, so the metadata view can only use `source`
    # to identify content-farm pages.
    rows = [(n, add_title(generate_text(n, 80)), "en", "library") for n in range(300)]
    rows += [
        (n, add_title(generate_text(n, 80).upper()), "en", "farm")
        for n in range(300, 400)
    ]
    rows += [
        (n, add_title(make_digit_noise_text(n)), "en", "farm") for n in range(400, 600)
    ]
    labels = create_labels_df(spark, [(n, int(n < 300)) for n in range(200, 400)])
    docs = documents(spark, rows)
    unseen_docs = documents(
        spark,
        [
            (n, add_title(make_digit_noise_text(n)), "en", "library")
            for n in range(900, 920)
        ],
    )

    def mean_content_score(rounds):
        scored_rows = collect_in_input_order(
            co_train(docs, labels, CoTrainingConfig(rounds, confidence=0.9)).score(
                unseen_docs
            )
        )
        return sum(row["content_score"] for row in scored_rows) / len(scored_rows)

    assert mean_content_score(rounds=2) < 0.2 < mean_content_score(rounds=0)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, generate_text(n, 80) if n % 4 else make_corrupted_text(n))
        for n in range(120)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(80)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    edge_case_rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS] + [
        rows[5],
        (500, generate_text(1, 60_000)),
    ]
    docs = documents(spark, rows + edge_case_rows)
    config = CoTrainingConfig(rounds=1, max_labelled=60)
    actual = collect_in_input_order(
        co_train(docs, create_labels_df(spark, labels), config).score(docs)
    )
    assert [row["kept"] for row in actual[:120]] == [n % 4 > 0 for n in range(120)]
    assert [row["quality_score"] for row in actual[120:123]] == [0, 0, 0]
    assert actual[-2]["quality_score"] == pytest.approx(actual[5]["quality_score"])
    assert all(0 <= row["quality_score"] <= 1 for row in actual)


@pytest.mark.parametrize(
    ("labels", "kept"), [([], True), ([(0, 1), (1, 1)], True), ([(0, 0)], False)]
)
def test_falls_back_to_prior_with_too_few_labels(spark, labels, kept):
    docs = documents(spark, [(n, generate_text(n, 40)) for n in range(6)])
    classifier = co_train(
        docs, create_labels_df(spark, labels), CoTrainingConfig(rounds=1)
    )
    assert [row["kept"] for row in collect_in_input_order(classifier.score(docs))] == [
        kept
    ] * 6


def test_quality_scores_job_agrees_with_labels(job_rows, prepared):
    predictions = index_by_doc_id(job_rows("quality_scores"), "kept")
    labels = pq.read_table(f"{prepared}/labels.parquet").to_pylist()
    assert sum(
        predictions[row["doc_id"]] == (row["quality"],) for row in labels
    ) >= 0.97 * len(labels)
