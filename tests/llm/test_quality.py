"""Tests for the quality classifier and its neural network."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallydock.llm.network import fit_temperature, fit_network
from tallydock.llm.quality import fit_quality_model
from tallydock.llm.queries import held_out, quality_scores, read_table
from tallydock.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    collect_by_id,
    documents,
    load_sample_rows,
)
from tests.support import bag, data_dir


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    results_by_id = collect_by_id(
        quality_scores(spark, data_dir("sf0.1")).filter("held_out"),
        "score",
        "predicted",
    )
    label_rows = [
        row
        for row in load_sample_rows("labels", "sf0.1")
        if row["doc_id"] in results_by_id
    ]
    y_true = np.array([row["quality"] for row in label_rows])
    scores, y_pred = np.array([results_by_id[row["doc_id"]] for row in label_rows]).T
    assert (y_pred == y_true).mean() >= 0.95
    assert (y_pred[y_true == 0] == 0).mean() >= 0.75
    assert np.mean((scores - y_true) ** 2) < 0.4 * y_true.var()
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)


def test_scores_are_independent_of_held_out_labels_and_extra_columns(spark, tmp_path):
    sample_dir = data_dir("sf0.001")
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_label = F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    input_dir = write_input_tables(
        tmp_path,
        documents=docs_df.select("doc_id", "text").repartition(3),
        labels=labels_df.withColumn("quality", flipped_label),
    )
    assert bag(quality_scores(spark, input_dir)) == bag(
        quality_scores(spark, sample_dir)
    )


def test_edge_case_texts_and_labels_produce_valid_scores(spark):
    good_text = "a calm and varied line of words"
    spam_text = "buy! " * 7
    texts = [
        *EDGE_CASE_TEXTS,
        f"{good_text} " * 50_000,
        f"{good_text} " * 50 + spam_text * 50_000,
        *[good_text, spam_text] * 10,
    ]
    docs_df = documents(spark, enumerate(texts))
    valid_labels = [
        (doc_id, int(text == good_text))
        for doc_id, text in enumerate(texts)
        if text in (good_text, spam_text)
    ]
    invalid_labels = [(0, None), (1, 0), (1, 1), (2, 7), (None, 1), (999, 0)]

    def fit_and_score(label_rows):
        labels_df = create_literal_df(spark, label_rows, "doc_id long, quality int")
        scores_by_id = collect_by_id(
            fit_quality_model(docs_df, labels_df).score(docs_df), "score"
        )
        return [scores_by_id[doc_id][0] for doc_id in range(len(texts))]

    scores = fit_and_score(valid_labels + valid_labels + invalid_labels)
    assert (
        all(0 <= score <= 1 for score in scores) and scores[0] == scores[1] == scores[2]
    )
    assert (
        scores[-2] > 0.7 > scores[-1]
        and scores[len(EDGE_CASE_TEXTS)] > scores[len(EDGE_CASE_TEXTS) + 1]
    )
    assert set(fit_and_score(invalid_labels)) == {0.5}


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    network = fit_network(features[:2000], labels[:2000], hidden=16)
    assert (
        (network.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)
