"""Tests for language identification."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallydock.llm import kneser_ney
from tallydock.llm.kneser_ney import CharacterModel, iter_ngram_blocks
from tallydock.llm.language import fit_language_model
from tallydock.llm.queries import document_languages, held_out, read_table
from tallydock.sources.literals import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    collect_by_id,
    documents,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import bag, data_dir


def _decode_ngram(gram):
    return int(gram).to_bytes(8).decode("utf-16-be")


def _kneser_ney_probability(counts, gram):
    """Compute the interpolated Kneser-Ney probability from its recursive definition."""
    if not gram:
        return 2**-16
    lower_order_prob = _kneser_ney_probability(
        Counter(ngram[1:] for ngram in counts), gram[1:]
    )
    context_counts = [
        count for ngram, count in counts.items() if ngram[:-1] == gram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = min(0.9, max(0.1, n1 / (n1 + 2 * n2)))
    discounted_count = max(counts[gram] - discount, 0)
    return (
        (discounted_count + discount * len(context_counts) * lower_order_prob)
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_ngrams_respect_text_boundaries_across_blocks(monkeypatch):
    monkeypatch.setattr(kneser_ney, "_GRAMS_AT_ONCE", 3)
    texts = [None, "Ab, 1É", "?!", " c\x00"]
    actual = [[], [], [], []]
    for ngrams, offsets in iter_ngram_blocks(pa.array(texts)):
        for index, text_ngrams in enumerate(actual):
            text_ngrams += map(
                _decode_ngram, ngrams[offsets[index] : offsets[index + 1]]
            )
    assert actual == [
        [],
        ["\0\0 a", "\0 ab", " ab ", "ab é", "b é "],
        [],
        ["\0\0 c", "\0 c "],
    ]


def test_model_probabilities_match_reference_and_sum_to_one():
    ngrams, offsets = next(
        iter_ngram_blocks(pa.array(["the theme then thee", "she thinks"]))
    )
    training_ngrams = ngrams[: offsets[1]]
    model = CharacterModel(*np.unique(training_ngrams, return_counts=True))
    counts = Counter(map(_decode_ngram, training_ngrams))
    expected = [
        -math.log2(_kneser_ney_probability(counts, _decode_ngram(ngram)))
        for ngram in ngrams
    ]
    assert model.bits(ngrams) == pytest.approx(expected, rel=1e-5)
    for ngram in ngrams[::5]:
        continuations = ngram >> np.uint64(16) << np.uint64(16) | np.arange(
            1 << 16, dtype=np.uint64
        )
        assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1, abs=1e-5)


def test_held_out_documents_are_classified_correctly_and_accepted(spark):
    predictions = document_languages(spark, data_dir("sf0.1")).filter("held_out")
    actual = collect_by_id(predictions, "lang_pred", "score", "rejected")
    labels = {
        row["doc_id"]: row["lang"] for row in load_sample_rows("documents", "sf0.1")
    }
    assert (
        np.mean(
            [language == labels[doc_id] for doc_id, (language, _, _) in actual.items()]
        )
        >= 0.97
    )
    assert np.mean([rejected for _, _, rejected in actual.values()]) <= 0.005
    assert all(0 <= score <= 1 for _, score, _ in actual.values())


def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, tmp_path
):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    masked_docs = docs.withColumn(
        "lang", F.when(held_out(), "xx").otherwise(F.col("lang"))
    )
    folder = write_input_tables(tmp_path, documents=masked_docs.repartition(3))
    expected = bag(document_languages(spark, data_dir("sf0.001")))
    assert bag(document_languages(spark, folder)) == expected


def test_size_limited_model_rejects_unknown_languages_and_non_alphabetic_texts(spark):
    rows = load_sample_rows("documents")
    english, german = (
        " ".join(row["text"] for row in rows if row["lang"] == lang)
        for lang in ("en", "de")
    )
    # Synthetic sentences in languages that are absent from the training data.
    unknown_language_texts = [
        "Это предложение написано по-русски. " * 3,
        "Hyvää päivää, kuinka voitte? " * 9,
    ]
    texts = [
        None,
        "",
        "12 + 3 🙂",
        "́",
        *unknown_language_texts,
        german[:3000] + english * 3,
        german[:3000],
    ]
    model = fit_language_model(
        read_table(spark, data_dir("sf0.01"), "documents"), max_grams=12_000
    )
    assert (
        sum(char_model._levels[-1].grams.size for char_model in model.models) <= 12_000
    )
    predictions = model.identify(documents(spark, enumerate(texts)))
    actual = collect_by_id(predictions, "lang_pred", "rejected", "score")
    assert [actual[doc_id] for doc_id in range(4)] == [("und", True, 0.0)] * 4
    assert all(
        actual[doc_id][0] in model.languages and actual[doc_id][1] for doc_id in (4, 5)
    )
    assert [actual[doc_id][:2] for doc_id in (6, 7)] == [("en", False), ("de", False)]


def test_low_memory_limit_does_not_change_results(spark):
    rng = random.Random(5)
    rows = [
        (row["text"], row["lang"]) for row in load_sample_rows("documents", "sf0.001")
    ]
    # Synthetic data: one language with a large alphabet, and many with a single text each.
    alphabet = [chr(code_point) for code_point in range(0x7F00, 0x8100)]
    rows += [("".join(rng.choices(alphabet, k=80)), "wide") for _ in range(40)]
    rows += [
        ("".join(rng.choices("αβγδε ", k=60)), f"rare{index}") for index in range(30)
    ]
    rows += [rows[0], *((text, None) for text in EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(
        create_literal_df(spark, rows, "text string, lang string")
    )
    default_model = fit_language_model(docs)
    limited_model = fit_language_model(docs, max_grams=10)
    assert (
        limited_model.languages == default_model.languages and not limited_model.models
    )
    assert (limited_model.usual.tolist(), limited_model.tolerance) == (
        default_model.usual.tolist(),
        default_model.tolerance,
    )
    for input_df in (docs.repartition(3), docs.filter("text IS NULL"), docs.limit(0)):
        actual = limited_model.identify(input_df)
        expected = default_model.identify(input_df)
        assert actual.dtypes == expected.dtypes and bag(actual) == bag(expected)


def test_calibrated_tolerance_rejects_unknown_language_with_same_script(spark):
    docs = read_table(spark, data_dir("sf0.1"), "documents")
    model = fit_language_model(docs.filter("lang != 'es'"))
    assert model.tolerance < 2
    spanish_docs = docs.filter("lang = 'es'")
    assert model.remove_rejected(spanish_docs).count() <= 0.03 * spanish_docs.count()


def test_calibration_requires_enough_distinct_texts(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents")
    duplicated_docs = docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(60)))
    )
    assert fit_language_model(duplicated_docs).tolerance == 2


@pytest.mark.parametrize(
    ("labelled", "language"),
    [
        ([("abc", None), (None, "a"), ("12", "b")], "und"),
        ([("abc", "z"), ("abc", "y")], "y"),
    ],
)
def test_handles_no_trained_languages_and_tied_scores(spark, labelled, language):
    model = fit_language_model(
        create_literal_df(spark, labelled, "text string, lang string")
    )
    actual = collect_by_id(
        model.identify(documents(spark, [(1, "abc")])), "lang_pred", "rejected"
    )
    assert actual == {1: (language, False)}
