"""Tests for license scanning."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm import licenses
from tallydock.llm.arrays import expand_ranges
from tallydock.llm.license_templates import TEMPLATES, Template
from tallydock.llm.licenses import scan_licenses
from tallydock.llm.queries import LICENSE_MENTIONS_SQL, license_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_input_tables,
    collect_by_id,
    documents,
    load_sample_texts,
)


def _find_license_matches(spark, texts, **options):
    results = collect_by_id(
        scan_licenses(documents(spark, enumerate(texts)), **options), "licenses"
    )
    return [
        [tuple(match) for match in results[doc_id][0]] for doc_id in range(len(texts))
    ]


def test_license_family_mentions_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    words = "CC by cc-BY all All rights reserved. general Public license é x".split()
    random_texts = [
        " ".join(rng.choices(words, k=rng.randrange(400))) for _ in range(60)
    ]
    split_phrase_texts = ["ends with cc", "by and all rights", "reserved", "cc by"]
    long_text = "filler " * 300_000 + "All_Rights\nRESERVED"
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *split_phrase_texts,
        long_text,
        *load_sample_texts().values(),
    ]
    docs = documents(spark, enumerate(texts)).orderBy("doc_id")
    rows = license_scan(spark, write_input_tables(tmp_path, documents=docs)).collect()
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = connection.sql(LICENSE_MENTIONS_SQL).fetchall()
    assert sorted(row[:6] for row in rows) == sorted(expected)
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0.6 <= row.score <= 1) if row.labels else row.score == 0


def test_every_template_matches_its_own_text(spark):
    actual = _find_license_matches(
        spark, [f"Some code. {template.wording}. More." for template in TEMPLATES]
    )
    for template, matches in zip(TEMPLATES, actual):
        assert [score for label, _, _, score in matches if label == template.label] == [
            1.0
        ]


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    templates = [
        Template("toy", "one two three [alpha beta] four five six [gamma] seven eight")
    ]
    exact, reworded, inserted, missing_phrase, only_phrases = _find_license_matches(
        spark,
        [
            "zero one two three alpha beta four five six gamma seven eight",
            "one 2 three alpha beta four five six gamma seven",
            "one two three alpha beta four and five six gamma seven eight",
            "one two three alpha beta four five six delta seven eight",
            "a a a alpha beta a a a gamma",
        ],
        templates=templates,
    )
    assert exact == [("toy", 4, 10, 1.0)]
    assert reworded[0][:3] == ("toy", 3, 9) and 0.6 < reworded[0][3] < 1
    assert inserted == [("toy", 3, 10, 1.0)]
    assert missing_phrase == only_phrases == []


def test_anchors_in_different_key_phrases_may_be_shifted(spark):
    common_texts = ["licensed under the license, version 0"] * 3
    matches, *_ = _find_license_matches(
        spark, ["Licensed under the Apache License 2.0", *common_texts]
    )
    assert [match[:3] for match in matches] == [("apache-2.0", 3, 7)]


@pytest.mark.parametrize("slack", [0, 1, 2])
def test_anchor_index_matches_exhaustive_search(slack):
    class ExhaustiveIndex(licenses._AnchorIndex):
        def _candidates(self, words, terms):
            for pattern in self._patterns:
                margin = len(pattern.terms) + slack
                sizes = words.counts + 2 * margin
                doc_indices = np.repeat(np.arange(len(sizes)), sizes)
                yield pattern, doc_indices, expand_ranges(
                    words.bounds[:-1] - margin, sizes
                )

    # Generate synthetic notices by applying random edits to the templates.
    rng, texts = random.Random(slack), []
    for template in TEMPLATES * 8:
        words = template.wording.split()
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words) + 1)
            inserted = rng.choices(["x", *words], k=rng.randrange(4))
            words[position : position + rng.randrange(2)] = inserted
        texts.append(" ".join(words))
    vocabulary = licenses._vocabulary(TEMPLATES)
    for seed in range(3):
        idf = np.random.default_rng(seed).uniform(1, 9, vocabulary.size)
        patterns = [
            licenses._CompiledTemplate.of(template, vocabulary, idf, 0.6)
            for template in TEMPLATES
        ]
        actual, expected = (
            index_cls(vocabulary, patterns, 0.6, slack)
            .scan(pa.array(texts))[1]
            .to_pylist()
            for index_cls in (licenses._AnchorIndex, ExhaustiveIndex)
        )
        assert any(expected) and actual == expected


def test_distinguishes_license_versions(spark):
    notice = "This work is licensed under the GNU General Public License, version {}."
    actual = _find_license_matches(
        spark, [notice.format(2), notice.format(3), notice.format(9)]
    )
    labels = [[label for label, *_ in matches] for matches in actual]
    assert labels == [["gpl-2.0", "gpl"], ["gpl-3.0", "gpl"], ["gpl"]]


def test_rejects_key_phrase_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(
            documents(spark, [(1, "x")]), [Template("bad", "some [...] words")]
        )
