"""Test that document jobs handle empty tables, null ids, duplicate rows and column name conflicts."""

from collections import Counter

import pytest

from tallydock.llm import queries
from tallydock.sources.literals import create_literal_df
from tests.llm.corpora import write_input_tables, with_conflicting_columns
from tests.support import bag

_PASSAGE = " ".join(f"word{index}" for index in range(30))
_DOCUMENTS = [
    (1, _PASSAGE, "en"),
    (1, _PASSAGE, "en"),
    (2, _PASSAGE, None),
    (None, _PASSAGE, "en"),
    (3, None, None),
    (4, "one text", "en"),
    (4, "and another under the same id", "en"),
]
_ROW_PRESERVING_QUERIES = [
    queries.license_scan,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.packed_sequences,
    queries.repeated_passages,
    queries.document_languages,
    queries.token_file_round_trip,
]


def _folder(spark, path, rows):
    tables = {
        "documents": (rows, "doc_id long, text string, lang string"),
        "labels": ([(1, 1), (4, 0)][: len(rows)], "doc_id long, quality int"),
        "benchmark": ([(1, _PASSAGE)][: len(rows)], "item_id long, text string"),
    }
    dataframes = (
        with_conflicting_columns(create_literal_df(spark, *table))
        for table in tables.values()
    )
    return write_input_tables(path, **dict(zip(tables, dataframes)))


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("odd"), _DOCUMENTS)


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize(
    "job", [*_ROW_PRESERVING_QUERIES, queries.near_duplicate_documents]
)
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


@pytest.mark.parametrize("job", _ROW_PRESERVING_QUERIES)
def test_returns_one_result_per_input_row(spark, odd_folder, job):
    id_counts = Counter(row.doc_id for row in job(spark, odd_folder).collect())
    assert id_counts == Counter(doc_id for doc_id, *_ in _DOCUMENTS)


def test_near_duplicate_detection_returns_one_row_per_id(spark, odd_folder):
    expected = [(1, 26, 1, True), (2, 26, 1, False), (3, 0, 3, True), (4, 2, 4, True)]
    assert bag(queries.near_duplicate_documents(spark, odd_folder)) == Counter(expected)


def test_duplicate_rows_are_not_treated_as_repeated_passages(spark, odd_folder):
    modified_docs = queries.repeated_passages(spark, odd_folder).filter("n_removed > 0")
    assert bag(modified_docs.select("doc_id", "n_removed")) == Counter([(2, 30)])
