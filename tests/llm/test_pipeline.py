"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tallydock.llm.queries import held_out, read_table
from tallydock.llm.tokens import TOKEN_ID
from tallydock.sources.folders import materialize
from tallydock.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    write_input_tables,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import data_dir

_DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def steps(spark):
    """The rows before the first stage and after each, for the sample with odd rows added."""
    rows = [tuple(row.values()) for row in load_sample_rows("documents")]
    words = " ".join(text for _, text, lang, *_ in rows if lang == "en").split()
    long_text = " ".join(random.Random(7).choices(words, k=150_000))
    edge_cases = enumerate([*EDGE_CASE_TEXTS, long_text], start=5000)
    rows += [(doc_id, text, None, None, None) for doc_id, text in edge_cases]
    rows += [rows[0], (None, " ".join(reversed(words[:40])), "en", None, 1)]
    docs_df = materialize(
        with_conflicting_columns(create_literal_df(spark, rows, _DOCUMENTS_SCHEMA)),
        "test",
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1], data_dir("sf0.01")), "test")
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def _texts_by_id(rows):
    return {row.doc_id: row.text for row in rows if row.doc_id is not None}


def test_language_id_drops_non_alphabetic_and_unknown_language_texts(steps):
    before = _texts_by_id(steps[0])
    after = _texts_by_id(steps[1])
    dropped_ids = before.keys() - after.keys()
    assert {5000, 5001, 5002, 5004, 5007} <= dropped_ids and 5010 in after
    assert sum(doc_id < 5000 for doc_id in dropped_ids) <= 3
    assert after.items() <= before.items()


def test_language_id_trains_on_all_labelled_documents(spark):
    # The rare-language documents are synthetic.
    text = "Это предложение написано по-русски. " * 3
    rows = [(doc_id, text, "ru", None, None) for doc_id in range(5000, 5020)]
    rare_lang_df = create_literal_df(spark, rows, _DOCUMENTS_SCHEMA).filter(held_out())
    docs_df = read_table(spark, data_dir("sf0.001"), "documents").unionByName(
        rare_lang_df
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs_df, data_dir("sf0.001")
    )
    assert filtered_df.filter("lang = 'ru'").count() == rare_lang_df.count() > 0


def test_deduplication_keeps_one_row_per_near_duplicate_cluster(steps):
    clusters = brute_force.find_near_duplicates(_texts_by_id(steps[1]))
    retained_ids = [doc_id for doc_id, (_, _, is_kept) in clusters.items() if is_kept]
    assert Counter(row.doc_id for row in steps[2]) == Counter([None, *retained_ids])
    assert set(steps[2]) < set(steps[1])


def test_removes_repeated_passages_and_leaves_other_rows_unchanged(steps):
    before = {row.doc_id: row for row in steps[2]}
    expected = brute_force.remove_repeated_ngrams(_texts_by_id(steps[2]))
    actual = {
        doc_id: brute_force.spaced_words(text)
        for doc_id, text in _texts_by_id(steps[3]).items()
    }
    assert actual == expected
    changed_rows = [row for row in steps[3] if row != before[row.doc_id]]
    assert changed_rows and len(steps[3]) == len(steps[2])
    for row in changed_rows:
        assert row.n_chars == len(row.text)
        assert expected[row.doc_id] != brute_force.spaced_words(before[row.doc_id].text)


def test_drops_contaminated_documents_and_preserves_extra_columns(steps):
    benchmark_items = [
        (row["item_id"], row["text"]) for row in load_sample_rows("benchmark")
    ]
    overlaps = brute_force.contamination(
        {row.doc_id: row.text for row in steps[3]}, benchmark_items
    )
    contaminated_ids = {
        doc_id
        for doc_id, (size, matches, _) in overlaps.items()
        if matches and 20 * len(matches) >= size
    }
    assert contaminated_ids and set(steps[4]) == {
        row for row in steps[3] if row.doc_id not in contaminated_ids
    }
    assert {row[5:] for row in steps[4]} == {("mine",) * len(CONFLICTING_COLUMN_NAMES)}


def test_packs_all_remaining_documents(steps):
    tokens_by_doc = defaultdict(list)
    for row in sorted(steps[5], key=lambda row: row.piece):
        tokens_by_doc[row.doc_id] += np.frombuffer(row.token_ids, TOKEN_ID).tolist()
    assert tokens_by_doc == {
        row.doc_id: brute_force.token_ids(row.text) for row in steps[4]
    }


def test_empty_input_produces_no_rows(spark, tmp_path):
    benchmark_df = create_literal_df(spark, [], "item_id long, text string")
    input_dir = write_input_tables(
        tmp_path,
        documents=create_literal_df(spark, [], _DOCUMENTS_SCHEMA),
        benchmark=benchmark_df,
    )
    result_df = corpus_pipeline.run(spark, input_dir)
    assert "sequence_id" in result_df.columns and result_df.collect() == []
