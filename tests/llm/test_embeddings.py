"""Tests for near-duplicate vector detection."""

import math

import numpy as np
import pytest

from tallydock.llm.embeddings import find_cells, find_near_duplicate_vectors
from tallydock.llm.queries import near_duplicate_embeddings
from tallydock.session import configured
from tallydock.sources.literals import create_literal_df
from tests.llm.brute_force import find_connected_components
from tests.llm.corpora import collect_by_id, load_sample_rows, with_conflicting_columns
from tests.support import LARGE_TABLE_CONF, data_dir

_SCHEMA = "vec_id long, embedding array<double>, label int"
_RESULT_COLUMNS = "n_links", "component_id", "kept"


def _brute_force_deduplicate(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.98) & (
        labels == labels[:, None]
    )
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return {
        vec_id: (degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(1))
    }


def test_sample_near_duplicates_match_brute_force(spark):
    rows = [tuple(row.values()) for row in load_sample_rows("embeddings", "sf0.1")]
    assert collect_by_id(
        near_duplicate_embeddings(spark, data_dir("sf0.1")), *_RESULT_COLUMNS
    ) == _brute_force_deduplicate(rows)


@pytest.mark.parametrize(("width", "settings"), [(3, {}), (4, LARGE_TABLE_CONF)])
def test_edges_across_cells_and_tiles_are_counted_once(spark, width, settings):
    rng = np.random.default_rng(width)
    cluster = np.ones(width) + rng.normal(0, 0.15, (300, width))
    random_vectors = rng.normal(size=(900, width))
    vectors = np.concatenate(
        [random_vectors, cluster, [cluster[0]] * 80, 2 * cluster[:40]]
    )
    ids = rng.permutation(len(vectors))
    labels = rng.choice(3, len(vectors), p=[0.7, 0.29, 0.01])
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    with configured(spark, settings):
        result_df = find_near_duplicate_vectors(
            create_literal_df(spark, rows, _SCHEMA), cell_rows=25
        )
    assert collect_by_id(result_df, *_RESULT_COLUMNS) == _brute_force_deduplicate(rows)


def test_only_vectors_near_cell_boundaries_are_replicated():
    def to_unit_vectors(*angles):
        return np.column_stack([np.cos(angles), np.sin(angles)])

    cells = find_cells(
        to_unit_vectors(0.0, 0.35, 0.45, 0.55, 1.0),
        to_unit_vectors(0.0, 1.0, 3.0),
        radius=0.2,
    )
    assert cells.to_pylist() == [[0], [0], [0, 1], [1, 0], [1]]


def test_invalid_rows_have_no_near_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 1)]
    matching_rows = [
        (30, [1.0, 1.0], 1),
        (31, [1e300, 1e300], 1),
        (32, [1e-300, 1e-300], 1),
    ]
    ignored_rows = [(None, [1.0, 1.0], 1), (30, [1.0, 1.0], 1), (31, None, 1)]
    vectors = with_conflicting_columns(
        create_literal_df(spark, rows + matching_rows + ignored_rows, _SCHEMA)
    )
    expected = {vec_id: (0, vec_id, True) for vec_id, *_ in rows}
    expected |= {vec_id: (2, 30, vec_id == 30) for vec_id, *_ in matching_rows}
    assert (
        collect_by_id(find_near_duplicate_vectors(vectors), *_RESULT_COLUMNS)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(create_literal_df(spark, [], _SCHEMA)).collect()
        == []
    )
