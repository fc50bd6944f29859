"""Tests that forest search has high recall against brute force and no false positives."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tableshift.llm.embeddings import find_near_duplicate_vectors
from tableshift.llm.forest import Forest
from tableshift.sources.scan import create_literal_df
from tests.llm.corpus import add_conflicting_columns, compute_connected_components
from tests.support import to_multiset

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random vector with exactly the given cosine similarity to each input vector."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit.shape)
    orthogonal -= unit * (orthogonal * unit).sum(axis=1, keepdims=True)
    return (
        cosine * unit
        + np.sqrt(1 - cosine**2)
        * orthogonal
        / np.linalg.norm(orthogonal, axis=1)[:, None]
    )


def compute_actual_and_expected_duplicates(
    spark, vectors: np.ndarray, *args, **kwargs
) -> tuple[np.ndarray, ...]:
    vectors_df = create_literal_df(
        spark, [(i, v.tolist(), 0) for i, v in enumerate(vectors)], EMBEDDING_SCHEMA
    )
    actual = np.array(
        sorted(find_near_duplicate_vectors(vectors_df, *args, **kwargs).collect())
    )
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit @ unit.T >= 0.93
    expected_components = compute_connected_components(
        range(len(unit)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return (
        actual[:, 1],
        actual[:, 2],
        adjacency.sum(axis=1) - 1,
        np.array(list(expected_components.values())),
    )


@pytest.mark.parametrize(
    "offset, forest",
    [
        (0, Forest()),
        (0, Forest(leaf_size=48, branch_size=400)),
        (1, Forest(leaf_size=48)),
        (1, Forest(leaf_size=48, branch_size=48)),
        (1, Forest(leaf_size=48, branch_size=400)),
    ],
)
def test_finds_pairs_just_above_threshold_and_none_below(spark, offset, forest):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(1500, 64)) + offset
    vectors = np.vstack(
        [
            base,
            random_vectors_at_cosine(base[:700], 0.9301, rng),
            random_vectors_at_cosine(base[700:], 0.9299, rng),
        ]
    )
    degrees, components, expected_degrees, expected_components = (
        compute_actual_and_expected_duplicates(spark, vectors, forest)
    )
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() > 0.97 * expected_degrees.sum()
    assert (components == expected_components).mean() > 0.99


@pytest.mark.parametrize("forest", [Forest(), Forest(branch_size=192)])
def test_large_cluster_of_near_and_exact_duplicates_is_counted_in_tiles(spark, forest):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(800, 64))
    duplicates = np.repeat(base[:1], 200, axis=0)
    vectors = np.vstack(
        [
            base,
            duplicates,
            random_vectors_at_cosine(duplicates, 0.995, rng),
            random_vectors_at_cosine(duplicates, 0.99, rng),
        ]
    )
    degrees, components, expected_degrees, expected_components = (
        compute_actual_and_expected_duplicates(spark, vectors, forest, block_rows=256)
    )
    assert (degrees == expected_degrees).all() and (
        components == expected_components
    ).all()


def test_edge_found_only_by_later_branches_connects_and_counts_once(spark):
    class StubForest(Forest):
        """Forest with eight branches that each hold every point; those that sort first have no leaves."""

        def upper_trees(self, size):
            return lit(8)

        def leaves(self, unit, branch):
            return [np.arange(len(unit))] if branch > 0 else []

    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 64)) + 1
    vectors = np.vstack(
        [
            base,
            base[:5],
            random_vectors_at_cosine(base, 0.95, rng),
            random_vectors_at_cosine(base, 0.95, rng),
        ]
    )
    degrees, components, expected_degrees, expected_components = (
        compute_actual_and_expected_duplicates(
            spark, vectors, StubForest(), block_rows=64
        )
    )
    assert (degrees == expected_degrees).all() and (
        components == expected_components
    ).all()


def test_invalid_vectors_are_isolated_and_components_are_transitive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0], 1),
    ]
    singletons = [(row[0], 0, row[0], True) for row in rows] + [(None, 0, None, True)]
    rows += [
        (3, [1e300, 0.0], 1),
        (1, [1e-300, 3e-301], 1),
        (2, [1.0, 0.7], 1),
        (2, [1.0, 0.7], 1),
    ]
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(
            create_literal_df(spark, [*rows, (None, [1.0, 0.0], 1)], EMBEDDING_SCHEMA)
        )
    )
    assert to_multiset(result_df) == to_multiset(
        [*singletons, (3, 1, 1, False), (1, 3, 1, True), *[(2, 2, 1, False)] * 2]
    )


def test_distinct_vectors_with_same_key_keep_their_own_edges(spark):
    rows = [(5, [1.0, 0.0], 1), (5, [0.0, 1.0], 1), (5, [-1.0, 0.0], 1)]
    rows += [(1, [1.0, 0.1], 1), (7, [0.1, 1.0], 1), (8, [-0.1, 1.0], 1)]
    result_df = find_near_duplicate_vectors(
        create_literal_df(spark, rows, EMBEDDING_SCHEMA)
    ).drop("kept")
    assert to_multiset(result_df) == to_multiset(
        [(5, 1, 1), (5, 2, 1), (5, 0, 5), (1, 1, 1), (7, 2, 1), (8, 2, 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        create_literal_df(spark, [], EMBEDDING_SCHEMA), label=None
    ).isEmpty()
