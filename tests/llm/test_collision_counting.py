import math

import numpy as np
import pytest

from adtally.llm.collision_counting import SearchPlan, find_near_duplicate_vectors
from tests.llm.corpora import find_connected_components, with_conflicting_columns


def embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("block_vectors", [8192, 150])
def test_near_duplicates_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(200, 32))
    dense_cluster = centroids[0] + 0.1 * rng.normal(size=(300, 32))
    borderline = centroids[rng.integers(1, 20, 200)] + 0.33 * rng.normal(size=(200, 32))
    duplicates = np.repeat(borderline[:3], 30, axis=0)
    vectors = rng.permutation(
        np.vstack(
            [centroids, dense_cluster, borderline, duplicates, 3 * centroids[50:55]]
        )
    )
    adjacency = units(vectors) @ units(vectors).T >= 0.9
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings_df, recall=0.999999, block_vectors=block_vectors
    )
    assert sorted(result_df.collect()) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = units(rng.normal(size=(1000, 64)))
    noise = rng.normal(size=(1000, 64))
    orthogonal = units(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    cosines = np.repeat([0.900001, 0.899999], 500)[:, None]
    vectors = np.vstack(
        [base_vectors, cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal]
    )
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    duplicates = (
        find_near_duplicate_vectors(embeddings_df, recall=0.95, block_vectors=500)
        .filter("NOT kept")
        .collect()
    )
    assert all(row.vec_id - 1000 == row.component_id < 500 for row in duplicates)
    assert len(duplicates) >= 0.94 * 500


def test_cost_per_vector_grows_sublinearly_with_corpus_size():
    small_plan, large_plan = (
        SearchPlan.calibrate(0.9, 0.999, 64, num_cells, 0)
        for num_cells in (2**4, 2**14)
    )
    assert large_plan.deals < 10 * small_plan.deals


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 10),
        (None, [1.0, 1.0]),
        (5, [1.0, 1.0, 0.0]),
    ]
    rows += [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, None),
        (2, [1e300, 1e300]),
        (3, [1e-300] * 2),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings(spark, rows))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (5, *range(10, 22))]
    assert sorted(result_df.collect()) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
