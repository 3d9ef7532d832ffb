"""Test searches against dense matrix products, focusing on the code paths used for large inputs."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.operators.similarity import similarity_matrix
from shelfrank.search.factors import top_k_inner_products
from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.search.neighbors import nearest_neighbors
from shelfrank.search.strong_pairs import strong_similarities
from shelfrank.search.tiles import TILE_CELLS_SETTING, Vectors, search_all
from shelfrank.session import run_concurrently
from tests import brute_force as bf
from tests import quality
from tests.helpers import assert_same_rows, collect_rows

SINGLE_TILE_CELLS = 4_000_000
SIGNED_MATCH_RULE = MatchRule(3, signed=True, skip_self=True)


def matrix_to_vectors(spark, matrix):
    ids, features = np.nonzero(matrix)
    cells = pa.table({"id": ids, "feature": features, "weight": matrix[ids, features]})
    return Vectors(spark.createDataFrame(cells), len(ids))


def generate_random_vectors(count, densities, seed=0):
    """Generate unit vectors with few distinct values to force ties; ``densities`` are per feature."""
    rng = np.random.default_rng(seed)
    shape = count, len(densities)
    return bf.l2_normalize(
        rng.choice([-2.0, -1, 1, 2], shape) * (rng.random(shape) < densities)
    )


def generate_skewed_vectors():
    """Generate vectors with hot features: a third are identical, a few are dense, and one is zero."""
    vectors = generate_random_vectors(
        900, [0.9, 0.7, 0.3] + [0.2] * 34 + [0.004] * 1400
    )
    vectors[np.random.default_rng(1).random(900) < 0.3, 1:37] = 0
    vectors[::3] = np.eye(vectors.shape[1])[0] - np.eye(vectors.shape[1])[1]
    vectors[[1, 4], :60] = 1
    vectors[7], vectors[10] = 1, 0
    return bf.l2_normalize(vectors)


def check_in_parallel(spark, check, cases):
    """Check the cases concurrently, since small jobs leave most cores idle."""
    run_concurrently(spark, *(partial(check, case) for case in cases))


def brute_force_matches(vectors, rule):
    scores = vectors @ vectors.T
    shared_counts = (vectors != 0) @ (vectors != 0).T.astype(float)
    scores[shared_counts < rule.min_shared] = 0
    if not rule.signed:
        scores[np.round(scores, 9) < rule.min_similarity] = 0
    return [
        (query_id, *match)
        for query_id, row in enumerate(scores)
        for match in bf.nearest(row, query_id, rule.k)
    ]


@pytest.mark.parametrize("cells", [SINGLE_TILE_CELLS, 4000])
def test_neighbors_are_exact_under_skew(spark, tile_cells, cells):
    tile_cells(cells)
    vectors = generate_skewed_vectors()

    def check(rule):
        actual_df = nearest_neighbors(
            matrix_to_vectors(spark, vectors), rule, len(vectors)
        )
        assert_same_rows(actual_df.drop("shared"), brute_force_matches(vectors, rule))

    rules = [
        SIGNED_MATCH_RULE,
        MatchRule(3, 0.75, skip_self=True),
        MatchRule(3, min_shared=3, skip_self=True),
    ]
    check_in_parallel(spark, check, rules)


def test_single_hot_feature_needs_no_second_pass(spark, tile_cells, monkeypatch):
    tile_cells(3000)
    monkeypatch.setattr("shelfrank.search.neighbors.complete_lists", None)
    vectors = generate_random_vectors(1500, [0.7] + [0.002] * 1000)
    actual_df = nearest_neighbors(
        matrix_to_vectors(spark, vectors), SIGNED_MATCH_RULE, len(vectors)
    )
    assert_same_rows(
        actual_df.drop("shared"), brute_force_matches(vectors, SIGNED_MATCH_RULE)
    )


@pytest.mark.parametrize("cells", [SINGLE_TILE_CELLS, 100])
def test_zero_scores_rank_above_negative_scores(spark, tile_cells, cells):
    tile_cells(cells)
    vectors = generate_random_vectors(60, [0.05] * 50)
    rule = MatchRule(57, signed=True, skip_self=True)
    expected = brute_force_matches(vectors, rule)
    assert any(score < 0 for *_, score in expected)
    targets = matrix_to_vectors(spark, vectors)
    assert_same_rows(
        nearest_neighbors(targets, rule, len(vectors)).drop("shared"), expected
    )
    assert_same_rows(
        search_all(targets.as_queries(), targets, rule, len(vectors)).drop("shared"),
        expected,
    )


@pytest.mark.parametrize("cells", [SINGLE_TILE_CELLS, 1000])
def test_negated_vector_gets_neighbors_with_negative_similarity(
    spark, tile_cells, cells
):
    tile_cells(cells)
    vectors = np.abs(generate_random_vectors(700, [1.0, 0.5, 0.1]))
    vectors[5], vectors[6] = -vectors[5], 0
    expected = brute_force_matches(vectors, SIGNED_MATCH_RULE)
    assert [rank for query_id, _, rank, _ in expected if query_id == 5] == [2, 3]
    actual_df = nearest_neighbors(
        matrix_to_vectors(spark, vectors), SIGNED_MATCH_RULE, len(vectors)
    )
    assert_same_rows(actual_df.drop("shared"), expected)


@pytest.mark.parametrize("cells", [SINGLE_TILE_CELLS, 1000])
def test_top_k_inner_products_skips_excluded_targets(spark, tile_cells, cells):
    tile_cells(cells)
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(90, 4))
    targets = rng.normal(size=(700, 4)) * rng.random((700, 1))
    is_excluded = rng.random((90, 700)) < np.linspace(0, 1, 90)[:, None]
    exclusions_df = spark.createDataFrame(
        pa.table(list(np.nonzero(is_excluded)), ["id", "barred_id"])
    )
    query_vectors = (
        matrix_to_vectors(spark, queries).as_queries().barring(exclusions_df)
    )
    expected = [
        (query_id, target_id, rank, row[target_id])
        for query_id, row in enumerate(queries @ targets.T)
        for rank, target_id in enumerate(
            [t for t in np.argsort(-row) if not is_excluded[query_id, t]][:10], 1
        )
    ]
    assert_same_rows(
        top_k_inner_products(query_vectors, matrix_to_vectors(spark, targets), 10).drop(
            "shared"
        ),
        expected,
    )


def test_long_posting_lists_are_multiplied_in_chunks(spark):
    vectors = generate_random_vectors(600, [1.0] + [0.02] * 600)
    cells_df = matrix_to_vectors(spark, vectors).cells
    expected = np.triu(vectors @ vectors.T, 1)
    exact = np.zeros_like(expected)
    estimated = np.zeros_like(expected)
    for matrix, pairs_df in (
        (exact, similarity_matrix(cells_df)),
        (estimated, strong_similarities(cells_df, 0.2)),
    ):
        a, b, scores = (column.to_numpy() for column in pairs_df.toArrow().columns[:3])
        np.add.at(matrix, (a, b), scores)
    assert np.allclose(exact, expected)
    assert np.mean(estimated[expected >= 0.3] > 0) >= 0.9
    assert np.abs(estimated - expected)[estimated > 0].max() <= 0.1


POPULARITY_DISTRIBUTIONS = {
    "twelve bestsellers": [0.4] * 12 + [2 / 600] * 600,
    "zipf": [min(0.7, 1.4 / rank) for rank in range(1, 800)],
}


def generate_rating_vectors(count, densities):
    """Generate uniform random ratings, mean-centered and L2-normalized per user."""
    rng = np.random.default_rng(3)
    is_rated = rng.random((count, len(densities))) < densities
    ratings = rng.integers(1, 6, is_rated.shape) * is_rated
    return bf.l2_normalize(
        (
            ratings
            - ratings.sum(1, keepdims=True) / is_rated.sum(1, keepdims=True).clip(1)
        )
        * is_rated
    )


@pytest.mark.parametrize("cells", [SINGLE_TILE_CELLS, 12_000])
def test_approximate_neighbors_maintain_recall_with_many_popular_books(
    spark, tile_cells, cells
):
    tile_cells(cells)

    def check(densities):
        vectors = generate_rating_vectors(2500, densities)
        rule = MatchRule(10, skip_self=True, proven_share=0.9)
        neighbors = collect_rows(
            nearest_neighbors(matrix_to_vectors(spark, vectors), rule, len(vectors))
        )
        scores = vectors @ vectors.T * (1 - np.eye(len(vectors)))
        assert (
            quality.compute_recall_at_k(
                neighbors, enumerate(scores), range(len(vectors)), 10
            )
            >= 0.9
        )

    check_in_parallel(spark, check, POPULARITY_DISTRIBUTIONS.values())
