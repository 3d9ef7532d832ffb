"""Tests that posting-list joins return exact results with less work than comparing all overlapping pairs."""

import numpy as np
import pytest
from pyspark.sql import GroupedData
from shelfrank.search import projections, terms
from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.search.neighbors import nearest_neighbors
from shelfrank.search.postings import Postings
from shelfrank.search.strong_pairs import strong_similarities
from shelfrank.search.tiles import TILE_CELLS_SETTING, run_grid
from shelfrank.session import with_settings
from tests import brute_force as bf
from tests.helpers import assert_same_rows
from tests.test_search import (
    POPULARITY_DISTRIBUTIONS,
    SIGNED_MATCH_RULE,
    matrix_to_vectors,
    brute_force_matches,
    check_in_parallel,
    generate_random_vectors,
    generate_rating_vectors,
)
from tests.work import counted_products, measure_shuffle_write_bytes


def catalog(num_books, vocab_size=2500):
    """Generate TF-IDF vectors of about ten terms each, with term frequencies following Zipf's law."""
    rng = np.random.default_rng(num_books)
    term_probs = (1.7 / np.arange(1, vocab_size + 1)).clip(max=0.08)
    return bf.l2_normalize(
        (rng.random((num_books, vocab_size)) < term_probs) * (1 - np.log(term_probs))
    )


def profiles(book_vectors, num_users):
    rng = np.random.default_rng(num_users)
    return bf.l2_normalize(
        np.array(
            [
                book_vectors[rng.choice(len(book_vectors), rng.geometric(0.12))].sum(0)
                for _ in range(num_users)
            ]
        )
    )


def count_unpruned_products(queries, targets):
    """Count the multiplications a search would perform without pruning."""
    return (queries != 0).sum(0) @ (targets != 0).sum(0)


def brute_force_top_k(queries, targets, k, skip_self=False):
    for start in range(0, len(queries), 500):
        for query_id, row in enumerate(queries[start : start + 500] @ targets.T, start):
            keys = np.round(row, 9) * (
                np.arange(len(row)) != query_id if skip_self else 1
            )
            candidates = np.flatnonzero(
                (keys >= np.partition(keys, -k)[-k]) & (keys > 0)
            )
            top_ids = candidates[np.argsort(-keys[candidates], kind="stable")[:k]]
            yield from (
                (query_id, target, rank, row[target])
                for rank, target in enumerate(top_ids, 1)
            )


def test_postings_contain_each_cell_once(spark):
    targets = matrix_to_vectors(spark, catalog(500))
    assert_same_rows(
        Postings.build(targets.cells).cells.select(
            "match_id", "feature", "their_weight"
        ),
        targets.cells,
    )


def test_profile_join_uses_fewer_products_and_shuffle_bytes_than_grid(
    spark, tmp_path, monkeypatch
):
    """The grid's cost covers only populating its tiles, and automatic broadcast joins are disabled."""
    spark = with_settings(
        spark,
        {TILE_CELLS_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    monkeypatch.setattr(GroupedData, "applyInArrow", lambda grouped, *_: grouped._df)
    rule, cost_ratios = MatchRule(20), []
    for num_books in (3000, 9000):
        book_vectors, results = catalog(num_books), []
        user_profiles = profiles(book_vectors, 400)
        queries, targets = matrix_to_vectors(
            spark, user_profiles
        ).as_queries(), matrix_to_vectors(spark, book_vectors)
        with counted_products() as products:
            terms.best_matches(queries, targets, rule)
        join_bytes = measure_shuffle_write_bytes(
            spark,
            tmp_path,
            lambda: results.append(terms.best_matches(queries, targets, rule)),
        )
        grid_bytes = measure_shuffle_write_bytes(
            spark, tmp_path, run_grid(queries, targets, None).first
        )
        assert_same_rows(
            results[0].drop("shared"),
            brute_force_top_k(user_profiles, book_vectors, rule.k),
        )
        assert products["bounds"]
        cost_ratios.append(
            (
                products.total() / count_unpruned_products(user_profiles, book_vectors),
                join_bytes / grid_bytes,
            )
        )
    assert all(large < small < 1 for small, large in zip(*cost_ratios))


@pytest.mark.parametrize("by_join", [True, False])
def test_top_k_is_exact_with_duplicates_ties_and_salting(
    spark, tile_cells, monkeypatch, by_join
):
    tile_cells(2500)
    monkeypatch.setattr(terms, "_is_join_cheaper", lambda *_: by_join)
    monkeypatch.setattr(terms, "_TASK_POSTINGS", 1500)
    monkeypatch.setattr(terms, "tasks_for", lambda *_: 5)
    monkeypatch.setattr(terms, "_FIRST_SLICE_POSTINGS", 16)
    monkeypatch.setattr("shelfrank.search.postings._PIECE_POSTINGS", 20)
    vectors = np.abs(generate_random_vectors(900, [0.9, 0.5] + [0.02] * 150))
    vectors[::3], vectors[7] = vectors[3], len(vectors[7]) ** -0.5
    targets = matrix_to_vectors(spark, vectors)

    def check(rule):
        matches_df = terms.best_matches(targets.as_queries(), targets, rule)
        assert_same_rows(matches_df.drop("shared"), brute_force_matches(vectors, rule))

    check_in_parallel(
        spark, check, [MatchRule(3, skip_self=True), MatchRule(30, 0.7, skip_self=True)]
    )


def test_lsh_finds_candidates_with_high_cosine_similarity(spark):
    vectors = generate_rating_vectors(3000, POPULARITY_DISTRIBUTIONS["zipf"][:12])
    cells_df = matrix_to_vectors(spark, vectors).cells
    scores = vectors @ vectors.T * (1 - np.eye(len(vectors)))
    query_ids, candidate_ids = (
        column.to_numpy()
        for column in projections.find_lsh_candidates(cells_df, cells_df, 4).toArrow()
    )
    best_scores = np.zeros(len(vectors))
    np.maximum.at(best_scores, query_ids, scores[query_ids, candidate_ids])
    assert (
        len(query_ids) <= 32 * len(vectors)
        and best_scores.sum() > 0.95 * scores.max(1).sum()
    )


@pytest.mark.parametrize("count", [2000, 6000])
def test_neighbors_on_zipf_ratings_are_exact_with_few_products(
    spark, tile_cells, count
):
    tile_cells(count * 15 // 2)
    vectors = generate_rating_vectors(count, POPULARITY_DISTRIBUTIONS["zipf"])
    with counted_products() as products:
        neighbors_df = nearest_neighbors(
            matrix_to_vectors(spark, vectors), SIGNED_MATCH_RULE, count
        )
    assert_same_rows(
        neighbors_df.drop("shared"),
        brute_force_top_k(vectors, vectors, SIGNED_MATCH_RULE.k, skip_self=True),
    )
    assert 0 < products.total() < 0.05 * count_unpruned_products(vectors, vectors)


def test_high_similarity_pairs_are_found_when_all_users_are_heavy(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.search.strong_pairs._HEAVY_CELLS", 20)
    vectors = generate_random_vectors(400, [1.0, 0.9, 0.5] + [0.1] * 40)
    expected = np.triu(vectors @ vectors.T, 1)
    actual = np.zeros((400, 400))
    a, b, similarities = (
        c.to_numpy()
        for c in strong_similarities(
            matrix_to_vectors(spark, vectors).cells, 0.2
        ).toArrow()
    )
    np.add.at(actual, (a, b), similarities)
    assert (actual[expected > 0.3 + 1e-9] > 0).all() and similarities.min() >= 0.2
    assert np.allclose(actual[actual > 0], expected[actual > 0])
