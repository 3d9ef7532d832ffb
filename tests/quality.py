"""Quality checks for sampled, approximate and model-based results. Each is named after the job it validates."""

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from tests import brute_force as bf


def split_random(rows, site):
    assert {row[:2]: row[2] for row in rows} == pytest.approx(site.pairs)
    assert sum(row[3] == "test" for row in rows) == math.ceil(len(rows) / 5)
    for key_fn in (lambda row: row[0] // 50, lambda row: row[1], lambda row: row[2]):
        for splits in bf.group_by_key((key_fn(row), row[3]) for row in rows).values():
            group_size = len(splits)
            assert group_size < 100 or abs(
                splits.count("test") - group_size / 5
            ) <= 2.4 * math.sqrt(group_size)


def approx_rating_profile(rows, site):
    ratings = site.rows("ratings", "user_id", "book_id", "rating", "rated_at")
    valid = [
        (f"{t:%Y-%m}" if t else "unknown", (u, b))
        for u, b, r, t in ratings
        if bf.mean_rating_by_pair([(u, b, r)])
    ]
    pairs_by_period = bf.group_by_key(valid + [("all", pair) for _, pair in valid])
    assert {row[0]: row[1] for row in rows} == {
        period: len(pairs) for period, pairs in pairs_by_period.items()
    }
    for period, _, *estimates in rows:
        exact_counts = [
            len(set(values))
            for values in (*zip(*pairs_by_period[period]), pairs_by_period[period])
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def compute_recall_at_k(rows, scores_by_query, place, k):
    """Return the recall of ``(query_id, match_id, rank, score)`` rows against the exact top ``k`` positive scores."""
    matches_by_query = bf.group_by_key(
        (query_id, (rank, match_id, score))
        for query_id, match_id, rank, score, *_ in rows
    )
    n_hits = n_expected = 0
    for query_id, scores in scores_by_query:
        exact_scores = [
            round(score, 9) for _, _, score in bf.nearest(scores.clip(0), None, k)
        ]
        matches = sorted(matches_by_query.pop(query_id, []))
        assert [rank for rank, _, _ in matches] == list(
            range(1, len(matches) + 1)
        ) and len(matches) <= k
        assert matches == sorted(
            matches, key=lambda entry: (-round(entry[2], 9), entry[1])
        )
        assert all(
            0 < score and abs(score - scores[place[match_id]]) < 1e-9
            for _, match_id, score in matches
        )
        n_hits += sum(round(score, 9) >= exact_scores[-1] for _, _, score in matches)
        n_expected += len(exact_scores)
    assert not matches_by_query
    return n_hits / n_expected


def _zero_diagonal(matrix):
    return matrix - np.diag(np.diag(matrix))


def approx_user_neighbors(rows, site):
    model = site.full["CF User-User"]
    recall = compute_recall_at_k(
        rows, zip(model.users, _zero_diagonal(model.similarity)), model.row, 50
    )
    assert recall >= 0.9
    return recall


def approx_similar_books(rows, site):
    model = site.full["Content-Based"]
    recall = compute_recall_at_k(
        rows, zip(model.books, _zero_diagonal(model.similarity)), model.place, 10
    )
    assert recall >= 0.9
    return recall


def approx_content_recommend(rows, site):
    model = site.full["Content-Based"]
    unread_scores = (
        (
            user,
            np.where(
                np.isin(model.books, list(read_books)), 0, model.profile_cosines(user)
            ),
        )
        for user, read_books in model.history.items()
    )
    recall = compute_recall_at_k(rows, unread_scores, model.place, 10)
    assert recall >= 0.9
    assert all(math.isclose(row[4], 1 + 4 * row[3]) for row in rows)
    return recall


def approx_item_similarity(rows, site):
    model = site.full["CF Item-Item"]
    assert all(a < b and 0.2 <= estimate <= 1 for a, b, estimate in rows)
    exact_scores = np.array(
        [model.similarity[model.column[a], model.column[b]] for a, b, _ in rows]
    )
    recall = (exact_scores >= 0.3).sum() / (np.triu(model.similarity, 1) >= 0.3).sum()
    within_tolerance_ratio = np.mean(
        np.abs(exact_scores - [row[2] for row in rows]) <= 0.1
    )
    assert recall >= 0.9 and within_tolerance_ratio >= 0.95
    return recall, within_tolerance_ratio


def book_centrality(rows, site):
    model = site.full["CF Item-Item"]
    n_books = len(model.books)
    adjacency = np.zeros((n_books, n_books))
    for src, neighbors in enumerate(model.neighbors):
        for dst, _, score in neighbors:
            adjacency[src, dst] = max(score, 0)
    adjacency[~adjacency.any(1)] = 1
    transitions = adjacency / adjacency.sum(1, keepdims=True)
    pagerank = np.linalg.solve(
        np.eye(n_books) - 0.85 * transitions.T, np.full(n_books, 0.15 / n_books)
    )
    assert dict(rows) == pytest.approx(dict(zip(model.books, pagerank)), rel=1e-4)
    assert sum(score for _, score in rows) == pytest.approx(1)
    assert min(score for _, score in rows) >= 0.15 / n_books * (1 - 1e-9)


def bias_baseline(rows, site):
    nodes = sorted({node for pair in site.train for node in enumerate(pair)})
    node_index = {node: i for i, node in enumerate(nodes)}
    global_mean = fmean(site.train.values())
    normal_matrix = 5 * np.eye(len(nodes))
    residual_sums = np.zeros(len(nodes))
    for pair, rating in site.train.items():
        indices = [node_index[node] for node in enumerate(pair)]
        normal_matrix[np.ix_(indices, indices)] += 1
        residual_sums[indices] += rating - global_mean
    bias = dict(zip(nodes, np.linalg.solve(normal_matrix, residual_sums)))
    expected = {
        p: np.clip(global_mean + sum(bias.get(node, 0) for node in enumerate(p)), 1, 5)
        for p in site.test
    }
    assert {row[:2]: row[3] for row in rows} == pytest.approx(expected, rel=1e-3)


def latent_factor_predict(rows, site):
    model = site.trained["CF Item-Item"]
    assert {row[:2]: row[2] for row in rows} == pytest.approx(site.test)
    for user, book, _, predicted, is_cold in rows:
        assert 1 <= predicted <= 5 and is_cold == (
            user not in model.row or book not in model.column
        )
        assert not is_cold or math.isclose(predicted, model.predict(user, book)[0])
    rmse = bf.rmse_and_mae(row[3] - row[2] for row in rows)[0]
    rmse_ratio = (
        rmse / bf.rmse_and_mae(model.mean - rating for rating in site.test.values())[0]
    )
    assert rmse_ratio <= 0.9
    return rmse_ratio


def _validate_and_group_recommendations(rows):
    """Validate the ranking of ``(user, rank, book, score)`` rows and return each user's books in rank order."""
    entries_by_user = bf.group_by_key((row[0], row[1:4]) for row in sorted(rows))
    for entries in entries_by_user.values():
        ranks, books, scores = zip(*entries)
        assert ranks == tuple(range(1, len(set(books)) + 1))
        assert np.isfinite(scores).all() and (np.diff(scores) <= 0).all()
    return {
        user: [entry[1] for entry in entries]
        for user, entries in entries_by_user.items()
    }


def latent_factor_recommend(rows, site):
    recommendations = _validate_and_group_recommendations(rows)
    baseline = bf.Collaborative(site.train, minimum=3)
    rating_counts = Counter(u for u, _ in site.train)
    books = {b for _, b in site.train}
    assert {u: len(ranking) for u, ranking in recommendations.items()} == {
        u: min(10, len(books) - n_rated) for u, n_rated in rating_counts.items()
    }
    assert all(
        book in books and (user, book) not in site.train for user, _, book, _ in rows
    )
    relevant_by_user = {
        user: relevant
        for user, relevant in site.relevant.items()
        if user in recommendations
    }
    recall, baseline_recall = (
        fmean(
            bf.precision_recall(rankings[user], relevant, 10)[1]
            for user, relevant in relevant_by_user.items()
        )
        for rankings in (recommendations, site.test_lists(baseline))
    )
    assert recall >= baseline_recall
    return recall, baseline_recall


def learned_reranker(rows, site):
    recommendations = _validate_and_group_recommendations(rows)
    candidates = site.test_lists(site.trained["Hybrid"])
    assert {u: len(ranking) for u, ranking in recommendations.items()} == {
        u: min(10, len(ranking)) for u, ranking in candidates.items() if ranking
    }
    assert all(
        candidates[user][candidate_rank - 1] == book
        for user, _, book, _, candidate_rank in rows
    )
    precision, baseline_precision = (
        fmean(
            bf.precision_recall(rankings.get(u, []), relevant, 10)[0]
            for u, relevant in site.relevant.items()
        )
        for rankings in (recommendations, candidates)
    )
    assert precision > baseline_precision
    return precision, baseline_precision


def book_content_clusters(rows, site):
    model = site.full["Content-Based"]
    books, clusters, distances = map(np.array, zip(*sorted(rows)))
    assert list(books) == [
        b for b, vector in zip(model.books, model.vectors) if vector.any()
    ]
    assert set(clusters) <= set(range(20))
    vectors = model.vectors[[model.place[book] for book in books]]
    cluster_ids, cluster_indices = np.unique(clusters, return_inverse=True)
    centroid_distances = np.array(
        [
            np.linalg.norm(vectors - vectors[clusters == c].mean(0), axis=1)
            for c in cluster_ids
        ]
    )
    assert distances == pytest.approx(
        centroid_distances[cluster_indices, np.arange(len(books))], abs=1e-7
    )
    converged_ratio = np.mean(centroid_distances.min(0) >= distances - 1e-6)
    explained_variance_ratio = (
        1 - (distances**2).sum() / ((vectors - vectors.mean(0)) ** 2).sum()
    )
    assert converged_ratio >= 0.95 and explained_variance_ratio * len(books) >= 23
    return converged_ratio, explained_variance_ratio * len(books)
