"""Tests for the search kernels on many random tiles, using a very low threshold for long posting lists."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.search.kernels import cosine, votes
from shelfrank.search.kernels.cosine import MatchRule, cosine_matches
from shelfrank.search.kernels.tile import tile_function
from shelfrank.search.kernels.votes import VoteRule, vote_matches
from tests import brute_force as bf
from tests.helpers import assert_same_rows

TILE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "entries": pa.list_(pa.struct({"feature": pa.int64(), "weight": pa.float64()})),
        "barred": pa.list_(pa.int64()),
        "cell_id": pa.list_(pa.int64()),
        "cell_feature": pa.list_(pa.int64()),
        "cell_weight": pa.list_(pa.float64()),
    }
)


def search(vectors, is_excluded, rule):
    rows = [
        {
            "id": vector_id,
            "entries": [(f, vector[f]) for f in np.flatnonzero(vector)],
            "barred": np.flatnonzero(is_excluded[vector_id]),
            "cell_id": [vector_id] * (np.count_nonzero(vector) + 1),
            "cell_feature": [*np.flatnonzero(vector), None],
            "cell_weight": [*vector[vector != 0], None],
        }
        for vector_id, vector in enumerate(vectors)
    ]
    input_batches = pa.Table.from_pylist(rows[::-1], TILE_SCHEMA).to_batches(7)
    output_batches = tile_function(cosine_matches, rule=rule)(iter(input_batches))
    return [
        tuple(row.values())[:4] for batch in output_batches for row in batch.to_pylist()
    ]


def exact(vectors, is_excluded, rule):
    scores = bf.l2_normalize(vectors) @ bf.l2_normalize(vectors).T
    scores[(vectors != 0) @ (vectors != 0).T.astype(int) < rule.min_shared] = 0
    for query_id, row in enumerate(scores):
        order = [
            t
            for t in bf.descending(row)
            if not is_excluded[query_id, t] and not (rule.skip_self and t == query_id)
        ]
        for rank, target in enumerate(order[: rule.k], 1):
            score = round(row[target], 9)
            if rule.fill or (
                score != 0 and (rule.signed or score >= max(rule.min_similarity, 0))
            ):
                yield query_id, target, rank, row[target]


@pytest.mark.parametrize(
    "rule",
    [
        MatchRule(1, signed=True, skip_self=True),
        MatchRule(12, signed=True, skip_self=True),
        MatchRule(2),
        MatchRule(2, min_shared=2, skip_self=True),
        MatchRule(4, fill=True, skip_self=True),
        MatchRule(None, min_similarity=0.5),
    ],
)
def test_pruned_search_matches_brute_force(monkeypatch, rule):
    monkeypatch.setattr(cosine, "_LONG_LIST", 3)
    for seed in range(60):
        rng = np.random.default_rng(seed)
        num_vectors = rng.integers(1, 70)
        num_features = rng.integers(1, 9)
        values = [1.0, 2, 3] if rule.fill else [-2.0, 1, 1, 2, 3]
        is_nonzero = (
            rng.random((num_vectors, num_features)) < rng.random(num_features) ** 2
        )
        vectors = rng.choice(values, is_nonzero.shape) * is_nonzero
        vectors[rng.random(num_vectors) < 0.3] = vectors[0]
        is_excluded = rng.random((num_vectors, num_vectors)) < seed % 2 * 0.05
        assert_same_rows(
            search(vectors, is_excluded, rule), exact(vectors, is_excluded, rule)
        )


def test_long_posting_list_lookup_does_not_change_vote_matches(monkeypatch):
    schema = TILE_SCHEMA.append(pa.field("cell_base", pa.list_(pa.float64())))
    for seed in range(60):
        rng = np.random.default_rng(seed)
        targets, queries = (
            rng.choice(values, (70, 6))
            * (rng.random((70, 6)) < [0.9, 0.3, 0.05, 0.05, 0.02, 0.02])
            for values in ([-0.5, 0.2, 0.7], [-4, -1, 0.5, 1, 2.5])
        )
        rows = [
            {
                "id": vector_id,
                "entries": [
                    (f, queries[vector_id, f])
                    for f in np.flatnonzero(queries[vector_id])
                ],
                "barred": rng.choice(70, seed % 4),
                "cell_id": [vector_id] * (np.count_nonzero(vector) + 1),
                "cell_feature": [*np.flatnonzero(vector), None],
                "cell_weight": [*vector[vector != 0], None],
                "cell_base": [rng.integers(2, 11) / 2] * (np.count_nonzero(vector) + 1),
            }
            for vector_id, vector in enumerate(targets)
        ]
        search_tile = tile_function(
            vote_matches, rule=VoteRule(1 + seed % 20, False, True, (1, 5))
        )
        results = []
        for threshold in (3, 1000):
            monkeypatch.setattr(votes, "_LONG_LIST", threshold)
            results.append(
                pa.Table.from_batches(
                    search_tile(pa.Table.from_pylist(rows, schema).to_batches())
                )
            )
        assert_same_rows(*results)
