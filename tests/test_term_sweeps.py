"""Test content-based top-k search, where profiles are shuffled once and aggregated in the search task."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.models.content import BookVectors, ContentModel
from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.search.kernels.packing import unpack
from shelfrank.search.kernels.terms import pack_terms, term_matches
from shelfrank.search.tiles import TILE_CELLS_SETTING
from tests.helpers import assert_same_rows, collect_rows
from tests.test_kernels import exact
from tests.test_profiles import build_model
from tests.work import measure_shuffle_write_bytes


def build_packed_vectors(vectors, ids, is_excluded=None, depth=None):
    rows = [
        {"id": vector_id, "feature": f, "weight": w}
        for vector_id in ids
        for f, w in enumerate(vectors[vector_id])
        if w
    ]
    rows += [{"id": vector_id} for vector_id in ids]
    if is_excluded is not None:
        rows += [
            {"id": vector_id, "barred_id": target_id}
            for vector_id, target_id in np.argwhere(is_excluded)
        ]
    schema = pa.schema(
        dict.fromkeys(["id", "feature", "barred_id"], pa.int64())
        | {"weight": pa.float64()}
    )
    return unpack(pack_terms(pa.Table.from_pylist(rows, schema), depth)[0])


def run_random_searches(rule, shown=None, depth=None):
    """Yield vectors with many ties and duplicates, their exclusion mask, and three-shard search results."""
    for seed in range(30):
        rng = np.random.default_rng(seed)
        count, num_features = rng.integers(3, 60), rng.integers(1, 9)
        is_nonzero = rng.random((count, num_features)) < rng.random(num_features) ** 2
        vectors = rng.choice([1.0, 2, 3], is_nonzero.shape) * is_nonzero
        vectors[rng.random(count) < 0.3] = vectors[0]
        is_excluded = rng.random((count, count)) < seed % 2 * 0.1
        shards = (
            build_packed_vectors(vectors, ids, depth=depth)
            for ids in np.array_split(rng.permutation(count), 3)
        )
        batches = term_matches(
            build_packed_vectors(vectors, range(count), is_excluded, depth),
            shards,
            rule,
            shown,
        )
        yield vectors, is_excluded, pa.Table.from_batches(batches)


@pytest.mark.parametrize(
    "rule",
    [
        MatchRule(2),
        MatchRule(4, fill=True, skip_self=True),
        MatchRule(9, 0.5, skip_self=True),
    ],
)
def test_top_k_is_exact_regardless_of_shard_order(rule):
    for vectors, is_excluded, actual in run_random_searches(rule):
        assert_same_rows(
            actual.drop_columns("place"), exact(vectors, is_excluded, rule)
        )


def test_excluded_targets_count_toward_candidate_pool_size():
    rule = MatchRule(6, fill=True)
    for vectors, is_excluded, actual in run_random_searches(rule, shown=3):
        ranks, expected = np.zeros(len(vectors), int), []
        for query_id, target_id, pool_rank, score in exact(
            vectors, is_excluded & False, rule
        ):
            if not is_excluded[query_id, target_id] and ranks[query_id] < 3:
                ranks[query_id] += 1
                expected.append(
                    (query_id, target_id, ranks[query_id], score, pool_rank)
                )
        assert_same_rows(actual, expected)


def test_profile_shuffle_size_does_not_grow_with_shard_count(
    spark, tmp_path, monkeypatch
):
    base_model = build_model(spark)
    results = []
    shuffle_bytes = []
    books_df = base_model.vectors.books.selectExpr("book_id", "4D AS average_rating")
    model = ContentModel(
        BookVectors(**vars(base_model.vectors) | {"books": books_df}), base_model.pairs
    )

    def recommend():
        results.append(
            collect_rows(
                model.candidates(books_df.sparkSession.range(500).toDF("user_id"), 10)
            )
        )

    for cells in (4_000_000, 3000):
        books_df.sparkSession.conf.set(TILE_CELLS_SETTING, str(cells))
        monkeypatch.setattr("shelfrank.search.term_sweeps.block_count", lambda *_: 3)
        shuffle_bytes.append(measure_shuffle_write_bytes(spark, tmp_path, recommend))
    assert_same_rows(*results)
    assert len(results[0]) == 5000 and shuffle_bytes[1] < 1.2 * shuffle_bytes[0]
