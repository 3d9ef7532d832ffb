"""Tests for top-k inner product search when the targets do not fit in one tile."""

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.search.factors import top_k_inner_products
from shelfrank.search.kernels.factors import product_matches
from tests.helpers import assert_same_rows
from tests.test_search import matrix_to_vectors
from tests.test_sweeps import with_tile_size
from tests.work import measure_shuffle_write_bytes


@pytest.mark.parametrize(
    "parcels_per_band, most_bytes", [(32, 700_000), (8, 1_100_000)]
)
def test_queries_are_not_replicated_to_each_shard(
    spark, tmp_path, monkeypatch, parcels_per_band, most_bytes
):
    monkeypatch.setattr("shelfrank.search.sweeps._PARCELS_PER_BAND", parcels_per_band)
    monkeypatch.setattr("shelfrank.search.factors.block_count", lambda *_: 2)
    spark = with_tile_size(spark, 800)
    rng = np.random.default_rng(5)
    results = []
    query_matrix = rng.normal(size=(2000, 4))
    target_matrix = rng.normal(size=(1200, 4))
    scores = query_matrix @ target_matrix.T
    exclusions = np.arange(0, 2000, 2), scores[::2].argmax(axis=1)
    scores[exclusions] = -np.inf
    exclusions_df = spark.createDataFrame(
        pa.table(list(exclusions), ["id", "barred_id"])
    )
    queries = matrix_to_vectors(spark, query_matrix).as_queries().barring(exclusions_df)
    targets = matrix_to_vectors(spark, target_matrix)
    shuffle_bytes = measure_shuffle_write_bytes(
        spark,
        tmp_path,
        lambda: results.append(
            top_k_inner_products(queries, targets, 5).drop("shared").toArrow()
        ),
    )
    expected = [
        (query_id, target, rank, row[target])
        for query_id, row in enumerate(scores)
        for rank, target in enumerate(np.argsort(-row)[:5], 1)
    ]
    assert_same_rows(results[0], expected)
    assert shuffle_bytes < most_bytes


def test_returns_fewer_than_k_matches_when_large_shard_is_mostly_excluded():
    query_block = [
        pa.array([7]),
        pa.array([1.0]),
        pa.array([0] * 29),
        pa.array(range(1, 30)),
    ]
    shards = [
        [pa.array(range(30)), pa.array(np.arange(30.0, 0, -1))],
        [pa.array([30]), pa.array([-1.0])],
    ]
    actual = pa.Table.from_batches(
        product_matches(query_block, iter(shards), width=1, k=20)
    )
    assert_same_rows(actual, [(7, 0, 1, 30.0), (7, 30, 2, -1.0)])
