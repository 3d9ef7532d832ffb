"""Test PageRank over edges that stay partitioned into blocks across iterations."""

import numpy as np
import pyarrow as pa

from shelfrank.operators.graph import pagerank
from tests.work import measure_shuffle_write_bytes


def test_pagerank_shuffles_edges_once(spark, tmp_path, monkeypatch):
    """Cover a hub whose edges span multiple blocks, and dangling nodes with no outgoing edges."""
    monkeypatch.setattr("shelfrank.models.alternating.PAIRS_PER_PART", 500)
    rng = np.random.default_rng(3)
    num_nodes = 1500
    results = []
    weights = rng.random((num_nodes, num_nodes)) * (
        rng.random((num_nodes, num_nodes)) < 0.004
    )
    weights[:, 0], weights[:50] = 0.5, 0
    weights /= weights.sum(axis=1, keepdims=True).clip(min=1e-9)
    endpoints = np.nonzero(weights)
    edges_df = spark.createDataFrame(
        pa.table([*endpoints, weights[endpoints]], ["id", "next_id", "weight"])
    )

    def run_pagerank():
        results.append(
            pagerank(spark.range(num_nodes), edges_df, follow=0.3)
            .toArrow()
            .sort_by("id")
        )

    shuffle_bytes = measure_shuffle_write_bytes(spark, tmp_path, run_pagerank)
    expected = np.linalg.solve(np.eye(num_nodes) - 0.3 * weights.T, np.ones(num_nodes))
    assert np.allclose(
        results[0]["score"], expected / expected.sum(), rtol=1e-4, atol=0
    )
    assert shuffle_bytes < 1_000_000
