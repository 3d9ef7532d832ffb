"""Tests for approximate top-k search on profiles, which have too many anchors to replicate to each anchor's shard."""

import numpy as np
import pytest

from shelfrank.search import tiles
from shelfrank.search.kernels.cosine import MatchRule
from tests import brute_force as bf
from tests.helpers import assert_same_rows, collect_rows
from tests.test_kernels import exact
from tests.test_profiles import build_model
from tests.test_term_sweeps import run_random_searches
from tests.work import measure_shuffle_write_bytes


@pytest.mark.parametrize("lookup_cost", [0, 1000])
def test_only_vectors_sharing_an_anchor_are_matched(monkeypatch, lookup_cost):
    monkeypatch.setattr("shelfrank.search.kernels.terms._LOOKUP_COST", lookup_cost)
    rule, depth = MatchRule(5, skip_self=True), 0.4321
    for vectors, is_excluded, actual in run_random_searches(rule, depth=depth):
        order = np.argsort(-vectors, axis=1, kind="stable")
        anchors = np.zeros(vectors.shape, bool)
        squares = np.take_along_axis(bf.l2_normalize(vectors), order, axis=1) ** 2
        np.put_along_axis(
            anchors,
            order,
            (squares.cumsum(axis=1) - squares <= depth) & (squares > 0),
            axis=1,
        )
        is_ineligible = is_excluded | ~(anchors @ anchors.T)
        assert_same_rows(
            actual.drop_columns("place"), exact(vectors, is_ineligible, rule)
        )


def test_profile_recommendations_match_with_and_without_replication(
    spark, tmp_path, monkeypatch
):
    model, results = build_model(spark), []

    def recommend():
        results.append(collect_rows(model.probably_best_unread(10)))

    monkeypatch.setattr("shelfrank.search.anchors._PROBE_QUERIES", 10)
    assert measure_shuffle_write_bytes(spark, tmp_path, recommend) < 3_000_000
    monkeypatch.setattr("shelfrank.search.anchors._MAX_COPIES", np.inf)
    recommend()
    assert len(results[0]) == 5000
    assert_same_rows(*results)


def test_probe_does_not_load_full_catalog_into_one_tile(spark, monkeypatch):
    vectors = build_model(spark).vectors
    run_tiles = tiles.run_tiles
    sizes = []

    def run_tiles_spy(queries, chunks_df, *args):
        tile_sizes_df = (
            chunks_df.selectExpr("tile", "size(cell_id) AS size")
            .groupBy("tile")
            .sum("size")
        )
        sizes.extend(size for _, size in tile_sizes_df.collect())
        return run_tiles(queries, chunks_df, *args)

    monkeypatch.setattr(tiles, "run_tiles", run_tiles_spy)
    vectors.weights.sparkSession.conf.set(tiles.TILE_CELLS_SETTING, str(vectors.size))
    assert len(collect_rows(vectors.probably_similar_books(1))) == 200
    assert max(sizes, default=0) < vectors.size / 2
