"""Test vote-based top-N ranking on inputs that exceed a single tile."""

import pytest

from shelfrank.search.kernels.votes import VoteRule
from shelfrank.search.votes import VoteInputs, top_n_by_votes
from tests.helpers import assert_same_rows
from tests.test_search import SINGLE_TILE_CELLS
from tests.test_sweeps import with_tile_size
from tests.work import measure_shuffle_write_bytes


def lists(spark, cells):
    """Return top-N results for queries that each use hot feature 0 and four features of about 50 targets."""
    spark = with_tile_size(spark, cells)
    queries_df = spark.range(1500).selectExpr("id", "0D AS base")
    targets_df = spark.range(3000).selectExpr("id", "2 + id % 97 / 100 AS base")
    feature_expr = (
        "if(place = 0, 0, 1 + pmod(xxhash64(id, place), 60) + 60 * place) AS feature"
    )
    query_weights_df, postings_df = (
        df.selectExpr("*", f"explode(sequence(0, {last_index})) AS place").selectExpr(
            "id", feature_expr, "sin(1 + 31 * id + place) AS weight", "base"
        )
        for df, last_index in ((queries_df, 4), (targets_df, 14))
    )
    exclusions_df = queries_df.selectExpr("id", "id AS barred_id")
    inputs = VoteInputs(
        queries_df,
        query_weights_df.drop("base"),
        exclusions_df,
        targets_df,
        postings_df,
        10_500,
        48_000,
    )
    return top_n_by_votes(inputs, VoteRule(5, False, True, (1.0, 5.0))).toArrow()


@pytest.mark.parametrize("parcels_per_band", [32, 2])
def test_posting_list_shared_by_all_queries_is_not_replicated(
    spark, tmp_path, monkeypatch, parcels_per_band
):
    monkeypatch.setattr("shelfrank.search.sweeps._PARCELS_PER_BAND", parcels_per_band)
    results = []
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, tmp_path, lambda: results.append(lists(spark, 40_000))
    )
    assert_same_rows(results[0], lists(spark, SINGLE_TILE_CELLS))
    assert shuffle_bytes < 3_000_000
