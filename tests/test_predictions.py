"""Tests for neighbor-based predictions when the rating matrix does not fit in one tile."""

import pyarrow.compute as pc
import pytest

from shelfrank.models.collaborative import CollaborativeModel, NeighborSettings
from shelfrank.models.matrix import RatingMatrix
from shelfrank.search.tiles import TILE_CELLS_SETTING
from shelfrank.session import with_settings
from shelfrank.sources.scratch import stage
from tests.helpers import assert_same_rows
from tests.work import measure_shuffle_write_bytes


@pytest.mark.parametrize("parcels_per_band", [32, 2])
def test_predict_does_not_shuffle_a_row_per_pair_and_neighbor(
    spark, tmp_path, monkeypatch, parcels_per_band
):
    monkeypatch.setattr("shelfrank.search.sweeps._PARCELS_PER_BAND", parcels_per_band)
    spark = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    all_pairs_df = spark.range(40_000).selectExpr(
        "id div 400 AS user_id", "id % 400 AS book_id", "xxhash64(id) AS draw"
    )
    ratings_df = all_pairs_df.filter("draw % 20 = 0").selectExpr(
        "user_id", "book_id", "1D + pmod(draw, 3) AS rating"
    )
    query_df = stage(all_pairs_df.filter("draw % 3 = 0 OR user_id = 7").drop("draw"))
    neighbors_df = spark.range(5000).selectExpr(
        "id div 50 AS user_id",
        "(id div 50 + 1 + id % 50) % 100 AS neighbor_id",
        "sin(id + 1) AS similarity",
    )
    model = CollaborativeModel(
        RatingMatrix.build(stage(ratings_df)), neighbors_df, NeighborSettings()
    )
    results = []
    expected = model.predict(query_df).toArrow()
    spark.conf.set(TILE_CELLS_SETTING, "1500")
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, tmp_path, lambda: results.append(model.predict(query_df).toArrow())
    )
    assert_same_rows(results[0], expected)
    assert shuffle_bytes < 200 * len(expected)


def build_ring_model(spark, num_books):
    """Build a model of 200 users, each rating about a fifth of the books, with the next 20 users as neighbors."""
    spark = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    all_pairs_df = spark.range(200 * num_books).selectExpr(
        f"id div {num_books} AS user_id",
        f"id % {num_books} AS book_id",
        "xxhash64(id) AS draw",
    )
    ratings_df = all_pairs_df.filter("draw % 5 = 0").selectExpr(
        "user_id", "book_id", "1 + pmod(draw, 4001) / 1000 AS rating"
    )
    neighbors_df = spark.range(4000).selectExpr(
        "id div 20 AS user_id",
        "(id div 20 + 1 + id % 20) % 200 AS neighbor_id",
        "int(1 + id % 20) AS rank",
        "sin(id + 1) AS similarity",
    )
    model = CollaborativeModel(
        RatingMatrix.build(stage(ratings_df)), neighbors_df, NeighborSettings(k=20)
    )
    query_df = spark.range(num_books).selectExpr("id % 201 AS user_id", "id AS book_id")
    return spark, model, stage(query_df)


def test_predicting_all_books_does_not_shuffle_matrix_for_filtering(spark, tmp_path):
    (spark, model, query_df), results = build_ring_model(spark, 3000), []
    spark.conf.set(TILE_CELLS_SETTING, "100000")
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, tmp_path, lambda: results.append(model.predict(query_df).toArrow())
    )
    expected_subset = model.predict(query_df.filter("book_id < 300")).toArrow()
    assert_same_rows(results[0].filter(pc.field("book_id") < 300), expected_subset)
    assert shuffle_bytes < 40 * model.matrix.totals.pairs


def test_multiple_neighbor_counts_add_little_shuffle_overhead(spark, tmp_path):
    (spark, model, query_df), neighbor_counts, results = (
        build_ring_model(spark, 500),
        (20, 1, 6),
        [],
    )
    predictions_by_k = {
        k: model.with_fewer_neighbors(k).predict(query_df).collect()
        for k in neighbor_counts
    }
    expected = [
        (*row[:2], k, *row[2:]) for k in neighbor_counts for row in predictions_by_k[k]
    ]
    assert_same_rows(model.predict_by_count(query_df, neighbor_counts), expected)
    spark.conf.set(TILE_CELLS_SETTING, "15000")
    single_k_bytes = measure_shuffle_write_bytes(
        spark, tmp_path, lambda: model.predict(query_df).toArrow()
    )
    multi_k_bytes = measure_shuffle_write_bytes(
        spark,
        tmp_path,
        lambda: results.append(
            model.predict_by_count(query_df, neighbor_counts).toArrow()
        ),
    )
    assert_same_rows(results[0], expected)
    assert multi_k_bytes < 1.2 * single_k_bytes
