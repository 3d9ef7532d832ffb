"""Tests for content predictions and recommendations that look up book vectors instead of joining them to each pair."""

import pytest

from shelfrank.models.content import BookVectors, ContentModel
from shelfrank.search.tiles import TILE_CELLS_SETTING
from tests.helpers import assert_same_rows
from tests.test_profiles import build_model
from tests.work import measure_shuffle_write_bytes


@pytest.mark.parametrize("cells", [4_000_000, 8000])
def test_predictions_do_not_shuffle_a_vector_per_pair(
    spark, tmp_path, monkeypatch, cells
):
    model, results = build_model(spark), []
    model.pairs.sparkSession.conf.set(TILE_CELLS_SETTING, str(cells))
    monkeypatch.setattr("shelfrank.search.histories.block_count", lambda *_: 3)
    # Include duplicate pairs, unknown books and null user IDs.
    query_df = model.pairs.selectExpr(
        "nullif(user_id, 7) AS user_id", "book_id div 30 * 35 AS book_id"
    )
    lookup_bytes = measure_shuffle_write_bytes(
        spark, tmp_path, lambda: results.append(model.predict(query_df).toArrow())
    )
    monkeypatch.setattr("shelfrank.models.content.can_look_up", lambda *_: False)
    join_bytes = measure_shuffle_write_bytes(
        spark, tmp_path, lambda: results.append(model.predict(query_df).toArrow())
    )
    assert_same_rows(*results)
    assert len(results[0]) == 5000 and lookup_bytes < 0.6 * join_bytes


def test_recommendations_do_not_shuffle_a_vector_per_pair(spark, tmp_path, monkeypatch):
    base_model, results = build_model(spark), []
    books_df = base_model.vectors.books.selectExpr("book_id", "4D AS average_rating")
    pairs_df = base_model.pairs.filter("user_id % 50 = 0 OR book_id >= 20")
    model = ContentModel(
        BookVectors(**vars(base_model.vectors) | {"books": books_df}), pairs_df
    )

    def recommend():
        results.append(
            model.candidates(
                books_df.sparkSession.range(510).toDF("user_id"), 10
            ).toArrow()
        )

    lookup_bytes = measure_shuffle_write_bytes(spark, tmp_path, recommend)
    monkeypatch.setattr("shelfrank.models.content._BOOKS_PER_LANE", 9)
    recommend()
    monkeypatch.setattr("shelfrank.models.content.can_look_up", lambda *_: False)
    join_bytes = measure_shuffle_write_bytes(spark, tmp_path, recommend)
    assert_same_rows(results[0], results[2])
    assert_same_rows(results[1], results[2])
    assert len(results[0]) == 5100 and lookup_bytes < join_bytes / 2
