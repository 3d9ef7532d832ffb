"""Tests for finding the audiences of new books without materializing user profiles."""

from shelfrank.models.content import BookVectors
from shelfrank.search.tiles import TILE_CELLS_SETTING
from tests.test_profiles import build_model
from tests.work import measure_shuffle_write_bytes


def test_audiences_shuffle_about_one_vector_per_rating(spark, tmp_path, monkeypatch):
    model = build_model(spark)
    model.pairs.sparkSession.conf.set(TILE_CELLS_SETTING, "30000")
    monkeypatch.setattr(
        BookVectors, "as_queries", lambda vectors, _: vectors.targets.as_queries()
    )
    assert (
        measure_shuffle_write_bytes(
            spark, tmp_path, lambda: model.audiences(None, 2).toArrow()
        )
        < 2_000_000
    )
