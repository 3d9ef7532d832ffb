"""Tests for alternating model fitting on rating blocks that are partitioned only once."""

from shelfrank.models.baseline import BiasModel
from shelfrank.models.factors import FactorModel, FactorSettings
from shelfrank.session import with_settings
from shelfrank.sources.scratch import stage
from tests.helpers import assert_same_rows
from tests.test_sweeps import with_tile_size
from tests.work import measure_shuffle_write_bytes

NUM_PAIRS = 30_000


def create_ratings_df(spark):
    range_df = with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ).range(NUM_PAIRS)
    book_expr = "id % 30 * 10 + pmod(xxhash64(id), 10) AS book_id"
    user_expr = "'reader ' || (id div 30) AS user_id"
    return stage(
        range_df.selectExpr(user_expr, book_expr, "1D + id * id % 7 / 2 AS rating")
    )


def test_factor_fit_does_not_shuffle_a_vector_per_pair(spark, tmp_path):
    ratings_df = create_ratings_df(spark)
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, tmp_path, lambda: FactorModel.fit(ratings_df, FactorSettings(8, 0.1, 2))
    )
    assert shuffle_bytes < 60 * NUM_PAIRS


def test_multi_band_factors_match_single_band_factors(spark):
    settings = FactorSettings(3, 0.1, 1, 5.0, task_pairs=90)
    single_band, multi_band = (
        FactorModel.fit(create_ratings_df(session), settings)
        for session in (spark, with_tile_size(spark, 12))
    )
    assert_same_rows(multi_band.users, single_band.users)
    assert_same_rows(multi_band.books, single_band.books)


def test_bias_fit_does_not_reshuffle_pairs_each_iteration(spark, tmp_path):
    ratings_df = create_ratings_df(spark)
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, tmp_path, lambda: BiasModel.fit(ratings_df)
    )
    assert shuffle_bytes < 40 * NUM_PAIRS
