"""Tests for building user profiles by summing each user's book vectors."""

from shelfrank.models.content import BookVectors, ContentModel
from shelfrank.operators.tfidf import TextSettings
from shelfrank.session import with_settings
from shelfrank.sources.scratch import stage
from tests.helpers import assert_same_rows
from tests.work import measure_shuffle_write_bytes


def build_model(spark):
    """Build a content model where 500 users each rate 10 of 200 books, and each book has 20 of 2000 terms."""
    spark = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    vocabulary_df = spark.range(2000).selectExpr(
        "int(id) AS term_id", "left(md5(string(id)), 8) AS term"
    )
    term_expr = "int(id % 20 * 100 + pmod(xxhash64(id), 100)) AS term_id"
    weights_df = spark.range(4000).selectExpr(
        "id div 20 AS book_id", term_expr, "2 + sin(id) AS weight"
    )
    book_expr = "id % 10 * 20 + pmod(xxhash64(id), 20) AS book_id"
    pairs_df = spark.range(5000).selectExpr(
        "id div 10 AS user_id", book_expr, "1D + id % 7 / 2 AS rating"
    )
    books_df = spark.range(200).toDF("book_id")
    term_weights_df = stage(weights_df.join(vocabulary_df, "term_id"))
    return ContentModel(
        BookVectors(books_df, vocabulary_df, term_weights_df, 4200, TextSettings()),
        stage(pairs_df),
    )


def test_profiles_do_not_shuffle_a_row_per_rating_and_term(spark, tmp_path):
    model = build_model(spark)
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, tmp_path, lambda: model.profiles().toArrow()
    )
    assert shuffle_bytes < 1_000_000


def test_salting_does_not_change_profiles_or_predictions(spark, monkeypatch):
    model = build_model(spark)
    query_df = model.pairs.selectExpr("user_id", "book_id + user_id % 2 AS book_id")
    profiles_df = model.profiles().filter("user_id < 50")
    predictions_df = model.predict(query_df)
    monkeypatch.setattr("shelfrank.models.content._BOOKS_PER_LANE", 4)
    assert_same_rows(model.profiles().filter("user_id < 50"), profiles_df)
    assert_same_rows(model.predict(query_df), predictions_df)
