"""Batch jobs for the published catalogs and non-personalized recommendation lists."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.labels import (
    COLD_START_EXPLANATION,
    PLACEHOLDER_PREFIX,
    display_title,
)
from shelfrank.models.base import DEFAULT_LIST_LENGTH
from shelfrank.models.store import BOOK_DETAILS
from shelfrank.operators.catalog import (
    top_books_by_catalog_rating,
    top_books_by_mean_rating,
    book_means,
    build_books_table,
    build_users_table,
    rated_book_ids,
)
from shelfrank.operators.cleaning import aggregate_rating_pairs, filter_valid_ratings
from shelfrank.operators.combining import combine_summaries
from shelfrank.operators.ranking import top_n
from shelfrank.plans.inputs import Inputs
from shelfrank.sources.exports import publish_json
from shelfrank.sources.scratch import stage

log = logging.getLogger(__name__)


def books_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every book with its tag names concatenated into one string."""
    return Inputs(spark, data_dir).catalog.with_tag_text()


def catalog_complete(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the books as JSON, with a placeholder for each rated book that the catalog lacks."""
    inputs = Inputs(spark, data_dir)
    books = stage(build_books_table(inputs.rated_catalog, inputs.ratings))
    publish_json(books, output_dir, "books")
    log.info(
        "The catalog has %d placeholder(s)", books.filter("is_placeholder").count()
    )
    return books


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated books that the catalog lacks, with their readers, to show which to add first."""
    inputs = Inputs(spark, data_dir)
    rated_books = book_means(aggregate_rating_pairs(inputs.ratings))
    missing_books = rated_books.join(inputs.keyed_catalog.books, "book_id", "left_anti")
    return missing_books.selectExpr(
        "book_id", "rating_count", "book_mean AS avg_rating"
    )


def users_catalog(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Publish the users as JSON, with their rating count, mean rating and profile type."""
    users = stage(build_users_table(Inputs(spark, data_dir).ratings))
    publish_json(users, output_dir, "users", {"avg_rating": 2})
    return users


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the sizes of the published catalogs, without building them."""
    inputs = Inputs(spark, data_dir)
    catalog_ids = inputs.table("books").select("book_id")
    missing_ids = rated_book_ids(inputs.ratings).join(
        catalog_ids, "book_id", "left_anti"
    )
    return combine_summaries(
        catalog_ids.selectExpr("count(*) AS listed"),
        missing_ids.selectExpr("count(*) AS placeholder_count"),
        filter_valid_ratings(inputs.ratings).selectExpr(
            "count(DISTINCT user_id) AS user_count", "count(*) AS rating_count"
        ),
    ).selectExpr("listed + placeholder_count AS book_count", "* EXCEPT (listed)")


def catalog_listing(spark: SparkSession, data_dir: str, *, n: int = 30) -> DataFrame:
    """Return the first ``n`` books by id, excluding titles that start with the placeholder prefix."""
    books = Inputs(spark, data_dir).table("books")
    listing = books.select("book_id", display_title("title").alias("title"), "authors")
    return top_n(
        listing.filter(~F.col("title").startswith(PLACEHOLDER_PREFIX)), ["book_id"], n
    )


def reviewed_catalog_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog books matched to valid reviews by exact title, with review count and mean score."""
    inputs = Inputs(spark, data_dir)
    review_stats = (
        filter_valid_ratings(inputs.review_ratings)
        .groupBy(F.col("book_id").alias("title"))
        .agg(F.count("*").alias("review_count"), F.avg("rating").alias("avg_score"))
    )
    matched_books = inputs.table("books").join(stage(review_stats), "title")
    return matched_books.select(
        "book_id", "title", "authors", "review_count", "avg_score"
    )


def cold_start_list(
    spark: SparkSession, data_dir: str, *, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Return the rated books with the highest catalog rating, for users with no rating history."""
    inputs = Inputs(spark, data_dir)
    rated_books = inputs.keyed_catalog.books.join(
        rated_book_ids(inputs.ratings), "book_id", "left_semi"
    )
    top_books = top_books_by_catalog_rating(
        rated_books.select("book_id", *BOOK_DETAILS), n
    )
    return top_books.withColumn("explanation", F.lit(COLD_START_EXPLANATION))


def popular_by_ratings(
    spark: SparkSession, data_dir: str, *, n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Return the collaborative filtering fallback: top books by mean rating, counting each user once."""
    return top_books_by_mean_rating(
        book_means(aggregate_rating_pairs(Inputs(spark, data_dir).ratings)), n
    )
