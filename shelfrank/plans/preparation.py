"""Clean, normalize and split ratings for the models."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scores import MAX_RATING, MIN_RATING
from shelfrank.operators.cleaning import (
    MIN_RATING_COUNT,
    clean_ratings,
    aggregate_rating_pairs,
    summarize_retention,
    sweep_min_counts,
)
from shelfrank.operators.combining import union_all
from shelfrank.operators.metrics import RELEVANT_STARS
from shelfrank.operators.normalization import normalize, build_user_item_matrix
from shelfrank.operators.splits import (
    SEED,
    TEST_SHARE,
    random_split,
    stable_split,
    temporal_split,
)
from shelfrank.plans.inputs import Inputs
from shelfrank.session import run_concurrently
from shelfrank.sources.exports import read_csv, write_csv
from shelfrank.sources.formats import ID_COLUMNS, InputFormat
from shelfrank.sources.tables import uses_title_as_book_id
from shelfrank.sources.versions import VersionedFolder


def prepare_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_user_ratings: int = MIN_RATING_COUNT,
    min_book_ratings: int = MIN_RATING_COUNT,
) -> DataFrame:
    """Publish cleaned ratings, books with tags and both tag tables as CSV, and report row retention.

    Empty tables are not written. Output row counts are read back from the written files.
    Downstream jobs can use ``output_dir`` as their input.
    """
    inputs = Inputs(spark, data_dir)
    ratings = clean_ratings(inputs.ratings, min_user_ratings, min_book_ratings)
    if uses_title_as_book_id(inputs.ratings):
        ratings = ratings.withColumnRenamed("book_id", "title")
    string_id_columns = tuple(
        column for column in ID_COLUMNS if (column, "string") in ratings.dtypes
    )
    tag_names = inputs.table("tag_names")
    book_tags = inputs.table("book_tags")
    datasets = {
        "ratings": (inputs.ratings, ratings),
        "books": (inputs.catalog.books, inputs.catalog.with_tag_text()),
        "tags": (tag_names, tag_names),
        "book_tags": (book_tags, book_tags),
    }

    def write_dataset(
        version_dir: str, name: str, raw: DataFrame, processed: DataFrame
    ) -> DataFrame:
        counts = [raw.selectExpr("count(*) AS rows_in", "0L AS rows_out")]
        if not processed.isEmpty():
            write_csv(processed, f"{version_dir}/{name}.csv")
            written = read_csv(spark, f"{version_dir}/{name}.csv", processed.schema)
            counts.append(written.selectExpr("count(*) AS rows_out"))
        return union_all(counts).withColumn("dataset", F.lit(name))

    with VersionedFolder(spark, output_dir).publish() as version_dir:
        write_tasks = (
            partial(write_dataset, version_dir, name, *tables)
            for name, tables in datasets.items()
        )
        counts = union_all(run_concurrently(spark, *write_tasks))
        if string_id_columns:
            InputFormat(string_id_columns).save(spark, version_dir)
    return counts.groupBy("dataset").agg(
        F.sum("rows_in").alias("rows_in"),
        F.sum("rows_out").alias("rows_out"),
        F.expr("try_divide(100D * sum(rows_out), sum(rows_in)) AS retained_pct"),
    )


def preprocess_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_user_ratings: int = MIN_RATING_COUNT,
    min_book_ratings: int = MIN_RATING_COUNT,
    min_rating: float = MIN_RATING,
    max_rating: float = MAX_RATING,
) -> DataFrame:
    """Filter out invalid ratings, then books with too few ratings, then users with too few ratings."""
    ratings = Inputs(spark, data_dir).ratings
    return clean_ratings(
        ratings, min_user_ratings, min_book_ratings, min_rating, max_rating
    )


def preprocess_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    min_user_ratings: int = MIN_RATING_COUNT,
    min_book_ratings: int = MIN_RATING_COUNT,
) -> DataFrame:
    """Apply the rating cleaning rules to the retailer's reviews, treating all editions of a title as one book."""
    reviews = Inputs(spark, data_dir).review_ratings
    return clean_ratings(reviews, min_user_ratings, min_book_ratings).toDF(
        "reviewer_id", "title", "rating"
    )


def preprocess_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    min_user_ratings: int = MIN_RATING_COUNT,
    min_book_ratings: int = MIN_RATING_COUNT,
) -> DataFrame:
    """Report how many ratings are retained and how many each cleaning rule drops."""
    return summarize_retention(
        Inputs(spark, data_dir).ratings, min_user_ratings, min_book_ratings
    )


def min_count_sweep(
    spark: SparkSession, data_dir: str, *, minimums: Sequence[int] = (1, 3, 5, 10)
) -> DataFrame:
    """Compare rating retention and matrix density across minimum user and book rating counts."""
    return sweep_min_counts(Inputs(spark, data_dir).ratings, minimums)


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's raw rating, user-mean-centered rating and per-user z-score."""
    return normalize(Inputs(spark, data_dir).pairs)


def user_item_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse user-item matrix, showing the totals of duplicate ratings."""
    return build_user_item_matrix(Inputs(spark, data_dir).ratings)


def split_random(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Return a reproducible random train/test split of the pairs with exact sizes."""
    return random_split(
        aggregate_rating_pairs(Inputs(spark, data_dir).ratings), test_share, seed
    )


def split_temporal(
    spark: SparkSession, data_dir: str, *, test_share: float = TEST_SHARE
) -> DataFrame:
    """Split the pairs at a global time cutoff, or randomly if the ratings have no timestamp column."""
    return temporal_split(
        aggregate_rating_pairs(Inputs(spark, data_dir).ratings, with_time=True),
        test_share,
    )


def holdout_relevant_books(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    relevant_stars: float = RELEVANT_STARS,
) -> DataFrame:
    """Build ground truth for external rankers: each test user's training books and relevant test books."""
    split = stable_split(
        aggregate_rating_pairs(Inputs(spark, data_dir).ratings), test_share
    )
    is_test = F.col("split") == "test"
    conditions = {
        "rated_books": ~is_test,
        "relevant_books": is_test & (F.col("rating") >= relevant_stars),
    }
    book_lists = (
        F.sort_array(F.collect_list(F.when(condition, F.col("book_id")))).alias(name)
        for name, condition in conditions.items()
    )
    users = split.groupBy("user_id").agg(
        F.count_if(is_test).alias("test_count"), *book_lists
    )
    return users.filter("test_count > 0")
