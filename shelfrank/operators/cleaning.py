"""Clean raw ratings and aggregate them into user-book pairs for model training.

Ratings have the columns ``user_id``, ``book_id`` and ``rating``; ids may be numbers or strings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import (
    MAX_RATING,
    MIN_RATING,
    is_valid_rating,
    nan_to_null,
)
from shelfrank.operators.combining import union_all
from shelfrank.sources.scratch import stage

PAIR_KEY = ["user_id", "book_id"]
MIN_RATING_COUNT = 3


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a user id, a book id and an in-range rating. Duplicates are preserved."""
    return ratings.filter(is_valid_rating())


def aggregate_rating_pairs(ratings: DataFrame, *, with_time: bool = False) -> DataFrame:
    """Return the mean valid rating for each user-book pair, optionally with the latest timestamp."""
    aggregations = [F.avg("rating").alias("rating")]
    if with_time and "rated_at" in ratings.columns:
        aggregations.append(F.max("rated_at").alias("rated_at"))
    return filter_valid_ratings(ratings).groupBy(*PAIR_KEY).agg(*aggregations)


def to_partial_sums(ratings: DataFrame) -> DataFrame:
    """Convert each valid rating to a ``total`` with ``rows`` = 1. Unlike means, these merge incrementally."""
    return filter_valid_ratings(ratings).selectExpr(
        *PAIR_KEY, "rating AS total", "1L AS rows"
    )


def merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy(*PAIR_KEY).agg(
        F.sum("total").alias("total"), F.sum("rows").alias("rows")
    )


def sums_to_rating_pairs(merged_sums: DataFrame) -> DataFrame:
    """Convert merged partial sums to mean ratings, matching the output of ``aggregate_rating_pairs``."""
    return merged_sums.selectExpr(*PAIR_KEY, "total / rows AS rating")


def filter_by_min_count(df: DataFrame, key: str, min_count: int) -> DataFrame:
    """Keep rows whose key is not null and occurs at least ``min_count`` times."""
    non_null = df.filter(f"{key} IS NOT NULL")
    if min_count <= 1:
        return non_null
    frequent_keys = (
        non_null.groupBy(key).count().filter(f"count >= {int(min_count)}").select(key)
    )
    return non_null.join(stage(frequent_keys), key, "left_semi").select(*df.columns)


def drop_sparse(
    ratings: DataFrame, min_user_ratings: int, min_book_ratings: int
) -> DataFrame:
    """Drop books with too few ratings, then users with too few remaining ratings, in one pass each."""
    book_filtered = filter_by_min_count(ratings, "book_id", min_book_ratings)
    return filter_by_min_count(book_filtered, "user_id", min_user_ratings)


def clean_ratings(
    ratings: DataFrame,
    min_user_ratings: int = MIN_RATING_COUNT,
    min_book_ratings: int = MIN_RATING_COUNT,
    min_rating: float = MIN_RATING,
    max_rating: float = MAX_RATING,
) -> DataFrame:
    """Drop out-of-range ratings, then sparse books and users. Anonymous ratings count towards book totals."""
    in_range = ratings.filter(F.col("rating").between(min_rating, max_rating))
    return drop_sparse(in_range, min_user_ratings, min_book_ratings)


def summarize_retention(
    ratings: DataFrame,
    min_user_ratings: int = MIN_RATING_COUNT,
    min_book_ratings: int = MIN_RATING_COUNT,
) -> DataFrame:
    """Return a single-row summary of how many rows each cleaning rule drops and how many remain."""
    is_in_range = F.col("rating").between(MIN_RATING, MAX_RATING)
    input_counts = ratings.agg(
        F.count("*").alias("rows_in"),
        F.count(nan_to_null("rating")).alias("rated"),
        F.count_if(is_in_range).alias("on_scale"),
    )
    by_user = filter_by_min_count(
        ratings.filter(is_in_range), "book_id", min_book_ratings
    ).groupBy("user_id")
    retained_counts = by_user.count().selectExpr(
        "sum(count) AS on_kept_books",
        f"sum(count) FILTER (WHERE user_id IS NOT NULL AND count >= {int(min_user_ratings)})"
        " AS rows_out",
    )
    counts = union_all([input_counts, retained_counts])
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )
    return totals.selectExpr(
        "rows_in",
        "rows_in - rated AS no_rating",
        "rated - on_scale AS out_of_range",
        "on_scale - on_kept_books AS sparse_book",
        "on_kept_books - rows_out AS sparse_user",
        "rows_out",
        "try_divide(100D * rows_out, rows_in) AS retained_pct",
    )


def sweep_min_counts(ratings: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Report ``clean_ratings`` retention for every book/user threshold combination, reusing one pair table."""
    grid_columns = ["min_book_ratings", "min_user_ratings"]
    threshold_expr = F.explode(F.lit(sorted(set(thresholds))))
    pairs = stage(
        ratings.filter(
            F.col("rating").between(MIN_RATING, MAX_RATING) & F.isnotnull("book_id")
        )
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("rows"))
    )
    book_counts = stage(pairs.groupBy("book_id").agg(F.sum("rows").alias("book_rows")))
    book_filtered = (
        pairs.join(book_counts, "book_id")
        .withColumn("min_book_ratings", threshold_expr)
        .filter("user_id IS NOT NULL AND book_rows >= min_book_ratings")
    )
    user_counts = stage(
        book_filtered.groupBy("min_book_ratings", "user_id").agg(
            F.sum("rows").alias("user_rows"), F.count("*").alias("pairs")
        )
    )
    # A book is retained as long as its most active user meets the user threshold.
    max_user_counts = (
        book_filtered.join(user_counts, ["min_book_ratings", "user_id"])
        .groupBy("min_book_ratings", "book_id")
        .agg(F.max("user_rows").alias("user_rows"))
    )
    retained = (
        union_all([user_counts.withColumn("rows", F.col("user_rows")), max_user_counts])
        .withColumn("min_user_ratings", threshold_expr)
        .filter("user_rows >= min_user_ratings")
    )
    grid = (
        ratings.sparkSession.range(1)
        .select(threshold_expr.alias(grid_columns[0]))
        .withColumn(grid_columns[1], threshold_expr)
    )
    totals = (
        union_all([retained, grid])
        .groupBy(*grid_columns)
        .agg(
            F.expr("coalesce(sum(rows), 0) AS rows_kept"),
            F.count("user_id").alias("user_count"),
            F.count("book_id").alias("book_count"),
            F.sum("pairs").alias("pairs"),
        )
    )
    return totals.withColumn("rows_in", ratings.agg(F.count("*")).scalar()).selectExpr(
        *grid_columns,
        "rows_kept",
        "user_count",
        "book_count",
        "try_divide(100D * rows_kept, rows_in) AS retained_pct",
        "try_divide(pairs, double(user_count) * book_count) AS density",
    )
