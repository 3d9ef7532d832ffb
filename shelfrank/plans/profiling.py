"""Profiling and data quality reports for the raw ratings."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.cleaning import PAIR_KEY
from shelfrank.operators.combining import union_all
from shelfrank.operators.profiling import (
    QUALITY_RULES,
    matrix_shape,
    monthly_size_estimates,
    profile,
    quality_checks,
    rating_stats,
    star_distribution,
)
from shelfrank.plans.inputs import Inputs
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import stage

log = logging.getLogger(__name__)


def _profile_and_warn(source: str, ratings: DataFrame) -> DataFrame:
    report = stage(profile(ratings))
    for check in quality_checks(report).filter("triggered").collect():
        log.warning(
            "%s: %s (%.4f)",
            source,
            QUALITY_RULES[check.check_name].message,
            check.value,
        )
    return report


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of rating volume, values, sparsity and activity, and log quality warnings."""
    return _profile_and_warn("ratings", Inputs(spark, data_dir).ratings).drop(
        "mode_share"
    )


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four data quality checks on the ratings and reviews, reporting each measured value."""
    inputs = Inputs(spark, data_dir)
    sources = {"ratings": inputs.ratings, "reviews": inputs.review_ratings}
    reports = run_concurrently(
        spark, *(partial(_profile_and_warn, *item) for item in sources.items())
    )
    return union_all(
        quality_checks(report).select(F.lit(source).alias("source"), "*")
        for source, report in zip(sources, reports)
    )


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the user-item matrix shape, cell count and density for the raw ratings and reviews."""
    inputs = Inputs(spark, data_dir)
    sources = {"ratings": inputs.ratings, "reviews": inputs.review_ratings}
    return union_all(
        matrix_shape(df).select(F.lit(source).alias("source"), "*")
        for source, df in sources.items()
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each rating value, including invalid values."""
    return star_distribution(Inputs(spark, data_dir).ratings)


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and spread of each user's raw ratings."""
    stats = rating_stats(Inputs(spark, data_dir).ratings, "user_id", "book_id")
    return stats.withColumnRenamed("partners", "distinct_books")


def book_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and spread of each book's raw ratings, with an ``in_catalog`` flag."""
    inputs = Inputs(spark, data_dir)
    stats = rating_stats(inputs.ratings, "book_id", "user_id")
    catalog_books = inputs.table("books").selectExpr("book_id", "true AS in_catalog")
    return (
        stats.withColumnRenamed("partners", "distinct_users")
        .join(catalog_books, "book_id", "left")
        .fillna(False, ["in_catalog"])
    )


def rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 'user', 'book' and 'global' means over pairs, which serve as fallback predictions."""
    groups = Inputs(spark, data_dir).pairs.groupingSets(
        [["user_id"], ["book_id"], []], *PAIR_KEY
    )
    means = groups.agg(
        F.count("*").alias("rating_count"), F.avg("rating").alias("mean_rating")
    )
    scope = F.when(F.isnotnull("user_id"), "user").when(F.isnotnull("book_id"), "book")
    return means.select(scope.otherwise("global").alias("scope"), "*")


def approx_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, book and cell counts per month and overall in a single scan."""
    return monthly_size_estimates(Inputs(spark, data_dir).ratings)
