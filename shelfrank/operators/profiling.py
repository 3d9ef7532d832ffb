"""Data profiling of raw ratings before cleaning. Non-finite ratings are treated as missing."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.dates import utc_month
from shelfrank.functions.scores import (
    MAX_RATING,
    MIN_RATING,
    finite_or_null,
    sample_stddev,
)
from shelfrank.operators.cleaning import PAIR_KEY, filter_valid_ratings
from shelfrank.operators.combining import combine_summaries, union_all
from shelfrank.sources.scratch import stage


class QualityRule(NamedTuple):
    measure: str
    comparison: str
    threshold: float
    message: str

    def triggered(self) -> Column:
        return F.expr(
            f"coalesce({self.measure} {self.comparison} {self.threshold}D, false)"
        )


# Data quality rules that trigger a warning in the profile.
QUALITY_RULES = {
    "sparsity": QualityRule(
        "sparsity", ">", 0.99, "Over 99% of the user-book matrix is empty"
    ),
    "imbalance": QualityRule(
        "mode_share", ">", 0.5, "One star value has over half of all ratings"
    ),
    "user_median": QualityRule(
        "user_count_median", "<", 3.0, "The median user has under 3 ratings"
    ),
    "book_median": QualityRule(
        "book_count_median", "<", 3.0, "The median book has under 3 ratings"
    ),
}

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def _with_finite_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.select(*PAIR_KEY, finite_or_null("rating").alias("rating"))


def _rating_counts(ratings: DataFrame) -> DataFrame:
    finite_ratings = _with_finite_ratings(ratings).filter("rating IS NOT NULL")
    counts = finite_ratings.groupBy("rating").agg(F.count("*").alias("rating_count"))
    total = counts.agg(F.sum("rating_count")).scalar()
    return counts.withColumn("share", F.col("rating_count") / total)


def _rating_mode() -> Column:
    return F.expr("min_by(rating, struct(-rating_count, rating))")


def star_distribution(ratings: DataFrame) -> DataFrame:
    """Return the count and share of each rating value; ties for the mode go to the lowest rating."""
    counts = _rating_counts(ratings)
    return counts.withColumns(
        {
            "is_most_common": F.col("rating") == counts.agg(_rating_mode()).scalar(),
            "in_range": F.col("rating").between(MIN_RATING, MAX_RATING),
        }
    )


def rating_stats(ratings: DataFrame, key: str, distinct_col: str) -> DataFrame:
    """Return the rating count, mean, standard deviation and distinct count of ``distinct_col`` per ``key``."""
    return (
        _with_finite_ratings(ratings)
        .filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            F.count("rating").alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            sample_stddev("rating").alias("std_rating"),
            F.count_distinct(distinct_col).alias("partners"),
        )
    )


def _summarize_by_scope(ratings: DataFrame) -> DataFrame:
    """Aggregate in a single scan to one row per ``scope`` ('user', 'book', 'cell') and per 'stars' value.

    The exact median keeps one counter per distinct count, and n rows yield at most about sqrt(2n) of those.
    """
    flagged_ratings = _with_finite_ratings(ratings).selectExpr(
        "*",
        "rating AS stars",
        "isnotnull(user_id) AND isnotnull(book_id) AND isnotnull(rating) AS is_whole",
    )
    scope_sql = """CASE WHEN grouping(stars) = 0 THEN 'stars' WHEN grouping(book_id) = 1 THEN 'user'
                    WHEN grouping(user_id) = 1 THEN 'book' ELSE 'cell' END AS scope"""
    groups = flagged_ratings.groupingSets(
        [["user_id"], ["book_id"], PAIR_KEY, ["stars"]], *PAIR_KEY, "stars"
    ).agg(
        F.expr(scope_sql),
        F.count("*").alias("rows"),
        F.count("rating").alias("n"),
        F.avg("rating").alias("mean"),
        F.max("is_whole").alias("in_matrix"),
    )
    valid_groups = groups.filter(
        "scope = 'stars' OR user_id IS NOT NULL OR book_id IS NOT NULL"
    )
    return valid_groups.groupBy("scope", "stars").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("members"),
        F.count_if("in_matrix").alias("in_matrix"),
        F.expr("count_if(in_matrix AND mean != 0) AS non_zero"),
        F.avg("n").alias("count_mean"),
        F.median("n").alias("count_median"),
        sample_stddev("n").alias("count_std"),
        F.min("n").alias("count_min"),
        F.max("n").alias("count_max"),
        F.avg("mean").alias("avg_mean"),
        sample_stddev("mean").alias("avg_std"),
    )


def _scope_metric_sql(scope: str, metric: str) -> str:
    return f"max({metric}) FILTER (WHERE scope = '{scope}')"


def _shape_from_summaries(summaries: DataFrame) -> DataFrame:
    counts = summaries.selectExpr(
        *(
            f"coalesce({_scope_metric_sql(scope, 'in_matrix')}, 0) AS {scope}_count"
            for scope in ("user", "book")
        ),
        f"coalesce({_scope_metric_sql('cell', 'non_zero')}, 0) AS non_zero_cells",
    )
    return counts.selectExpr(
        "user_count",
        "book_count",
        "try_multiply(user_count, book_count) AS total_cells",
        "non_zero_cells",
        "try_divide(non_zero_cells, double(user_count) * book_count) AS density",
        "1 - density AS sparsity",
    )


def matrix_shape(ratings: DataFrame) -> DataFrame:
    """Return a one-row summary of the user-item matrix, using rows with both ids and a finite rating.

    A cell holds the mean of its ratings and counts as empty if that is 0. ``density`` and ``sparsity``
    are null if the matrix has no cells; ``total_cells`` is null on 64-bit overflow.
    """
    return _shape_from_summaries(_summarize_by_scope(ratings))


def profile(ratings: DataFrame) -> DataFrame:
    """Return a one-row profile: size, rating distribution, sparsity, and activity per user and per book."""
    summaries = stage(_summarize_by_scope(ratings))
    counts = summaries.filter("stars IS NOT NULL").selectExpr(
        "stars AS rating", "rows AS rating_count"
    )
    overall = counts.selectExpr(
        "struct(sum(rating_count) AS n, sum(rating * rating_count) AS total)"
    )
    shares = counts.withColumn("overall", overall.scalar()).selectExpr(
        "*", "rating_count / overall.n AS share", "overall.total / overall.n AS mean"
    )
    sum_of_squares_sql = (
        "if(count(*) > 1, sum(rating_count * pow(rating - mean, 2)), 0)"
    )
    rating_summary = shares.agg(
        F.max("mean").alias("rating_mean"),
        F.expr(
            f"sqrt(try_divide({sum_of_squares_sql}, sum(rating_count) - 1)) AS rating_std"
        ),
        F.min("rating").alias("rating_min"),
        F.max("rating").alias("rating_max"),
        _rating_mode().alias("rating_mode"),
        F.expr("-sum(share * log2(share + 1e-10)) AS rating_entropy"),
        F.max("share").alias("mode_share"),
    )
    metric_cols = [
        name for name in summaries.columns if name.startswith(("count_", "avg_"))
    ]
    activity = summaries.selectExpr(
        "coalesce(sum(rows) FILTER (WHERE scope = 'stars'), 0) AS total_ratings",
        *(
            f"coalesce({_scope_metric_sql(scope, 'members')}, 0) AS unique_{scope}s"
            for scope in ("user", "book")
        ),
        *(
            f"{_scope_metric_sql(scope, name)} AS {scope}_{name}"
            for scope in ("user", "book")
            for name in metric_cols
        ),
    )
    report = combine_summaries(
        rating_summary,
        _shape_from_summaries(summaries).select("non_zero_cells", "sparsity"),
        activity,
    )
    leading_cols = ["total_ratings", "unique_users", "unique_books"]
    return report.select(
        *leading_cols,
        F.expr("try_divide(total_ratings, unique_users) AS rows_per_user"),
        F.expr("try_divide(total_ratings, unique_books) AS rows_per_book"),
        *(name for name in report.columns if name not in leading_cols),
        sum(rule.triggered().cast("int") for rule in QUALITY_RULES.values()).alias(
            "warning_count"
        ),
    )


def quality_checks(report: DataFrame) -> DataFrame:
    """Return one row per data quality rule, with the value measured by ``profile``."""
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(rule.measure).alias("value"),
            F.lit(rule.threshold).alias("threshold"),
            rule.triggered().alias("triggered"),
        )
        for name, rule in QUALITY_RULES.items()
    ]
    return report.select(F.inline(F.array(*checks)))


def monthly_size_estimates(ratings: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct users, books and cells per UTC month and overall ('all').

    The ratings are scanned once; the overall row merges the monthly HyperLogLog sketches.
    """
    sketch_keys = {
        "approx_users": ["user_id"],
        "approx_books": ["book_id"],
        "approx_cells": PAIR_KEY,
    }
    month = utc_month("rated_at") if "rated_at" in ratings.columns else F.lit(None)
    monthly_sketches = (
        filter_valid_ratings(ratings)
        .groupBy(F.coalesce(month, F.lit("unknown")).alias("month"))
        .agg(
            F.count("*").alias("rating_count"),
            *(
                F.hll_sketch_agg(F.xxhash64(*keys), _SKETCH_BITS).alias(name)
                for name, keys in sketch_keys.items()
            ),
        )
    )
    periods = monthly_sketches.withColumn(
        "period", F.explode(F.array("month", F.lit("all")))
    )
    overall = ratings.sparkSession.range(1).selectExpr(
        "'all' AS period", "0L AS rating_count"
    )
    return (
        union_all([periods, overall])
        .groupBy("period")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in sketch_keys
            ),
        )
    )
