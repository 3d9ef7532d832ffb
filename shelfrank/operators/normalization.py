"""Rating normalization to remove per-user bias.

User statistics are aggregated and joined back, because a window would sort all rows of the most
active user in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import EPSILON, snap_to_zero
from shelfrank.operators.cleaning import PAIR_KEY, filter_valid_ratings
from shelfrank.sources.scratch import stage


def normalize(pairs: DataFrame) -> DataFrame:
    """Add ``user_mean``, ``centered`` and ``z_score``; the z-score is null for a user with one pair."""
    user_stats = pairs.groupBy("user_id").agg(
        F.avg("rating").alias("user_mean"), F.stddev_samp("rating").alias("deviation")
    )
    centered = snap_to_zero(F.expr("rating - user_mean"))
    scale = F.when(F.col("deviation") < EPSILON, 1.0).otherwise(F.col("deviation"))
    return (
        pairs.join(stage(user_stats), "user_id")
        .withColumns({"centered": centered, "z_score": centered / scale})
        .drop("deviation")
    )


def build_user_item_matrix(ratings: DataFrame) -> DataFrame:
    """Build the sparse user-item matrix with raw and centered values, summing duplicate ratings."""
    cells = stage(
        filter_valid_ratings(ratings)
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("row_count"), F.sum("rating").alias("rating_sum"))
    )
    user_means = cells.groupBy("user_id").agg(
        F.expr("sum(rating_sum) / sum(row_count) AS user_mean")
    )
    return cells.join(stage(user_means), "user_id").select(
        *cells.columns,
        F.expr("rating_sum / row_count AS rating_mean"),
        snap_to_zero(F.expr("rating_sum - row_count * user_mean")).alias(
            "centered_sum"
        ),
    )
