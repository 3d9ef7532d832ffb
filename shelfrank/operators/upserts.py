"""Upserts into current-state tables.

Every row stores its source version, and the highest version takes precedence. Merges are therefore
idempotent and independent of the order in which changes are applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.cleaning import PAIR_KEY, filter_valid_ratings
from shelfrank.operators.combining import union_all

# Columns used to compare versions, in order of precedence. Nulls sort lowest.
RATING_VERSION_COLUMNS = ("rated_at", "update_id", "rating")
BOOK_VERSION_COLUMNS = ("changed_at", "change_id")


def latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], *flags: str
) -> DataFrame:
    """Return the row with the highest version per key; ``flags`` are true if true in any row for that key."""
    value_cols = [name for name in df.columns if name not in (*keys, *flags)]
    latest_rows = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias("winner"),
        *(F.max(flag).alias(flag) for flag in flags),
    )
    return latest_rows.select(*keys, "winner.*", *flags)


def unapplied_updates(updates: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the valid, deduplicated updates whose ``update_id`` is not in ``applied``."""
    valid_updates = (
        filter_valid_ratings(updates)
        .select("update_id", *PAIR_KEY, "rating")
        .distinct()
    )
    return valid_updates.join(applied, "update_id", "left_anti")


def current_ratings(history: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and book, breaking timestamp ties by the higher rating."""
    rated_at_sql = (
        "rated_at" if "rated_at" in history.columns else "timestamp(NULL) AS rated_at"
    )
    valid_ratings = filter_valid_ratings(history).selectExpr(
        *PAIR_KEY, "rating", rated_at_sql, "bigint(NULL) AS update_id"
    )
    return latest(valid_ratings, PAIR_KEY, RATING_VERSION_COLUMNS).withColumn(
        "in_base", F.lit(True)
    )


def current_books(books: DataFrame) -> DataFrame:
    return books.selectExpr(
        "*",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "true AS in_base",
    )


def select_changes_to_upsert(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the latest change per key, unless the stored row has the same or a newer version."""
    candidates = union_all(
        [
            stored.withColumn("is_stored", F.lit(True)),
            changes.withColumn("in_base", F.lit(False)),
        ]
    )
    return latest(candidates, keys, [*version_cols, "is_stored"], "in_base").filter(
        "is_stored IS NULL"
    )


def with_outcome(table: DataFrame, change_id_col: str) -> DataFrame:
    """Replace the tracking columns with ``outcome``: 'inserted', 'updated' or 'kept' since the initial load."""
    outcome = (
        F.when(~F.col("in_base"), "inserted")
        .when(F.isnotnull(change_id_col), "updated")
        .otherwise("kept")
    )
    return table.withColumn("outcome", outcome).drop("in_base", change_id_col)
