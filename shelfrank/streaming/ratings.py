"""Streaming jobs that consume the ``rating_updates`` feed.

No job sets a watermark, so each update counts exactly once, however late it arrives or is redelivered.
See ``StreamRun`` for ``work_dir``, ``files_per_batch`` and ``poll_seconds``.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfrank.functions.dates import DAY_MICROS, utc_date
from shelfrank.functions.labels import profile_type
from shelfrank.functions.scores import (
    MAX_RATING,
    MIN_RATING,
    is_valid_rating,
    nan_to_null,
)
from shelfrank.models.collaborative import CollaborativeModel, NeighborSettings
from shelfrank.models.matrix import RatingMatrix
from shelfrank.operators.catalog import build_users_table
from shelfrank.operators.cleaning import PAIR_KEY, filter_valid_ratings
from shelfrank.operators.combining import union_all
from shelfrank.operators.profiling import QUALITY_RULES
from shelfrank.plans.inputs import Inputs
from shelfrank.sources.scratch import stage
from shelfrank.sources.versions import VersionedFolder
from shelfrank.streaming.runner import StreamRun, current_rows, with_batch_id

# Represents a null timestamp, which sorts before all others.
_NULL_TIMESTAMP_SENTINEL = -(2**63)

# Ratings are summed as decimals so that totals do not depend on micro-batch boundaries.
_DECIMAL_TYPE = "decimal(20, 18)"

_HISTORY_BATCH = -1


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["update_id"])


def stream_clean_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append valid updates to ``clean`` and invalid ones to ``quarantine``, with the reason in ``status``."""
    status = (
        F.when(nan_to_null("rating").isNull(), "no_rating")
        .when(~F.col("rating").between(MIN_RATING, MAX_RATING), "out_of_range")
        .when(F.isnull("book_id"), "no_book")
        .when(F.isnull("user_id"), "no_user")
        .otherwise("accepted")
    )
    with StreamRun(spark, data_dir, work_dir, files_per_batch, poll_seconds) as run:
        updates = (
            run.feed("rating_updates").drop("received_at").withColumn("status", status)
        )
        run.append_to_table(
            "clean", _deduplicate_updates(updates.where("status = 'accepted'"))
        )
        run.append_to_table(
            "quarantine", _deduplicate_updates(updates.where("status != 'accepted'"))
        )
    return union_all(run.table(name, updates) for name in ("clean", "quarantine"))


def rating_replacements(updates: DataFrame) -> DataFrame:
    """Convert a stream of valid updates into changes to the current rating of each user-book pair.

    Rows contain ``user_id, book_id, rated_at, rating`` and the ``replaced`` rating (null for a first rating).
    The state store holds one small row per pair. Stale and duplicate updates produce no output.
    """
    state_columns = ["time", "update_id", "rating"]

    def update_latest_rating(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = max(
            row
            for pdf in batches
            for row in zip(*(pdf[name].tolist() for name in state_columns))
        )
        previous = state.getOption
        if previous is None or latest > previous:
            state.update(latest)
            change = *key, latest[0], latest[2], previous[2] if previous else 0.0
            yield pd.DataFrame(
                [change], columns=[*PAIR_KEY, "time", "rating", "replaced"]
            )

    timestamped = updates.withColumn(
        "time", F.coalesce(F.unix_micros("rated_at"), F.lit(_NULL_TIMESTAMP_SENTINEL))
    )
    changes = (
        timestamped.select(*PAIR_KEY, *state_columns)
        .groupBy(*PAIR_KEY)
        .applyInPandasWithState(
            update_latest_rating,
            "user_id bigint, book_id bigint, time bigint, rating double, replaced double",
            "time bigint, update_id bigint, rating double",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    rated_at = F.timestamp_micros(
        F.nullif("time", F.lit(_NULL_TIMESTAMP_SENTINEL))
    ).alias("rated_at")
    return changes.select(
        *PAIR_KEY, rated_at, "rating", F.nullifzero("replaced").alias("replaced")
    )


def stream_book_popularity(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each book's rater count and mean rating, using only each user's latest rating.

    Totals are updated incrementally from the ``replacements`` table, so popular books are never fully
    recomputed. Updated books are appended to the ``popularity`` change log.
    """
    count_expr = "count_if(replaced IS NULL)"
    sum_expr = f"sum(rating::{_DECIMAL_TYPE} - coalesce(replaced, 0)::{_DECIMAL_TYPE})"
    with StreamRun(spark, data_dir, work_dir, files_per_batch, poll_seconds) as run:
        changes = run.append_to_table(
            "replacements",
            rating_replacements(filter_valid_ratings(run.feed("rating_updates"))),
        )
        totals = changes.groupBy("book_id").agg(
            F.expr(f"{count_expr} AS rating_count"),
            F.expr(f"try_divide(double({sum_expr}), {count_expr}) AS avg_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
        popularity_log = run.log_changes("popularity", totals, ["book_id"])
    return current_rows(popularity_log.read(), popularity_log.keys)


def stream_user_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update the user catalog and track profile type changes from the historical baseline.

    The ``users`` change log is seeded from historical ratings, and each micro-batch appends its updated users.
    """
    run = StreamRun(spark, data_dir, work_dir, files_per_batch, poll_seconds)
    users_log = run.change_log(
        "users",
        "user_id bigint, rating_count bigint, avg_rating double, new_ratings bigint, "
        "profile_type string, previous_type string",
        ["user_id"],
    )
    users_log.start_with(
        lambda: with_batch_id(
            build_users_table(Inputs(spark, data_dir).ratings), _HISTORY_BATCH
        ).selectExpr("*", "0L AS new_ratings", "profile_type AS previous_type")
    )

    def process_batch(updated_totals: DataFrame, batch_id: int) -> None:
        history = (
            users_log.matching(updated_totals)
            .where(F.col("batch") == _HISTORY_BATCH)
            .distinct()
        )
        profiles = updated_totals.join(
            history.drop("new_ratings"), "user_id", "left"
        ).fillna(0, ["rating_count", "avg_rating"])
        count = F.col("rating_count") + F.col("new_ratings")
        mean = F.expr("avg_rating * rating_count + double(total)") / count
        updated_columns = {
            "rating_count": count,
            "avg_rating": mean,
            "profile_type": profile_type(count),
        }
        users_log.append(with_batch_id(profiles.withColumns(updated_columns), batch_id))

    with run:
        updates = _deduplicate_updates(
            filter_valid_ratings(run.feed("rating_updates"))
        ).groupBy("user_id")
        totals = updates.agg(
            F.count("*").alias("new_ratings"),
            F.expr(f"sum(rating::{_DECIMAL_TYPE}) AS total"),
        )
        run.each_batch("users", totals, process_batch)
    return current_rows(users_log.read(), users_log.keys)


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track invalid rows, late rows and rating imbalance per UTC day. Late updates count toward their event date.

    The state store holds counts per day and rating value. Updated days are appended to the ``days`` change log.
    """
    run = StreamRun(spark, data_dir, work_dir, files_per_batch, poll_seconds)
    quality_log = run.change_log(
        "days",
        "rating_day date, update_count bigint, invalid_count bigint, late_count bigint, "
        "avg_rating double, top_share double, imbalanced boolean",
        ["rating_day"],
    )
    is_late = F.unix_micros("received_at") - F.unix_micros("rated_at") > DAY_MICROS
    counts = (
        _deduplicate_updates(run.feed("rating_updates"))
        .groupBy(
            utc_date(F.coalesce("rated_at", "received_at")).alias("rating_day"),
            F.when(is_valid_rating(), F.col("rating")).alias("stars"),
        )
        .agg(F.count("*").alias("updates"), F.count_if(is_late).alias("late"))
    )
    valid_count = F.when(F.isnotnull("stars"), F.col("updates"))
    top_share = F.max(valid_count) / F.sum(valid_count)

    def process_batch(all_counts: DataFrame, batch_id: int) -> None:
        summaries = all_counts.groupBy("rating_day").agg(
            F.sum("updates").alias("update_count"),
            F.expr("sum(if(stars IS NULL, updates, 0)) AS invalid_count"),
            F.sum("late").alias("late_count"),
            (F.sum(valid_count * F.col("stars")) / F.sum(valid_count)).alias(
                "avg_rating"
            ),
            top_share.alias("top_share"),
            (top_share > QUALITY_RULES["imbalance"].threshold)
            .eqNullSafe(True)
            .alias("imbalanced"),
        )
        quality_log.append(
            with_batch_id(
                summaries.join(
                    quality_log.read(), ["rating_day", "update_count"], "left_anti"
                ),
                batch_id,
            )
        )

    with run:
        run.each_batch("days", counts, process_batch, "complete")
    return current_rows(quality_log.read(), quality_log.keys)


def _load_or_fit_item_model(inputs: Inputs, model_dir: str) -> CollaborativeModel:
    """Load the item-based model from ``model_dir``, fitting it on historical ratings on the first run."""
    model_store = VersionedFolder(inputs.spark, model_dir)
    if not model_store.versions():
        with model_store.publish() as version_dir:
            inputs.matrix.save(f"{version_dir}/matrix")
            CollaborativeModel.fit(inputs.matrix, NeighborSettings("item-item")).save(
                f"{version_dir}/cf_item"
            )
    version_dir = model_store.current()
    return CollaborativeModel.load(
        f"{version_dir}/cf_item",
        RatingMatrix.load(inputs.spark, f"{version_dir}/matrix"),
    )


def stream_prediction_error(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track the saved item-based model's error on incoming ratings per UTC day to monitor model drift."""
    run = StreamRun(spark, data_dir, work_dir, files_per_batch, poll_seconds)
    model = _load_or_fit_item_model(Inputs(spark, data_dir), run.path("model"))

    def aggregate_errors(updates: DataFrame) -> DataFrame:
        predictions = (
            model.predict(stage(updates.select(*PAIR_KEY).distinct()))
            .join(model.matrix.users.select("user_id", "user_mean"), "user_id", "left")
            .join(model.matrix.books.select("book_id", "book_mean"), "book_id", "left")
        )
        scored = updates.join(stage(predictions), PAIR_KEY).withColumn(
            "error", F.expr("predicted_rating - rating")
        )
        return scored.groupBy(utc_date("received_at").alias("received_day")).agg(
            F.count("*").alias("scored"),
            F.expr("count_if(user_mean IS NULL OR book_mean IS NULL) AS cold"),
            F.expr("sum(error * error) AS squares"),
            F.expr("sum(abs(error)) AS sizes"),
        )

    with run:
        ddl = "received_day date, scored bigint, cold bigint, squares double, sizes double"
        error_sums = run.relay(
            "error_sums",
            _deduplicate_updates(filter_valid_ratings(run.feed("rating_updates"))),
            aggregate_errors,
            ddl,
        )
        daily_metrics = (
            error_sums.dropDuplicates(["batch", "received_day"])
            .groupBy("received_day")
            .agg(
                F.sum("scored").alias("scored_count"),
                F.sum("cold").alias("cold_count"),
                F.expr("sqrt(sum(squares) / sum(scored)) AS rmse"),
                F.expr("sum(sizes) / sum(scored) AS mae"),
            )
        )
        metrics_log = run.log_changes("days", daily_metrics, ["received_day"])
    return current_rows(metrics_log.read(), metrics_log.keys)
