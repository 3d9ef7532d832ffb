"""Refresh users' recommendations as their ratings arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.models.base import DEFAULT_LIST_LENGTH
from shelfrank.models.collaborative import CollaborativeModel
from shelfrank.models.content import BookVectors, ContentModel
from shelfrank.models.hybrid import HybridModel
from shelfrank.models.matrix import RatingMatrix
from shelfrank.operators.cleaning import (
    PAIR_KEY,
    merge_partial_sums,
    sums_to_rating_pairs,
    to_partial_sums,
    filter_valid_ratings,
)
from shelfrank.plans.inputs import Inputs
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import stage
from shelfrank.sources.versions import VersionedFolder
from shelfrank.streaming.runner import StreamRun, current_rows, with_batch_id

_ENTRY_SCHEMA = "rank int, book_id bigint, predicted_rating double, confidence double, cf_rating double, cb_rating double"


def _load_or_fit_models(
    inputs: Inputs, model_dir: str
) -> tuple[RatingMatrix, BookVectors]:
    """Load the rating matrix and book vectors, fitting them on historical data on the first run."""
    model_store = VersionedFolder(inputs.spark, model_dir)
    if not model_store.versions():
        with model_store.publish() as version_dir:
            run_concurrently(
                inputs.spark,
                lambda: inputs.matrix.save(f"{version_dir}/matrix"),
                lambda: inputs.book_vectors().save(f"{version_dir}/content"),
            )
    version_dir = model_store.current()
    return RatingMatrix.load(inputs.spark, f"{version_dir}/matrix"), BookVectors.load(
        inputs.spark, f"{version_dir}/content"
    )


def stream_fresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = DEFAULT_LIST_LENGTH,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Refresh hybrid recommendations in the ``lists`` change log for each new or existing user who rates a book.

    The models are fitted once on historical data. An update affects only that user's mean, neighbors,
    profile and blend weights, so it never changes another user's recommendations. Books unseen during
    training contribute to the mean and blend weights but are not recommended.
    """
    run = StreamRun(spark, data_dir, work_dir, files_per_batch, poll_seconds)
    inputs = Inputs(spark, data_dir)
    sums_log = run.change_log(
        "sums", "user_id bigint, book_id bigint, total double, rows bigint", ["user_id"]
    )
    recommendations_log = run.change_log(
        "lists", f"user_id bigint, entries array<struct<{_ENTRY_SCHEMA}>>", ["user_id"]
    )
    (matrix, vectors), _ = run_concurrently(
        spark,
        partial(_load_or_fit_models, inputs, run.path("models")),
        partial(
            sums_log.start_with,
            lambda: with_batch_id(
                merge_partial_sums(to_partial_sums(inputs.ratings)), -1
            ),
        ),
    )

    def process_batch(updated_sums: DataFrame, batch_id: int) -> None:
        users = stage(updated_sums.select("user_id").distinct())
        sums_log.append(with_batch_id(updated_sums, batch_id))
        partial_sums = current_rows(
            sums_log.matching(users).withColumn("is_history", F.col("batch") < 0),
            [*PAIR_KEY, "is_history"],
        )
        pairs = stage(sums_to_rating_pairs(merge_partial_sums(partial_sums)))
        collaborative = CollaborativeModel.fold_in(matrix, RatingMatrix.build(pairs))
        recommendations = HybridModel(
            collaborative, ContentModel(vectors, pairs)
        ).recommend(users, n)
        entries = F.sort_array(
            F.collect_list(F.struct(*recommendations.columns[1:]))
        ).alias("entries")
        recommendations_log.append(
            with_batch_id(
                users.join(
                    recommendations.groupBy("user_id").agg(entries), "user_id", "left"
                ),
                batch_id,
            )
        )

    with run:
        updates = filter_valid_ratings(run.feed("rating_updates")).dropDuplicates(
            ["update_id"]
        )
        run.each_batch(
            "lists", merge_partial_sums(to_partial_sums(updates)), process_batch
        )
    return current_rows(recommendations_log.read(), recommendations_log.keys).select(
        "user_id", F.inline("entries")
    )
