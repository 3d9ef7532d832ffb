"""Streaming job that serves recommendation requests from ``rec_requests``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.models.lists import check_requests
from shelfrank.models.store import ServingStore, in_rank_order
from shelfrank.plans.inputs import Inputs
from shelfrank.plans.serving import publish_store
from shelfrank.sources.versions import VersionedFolder
from shelfrank.streaming.runner import StreamRun

_RESPONSE_SCHEMA = "request_id bigint, user_id bigint, algorithm string, n int, status string, book_ids array<bigint>"


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append exactly one row per request to the ``responses`` table, with its status and recommended books.

    Models are loaded from ``store_dir``. If it is not set, the first run builds a serving store in
    ``work_dir``. Each micro-batch reads only the buckets that contain its users.
    """
    run = StreamRun(spark, data_dir, work_dir, files_per_batch, poll_seconds)
    if store_dir is None:
        default_store = VersionedFolder(spark, run.path("store"))
        if not default_store.versions():
            publish_store(Inputs(spark, data_dir), default_store, ["lists"])
        store_dir = default_store.path
    recommendation_lists = ServingStore.open(spark, store_dir, ["lists"]).lists

    def build_responses(batch_df: DataFrame) -> DataFrame:
        recs_by_request = recommendation_lists.answer(
            batch_df.filter("status = 'ok'")
        ).groupBy("request_id")
        joined_df = batch_df.join(
            recs_by_request.agg(in_rank_order(F.col("book_id")).alias("book_ids")),
            "request_id",
            "left",
        )
        return joined_df.withColumn("book_ids", F.expr("coalesce(book_ids, array())"))

    with run:
        requests_df = check_requests(
            run.feed("rec_requests").dropDuplicates(["request_id"])
        )
        responses_df = run.relay(
            "answers", requests_df, build_responses, _RESPONSE_SCHEMA
        ).drop("batch")
        run.append_to_table("responses", responses_df.dropDuplicates(["request_id"]))
    return run.table("responses", responses_df)
