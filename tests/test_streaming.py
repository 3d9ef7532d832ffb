"""Test that streaming results are unaffected by batching, event order, redelivery and restarts."""

import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfrank.jobs import discover_jobs
from shelfrank.session import run_concurrently
from shelfrank.streaming.ratings import stream_book_popularity
from shelfrank.streaming.runner import StreamRun
from tests.helpers import SQL_FILES, assert_same_rows, run_sql
from tests.small_site import (
    START_TIME,
    generate_edge_case_tables,
    write_site,
    write_table,
)

SOURCES_BY_JOB = {
    "stream_clean_ratings": ["rating_updates"],
    "stream_book_popularity": ["rating_updates"],
    "stream_user_profiles": ["rating_updates"],
    "stream_daily_quality": ["rating_updates"],
    "stream_prediction_error": ["rating_updates"],
    "stream_list_hits": ["shown_books", "ratings"],
    "stream_serve_requests": ["rec_requests"],
    "stream_fresh_recommendations": ["rating_updates"],
}


def inject_failure_before_commit(patch):
    """Make a micro-batch fail after writing its tables but before Spark commits it."""
    original_each_batch = StreamRun.each_batch

    def failing_each_batch(run, name, stream, handler, *mode):
        def process_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise RuntimeError("stopped for the test")

        original_each_batch(run, name, stream, process_and_fail, *mode)

    patch.setattr(StreamRun, "each_batch", failing_each_batch)


@pytest.mark.parametrize("name", SOURCES_BY_JOB)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_site, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables()
    data_dir = write_site(
        tmp_path / "data",
        **{t: tables[t] for t in tables if t not in SOURCES_BY_JOB[name]},
    )

    def write_source_files(part):
        for source in SOURCES_BY_JOB[name]:
            duplicates = tables[source][:30]
            write_table(
                f"{data_dir}/{source}.parquet/{part}.parquet",
                source,
                tables[source][part::3] + duplicates,
            )

    def run_job():
        return discover_jobs()[name](
            spark, data_dir, work_dir=str(tmp_path / "work"), files_per_batch=1
        )

    write_source_files(0)
    run_job()
    write_source_files(1)
    write_source_files(2)
    if name != "stream_clean_ratings":
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="for the test"
        ):
            inject_failure_before_commit(patch)
            run_job()
    expected = (
        run_sql(name, odd_site.data_dir)
        if name in SQL_FILES
        else getattr(odd_site, name)()
    )
    assert_same_rows(run_job(), expected)


def test_state_store_has_one_row_per_pair_and_batch_writes_only_changed_book(
    spark, tmp_path
):
    source_dir = f"{tmp_path}/rating_updates.parquet"
    work_dir = str(tmp_path / "work")
    write_table(
        f"{source_dir}/0.parquet",
        "rating_updates",
        [(n, n % 50, n % 20, 2.0, None, START_TIME) for n in range(300)],
    )
    stream_book_popularity(spark, str(tmp_path), work_dir=work_dir)
    late_and_new_updates = [
        (-1, 3, 3, 1.0, None, START_TIME),
        (300, 7, 7, 4.5, START_TIME, START_TIME),
    ]
    write_table(f"{source_dir}/1.parquet", "rating_updates", late_and_new_updates)
    popularity_df = stream_book_popularity(spark, str(tmp_path), work_dir=work_dir)
    assert_same_rows(
        popularity_df,
        [(b, 5, 2.5, START_TIME) if b == 7 else (b, 5, 2.0, None) for b in range(20)],
    )
    assert (
        spark.read.format("statestore")
        .load(f"{work_dir}/checkpoints/replacements")
        .count()
        == 100
    )
    assert spark.read.parquet(f"{work_dir}/popularity").filter("batch = 1").count() == 1


def test_chained_queries_process_polled_source(spark, tmp_path):
    source_dir = f"{tmp_path}/rating_updates.parquet"
    work_dir = tmp_path / "work"
    write_table(
        f"{source_dir}/0.parquet",
        "rating_updates",
        [
            (1, 1, 9, 2.0, START_TIME, START_TIME),
            (2, 1, 9, 4.0, START_TIME, START_TIME),
        ],
    )

    def await_output_and_stop():
        deadline = time.monotonic() + 300
        while (
            not list(work_dir.glob("popularity/bucket*/*.parquet"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()

    polling_job = partial(
        stream_book_popularity,
        spark,
        str(tmp_path),
        work_dir=str(work_dir),
        poll_seconds=1,
    )
    popularity_df, _ = run_concurrently(spark, polling_job, await_output_and_stop)
    assert_same_rows(popularity_df, [(9, 1, 4.0, START_TIME)])
