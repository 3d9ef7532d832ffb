"""Tests that incremental tables and models work without base tables, write only changes, and survive interruptions."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shelfrank.sources.buckets import BucketedTable
from tests import brute_force as bf
from tests.helpers import assert_same_rows, count_scanned_buckets

RATINGS_SCHEMA = "user_id bigint, book_id bigint, rating double"


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def rows_in(files, table):
    return sum(pq.read_metadata(file).num_rows for file in files if table in file.parts)


def test_lookup_and_append_touch_only_the_matching_bucket(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id bigint, value int", ["id"])
    key_df = spark.range(7, 8)
    assert table.read().isEmpty() and table.matching(key_df).isEmpty()
    for _ in range(2):
        table.start_with(
            lambda: spark.range(1000).selectExpr("nullif(id, 0) AS id", "0 AS value")
        )
    files_before = list_parquet_files(tmp_path)
    table.append(key_df.selectExpr("id", "1 AS value"), buckets=50)
    assert (
        len({file.parent for file in files_before}) == 9
        and len(list_parquet_files(tmp_path) - files_before) == 1
    )
    matched_df = table.matching(key_df.selectExpr("int(id) AS id"))
    assert sorted(matched_df.collect()) == [(7, 0), (7, 1)] and count_scanned_buckets(
        matched_df
    ) == [1]
    assert table.unkeyed().collect() == [(None, 0)] and table.read().count() == 1001
    assert table.matching(key_df.limit(0)).isEmpty()


def history(num_books):
    """Generate eight ratings per user; every second user also rates book 0, making it a hot key."""
    rng = random.Random(num_books)
    histories = [
        [*rng.sample(range(1, num_books), 8), *[0] * (user % 2)]
        for user in range(3 * num_books)
    ]
    return [
        (user, book, float(rng.randint(1, 5)))
        for user, book_ids in enumerate(histories)
        for book in book_ids
    ]


def assert_refresh_equals_rebuild(spark, stored_model, rows, new_rows):
    previous_ranks = {
        row[:2]: row[2]
        for row in bf.Collaborative(
            bf.mean_rating_by_pair(rows), "book"
        ).neighbor_rows()
    }
    updates = [(*row, update_id) for update_id, row in enumerate(new_rows, len(rows))]
    stored_model.refresh(
        spark.createDataFrame(updates, f"{RATINGS_SCHEMA}, update_id long")
    )
    rows += new_rows
    rebuilt = bf.Collaborative(bf.mean_rating_by_pair(rows), "book").neighbor_rows()
    assert_same_rows(
        stored_model.neighbors(),
        [(*row, previous_ranks.get(row[:2])) for row in rebuilt],
    )
