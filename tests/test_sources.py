"""Test reading the supported input formats and round-tripping outputs."""

import json
import logging
import os
from collections import Counter
from pathlib import Path

import pytest

from shelfrank.plans import catalogs, ingestion, preparation, profiling
from shelfrank.plans.inputs import Inputs
from shelfrank.sources.exports import read_csv
from shelfrank.sources.formats import InputFormat
from shelfrank.sources.rating_files import read_lines
from shelfrank.sources.scratch import scratch_path, scratch_scope, stage
from shelfrank.sources.tables import read_table
from shelfrank.sources.versions import VersionedFolder
from tests.helpers import assert_same_rows, read_json_records, collect_rows
from tests.small_site import (
    START_TIME,
    generate_edge_case_tables,
    write_site,
    write_table,
)


def current(spark, folder):
    return VersionedFolder(spark, str(folder)).current()


@pytest.mark.parametrize(
    ("text", "row"),
    [
        ("Book_id,User_id,Rating\n7,1,4.5", (1, 7, 4.5)),
        ('User_id,Title,review/score\nR1,"A, ""B""",3', ("R1", 'A, "B"', 3.0)),
        (
            f"user_id,book_id,rating,timestamp\n1,7,x,{START_TIME.timestamp():.0f}",
            (1, 7, None, START_TIME),
        ),
    ],
)
def test_csv_ratings_are_mapped_to_standard_schema(spark, tmp_path, text, row):
    (tmp_path / "ratings.csv").write_text(text)
    assert_same_rows(read_table(spark, str(tmp_path), "ratings"), [row])


@pytest.mark.parametrize(
    ("header", "message"),
    [
        ("user_id,book_id,stars", "no rating column"),
        ("user_id,rating", "neither a book_id nor a title"),
    ],
)
def test_ratings_missing_required_column_are_rejected(spark, tmp_path, header, message):
    (tmp_path / "ratings.csv").write_text(header)
    for job in (preparation.prepare_datasets, profiling.validation_report):
        with pytest.raises(ValueError, match=message):
            job(spark, str(tmp_path))


def test_missing_ratings_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No ratings table"):
        preparation.prepare_datasets(spark, str(tmp_path))


def test_prepared_csv_round_trips_and_is_replaced_on_rerun(spark, odd_site, tmp_path):
    def normalize_nulls(df):
        return [
            [None if v == "" or v != v else v for v in row] for row in collect_rows(df)
        ]

    output_dir = str(tmp_path / "out")
    preparation.prepare_datasets(spark, odd_site.data_dir, output_dir=output_dir)
    for name, job in (
        ("books", catalogs.books_with_tags),
        ("ratings", preparation.preprocess_ratings),
    ):
        expected_df = job(spark, odd_site.data_dir)
        actual_df = read_csv(
            spark, f"{current(spark, output_dir)}/{name}.csv", expected_df.schema
        )
        assert_same_rows(normalize_nulls(actual_df), normalize_nulls(expected_df))

    ratings_only_dir = write_site(
        tmp_path / "in", ratings=generate_edge_case_tables()["ratings"]
    )
    with pytest.warns(UserWarning, match="going on without it"):
        report_df = preparation.prepare_datasets(
            spark, ratings_only_dir, output_dir=output_dir
        )
    assert ("books", 0, 0, None) in collect_rows(report_df)
    assert os.listdir(current(spark, output_dir)) == ["ratings.csv"]


def test_configured_source_id_column_is_used_as_join_key(spark, tmp_path):
    (tmp_path / "books.csv").write_text(
        "book_id,best_book_id,shop_book_id,title\n1,2,70,One"
    )
    (tmp_path / "book_tags.csv").write_text(
        "shop_book_id,tag_id,count\n70,5,9\n1,6,9\n2,6,9"
    )
    (tmp_path / "tags.csv").write_text("tag_id,tag_name\n5,right\n6,wrong")
    with pytest.raises(ValueError, match="share no id"):
        catalogs.books_with_tags(spark, str(tmp_path))
    InputFormat(source_id_column="shop_book_id").save(spark, str(tmp_path))
    assert catalogs.books_with_tags(spark, str(tmp_path)).first().tags == "right"


@pytest.mark.parametrize("other", ["best_book_id", "source_book_id"])
def test_tag_join_ignores_id_column_present_only_in_books(spark, tmp_path, other):
    (tmp_path / "books.csv").write_text(f"book_id,{other}\n1,2\n2,9")
    (tmp_path / "book_tags.csv").write_text("book_id,tag_id\n1,5\n2,6")
    (tmp_path / "tags.csv").write_text("tag_id,tag_name\n5,one\n6,two")
    tagged_df = catalogs.books_with_tags(spark, str(tmp_path))
    assert_same_rows(tagged_df.select("book_id", "tags"), [(1, "one"), (2, "two")])


def test_malformed_id_drops_only_the_affected_row(spark, tmp_path, caplog):
    write_site(tmp_path, books=[(7, None, "Seven")], book_tags=[], tag_names=[])
    (tmp_path / "ratings.csv").write_text(
        "user_id,book_id,rating\n1,7,4\n2,8,5\n4,n/a,3"
    )
    catalog_df = catalogs.catalog_complete(spark, str(tmp_path))
    assert_same_rows(
        catalog_df.select("book_id", "title"), [(7, "Seven"), (8, "Book #8")]
    )
    assert "1 rating row(s) have an id that is no whole number" in caplog.text


def test_title_only_rows_are_resolved_or_reported(spark, tmp_path, caplog):
    write_site(tmp_path, books=[(7, None, "Twin"), (5, None, "Twin")])
    (tmp_path / "ratings.csv").write_text(
        "user_id,book_id,title,rating\n1,9,Twin,4\n2,,Twin,5\n3,,Lost,3"
    )
    assert_same_rows(Inputs(spark, str(tmp_path)).pairs, [(1, 9, 4.0), (2, 5, 5.0)])
    assert "1 rating row(s) name a title that the catalog lacks" in caplog.text


def test_linked_ratings_are_published_for_the_recommenders(spark, tmp_path):
    lines = [
        "user_id,book_id,title,rating",
        "a,1,,5",
        "a,9,Solo,4",
        "b,,Solo,3",
        "b,,Twin,2",
        "c,,solo,5",
    ]
    lines += ["c,,,5", ",1,,5", "c,1,,6"]
    books = [(1, None, "Solo"), (3, None, "Twin"), (2, None, "Twin")]
    data_dir = write_site(
        tmp_path,
        rating_lines=[("f", *line) for line in enumerate(lines, 1)],
        books=books,
    )
    output_dir = str(tmp_path / "out")
    linked_df = ingestion.link_ingested_ratings(
        spark, data_dir, output_dir=output_dir
    ).orderBy("line_no")
    expected_links = [
        "id",
        "unlisted_id",
        "title",
        "shared_title",
        "unknown_title",
        "no_book",
        "id",
        "id",
    ]
    assert [row.link for row in linked_df.collect()] == expected_links
    assert_same_rows(
        Inputs(spark, output_dir).pairs,
        [("a", 1, 5.0), ("a", 9, 4.0), ("b", 1, 3.0), ("b", 2, 2.0)],
    )
    quarantine_df = spark.read.parquet(
        f"{current(spark, output_dir)}/quarantine"
    ).select("line_no", "reason")
    assert_same_rows(
        quarantine_df,
        enumerate(["unknown_title", "no_book", "no_user", "bad_rating"], 6),
    )
    assert_same_rows(
        read_json_records(f"{current(spark, output_dir)}/link_counts"),
        Counter(expected_links).items(),
    )


def test_tag_join_falls_back_to_book_id_without_source_id(spark, tmp_path):
    (tmp_path / "books.csv").write_text("book_id,title\n1,One\n2,Two")
    write_site(tmp_path, tag_names=[(5, "b"), (6, "a")])
    book_tags = [(1, 5, 1), (1, 6, 1), (1, 5, 1)]
    write_table(
        tmp_path / "book_tags.parquet", "book_tags", book_tags, drop={"source_book_id"}
    )
    tagged_df = catalogs.books_with_tags(spark, str(tmp_path))
    assert_same_rows(tagged_df.select("book_id", "tags"), [(1, "a b b"), (2, "")])


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text("\n".join(map(str, range(1, 2001))))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines_df = read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines_df.filter("string(line_no) = line_text").count() == 4000


def test_ingestion_quarantines_reports_and_is_idempotent(
    spark, odd_site, tmp_path, caplog
):
    for _ in range(2):
        ingestion.ingest_rating_files(
            spark, odd_site.data_dir, output_dir=str(tmp_path)
        )
    ratings_df, quarantine_df, unloadable_df = (
        spark.read.parquet(f"{current(spark, tmp_path)}/{table}")
        for table in ("ratings.parquet", "quarantine", "unloadable_files")
    )
    audit = odd_site.rating_file_audit()
    assert_same_rows(ratings_df, odd_site.ingest_rating_files())
    assert_same_rows(unloadable_df, [row[:1] for row in audit if not row[1]])
    assert quarantine_df.count() == sum(row[-1] for row in audit)
    assert ("a/plain.csv", 10, "broken_quoting", '6,14,3,"cut off') in collect_rows(
        quarantine_df
    )
    assert "4 file(s) have no rating column" in caplog.text


def test_uncommitted_version_is_not_visible(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.current()
    with versions.publish() as first_version:
        pass
    with pytest.raises(ZeroDivisionError), versions.publish():
        raise ZeroDivisionError
    assert versions.current() == first_version


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope(spark):
        inner_dir = Path(scratch_path(spark, "any")).parent
        assert stage(spark.range(2)).count() == 2 and any(inner_dir.iterdir())
    assert not inner_dir.exists() and outer_df.count() == 3
