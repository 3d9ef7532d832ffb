"""Test parallel reads of a single CSV file. All records are synthetic; some are deliberately malformed."""

import csv
import io
import random

import pytest
from pyspark.sql import SparkSession

from shelfrank.plans import ingestion, profiling
from shelfrank.session import run_concurrently, with_settings
from shelfrank.sources import split_csv
from shelfrank.sources.split_csv import BLOCK_BYTES_SETTING, read_quoted_csv
from shelfrank.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_rows

FIELD_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\\",
    "é",
    "📖",
    "NA",
    "#",
    '\n7,"looks like",a record\n',
]


def with_block_size(spark, block_size):
    return with_settings(
        spark,
        {
            BLOCK_BYTES_SETTING: str(block_size),
            "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
        },
    )


def write_records(path, records, start="", **dialect):
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(records)
    path.write_bytes((start + buffer.getvalue()).encode())
    return str(path)


def generate_edge_case_records(count, fragments=FIELD_FRAGMENTS):
    rng = random.Random(count)
    return [
        ["".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(3)]
        for _ in range(count)
    ]


def as_rows(records):
    return [[field or None for field in record] for record in records]


@pytest.mark.parametrize(
    ("start", "dialect"),
    [
        ("", {"lineterminator": "\n"}),
        ("﻿", {"lineterminator": "\r\n", "quoting": csv.QUOTE_ALL}),
    ],
)
def test_parsed_rows_are_independent_of_block_size(spark, tmp_path, start, dialect):
    records = [
        *generate_edge_case_records(150),
        ["long", "line\n" * 600, "x" * 3000],
        *generate_edge_case_records(20),
    ]
    path = write_records(
        tmp_path / "odd.csv", [["one", "two/2", "three.3"], *records], start, **dialect
    )

    def check(size):
        actual_df = read_quoted_csv(with_block_size(spark, size), path)
        assert actual_df.columns == ["one", "two/2", "three.3"]
        assert_same_rows(actual_df, as_rows(records))

    run_concurrently(
        spark, *(lambda size=size: check(size) for size in (311, 4000, 1 << 20))
    )


def test_carriage_returns_in_quoted_fields_are_preserved(spark, tmp_path):
    records = generate_edge_case_records(60, ["a", "\r", "\r\n", "\n", '"'])
    path = write_records(tmp_path / "returns.csv", [["a", "b", "c"], *records])
    for size in (200, 1 << 20):
        assert_same_rows(
            read_quoted_csv(with_block_size(spark, size), path), as_rows(records)
        )


def test_single_file_is_partitioned_without_changing_active_session(spark, tmp_path):
    path = write_records(tmp_path / "big.csv", generate_edge_case_records(1000))
    active_session = SparkSession.getActiveSession()
    assert split_csv._read_block_lines(spark, path, 1000).rdd.getNumPartitions() > 20
    assert (
        SparkSession.getActiveSession()._jsparkSession == active_session._jsparkSession
    )


def test_stray_quotes_blank_lines_and_ragged_rows_do_not_affect_other_records(
    spark, tmp_path
):
    lines = [
        "id,text",
        *["1,5'10\" tall", "", '2,"two', 'lines"', "3", "4,four,surplus"] * 30,
        '5,"cut off',
    ]
    (tmp_path / "stray.csv").write_text("\n".join(lines))
    expected = [
        ("1", "5'10\" tall"),
        ("2", "two\nlines"),
        ("3", None),
        ("4", "four"),
    ] * 30 + [("5", "cut off")]
    for size in (97, 1 << 20):
        assert_same_rows(
            read_quoted_csv(with_block_size(spark, size), str(tmp_path / "stray.csv")),
            expected,
        )


def test_unclosed_quote_raises_descriptive_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(split_csv, "_MAX_RECORD_BYTES", 1000)
    (tmp_path / "open.csv").write_text('id,text\n1,"open\n' + "2,swallowed\n" * 200)
    with pytest.raises(ValueError, match="quote left open"):
        read_quoted_csv(with_block_size(spark, 500), str(tmp_path / "open.csv"))


def test_read_table_supports_block_reads(spark, tmp_path):
    (tmp_path / "books.csv").mkdir()
    titles = {book_id: f'Part {book_id},\n"the end"' for book_id in range(60)}
    for part in (0, 1):
        write_records(
            tmp_path / f"books.csv/{part}.csv",
            [("book_id", "title"), *list(titles.items())[part::2]],
        )
    reviews = [
        (f"R{book_id}", title, "Good.\nVery, very good.", 4.0)
        for book_id, title in titles.items()
    ]
    write_records(
        tmp_path / "ratings.csv",
        [("User_id", "Title", "review/text", "review/score"), *reviews],
    )
    for session in (spark, with_block_size(spark, 400)):
        assert_same_rows(
            read_table(session, str(tmp_path), "books").select("book_id", "title"),
            titles.items(),
        )
        assert_same_rows(
            read_table(session, str(tmp_path), "ratings"),
            [(*row[:2], 4.0) for row in reviews],
        )


def test_ingested_review_export_is_readable_by_downstream_jobs(
    spark, odd_site, tmp_path
):
    export_path = f"{odd_site.data_dir}/Books_rating.csv"
    output_dir = str(tmp_path)
    ingested_df = ingestion.ingest_review_export(
        with_block_size(spark, 1500), export_path, output_dir=output_dir
    )
    assert_same_rows(ingested_df, odd_site.ingest_review_export())
    assert (
        collect_rows(profiling.validation_report(spark, output_dir))[0][0]
        == ingested_df.count()
    )


def test_missing_export_or_rating_column_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no review export"):
        ingestion.ingest_review_export(spark, str(tmp_path))
    path = write_records(
        tmp_path / "export.csv", [("Title", "User_id", "stars"), ("T", "R1", 4)]
    )
    with pytest.raises(ValueError, match=r"no rating \(review/score\) column"):
        ingestion.ingest_review_export(spark, path)
