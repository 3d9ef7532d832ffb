import base64
import gzip
import hashlib
import io
import itertools
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.warc import read_archives, salvage_archives, write_archives
from shelfrank.llm.warc_records import encode_record, salvage
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    SAMPLE_DIR,
    create_df,
    generate_text,
    run_sql,
    read_sample_table,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_id, compress, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return encode_record(
        fields, block or generate_text(30, record_id).encode(), compress
    )


def parse_segments(data, max_bytes=1 << 20):
    segments = list(salvage(io.BytesIO(data), len(data), max_bytes))
    starts = [segment.offset for segment in segments]
    ends = [segment.offset + segment.length for segment in segments]
    assert [0, *ends] == [*starts, len(data)]
    return segments


def test_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    edge_cases = [
        (-1, None, None),
        (-2, "", ""),
        (-3, "http://a.example/x y\r\nWARC-Type: z", "é\r\n\r\n"),
        (-4, "u", "é\r\n\r\n"),
    ]
    edge_cases += [
        (-5, "u", record(1, False).decode()),
        (-6, "u", generate_text(900_000, 1)),
        (-7, "u", "é\r\n\r\n"),
    ]
    pages = spark.createDataFrame(read_sample_table("pages")).union(
        create_df(spark, edge_cases, PAGES_SCHEMA)
    )
    conflicting_df = pages.withColumns({"payload": F.lit(1), "digest": F.lit(2)})
    conflicting_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual = queries.archive_round_trip(spark, str(tmp_path))
    assert_same_rows(
        actual.drop("payload_digest"), run_sql("archived_pages", pages=pages.toArrow())
    )
    expected_digests = {
        row[0]: base64.b32encode(
            hashlib.sha1((row[2] or "").encode()).digest()
        ).decode()
        for row in pages.collect()
    }
    assert (
        dict(actual.select("page_id", "payload_digest").collect()) == expected_digests
    )


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_rows_round_trip_with_timestamps(spark, tmp_path, compress):
    noon = datetime(2024, 5, 6, 12, tzinfo=UTC)
    rows = [
        (1, "a b", "same", noon),
        (1, "a b", "same", noon),
        (2, None, "same", None),
        (None, "c", "same", noon),
    ]
    rows += [(3, "d", "x", noon), (4, "e", "x", noon)]
    output_dir = str(tmp_path / "with space")
    manifest = write_archives(
        create_df(spark, rows, f"{PAGES_SCHEMA}, fetched_at timestamp"),
        output_dir,
        2,
        compress,
    )
    assert manifest.agg(F.sum("n_records")).first()[0] == len(rows)
    warc_date = "2024-05-06T12:00:00Z"
    expected = [("urn:page:1", "a%20b", warc_date, None, b"same")] * 2 + [
        ("urn:page:2", "about:blank", "1970-01-01T00:00:00Z", "urn:page:1", None),
        ("urn:page:none", "c", warc_date, None, b"same"),
        ("urn:page:3", "d", warc_date, None, b"x"),
        ("urn:page:4", "e", warc_date, None, b"x"),
    ]
    assert_same_rows(
        read_archives(spark, output_dir).select(
            "record_id", "url", "date", "refers_to", "payload"
        ),
        expected,
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(
        create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new")
    ).isEmpty()
    assert read_archives(spark, str(tmp_path / "new")).isEmpty()


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 500), st.binary(max_size=20))
def test_corruption_drops_only_affected_records(
    compress, relative_offset, n_deleted, noise
):
    # The archive is deliberately corrupted.
    records = [record(record_id, compress) for record_id in range(5)]
    data = b"".join(records)
    bounds = [0, *itertools.accumulate(map(len, records))]
    start = int(relative_offset * len(data))
    segments = parse_segments(data[:start] + noise + data[start + n_deleted :])
    payloads = [generate_text(30, record_id).encode() for record_id in range(5)]
    intact_payloads = {
        payloads[n]
        for n in range(5)
        if bounds[n + 1] <= start or bounds[n] >= start + n_deleted
    }
    assert (
        intact_payloads
        <= {segment.record.payload for segment in segments if segment.record}
        <= set(payloads)
    )


def test_records_nested_in_valid_record_are_not_parsed_separately():
    nested = record(1, False, block=record(2, False) + record(3, True))
    assert [
        segment.record.fields["warc-record-id"] for segment in parse_segments(nested)
    ] == ["<urn:test:1>"]


def test_accepts_multi_record_gzip_member_but_rejects_decompression_bomb():
    member = gzip.compress(record(1, False) + record(2, False))
    assert len(list(salvage(io.BytesIO(member), len(member), 1 << 20))) == 2
    segments = parse_segments(record(1, True, block=bytes(1 << 22)) + record(2, True))
    assert [segment.problem for segment in segments] == ["record is too large", None]


def test_gaps_are_logged_with_byte_range_and_cause(spark, tmp_path):
    # The archives are deliberately corrupted.
    gzipped, plain = record(1, True), record(2, False)
    (source_dir := tmp_path / "crawl").mkdir()
    (source_dir / "a.warc.gz").write_bytes(
        gzipped[:-6] + b"??????" + bytes(40_000) + gzipped + gzipped[:30]
    )
    (source_dir / "b.warc").write_bytes(
        b"junk" + plain + plain[:-9] + b"!" + plain[-8:] + plain
    )
    (source_dir / "empty.warc").touch()
    records, gaps = salvage_archives(spark, str(source_dir), str(tmp_path / "salvaged"))
    assert sorted(row.record_id for row in records.collect()) == [
        "urn:test:1",
        "urn:test:2",
        "urn:test:2",
    ]
    expected = [
        ("a.warc.gz", 0, len(gzipped) + 40_000, "gzip member is corrupt"),
        ("a.warc.gz", 2 * len(gzipped) + 40_000, 30, "gzip member is cut off"),
        ("b.warc", 0, 4, "no version line"),
        ("b.warc", 4 + len(plain), len(plain), "block digest differs"),
    ]
    assert_same_rows(
        gaps.withColumn("path", F.substring_index("path", "/", -1)), expected
    )


def get_parse_outcomes(data, max_bytes=1000):
    segments = salvage(io.BytesIO(data), len(data), max_bytes)
    return [
        segment.problem or segment.record.fields["warc-record-id"]
        for segment in segments
    ]


def test_single_member_gzip_archive_drops_only_invalid_records(monkeypatch):
    monkeypatch.setattr("shelfrank.llm.warc_records._PAGE_BYTES", 5000, raising=False)
    records = [record(n, False) for n in range(900)]
    expected = [f"<urn:test:{n}>" for n in range(900)]
    assert get_parse_outcomes(gzip.compress(b"".join(records))) == expected
    # Inject one corrupt record and one oversized record.
    records[7], expected[7] = (
        records[7][:-9] + b"!" + records[7][-8:],
        "block digest differs",
    )
    records[500], expected[500] = record(500, False, bytes(2000)), "record is too large"
    assert get_parse_outcomes(gzip.compress(b"".join(records))) == expected


@pytest.mark.parametrize("level", [0, 6])
def test_corrupt_gzip_member_yields_valid_records_once(level):
    data = gzip.compress(b"".join(record(n, False) for n in range(50)), level)
    expected = [f"<urn:test:{n}>" for n in range(51)]
    # Simulate a truncated gzip member, then a corrupt trailer.
    assert get_parse_outcomes(data[:-30]) == [*expected[:49], "gzip member is cut off"]
    actual = get_parse_outcomes(data[:-6] + b"??????" + record(50, True))
    assert actual == [*expected[:50], "gzip member is corrupt", expected[50]]


def test_round_trip_raises_instead_of_dropping_pages(spark, monkeypatch):
    monkeypatch.setattr(queries, "_ANY_PAGE_BYTES", 100)
    with pytest.raises(Exception, match="has a gap at byte"):
        queries.archive_round_trip(spark, SAMPLE_DIR).count()
