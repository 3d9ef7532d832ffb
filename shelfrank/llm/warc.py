"""WARC I/O: write pages with revisit records for duplicates, and read archives with corruption recovery.

Tasks stream the files through Arrow's file systems (local or mounted, HDFS, S3, GCS, Azure), so each task
keeps only a few records in memory regardless of archive size.
"""

import io
import itertools
import re
import time
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.frames import arrow_schema, join_results, materialize
from shelfrank.llm.warc_records import FileSegment, base32_sha1, encode_record, salvage
from shelfrank.sources import files

PAGE_URN = "urn:page:"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length:\s*([0-9]{1,18})", re.IGNORECASE)
_INVALID_URI_CHARS = re.compile(r"[\s\x00-\x1f\x7f]")
_BUFFER_BYTES = 1 << 22

_SEGMENT_SCHEMA = (
    "path string, offset long, length long, problem string, record_type string, record_id string, "
    "url string, date string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame, output_dir: str, min_revisit_bytes: int = 0, compress: bool = True
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row; return ``path, n_records`` for the new files.

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest id gets a response record and the rest get revisit records. The record id is
    ``<urn:page:ID>`` and the date is ``fetched_at``, if that timestamp column exists. Each task writes one
    file and renames it on completion; a retried task overwrites it. Existing files are preserved.

    Null html becomes an empty payload, a null url becomes about:blank, and a missing date becomes the Unix
    epoch. Whitespace in urls is percent-encoded. A row with a null id is written as a response with the id
    'none' and is never a revisit target. Duplicate rows each get a record of the same type. Pages are
    never truncated. Other columns are ignored, and empty input produces an empty directory.
    """
    has_timestamp = dict(pages.dtypes).get("fetched_at") == "timestamp"
    normalized = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.coalesce(
            F.unix_seconds("fetched_at") if has_timestamp else F.lit(None), F.lit(0)
        ).alias("seconds"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    digest = F.when(
        F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
    )
    digest_groups = normalized.groupBy(digest.alias("digest")).agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    originals = materialize(
        digest_groups.filter("digest IS NOT NULL AND original < last").drop("last")
    )
    uri = files.full_uri(pages.sparkSession, output_dir)
    run_id = uuid.uuid4().hex[:12]
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filename = f"part-{TaskContext.get().partitionId():05d}-{run_id}{suffix}"
        chunks = (
            batch[start : start + 64]
            for batch in batches
            for start in range(0, len(batch), 64)
        )
        records = (
            _encode_page_record(compress=compress, **row)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        if count := _write_file(uri, filename, records):
            yield pa.record_batch(
                {"path": [f"{uri.rstrip('/')}/{filename}"], "n_records": [count]}
            )

    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path)
    with_originals = join_results(normalized, originals, {"digest": digest})
    return materialize(
        with_originals.mapInArrow(write_partition, "path string, n_records long")
    )


def _encode_page_record(
    page_id: int | None,
    url: str | None,
    seconds: int,
    payload: bytes,
    original: int | None,
    compress: bool,
) -> bytes:
    is_revisit = original is not None and page_id not in (None, original)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{'none' if page_id is None else page_id}>",
        "WARC-Date": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(seconds)),
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{PAGE_URN}{original}>",
        }
    return encode_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload), compress
    )


def _write_file(dir_uri: str, filename: str, records: Iterator[bytes]) -> int:
    """Write records to a hidden temporary file that readers skip, rename it, and return the count."""
    if (first := next(records, None)) is None:
        return 0
    fs, directory = FileSystem.from_uri(dir_uri)
    temp_path = f"{directory}/_{uuid.uuid4().hex}.open"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for count, record in enumerate(itertools.chain([first], records), start=1):
            file.write(record)
    fs.move(temp_path, f"{directory}/{filename}")
    return count


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Read ``*.warc`` and ``*.warc.gz`` files into one row per valid record or quarantined byte range.

    Every row has ``path, offset, length``. For a quarantined range, ``problem`` names the first failed
    check. A valid record has a null ``problem``, plus ``record_type, record_id, url, date, refers_to,
    payload``, ``payload_bytes`` and a base32 SHA-1 ``payload_digest``. A revisit has no payload and reports
    the size and digest it declares for the original. Records over ``max_record_bytes`` are also
    quarantined. Rows from inside a gzip member, which may be of any size, use the member's offset and
    length; records recovered from a damaged member have length 0, as a quarantined range covers its
    bytes. Empty files and directories produce no rows.
    """
    reader = spark.read.format("binaryFile").options(pathGlobFilter="*.{warc,warc.gz}")
    archives = reader.load(path, recursiveFileLookup=True).select(
        "_metadata.file_path", "length"
    )
    schema = arrow_schema(_SEGMENT_SCHEMA)

    def read_archive_rows(uri: str, size: int) -> Iterator[dict]:
        fs, file_path = FileSystem.from_uri(uri)
        with io.BufferedReader(fs.open_input_file(file_path), _BUFFER_BYTES) as file:
            yield from (
                _segment_to_row(uri, segment)
                for segment in salvage(file, size, max_record_bytes)
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_infos = (
            archive.values() for batch in batches for archive in batch.to_pylist()
        )
        for rows in _batch_rows(
            row for archive in file_infos for row in read_archive_rows(*archive)
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.mapInArrow(read_partition, _SEGMENT_SCHEMA)


def salvage_archives(
    spark: SparkSession, path: str, output_dir: str, **options
) -> tuple[DataFrame, DataFrame]:
    """Read archives once into a new Parquet directory; return recovered records and quarantined ranges."""
    segments = read_archives(spark, path, **options).withColumn(
        "quarantined", F.isnotnull("problem")
    )
    segments.write.partitionBy("quarantined").parquet(output_dir)
    stored = spark.read.schema(segments.schema).parquet(output_dir)
    quarantined = stored.filter("quarantined").select(
        "path", "offset", "length", "problem"
    )
    return stored.filter("NOT quarantined").drop("quarantined", "problem"), quarantined


def _segment_to_row(uri: str, segment: FileSegment) -> dict:
    row = {
        "path": uri,
        "offset": segment.offset,
        "length": segment.length,
        "problem": segment.problem,
    }
    if segment.record is None:
        return row
    fields, http_headers, payload = segment.record
    row |= {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"].strip("<>"),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
    }
    if fields["warc-type"] != "revisit":
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": base32_sha1(payload),
        }
    length = _HTTP_LENGTH.search(http_headers)
    digest = re.fullmatch(
        "SHA1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "").upper()
    )
    return row | {
        "payload_bytes": length and int(length[1]),
        "payload_digest": digest and digest[1],
    }


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get("payload", b"")) + 1024
        if batch_bytes >= _BUFFER_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
