"""Ingest rating files from external sites.

Input is read from the ``rating_lines`` table, or directly from ``files_dir`` if it is set.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scores import finite_or_null, is_valid_rating
from shelfrank.operators.catalog import link_to_books
from shelfrank.session import run_concurrently
from shelfrank.sources import files
from shelfrank.sources.exports import write_json
from shelfrank.sources.rating_files import (
    STANDARD_COLUMNS,
    audit_files,
    file_layouts,
    parse_lines,
    read_lines,
)
from shelfrank.sources.schemas import REVIEW_FILE_MARKER, REVIEW_HEADERS
from shelfrank.sources.scratch import stage
from shelfrank.sources.split_csv import read_header, read_quoted_csv
from shelfrank.sources.tables import read_table, table_path
from shelfrank.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def _read_rating_lines(
    spark: SparkSession, data_dir: str, files_dir: str | None
) -> DataFrame:
    return (
        read_lines(spark, files_dir)
        if files_dir
        else read_table(spark, data_dir, "rating_lines")
    )


def ingest_rating_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse each file using its own header into a single table with the standard ratings schema.

    Publishes ``ratings.parquet``, the rejected lines in ``quarantine`` and the names of the files
    without a rating column in ``unloadable_files``. A rerun replaces all three.
    """
    lines = _read_rating_lines(spark, data_dir, files_dir)
    layouts = file_layouts(lines)
    parsed = stage(parse_lines(lines, layouts))
    accepted = parsed.filter("fault IS NULL").select(*STANDARD_COLUMNS)
    rejected = parsed.filter("fault IS NOT NULL").select(
        "file_name", "line_no", "fault", "line_text"
    )
    loadable = layouts.filter("rating_field IS NOT NULL")
    unloadable = (
        lines.select("file_name").distinct().join(loadable, "file_name", "left_anti")
    )
    with VersionedFolder(spark, output_dir).publish() as version_dir:
        run_concurrently(
            spark,
            lambda: accepted.write.parquet(f"{version_dir}/ratings.parquet"),
            lambda: rejected.write.parquet(f"{version_dir}/quarantine"),
            lambda: unloadable.write.parquet(f"{version_dir}/unloadable_files"),
        )
    if (
        skipped_count := spark.read.schema(unloadable.schema)
        .parquet(f"{version_dir}/unloadable_files")
        .count()
    ):
        log.warning(
            "%d file(s) have no rating column; see %s/unloadable_files",
            skipped_count,
            version_dir,
        )
    return spark.read.schema(accepted.schema).parquet(f"{version_dir}/ratings.parquet")


def link_ingested_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Match each ingested rating to a catalog book by ID, falling back to an exact title match.

    Publishes the valid rows as ``ratings.parquet`` with a copy of the catalog tables, so that any
    recommender can be fitted on ``output_dir``. Rejected rows and their reasons go to ``quarantine``,
    and row counts per link type go to ``link_counts``.
    """
    lines = _read_rating_lines(spark, data_dir, files_dir)
    parsed = stage(
        parse_lines(lines, file_layouts(lines))
        .filter("fault IS NULL")
        .select(*STANDARD_COLUMNS)
    )
    linked = link_to_books(parsed, read_table(spark, data_dir, "books"))
    linked = stage(linked.withColumn("usable", is_valid_rating()))
    reason = F.when(F.isnull("book_id"), F.col("link")).when(
        F.isnull("user_id"), "no_user"
    )
    tables = {
        "ratings.parquet": linked.filter("usable").select(
            "user_id", "book_id", "rating", "rated_at"
        ),
        "quarantine": linked.filter("NOT usable").select(
            *STANDARD_COLUMNS, reason.otherwise("bad_rating").alias("reason")
        ),
    }
    for name in ("books", "book_tags", "tag_names", "stop_words"):
        if table_path(spark, data_dir, name):
            tables[f"{name}.parquet"] = read_table(spark, data_dir, name)
    link_counts = linked.groupBy("link").count()
    with VersionedFolder(spark, output_dir).publish() as version_dir:
        write_tasks = (
            partial(df.write.parquet, f"{version_dir}/{name}")
            for name, df in tables.items()
        )
        run_concurrently(
            spark,
            *write_tasks,
            partial(write_json, link_counts, f"{version_dir}/link_counts"),
        )
    log.info("Rows by link: %s", dict(sorted(link_counts.collect())))
    return linked.drop("title", "rated_at")


def rating_file_audit(
    spark: SparkSession, data_dir: str, *, files_dir: str | None = None
) -> DataFrame:
    """Report whether each file is loadable, how it identifies books, and how many lines are invalid."""
    lines = _read_rating_lines(spark, data_dir, files_dir)
    return audit_files(lines, file_layouts(lines))


def ingest_review_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load a retailer's review export (one CSV of any size) into a standard ratings table keyed by title.

    ``data_dir`` is the file itself or a directory containing Books_rating.csv. Columns are resolved from the
    header, and quoted fields may span lines. Each record produces one row; empty fields and non-numeric
    scores become null, and no other cleaning is applied. Publishes ``ratings.parquet``, so that any
    recommender can be fitted on ``output_dir``.
    """
    path = (
        f"{data_dir}/{REVIEW_FILE_MARKER}"
        if files.is_folder(spark, data_dir)
        else data_dir
    )
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no review export at {path}")
    header = read_header(spark, path)
    if missing := [
        f"{column} ({name})"
        for column, name in REVIEW_HEADERS.items()
        if name not in header
    ]:
        raise ValueError(
            f"The review export {path} has no {' or '.join(missing)} column"
        )
    records = read_quoted_csv(spark, path, REVIEW_HEADERS.values()).select(
        *REVIEW_HEADERS.values()
    )
    ratings = records.toDF(*REVIEW_HEADERS).withColumn(
        "rating", finite_or_null(F.col("rating").try_cast("double"))
    )
    with VersionedFolder(spark, output_dir).publish() as version_dir:
        ratings.write.parquet(f"{version_dir}/ratings.parquet")
    return spark.read.schema(ratings.schema).parquet(f"{version_dir}/ratings.parquet")
