"""Read input tables stored as ``NAME.parquet`` or ``NAME.csv`` (a file or directory) in one data directory."""

import logging
import warnings
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources import files
from shelfrank.sources.formats import ID_COLUMNS, InputFormat
from shelfrank.sources.schemas import LAYOUTS, RATING_HEADERS, REVIEW_HEADERS, Layout
from shelfrank.sources.scratch import stage
from shelfrank.sources.split_csv import read_header, read_quoted_csv

log = logging.getLogger(__name__)

_TITLE_MARKER = "is_title"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the table's path, or None if it does not exist in ``data_dir``."""
    stems = filter(None, (name, LAYOUTS[name].alias))
    paths = (
        f"{data_dir}/{stem}.{extension}"
        for stem in stems
        for extension in ("parquet", "csv")
    )
    return next((path for path in paths if files.exists(spark, path)), None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and conform it to its declared schema.

    A missing table or required column raises an error, except that missing book or tag tables produce
    a warning and an empty DataFrame. IDs are strings if stored that way in Parquet, or if the
    ``InputFormat`` declares them as text for CSV. Ratings with both a book ID and a title keep both.
    """
    layout = LAYOUTS[name]
    path = table_path(spark, data_dir, name)
    if path is None:
        if not layout.optional:
            raise FileNotFoundError(f"No {name} table in {data_dir}")
        warnings.warn(
            f"No {name} table in {data_dir}; going on without it", stacklevel=2
        )
        return empty_table(spark, layout.ddl)
    is_csv = path.endswith(".csv")
    input_format = InputFormat.of(spark, data_dir)
    df = _read_csv_as_text(spark, path, name) if is_csv else spark.read.parquet(path)
    text_ids = set(input_format.text_ids if is_csv else ID_COLUMNS)
    if name == "ratings":
        if set(REVIEW_HEADERS.values()) <= set(df.columns):
            df, text_ids = df.select(*REVIEW_HEADERS.values()), set(ID_COLUMNS)
        df = _with_standard_rating_columns(df)
        if uses_title_as_book_id(df):
            text_ids.add("book_id")
    for header, column in (
        (input_format.source_id_column, "source_book_id"),
        ("count", "tag_count"),
    ):
        if header in df.columns and column not in df.columns:
            df = df.withColumnRenamed(header, column)
    type_overrides = {
        column: dtype
        for column, dtype in df.dtypes
        if column in text_ids and dtype == "string"
    }
    layout = replace(
        layout,
        columns={
            column: type_overrides.get(column, dtype)
            for column, dtype in layout.columns.items()
        },
    )
    return (
        _parse_and_stage(df, layout)
        if is_csv and name == "ratings"
        else _conform_to_layout(df, layout, name)
    )


def uses_title_as_book_id(ratings: DataFrame) -> bool:
    """Return whether ``book_id`` holds titles because the source file has no book ID column."""
    return _TITLE_MARKER in ratings.schema["book_id"].metadata


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{ddl}>").alias("row"))
        .select("row.*")
    )


def _read_csv_as_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV as strings. Only text columns can hold line breaks, so files without any are split by line."""
    single_line_columns = {
        column for column, dtype in LAYOUTS[name].columns.items() if dtype != "string"
    }
    selected_columns = None
    if name == "ratings":
        selected_columns = single_line_columns.union(*RATING_HEADERS.values())
        single_line_columns = selected_columns - set(RATING_HEADERS["title"])
    if set(read_header(spark, path)) <= single_line_columns:
        return spark.read.csv(path, header=True, escape='"')
    return read_quoted_csv(spark, path, selected_columns)


def _conform_to_layout(df: DataFrame, layout: Layout, name: str) -> DataFrame:
    source_types = dict(df.dtypes)
    missing = [column for column in layout.required if column not in source_types]
    if missing:
        raise ValueError(f"The {name} table has no {' or '.join(missing)} column")
    select_exprs = []
    for column, dtype in layout.columns.items():
        if source_types.get(column) == dtype:
            select_exprs.append(column)
        elif column in source_types:
            select_exprs.append(f"try_cast({column} AS {dtype}) AS {column}")
        elif column not in layout.if_present:
            select_exprs.append(f"CAST(NULL AS {dtype}) AS {column}")
    if name == "ratings" and "title" in source_types:
        select_exprs.append("string(title) AS title")
    return df.selectExpr(*select_exprs)


def _parse_and_stage(raw_ratings: DataFrame, layout: Layout) -> DataFrame:
    """Parse and stage CSV ratings, since jobs scan them repeatedly. Malformed IDs become null and are counted."""
    numeric_ids = [
        column
        for column in ID_COLUMNS
        if layout.columns[column] != "string" and column in raw_ratings.columns
    ]
    is_malformed = " OR ".join(
        f"{c} IS NOT NULL AND try_cast({c} AS bigint) IS NULL" for c in numeric_ids
    )
    observation = Observation()
    observed_ratings = raw_ratings.observe(
        observation,
        F.expr("count(*) AS rows"),
        F.expr(f"count_if({is_malformed or 'false'}) AS bad"),
    )
    ratings = stage(_conform_to_layout(observed_ratings, layout, "ratings"))
    if malformed_count := observation.get["bad"]:
        if malformed_count == observation.get["rows"]:
            raise ValueError(
                "No row of the ratings has numeric ids; name the text ids with --text-ids"
            )
        log.warning(
            "%d rating row(s) have an id that is no whole number and count as invalid",
            malformed_count,
        )
    return ratings


def _with_standard_rating_columns(df: DataFrame) -> DataFrame:
    """Map header aliases to standard column names, falling back to the title if there is no book ID column."""
    source_exprs = {}
    for column in df.columns:
        for standard_name, aliases in RATING_HEADERS.items():
            if column == standard_name or column in aliases:
                source_exprs.setdefault(standard_name, f"`{column}`")
    use_title_as_id = "book_id" not in source_exprs
    if use_title_as_id:
        if "title" not in source_exprs:
            raise ValueError(
                "The ratings table has neither a book_id nor a title column"
            )
        source_exprs["book_id"] = source_exprs.pop("title")
    if source_exprs.get("rated_at") == "`timestamp`":
        source_exprs["rated_at"] = (
            "coalesce(try_cast(try_cast(string(`timestamp`) AS bigint) AS timestamp), "
            "try_cast(`timestamp` AS timestamp))"
        )
    renamed = df.selectExpr(
        *(f"{expr} AS {standard_name}" for standard_name, expr in source_exprs.items())
    )
    return (
        renamed.withMetadata("book_id", {_TITLE_MARKER: True})
        if use_title_as_id
        else renamed
    )
