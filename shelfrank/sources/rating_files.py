"""Parse third-party rating files with differing headers into one standard schema.

Spark's CSV reader applies a single header to all files and silently repairs malformed quoting, so
lines are validated and split with regular expressions instead, then joined to their file's layout.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.scores import finite_or_null
from shelfrank.sources.schemas import RATING_HEADERS, REVIEW_FILE_MARKER, REVIEW_HEADERS
from shelfrank.sources.scratch import stage

STANDARD_COLUMNS = ("file_name", "line_no", *RATING_HEADERS)

# One RFC 4180 field and its trailing comma. Possessive quantifiers keep matching linear on long lines.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)\z"

# Bounds of the SQL timestamp range (years 1 to 9999) in epoch seconds.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read all files in a directory as ``file_name, line_no, line_text``.

    Large files are read in parallel blocks. A line's number is its position within its block plus
    the line count of the preceding blocks.
    """
    lines = stage(
        spark.read.text(directory, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last"))
        .select("file_name", "block", (cumulative_lines - F.col("last")).alias("shift"))
    )
    return lines.join(block_offsets, ["file_name", "block"]).selectExpr(
        "file_name", "serial + shift AS line_no", "line_text"
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        F.regexp_extract_all(terminated, F.lit(_FIELD_PATTERN)),
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _find_header_position(*aliases: str) -> Column:
    """Return the 1-based position of the first header column matching an alias, or null if none does."""
    positions = [
        F.nullif(F.array_position("names", name), F.lit(0)) for name in aliases
    ]
    return F.array_min(F.array(*positions)).cast("int")


def file_layouts(lines: DataFrame) -> DataFrame:
    """Return each header's ``field_count`` and the ``<column>_field`` position of each standard column."""
    header = F.regexp_replace("line_text", "\\A\ufeff", "")
    headers = lines.filter("line_no = 1").select(
        "file_name", F.transform(_split_fields(header), _unquote).alias("names")
    )
    is_review_export = (
        F.col("file_name").contains(REVIEW_FILE_MARKER)
        & F.array_contains("names", REVIEW_HEADERS["user_id"])
        & F.array_contains("names", REVIEW_HEADERS["title"])
    )
    review_positions = {
        column: _find_header_position(name) for column, name in REVIEW_HEADERS.items()
    }
    positions = [
        F.when(is_review_export, review_positions.get(column))
        .otherwise(_find_header_position(*aliases))
        .alias(f"{column}_field")
        for column, aliases in RATING_HEADERS.items()
    ]
    return stage(
        headers.select(
            "file_name", F.array_size("names").alias("field_count"), *positions
        )
    )


def parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse non-empty data lines into the standard columns. Rejected lines carry a ``fault`` and raw text."""
    split_lines = (
        lines.filter("line_no != 1 AND line_text != ''")
        .join(layouts, "file_name", "left")
        .withColumn("fields", _split_fields(F.col("line_text")))
    )
    rejection_reason = (
        F.when(F.isnull("rating_field"), "no_rating_column")
        .when(F.isnull("fields"), "broken_quoting")
        .when(F.array_size("fields") != F.col("field_count"), "wrong_field_count")
    )
    string_columns = {
        column: F.nullif(
            _unquote(F.try_element_at("fields", f"{column}_field")), F.lit("")
        )
        for column in RATING_HEADERS
    }
    epoch_seconds = _parse_number("rated_at", _INTEGER_PATTERN, "bigint")
    typed_columns = {
        "book_id": _parse_number("book_id", _INTEGER_PATTERN, "bigint"),
        "rating": finite_or_null(_parse_number("rating", _DECIMAL_PATTERN, "double")),
        "rated_at": F.timestamp_seconds(
            F.when(
                epoch_seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
                epoch_seconds,
            )
        ),
    }
    return (
        split_lines.withColumns({"fault": rejection_reason, **string_columns})
        .withColumns(typed_columns)
        .selectExpr(
            *STANDARD_COLUMNS, "fault", "nvl2(fault, line_text, NULL) AS line_text"
        )
    )


def _parse_number(column: str, pattern: str, dtype: str) -> Column:
    return F.when(F.col(column).rlike(pattern), F.col(column).try_cast(dtype))


def audit_files(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Report whether each file is loadable, its book identifier column, and its line counts by outcome."""
    outcomes = parse_lines(lines, layouts).selectExpr(
        "file_name",
        "fault IS NULL AS accepted",
        "fault IS NULL AND rating IS NULL AS unrated",
    )
    non_data_lines = lines.filter("line_no = 1 OR line_text = ''").select("file_name")
    counts = (
        outcomes.unionByName(non_data_lines, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("accepted").alias("data_lines"),
            F.count_if("accepted").alias("accepted_lines"),
            F.count_if("unrated").alias("unrated_lines"),
        )
    )
    return counts.join(layouts, "file_name", "left").selectExpr(
        "file_name",
        "rating_field IS NOT NULL AS loadable",
        """CASE WHEN rating_field IS NULL THEN NULL
                WHEN book_id_field IS NOT NULL THEN 'book_id'
                WHEN title_field IS NOT NULL THEN 'title' END AS book_column""",
        "data_lines",
        "accepted_lines",
        "unrated_lines",
        "data_lines - accepted_lines AS rejected_lines",
    )
