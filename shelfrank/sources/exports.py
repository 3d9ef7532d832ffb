"""CSV and JSON exports for consumers outside Spark."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from shelfrank.functions.scores import finite_or_null
from shelfrank.sources.versions import VersionedFolder

# RFC 4180 quoting, preserving whitespace and full timestamp precision.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def _has_text(schema: StructType) -> bool:
    return any(field.dataType.typeName() == "string" for field in schema)


def write_csv(frame: DataFrame, folder: str) -> None:
    frame.write.options(
        **CSV_OPTIONS, lineSep="\n", quoteAll=_has_text(frame.schema)
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. Only string columns need ``multiLine``; files without them stay splittable."""
    reader = spark.read.schema(schema)
    return reader.options(**CSV_OPTIONS, lineSep="\n", multiLine=_has_text(schema)).csv(
        folder
    )


def write_json(
    frame: DataFrame, folder: str, decimals: Mapping[str, int] | None = None
) -> None:
    """Write JSON Lines with explicit nulls. NaN and infinity, which JSON cannot represent, become null."""
    double_columns = {
        field.name: finite_or_null(field.name)
        for field in frame.schema
        if isinstance(field.dataType, DoubleType)
    }
    for name, scale in (decimals or {}).items():
        double_columns[name] = F.round(double_columns[name], scale)
    frame.withColumns(double_columns).write.json(folder, ignoreNullFields=False)


def publish_json(
    frame: DataFrame,
    output_dir: str | None,
    name: str,
    decimals: Mapping[str, int] | None = None,
) -> None:
    """Publish a single JSON table as the current version of an output folder."""
    with VersionedFolder(frame.sparkSession, output_dir).publish() as folder:
        write_json(frame, f"{folder}/{name}", decimals)
