"""Persist fitted state as a folder with one Parquet table per component and a JSON settings file."""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.session import run_concurrently
from shelfrank.sources import files
from shelfrank.sources.buckets import BucketedTable
from shelfrank.sources.exports import write_json


def save_bundle(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    settings: Mapping | None = None,
) -> None:
    if tables:
        writes = [
            partial(table.write.parquet, f"{folder}/{name}")
            for name, table in tables.items()
        ]
        run_concurrently(spark, *writes)
    manifest = {
        "settings": dict(settings or {}),
        "tables": {name: table.schema.jsonValue() for name, table in tables.items()},
    }
    files.create(spark, f"{folder}/manifest.json", json.dumps(manifest, indent=2))


def load_bundle(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], dict]:
    """Load the tables and settings of a saved bundle."""
    manifest = files.read_json(spark, require_path(spark, f"{folder}/manifest.json"))
    tables = {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(
            require_path(spark, f"{folder}/{name}")
        )
        for name, schema in manifest["tables"].items()
    }
    return tables, manifest["settings"]


def save_keyed(folder: str, df: DataFrame, key: str, num_rows: int) -> BucketedTable:
    """Save a table of about ``num_rows`` rows, bucketed for lookups by ``key``."""
    spark = df.sparkSession
    table = BucketedTable(df.sparkSession, folder, df.schema, [key])
    table.fill(df, num_rows)
    files.create(
        spark,
        f"{folder}/_layout",
        json.dumps({"key": key, "schema": df.schema.jsonValue()}),
    )
    return table


def load_keyed(spark: SparkSession, folder: str) -> BucketedTable:
    layout = files.read_json(spark, require_path(spark, f"{folder}/_layout"))
    return BucketedTable(
        spark, folder, StructType.fromJson(layout["schema"]), [layout["key"]]
    )


def save_report(
    folder: str, df: DataFrame, decimals: Mapping[str, int] | None = None
) -> None:
    """Save a table as JSON along with its schema, to avoid schema inference on read."""
    write_json(df, folder, decimals)
    files.create(
        df.sparkSession,
        f"{folder}/_layout",
        json.dumps({"schema": df.schema.jsonValue()}),
    )


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    layout = files.read_json(spark, require_path(spark, f"{folder}/_layout"))
    return spark.read.json(
        folder, StructType.fromJson(layout["schema"]), mode="FAILFAST"
    )


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"A part of the store is missing: {path}. Build the store again."
        )
    return path
