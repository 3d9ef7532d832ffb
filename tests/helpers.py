"""Helpers for comparing rows and running the SQL equivalents of the jobs."""

import contextlib
import io
import json
import math
import re
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

import shelfrank

SQL_FILES = {
    path.stem: path
    for package in ("plans", "streaming")
    for path in sorted(Path(shelfrank.__file__).parent.glob(f"{package}/sql/*.sql"))
}


def _to_python_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_to_python_value, value))
    if isinstance(value, datetime):
        return value.timestamp()
    return value.item() if isinstance(value, np.generic) else value


def collect_rows(result):
    """Convert a DataFrame, an Arrow table or an iterable of rows to a list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    return list(
        _to_python_value(
            result.to_pylist() if isinstance(result, pa.Table) else list(result)
        )
    )


def _sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_values, [
        f"{value + 0:.5f}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=0, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, with an absolute tolerance of 1e-9 for floats."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_equal(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


def run_sql(name, data_dir):
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            # Use a table: Parquet statistics exclude NaN, so predicate pushdown on a view would not filter it out.
            conn.sql(f"CREATE TABLE {table_path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(SQL_FILES[name].read_text("utf-8")).to_arrow_table()


def count_scanned_buckets(df):
    """Return the number of buckets selected by each bucketed table scan, or infinity if it is not pruned."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    scans = [
        node
        for node in plan.getvalue().split("\n\n")
        if "Location:" in node and "bucket_of_" in node
    ]
    filter_matches = [
        re.search(
            r"PartitionFilters: .*bucket_of_\S+ (?:= |IN \(|INSET )([-\d, ]+)", scan
        )
        for scan in scans
    ]
    return [len(match[1].split(",")) if match else math.inf for match in filter_matches]


def read_json_records(directory):
    parts = (path.read_bytes() for path in Path(directory).glob("*.json"))
    return [json.loads(line) for part in parts for line in part.splitlines()]
