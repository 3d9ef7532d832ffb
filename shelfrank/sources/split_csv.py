"""Parallel reader for CSV files with line breaks inside quoted fields.

Spark reads a multiline CSV file in a single task, since a task starting mid-file cannot tell whether it is
inside quotes. Here, a first pass computes each block's final quote state for both possible initial states.
Chaining these transitions gives each block's actual initial state, and a second pass splits the blocks
into records. Only records that span a block or Arrow batch boundary are shuffled.
"""

import math
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.session import with_settings
from shelfrank.sources import files
from shelfrank.sources.scratch import stage

BLOCK_BYTES_SETTING = "spark.shelfrank.csvBlockBytes"

_DEFAULT_BLOCK_BYTES = 1 << 26
_MAX_RECORD_BYTES = 1 << 28

# The block size grows to stay within this count, which caps the broadcast of block keys at 8 MB.
_MAX_BLOCKS = 1 << 20

# Match a line that ends inside quotes. A quote is an opening quote only at field start; elsewhere it is literal.
_FIELD_PATTERN = r'(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*"(?:[^"]|"")*\z'

_DIALECT = {"escape": '"', "lineSep": "\n"}
_BLOCK_SCHEMA = "file long, block long, key long, from_outside long, from_inside long"
_FRAGMENT_SCHEMA = "file long, block long, opens boolean, closes boolean, is_header boolean, text binary"


def read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.csv(path, header=True, escape='"', multiLine=True).columns


def read_quoted_csv(
    spark: SparkSession, path: str, wanted: Collection[str] | None = None
) -> DataFrame:
    """Read a CSV file or a directory of same-schema files as strings, optionally only the ``wanted`` columns.

    Records end with LF or CRLF; line breaks inside quotes are preserved. Empty and missing fields
    become null, extra fields are ignored, and blank lines are skipped.
    """
    header = read_header(spark, path)
    total_bytes = files.size(spark, path)
    selected_columns = {
        index: name
        for index, name in enumerate(header)
        if wanted is None or name in wanted
    }
    if not selected_columns:
        return spark.range(0).select()
    fields = [f"field_{index}" for index in range(len(header))]
    block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(_DEFAULT_BLOCK_BYTES)))
    text = F.regexp_replace(F.col("text").cast("string"), r"\r?\n\z", "")
    record = F.from_csv(
        text, ", ".join(f"{field} string" for field in fields), _DIALECT
    )
    lines = _read_block_lines(
        spark, path, max(block_bytes, math.ceil(total_bytes / _MAX_BLOCKS))
    )
    is_complete = F.col("opens") & F.col("closes")
    projection = [f"record.{fields[index]}" for index in selected_columns]
    fragments = _extract_record_fragments(
        lines, _blocks_inside_quotes(lines)
    ).withColumns(
        {
            "record": F.when(is_complete, record),
            "text": F.when(~is_complete, F.col("text")),
        }
    )
    fragments = stage(
        fragments.select(*fragments.drop("record").columns, *projection), spark
    )
    reassembled = (
        _reassemble_records(fragments.filter(~is_complete), path)
        .withColumn("record", record)
        .select(*projection)
    )
    complete_records = fragments.filter(is_complete & ~F.col("is_header")).select(
        reassembled.columns
    )
    return complete_records.union(reassembled).toDF(*selected_columns.values())


def _read_block_lines(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """Read ``file, block, key, line`` in a separate session so every scan uses the same block boundaries."""
    config_keys = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    scan_session = with_settings(spark, dict.fromkeys(config_keys, str(block_bytes)))
    return scan_session.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS block",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS key",
        "binary(value) AS line",
    )


def _make_line_scanner() -> Callable:
    """Build the scanner as a nested function so it is serialized by value with the tasks."""

    def scan(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.Array, np.ndarray]]:
        """Yield chunks of a block's lines with each line's final quote state, for both initial chunk states."""
        for batch in filter(len, batches):
            bounds = [
                0,
                *np.flatnonzero(np.diff(batch["key"].to_numpy())) + 1,
                len(batch),
            ]
            for chunk in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
                opens_quote, stays_quoted = (
                    pc.match_substring_regex(lines, _UNCLOSED_QUOTE_PATTERN).to_numpy(
                        zero_copy_only=False
                    )
                    for lines in (
                        chunk["line"],
                        pc.binary_join_element_wise(b'"', chunk["line"], b""),
                    )
                )
                parity = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
                last_reset = np.maximum.accumulate(
                    np.where(opens_quote == stays_quoted, np.arange(len(chunk)), -1)
                )
                base_states = np.where(
                    last_reset >= 0,
                    (opens_quote ^ parity)[last_reset],
                    [[False], [True]],
                )
                block_id = tuple(
                    chunk[name][0].as_py() for name in ("file", "block", "key")
                )
                yield block_id, chunk["line"], base_states ^ parity

    return scan


def _blocks_inside_quotes(lines: DataFrame) -> np.ndarray:
    """Return the keys of blocks that start inside a quoted field.

    Each block preserves the quote state, toggles it, or resets it to a value independent of the initial state.
    """
    scan = _make_line_scanner()
    column_names = StructType.fromDDL(_BLOCK_SCHEMA).names

    def compute_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        end_states = {}
        for block_id, _, quote_states in scan(batches):
            end_states[block_id] = quote_states[
                end_states.get(block_id, [0, 1]), -1
            ].astype(np.int64)
        for block_id, states in end_states.items():
            yield pa.record_batch(
                [[value] for value in (*block_id, *states.tolist())], names=column_names
            )

    transitions = lines.mapInArrow(compute_transitions, _BLOCK_SCHEMA)
    file_window = Window.partitionBy("file").orderBy("block")
    toggle_count = F.count_if(F.col("from_outside") > F.col("from_inside")).over(
        file_window
    )
    base_state = F.last(
        F.expr("if(from_outside = from_inside, from_outside + flips, NULL)"), True
    ).over(file_window)
    end_state = (F.coalesce(base_state, F.lit(0)) + F.col("flips")) % 2
    block_states = transitions.withColumn("flips", toggle_count).withColumn(
        "end", end_state
    )
    quoted_blocks = block_states.withColumn(
        "start", F.lag("end").over(file_window)
    ).filter("start = 1")
    return quoted_blocks.select("key").toArrow()["key"].to_numpy()


def _extract_record_fragments(
    lines: DataFrame, quoted_block_keys: np.ndarray
) -> DataFrame:
    """Group lines into records, keeping line endings. Records spanning blocks or batches yield several fragments."""
    scan = _make_line_scanner()
    column_names = StructType.fromDDL(_FRAGMENT_SCHEMA).names
    broadcast_keys = lines.sparkSession.sparkContext.broadcast(quoted_block_keys)

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        for (file, block, key), chunk, quote_states in scan(batches):
            if key != current_key:
                current_key = key
                in_quotes = key in broadcast_keys.value
                header_pending = block == 0
            ends_in_quotes = quote_states[int(in_quotes)]
            bounds = np.unique([0, *np.flatnonzero(~ends_in_quotes) + 1, len(chunk)])
            fragments = pc.binary_join(pa.ListArray.from_arrays(bounds, chunk), b"\n")
            starts_record = ~np.concatenate([[in_quotes], ends_in_quotes])[bounds[:-1]]
            ends_record = ~ends_in_quotes[bounds[1:] - 1]
            keep_mask = ~(
                starts_record
                & pc.is_in(fragments, pa.array([b"", b"\r"])).to_numpy(
                    zero_copy_only=False
                )
            )
            is_header = (keep_mask.cumsum() == 1) & header_pending
            in_quotes = ends_in_quotes[-1]
            header_pending = header_pending and not keep_mask.any()
            id_columns = np.full(len(fragments), file), np.full(len(fragments), block)
            columns = [
                *id_columns,
                starts_record,
                ends_record,
                is_header,
                pc.binary_join_element_wise(fragments, b"", b"\n"),
            ]
            yield pa.record_batch(columns, names=column_names).filter(keep_mask)

    return lines.mapInArrow(split_records, _FRAGMENT_SCHEMA).withColumn(
        "serial", F.monotonically_increasing_id()
    )


def _reassemble_records(fragments: DataFrame, path: str) -> DataFrame:
    """Concatenate fragments into each data record's ``text``. Only fragment metadata is sorted per file."""
    fragment_key = ["file", "block", "serial"]
    record_number = F.count_if("opens").over(
        Window.partitionBy("file").orderBy("block", "serial")
    )
    fragment_metadata = stage(
        fragments.select(
            *fragment_key, "opens", F.length("text").alias("size")
        ).withColumn("number", record_number)
    )
    record_sizes = fragment_metadata.groupBy("file", "number").agg(
        F.sum("size").alias("size")
    )
    if not record_sizes.filter(F.col("size") > _MAX_RECORD_BYTES).isEmpty():
        raise ValueError(
            f"A record in {path} has over {_MAX_RECORD_BYTES} bytes; is a quote left open?"
        )
    records = fragments.join(
        fragment_metadata.select(*fragment_key, "number"), fragment_key
    ).groupBy("file", "number")
    text = F.expr("listagg(text) WITHIN GROUP (ORDER BY block, serial) AS text")
    return stage(
        records.agg(text, F.max("is_header").alias("is_header")).filter("NOT is_header")
    )
