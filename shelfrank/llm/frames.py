"""DataFrame utilities shared by the corpus operators."""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.arrays import flatten_bytes
from shelfrank.session import temporary_defaults
from shelfrank.sources.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite row key: the document id, plus a text hash to disambiguate duplicate ids.
ROW_KEY = ["row_id", "version"]

_CHUNK_BYTES = 1 << 19

_STEP_SPARK_CONF = {
    # Shuffle files are no longer needed once the result is written to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def materialize(frame: DataFrame) -> DataFrame:
    """Stage a DataFrame in shared storage with skew join optimization and shuffle file cleanup."""
    with temporary_defaults(frame.sparkSession, _STEP_SPARK_CONF):
        return stage(frame)


def temp_column_name() -> str:
    """Return a unique temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def key_columns() -> list[Column]:
    row_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return [row_id.alias("row_id"), F.hash("text").alias("version")]


def valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select the row key and UTF-8 ``data`` for rows with a non-null id and text."""
    valid_docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    return valid_docs.select(*key_columns(), F.col("text").cast("binary").alias("data"))


def join_results(
    df: DataFrame, results_df: DataFrame, join_keys: dict[str, Column] | None = None
) -> DataFrame:
    """Left join ``results_df`` onto ``df``, overwriting any existing result columns.

    ``join_keys`` maps each key column of ``results_df`` to an expression on ``df``. Defaults to ``ROW_KEY``.
    """
    join_keys = join_keys or dict(zip(ROW_KEY, key_columns()))
    aliases = {name: temp_column_name() for name in join_keys}
    keyed_df = df.select(
        "*", *(expr.alias(aliases[name]) for name, expr in join_keys.items())
    )
    keyed_df = keyed_df.drop(
        *(name for name in results_df.columns if name not in join_keys)
    )
    return keyed_df.join(
        results_df.withColumnsRenamed(aliases), list(aliases.values()), "left"
    ).drop(*aliases.values())


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``chunk_bytes`` of ``column`` each to limit memory use."""
    for batch in filter(len, batches):
        _, bounds = flatten_bytes(batch[column])
        _, chunk_starts = np.unique(bounds[:-1] // chunk_bytes, return_index=True)
        yield from (
            batch[start:end]
            for start, end in itertools.pairwise([*chunk_starts, len(batch)])
        )


def map_chunks(
    frame: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], Sequence],
    ddl: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows. It must return columns matching the ``ddl`` schema."""
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, column, chunk_bytes):
            yield pa.record_batch(list(func(chunk)), schema=schema)

    return frame.mapInArrow(map_partition, ddl)


def merge_spans(spans: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Merge overlapping or adjacent ``start, end`` spans per key; ``agg_exprs`` aggregate other columns."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_id = F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    runs = (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", run_id)
        .groupBy(*keys, "run")
    )
    return runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *agg_exprs
    ).drop("run")


def collect_spans() -> Column:
    """Aggregate a document's merged spans into a sorted array of ``start, end`` structs."""
    return F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")


def remove_spans(docs: DataFrame) -> DataFrame:
    """Remove byte ``spans`` from ``text``, adding ``n_bytes, n_removed, n_spans, kept_bytes, kept_text``.

    ``kept_text`` also drops multi-byte characters split by a span boundary. It is null if ``text`` is null.
    """

    def iter_kept_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
        for text, row_spans in zip(texts, spans.to_pylist()):
            data, offsets = text.as_py(), [
                0,
                *(offset for span in row_spans for offset in span.values()),
                None,
            ]
            yield [data[start:end] for start, end in zip(offsets[::2], offsets[1::2])]

    @F.arrow_udf("binary")
    def kept_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, iter_kept_segments(texts, spans)), pa.binary())

    @F.arrow_udf("string")
    def kept_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
        decoded = (
            "".join(part.decode(errors="ignore") for part in row)
            for row in iter_kept_segments(texts, spans)
        )
        return pa.array(decoded, pa.string())

    data = F.coalesce("text", F.lit("")).cast("binary")
    spans = F.coalesce("spans", F.array())
    return docs.withColumns(
        {
            "spans": spans,
            "n_bytes": F.length(data).cast("long"),
            "n_removed": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
            "n_spans": F.size(spans).cast("long"),
            "kept_bytes": kept_bytes(data, spans),
            "kept_text": F.when(F.col("text").isNotNull(), kept_text(data, spans)),
        }
    )
