"""Blockwise similarity search for term vectors, whose weights are non-negative.

Each query's rows are shuffled once, to its block, and aggregated there. Blocks and shards are a fraction of
the tile size, which keeps task memory low and a query's accumulators in the CPU cache.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import bucket
from shelfrank.operators.combining import union_all
from shelfrank.search.histories import profile_blocks
from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.search.kernels.packing import batches_to_tables
from shelfrank.search.kernels.terms import pack_terms, term_matches
from shelfrank.search.sweeps import (
    band_count,
    block_count,
    sweep_bands,
    parcel_cells,
    sweep,
)
from shelfrank.search.tiles import (
    MATCH_COLUMNS,
    MAX_TILE_SHARE,
    Queries,
    Vectors,
    merge_matches,
    tile_cells,
)
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import stage

# Number of top-k entries that use as much memory as one cell.
_MATCHES_PER_CELL = 2


def sweep_terms(
    queries: Queries, targets: Vectors, rule: MatchRule, depth: float | None = None
) -> DataFrame:
    """Return each query's top matches by cosine similarity. With ``depth``, matches must share an anchor term."""
    matches = _matches_by_band(queries, targets, rule, depth=depth).withColumn(
        "shared", F.expr("0L")
    )
    is_single_band = band_count(matches.sparkSession, targets.size) == 1
    return (
        matches.select(*MATCH_COLUMNS)
        if is_single_band
        else merge_matches(matches, rule)
    )


def sweep_pools(
    queries: Queries, targets: Vectors, rule: MatchRule, n: int
) -> DataFrame:
    """Return the first ``n`` non-excluded matches from each query's top k. Targets must fit in one band."""
    return _matches_by_band(queries, targets, rule, shown=n)


def sweep_history_pools(
    history: DataFrame,
    user_count: int,
    estimated_cells: float,
    books: Vectors,
    rule: MatchRule,
    n: int,
    barring: bool,
) -> DataFrame:
    """Like ``sweep_pools``, using each user's profile (the sum of their book vectors) as the query.

    Only ``user_id, book_id`` is shuffled. Each profile is built and searched in one task, and never materialised.
    """
    spark = history.sparkSession
    capacity = math.ceil(tile_cells(spark) * MAX_TILE_SHARE)
    num_blocks = block_count(
        spark, max(estimated_cells, user_count * rule.k / _MATCHES_PER_CELL), capacity
    )
    queries, parcels = run_concurrently(
        spark,
        partial(profile_blocks, history, num_blocks, books, barring),
        lambda: stage(
            _pack_partitions(
                books.cells, max(1, math.ceil(books.size / capacity)), "parcel"
            )
        ),
    )
    schema = _result_schema(history.selectExpr("user_id AS id"), books.cells)
    return sweep(queries, parcels, 1, partial(term_matches, rule=rule, shown=n), schema)


def sweep_sums(queries: Queries, targets: Queries, rule: MatchRule) -> DataFrame:
    """Return each query's top matches from a much larger target set whose rows are also summed by id.

    Each shard is re-aggregated for every query block, so the summed vectors are never materialised.
    """
    spark = targets.rows.sparkSession
    num_blocks = max(
        1, math.ceil(_estimate_load(queries, rule) / _block_capacity(queries))
    )
    num_bands = math.ceil(
        block_count(spark, num_blocks * band_count(spark, targets.size), 1) / num_blocks
    )
    num_shards = num_bands * max(
        1, math.ceil(targets.size / parcel_cells(spark) / num_bands)
    )
    matches = sweep_bands(
        _pack_partitions(queries.rows, num_blocks, "block"),
        _pack_partitions(targets.rows, num_shards, "parcel").coalesce(num_bands),
        partial(term_matches, rule=rule),
        _result_schema(queries.rows, targets.rows),
    )
    return merge_matches(matches.withColumn("shared", F.expr("0L")), rule)


def _matches_by_band(
    queries: Queries,
    targets: Vectors,
    rule: MatchRule,
    shown: int | None = None,
    depth: float | None = None,
) -> DataFrame:
    spark = targets.cells.sparkSession
    capacity = _block_capacity(queries)
    num_bands = band_count(spark, targets.size)
    query_rows = (
        queries.rows
        if queries.barred is None
        else union_all([queries.rows, queries.barred])
    )
    parcels = _pack_partitions(
        targets.cells, max(1, math.ceil(targets.size / capacity)), "parcel", depth
    )
    return sweep(
        _pack_partitions(
            query_rows,
            block_count(spark, _estimate_load(queries, rule), capacity),
            "block",
            depth,
        ),
        stage(parcels.withColumn("band", F.spark_partition_id() % num_bands)),
        num_bands,
        partial(term_matches, rule=rule, shown=shown),
        _result_schema(query_rows, targets.cells),
    )


def _block_capacity(queries: Queries) -> int:
    return math.ceil(tile_cells(queries.rows.sparkSession) * MAX_TILE_SHARE)


def _estimate_load(queries: Queries, rule: MatchRule) -> float:
    return max(
        queries.size, (queries.count or queries.size) * rule.k / _MATCHES_PER_CELL
    )


def _pack_partitions(
    df: DataFrame, num_parts: int, output_col: str, depth: float | None = None
) -> DataFrame:
    """Hash-partition rows by id and pack each partition into a single binary value."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches):
            yield pa.record_batch({output_col: pack_terms(table, depth)})

    partitioned = df.repartitionById(num_parts, bucket(num_parts, "id"))
    if "entries" in df.columns:
        # Arrow processes long runs of empty lists many times faster than runs of null lists.
        partitioned = partitioned.withColumn(
            "entries", F.expr("coalesce(entries, array())")
        )
    return partitioned.mapInArrow(pack_partition, f"{output_col} binary")


def _result_schema(queries: DataFrame, targets: DataFrame) -> str:
    query_id_type, target_id_type = (dict(df.dtypes)["id"] for df in (queries, targets))
    return f"id {query_id_type}, match_id {target_id_type}, rank int, similarity double, place int"
