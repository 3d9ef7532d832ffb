"""Maximum inner product search over dense vectors, pruning targets that cannot reach a query's top k."""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import bucket
from shelfrank.operators.combining import union_all
from shelfrank.operators.ranking import top_k
from shelfrank.search.kernels.factors import pack_factors, product_matches
from shelfrank.search.kernels.packing import batches_to_tables
from shelfrank.search.sweeps import band_count, block_count, parcel_cells, sweep
from shelfrank.search.tiles import MATCH_COLUMNS, Queries, Vectors
from shelfrank.sources.scratch import stage


def top_k_inner_products(queries: Queries, targets: Vectors, k: int) -> DataFrame:
    """Return the top ``k`` targets by inner product for each dense query. Feature indices are zero-based.

    Each side is partitioned once. Parcels are ordered by descending target norm, so the first few
    determine most of the top-k results.
    """
    spark = targets.cells.sparkSession
    parcel_capacity = parcel_cells(spark)
    num_bands = band_count(spark, targets.size)
    target_rows = stage(targets.as_queries().rows)
    query_rows = (
        queries.rows
        if queries.barred is None
        else union_all([queries.rows, queries.barred])
    )
    max_feature = (
        union_all([queries.rows, target_rows])
        .agg(F.max(F.array_max("entries.feature")))
        .first()[0]
    )
    num_features = (max_feature or 0) + 1

    def pack_vectors(partitioned: DataFrame, output_col: str) -> DataFrame:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in batches_to_tables(batches):
                yield pa.record_batch({output_col: pack_factors(table, num_features)})

        filled = partitioned.withColumn("entries", F.expr("coalesce(entries, array())"))
        return filled.mapInArrow(pack_partition, f"{output_col} binary")

    num_blocks = block_count(spark, queries.size, parcel_capacity)
    squared_norm = F.expr(
        "aggregate(entries.weight, 0D, (total, weight) -> total + weight * weight)"
    )
    num_shards = max(1, math.ceil(targets.size / parcel_capacity))
    parcels = pack_vectors(
        target_rows.repartitionByRange(num_shards, -squared_norm, "id"), "parcel"
    )
    query_id_type, target_id_type = (
        dict(df.dtypes)["id"] for df in (query_rows, target_rows)
    )
    matches = sweep(
        pack_vectors(
            query_rows.repartitionById(num_blocks, bucket(num_blocks, "id")), "block"
        ),
        stage(parcels.withColumn("band", F.spark_partition_id() % num_bands)),
        num_bands,
        partial(product_matches, width=num_features, k=k),
        f"id {query_id_type}, match_id {target_id_type}, rank int, similarity double",
    )
    if num_bands > 1:
        matches = top_k(matches, ["id"], [-F.col("similarity"), "match_id"], k)
    return matches.withColumn("shared", F.expr("0L")).select(*MATCH_COLUMNS)
