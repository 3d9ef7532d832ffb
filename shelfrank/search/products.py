"""Blockwise dot products that write each cell once instead of one row per product.

Vectors are ``id, feature, weight`` rows. ``notes`` attaches an optional numeric value, ``note``, to each id.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import bucket
from shelfrank.operators.combining import union_all
from shelfrank.search.kernels.packing import batches_to_tables
from shelfrank.search.kernels.products import (
    list_products,
    pack_lists,
    pack_noted,
    pair_products,
)
from shelfrank.search.sweeps import band_count, block_count, parcel_cells, sweep
from shelfrank.sources.scratch import stage


def sum_products_within_lists(
    lists: DataFrame, item_count: int, vectors: DataFrame, notes: DataFrame
) -> DataFrame:
    """Sum the ``notes`` and the pairwise ``similarity`` within each short ``list`` of ``ids``.

    Dot products are additive over features, so cells are partitioned by feature and the partial sums combined.
    """
    spark = lists.sparkSession
    cells = stage(union_all([vectors, notes]))
    num_blocks = block_count(spark, 2 * item_count, parcel_cells(spark))
    partition_key = F.when(F.isnull("feature"), F.xxhash64("id")).otherwise(
        F.xxhash64("feature")
    )
    partial_sums = sweep(
        _pack_partitions(lists, num_blocks, "list", "block", pack_lists),
        *_build_parcels(cells, cells.count(), partition_key, by_feature=False),
        list_products,
        f"list {dict(lists.dtypes)['list']}, notes double, similarity double",
    )
    return partial_sums.groupBy("list").agg(
        *(F.sum(name).alias(name) for name in ("notes", "similarity"))
    )


def pairwise_dot_products(
    vectors: DataFrame, notes: DataFrame | None = None, one_way: bool = False
) -> DataFrame:
    """Return ``id_a, id_b, similarity, shared`` for every pair of vectors that share a feature.

    ``one_way`` keeps only pairs with id_a < id_b. Passing ``notes`` adds ``note_a`` and ``note_b``, which
    default to 0. Vectors too large for a parcel fall back to a join.
    """
    spark = vectors.sparkSession
    cells = vectors.select("id", "feature", "weight")
    sizes = cells.groupBy("id").count()
    fits = F.col("count") <= parcel_cells(spark)
    cell_count, oversized_count = sizes.agg(
        F.sum(F.when(fits, F.col("count"))), F.count_if(~fits)
    ).first()
    id_type = dict(cells.dtypes)["id"]
    cell_count = cell_count or 0
    joined = []
    schema = f"id_a {id_type}, id_b {id_type}, similarity double, shared bigint"
    if oversized_count:
        ids = stage(sizes.filter(~fits).select("id"))
        joined.append(
            _dot_products_by_join(ids, cells, notes).filter(
                "id_a < id_b" if one_way else "id_a != id_b"
            )
        )
        cells = cells.join(ids, "id", "left_anti")
    if notes is not None:
        cells = union_all([cells, notes])
        schema = f"{schema}, note_a double, note_b double"
    num_blocks = block_count(spark, 2 * cell_count, parcel_cells(spark))
    block_products = sweep(
        _pack_partitions(
            cells, num_blocks, "id", "block", partial(pack_noted, by_feature=False)
        ),
        *_build_parcels(cells, cell_count, "id", by_feature=True),
        partial(pair_products, one_way=one_way),
        schema,
    )
    return union_all([block_products, *joined])


def _dot_products_by_join(
    ids: DataFrame, cells: DataFrame, notes: DataFrame | None
) -> DataFrame:
    """Compute dot products between the vectors in ``ids`` and all vectors, in both directions."""
    left_cells = cells.join(ids, "id", "left_semi").withColumnRenamed("id", "id_a")
    pairs = left_cells.join(cells.toDF("id_b", "feature", "other"), "feature").groupBy(
        "id_a", "id_b"
    )
    scored = stage(
        pairs.agg(
            F.expr("sum(weight * other) AS similarity"), F.count("*").alias("shared")
        )
    )
    transposed = scored.toDF("id_b", "id_a", "similarity", "shared").join(
        ids.toDF("id_a"), "id_a", "left_anti"
    )
    result = union_all([scored, transposed])
    for side in "" if notes is None else "ab":
        id_col, note_col = f"id_{side}", f"note_{side}"
        result = result.join(notes.toDF(id_col, note_col), id_col, "left").fillna(
            0.0, [note_col]
        )
    return result


def _build_parcels(
    cells: DataFrame, cell_count: int, key: Column | str, by_feature: bool
) -> tuple[DataFrame, int]:
    """Partition cells by ``key`` into parcels, and return the staged parcels and the number of bands."""
    spark = cells.sparkSession
    num_parcels = max(1, math.ceil(cell_count / parcel_cells(spark)))
    num_bands = band_count(spark, cell_count)
    parcels = _pack_partitions(
        cells, num_parcels, key, "parcel", partial(pack_noted, by_feature=by_feature)
    )
    return (
        stage(parcels.withColumn("band", F.spark_partition_id() % num_bands)),
        num_bands,
    )


def _pack_partitions(
    df: DataFrame, num_parts: int, key: Column | str, output_col: str, pack: Callable
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches):
            yield pa.record_batch({output_col: pack(table)})

    return df.repartitionById(num_parts, bucket(num_parts, key)).mapInArrow(
        pack_partition, f"{output_col} binary"
    )
