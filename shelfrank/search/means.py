"""Compute similarity-weighted means of neighbor values for given (id, feature) pairs."""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import bucket
from shelfrank.operators.combining import union_all
from shelfrank.search.kernels.means import neighbor_sums, pack_cells, pack_queries
from shelfrank.search.kernels.packing import batches_to_tables
from shelfrank.search.sweeps import band_count, block_count, parcel_cells, sweep
from shelfrank.search.tiles import (
    MAX_TILE_SHARE,
    Vectors,
    explode_range,
    shard_count,
    tile_cells,
)
from shelfrank.sources.scratch import stage


def neighbor_means(
    pairs: DataFrame,
    neighbors: DataFrame,
    vectors: Vectors,
    k: int,
    population: int,
    rings: int = 1,
) -> DataFrame:
    """Return ``id, feature, votes`` for the pairs where at least one neighbor has a value for the feature.

    ``neighbors`` holds ``id, match_id, similarity`` and a zero-based ``ring`` for up to ``k`` neighbors
    per id, out of ``population`` ids. ``votes`` has one weighted mean per ring, taken over the neighbors
    up to and including that ring, or null if none of them has a value.
    A join shuffles one row per pair and neighbor, though few of them match a cell. For inputs larger
    than one tile, blocks of pairs therefore look up cells in serialized batches (parcels) instead.
    """
    spark = pairs.sparkSession
    key_cols = ["id", "feature"]
    if (
        shard_count(vectors) == 1
        or pairs.select(key_cols).dtypes != vectors.cells.select(key_cols).dtypes
    ):
        neighbor_cells = vectors.cells.withColumnRenamed("id", "match_id")
        joined = pairs.join(neighbors, "id").join(
            neighbor_cells, ["match_id", "feature"]
        )
        sums = joined.selectExpr(
            *key_cols, "ring", "similarity * weight AS total", "abs(similarity) AS mass"
        )
        return _aggregate_votes(sums, rings)
    cells_per_parcel = parcel_cells(spark)
    num_bands = band_count(spark, vectors.size)

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches):
            yield pa.record_batch({"block": pack_queries(table)})

    def pack_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches, 2 * cells_per_parcel):
            yield pa.record_batch({"parcel": pack_cells(table)})

    pair_counts = stage(pairs.groupBy("id").count())
    num_ids, num_pairs = pair_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    if 2 * num_ids < population:
        neighbors = neighbors.join(pair_counts, "id", "left_semi")
    num_blocks = block_count(spark, num_pairs + num_ids * k, cells_per_parcel)

    # Salt skewed ids: spread their pairs across several blocks and replicate their neighbors to each.
    num_salts = F.least(
        F.ceil(F.col("count") / (tile_cells(spark) * MAX_TILE_SHARE)), F.lit(num_blocks)
    )
    skewed_ids = stage(
        pair_counts.select("id", num_salts.alias("parts")).filter("parts > 1")
    )
    pairs, neighbors = (
        df.join(skewed_ids, "id", "left").fillna(1, ["parts"])
        for df in (pairs, neighbors)
    )
    salted_pairs = pairs.withColumn("part", bucket(F.col("parts"), "feature"))
    combined = union_all(
        [salted_pairs, neighbors.withColumn("part", explode_range(F.col("parts")))]
    ).drop("parts")
    partitioned = combined.repartitionById(
        num_blocks, (bucket(num_blocks, "id") + F.col("part")) % num_blocks
    )

    cells_by_id = vectors.cells.repartition(
        math.ceil(vectors.size / cells_per_parcel), "id"
    )
    parcels = cells_by_id.mapInArrow(pack_parcels, "parcel binary")
    sums = sweep(
        partitioned.mapInArrow(pack_block, "block binary"),
        stage(parcels.withColumn("band", F.spark_partition_id() % num_bands)),
        num_bands,
        partial(neighbor_sums, rings=rings),
        "".join(f"{name} {dtype}, " for name, dtype in pairs.select(key_cols).dtypes)
        + "ring int, total double, mass double",
    )
    return _aggregate_votes(sums, rings)


def _aggregate_votes(sums: DataFrame, rings: int) -> DataFrame:
    votes = (
        F.expr(
            f"sum(total) FILTER (WHERE ring <= {ring}) / sum(mass) FILTER (WHERE ring <= {ring})"
        )
        for ring in range(rings)
    )
    return sums.groupBy("id", "feature").agg(F.array(*votes).alias("votes"))
