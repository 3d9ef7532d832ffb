"""Look up book vectors per block of users, to avoid joining a vector onto every user-book pair."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.functions.scores import bucket
from shelfrank.search.kernels.histories import (
    likeness_means,
    pack_books,
    pack_pairs,
    summed_profiles,
)
from shelfrank.search.kernels.packing import batches_to_tables
from shelfrank.search.sweeps import band_count, block_count, parcel_cells, sweep
from shelfrank.search.tiles import Vectors
from shelfrank.sources.scratch import stage


def can_look_up(pairs: DataFrame, books: Vectors) -> bool:
    """Return whether the book vectors fit in one band and their ID type matches the pairs' ``book_id``."""
    fits_one_band = band_count(pairs.sparkSession, books.size) == 1
    return (
        fits_one_band
        and dict(pairs.dtypes)["book_id"] == dict(books.cells.dtypes)["id"]
    )


def similarity_weighted_ratings(
    pairs: DataFrame, estimated_cells: float, books: Vectors
) -> DataFrame:
    """Score each pair with a null ``rating`` as the mean of the user's ratings, weighted by book similarity.

    ``estimated_cells`` is the approximate total number of cells in the book vectors of all pairs.
    """
    spark = pairs.sparkSession
    df = pairs.selectExpr("user_id", "book_id", "double(rating) AS rating")
    schema = (
        "".join(f"{name} {dtype}, " for name, dtype in df.dtypes[:2])
        + "estimate double"
    )
    return _sweep_book_vectors(
        df,
        block_count(spark, estimated_cells, parcel_cells(spark)),
        books,
        likeness_means,
        schema,
    )


def profile_blocks(
    history: DataFrame, blocks: int, books: Vectors, barring: bool
) -> DataFrame:
    """Sum each user's book vectors into packed queries, with one ``block`` in each of ``blocks`` partitions."""
    pairs = history.select("user_id", "book_id")
    return _sweep_book_vectors(
        pairs, blocks, books, partial(summed_profiles, barring=barring), "block binary"
    )


def _sweep_book_vectors(
    pairs: DataFrame, blocks: int, books: Vectors, kernel: Callable, schema: str
) -> DataFrame:
    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches):
            yield pa.record_batch({"block": pack_pairs(table)})

    def pack_parcel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches):
            yield pa.record_batch({"parcel": pack_books(table)})

    num_shards = max(1, math.ceil(2 * books.size / parcel_cells(pairs.sparkSession)))
    partitioned_books = books.cells.repartitionById(
        num_shards, bucket(num_shards, "id")
    )
    parcels = stage(partitioned_books.mapInArrow(pack_parcel, "parcel binary"))
    partitioned_pairs = pairs.dropna(subset=["user_id", "book_id"]).repartitionById(
        blocks, bucket(blocks, "user_id")
    )
    return sweep(
        partitioned_pairs.mapInArrow(pack_block, "block binary"),
        parcels,
        1,
        kernel,
        schema,
    )
