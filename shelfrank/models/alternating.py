"""Alternately solve for user and book factors, from pairs that are partitioned into blocks only once.

Each step writes only the updated vectors of one side, packed into a binary ``parcel`` column. In the next
step, each block of the other side looks up the vectors it needs from them.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import bucket
from shelfrank.operators.cleaning import PAIR_KEY
from shelfrank.operators.combining import union_all
from shelfrank.search.kernels.equations import (
    dense,
    pack_dense,
    pack_pairs,
    picked_vectors,
    solved_vectors,
)
from shelfrank.search.kernels.packing import batches_to_tables, unpack
from shelfrank.search.sweeps import band_count, block_count, sweep
from shelfrank.session import run_concurrently, with_settings
from shelfrank.sources.scratch import stage

# Each pair needs a vector, so a task gets fewer pairs than ordinary rows; one id is capped at half a block.
PAIRS_PER_PART = 500_000
_PAIRS_PER_BLOCK = 2 * PAIRS_PER_PART

# Looking up packed vectors is this many times cheaper than searching them, so bands can be that much larger.
_BAND_STRETCH = 4

_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "2g",
    "spark.sql.files.openCostInBytes": "2g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


@dataclass(frozen=True)
class PairBlocks:
    """Pairs partitioned by the ``side`` id into ``count`` blocks; ``other_ids`` counts the other side's ids."""

    side: str
    id_type: str
    blocks: DataFrame
    count: int
    other_ids: int
    has_split_ids: bool

    @classmethod
    def by_user_and_book(
        cls, pairs: DataFrame, pairs_per_part: int = PAIRS_PER_PART
    ) -> list["PairBlocks"]:
        """Partition by user and by book, salting ids with more than ``pairs_per_part`` pairs across blocks."""
        spark = pairs.sparkSession
        user_stats, book_stats = run_concurrently(
            spark, *(partial(_measure, pairs, side) for side in PAIR_KEY)
        )
        return run_concurrently(
            spark,
            partial(cls._deal, pairs, user_stats, book_stats, pairs_per_part),
            partial(cls._deal, pairs, book_stats, user_stats, pairs_per_part),
        )

    @classmethod
    def by_side(cls, pairs: DataFrame, side: str, other_side: str) -> "PairBlocks":
        """Partition pairs with any two id columns and a ``rating`` by ``side`` only."""
        stats = run_concurrently(
            pairs.sparkSession,
            *(partial(_measure, pairs, name) for name in (side, other_side)),
        )
        return cls._deal(pairs, *stats, PAIRS_PER_PART)

    @classmethod
    def _deal(
        cls,
        pairs: DataFrame,
        side_stats: tuple,
        other_stats: tuple,
        pairs_per_part: int,
    ) -> "PairBlocks":
        def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in batches_to_tables(batches):
                block_id = table["number"][:1].combine_chunks()
                yield pa.record_batch({"number": block_id, "block": pack_pairs(table)})

        (
            spark,
            (side, pair_counts, _, total_pairs, max_pairs),
            (other_side, _, num_other_ids, _, _),
        ) = (pairs.sparkSession, side_stats, other_stats)
        num_blocks = block_count(spark, total_pairs, _PAIRS_PER_BLOCK)
        with_splits = pairs.withColumn("parts", F.lit(1))
        if max_pairs > pairs_per_part:
            split_counts = pair_counts.select(
                side, F.ceil(F.col("count") / pairs_per_part).alias("parts")
            )
            with_splits = pairs.join(
                stage(split_counts.filter("parts > 1")), side, "left"
            ).fillna(1, ["parts"])
        block_id = (
            bucket(num_blocks, side) + bucket(F.col("parts"), side, other_side)
        ) % num_blocks
        assigned = with_splits.withColumns(
            {"number": block_id, "is_split": F.col("parts") > 1}
        ).selectExpr(
            "number",
            f"{side} AS id",
            f"{other_side} AS other",
            "double(rating) AS rating",
            "is_split",
        )
        packed = assigned.repartitionById(num_blocks, "number").mapInArrow(
            pack_block, "number int, block binary"
        )
        blocks = stage(packed, with_settings(spark, _ONE_FILE_PER_TASK))
        return cls(
            side,
            dict(pairs.dtypes)[side],
            blocks,
            num_blocks,
            num_other_ids,
            max_pairs > pairs_per_part,
        )

    def solve(
        self, other_factors: DataFrame, width: int, add_up: Callable, finish: Callable
    ) -> DataFrame:
        """Solve for this side's packed vectors, given the other side's staged vectors of dimension ``width``.

        ``add_up`` aggregates the vectors and ratings of ids with equal pair counts into one row of sums per
        id. ``finish`` converts those rows to vectors, after the partial sums of salted ids are merged.
        """
        spark = other_factors.sparkSession
        id_col = self.side
        solve_block = partial(solved_vectors, add_up=add_up, finish=finish)

        def solve_gathered_block(table: pa.Table) -> pa.Table:
            (block,), factors = (
                map(unpack, table[column].drop_null()) for column in ("block", "parcel")
            )
            return pa.Table.from_batches(solve_block(block, factors))

        def solve_salted_id(table: pa.Table) -> pa.Table:
            vector = finish(np.sum(table["vector"].to_pylist(), axis=0, keepdims=True))
            return pa.table({"parcel": next(pack_dense(table[id_col][:1], vector))})

        # Read through the blocks' session, since only its settings give each task a single block.
        factors = (
            self.blocks.sparkSession.read.schema("parcel binary")
            .parquet(*other_factors.inputFiles())
            .dropna()
        )
        num_bands = band_count(spark, self.other_ids * width // _BAND_STRETCH)
        schema = "parcel binary, sums binary"
        if num_bands == 1:
            solved = sweep(self.blocks, factors, num_bands, solve_block, schema)
        else:
            banded = factors.withColumn("band", bucket(num_bands, "parcel"))
            selected = sweep(
                self.blocks,
                banded,
                num_bands,
                picked_vectors,
                "number int, parcel binary",
            )
            gathered = union_all([self.blocks, selected]).repartitionById(
                self.count, "number"
            )
            solved = gathered.groupBy("number").applyInArrow(
                solve_gathered_block, schema
            )
        solved = stage(solved, spark)
        unsalted = solved.select("parcel").dropna()
        if not self.has_split_ids:
            return unsalted
        partial_sums = self.as_rows(solved.selectExpr("sums AS parcel").dropna())
        return union_all(
            [
                unsalted,
                stage(
                    partial_sums.groupBy(id_col).applyInArrow(
                        solve_salted_id, "parcel binary"
                    )
                ),
            ]
        )

    def as_rows(self, packed_vectors: DataFrame) -> DataFrame:
        """Unpack vectors into rows of this side's id and its ``vector``."""
        id_col = self.side

        def unpack_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, vectors in (
                dense(unpack(packed)) for batch in batches for packed in batch["parcel"]
            ):
                list_array = pa.ListArray.from_arrays(
                    np.arange(len(ids) + 1) * vectors.shape[1], vectors.ravel()
                )
                yield pa.record_batch({id_col: ids, "vector": list_array})

        return packed_vectors.mapInArrow(
            unpack_vectors, f"{id_col} {self.id_type}, vector array<double>"
        )


def _measure(pairs: DataFrame, side: str) -> tuple:
    """Return ``side``, the pair ``count`` per id, the number of ids, and the total and maximum pair count."""
    pair_counts = stage(pairs.groupBy(side).count())
    return (
        side,
        pair_counts,
        *pair_counts.selectExpr("count(*)", "sum(count)", "max(count)").first(),
    )


def to_dense_blocks(df: DataFrame) -> DataFrame:
    """Pack (id, vector) rows into dense binary blocks and stage the result."""

    def pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches, 100_000):
            ids, vectors = (
                column.combine_chunks()
                for column in table.sort_by(table.column_names[0]).columns
            )
            for packed in pack_dense(*dense([ids, vectors.flatten()])):
                yield pa.record_batch({"parcel": packed})

    return stage(df.mapInArrow(pack_vectors, "parcel binary"))
