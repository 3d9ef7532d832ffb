"""Block nested-loop joins (*sweeps*) of query blocks with packed target shards (*parcels*).

Both sides are packed and written once rather than once per pairing, and a Cartesian product pairs their
partitions. Each task holds one block and streams the parcels of one *band*, a bounded subset of the targets.
Memory is limited to one block and one parcel, and a query's matches are emitted per band rather than per shard.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfrank.functions.scores import bucket
from shelfrank.operators.combining import union_all
from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.search.kernels.packing import batches_to_tables, unpack
from shelfrank.search.kernels.sweep import pack_vectors, swept_matches
from shelfrank.search.tiles import Vectors, match_schema, tile_cells
from shelfrank.sources.scratch import stage

_PARCELS_PER_BAND = 32

# monotonically_increasing_id() reserves this many ids per partition.
_ROW_IDS_PER_PARTITION = 2**33


def parcel_cells(spark: SparkSession) -> int:
    return math.ceil(tile_cells(spark) / 2)


def band_count(spark: SparkSession, cell_count: int) -> int:
    return max(1, math.ceil(cell_count / parcel_cells(spark) / _PARCELS_PER_BAND))


def block_count(spark: SparkSession, load: float, capacity: int) -> int:
    """Return the number of blocks needed for ``load``, rounded up to a multiple of the default parallelism."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(load / capacity / cores))


def sweep(
    blocks: DataFrame, parcels: DataFrame, num_bands: int, kernel: Callable, schema: str
) -> DataFrame:
    """Call ``kernel`` per block and band, passing the unpacked block and an iterator of unpacked parcels.

    ``blocks`` has at most one packed ``block`` per partition. ``parcels`` is staged and has ``band, parcel``.
    """
    banded = (
        parcels.coalesce(1)
        if num_bands == 1
        else parcels.repartitionById(num_bands, "band")
    )
    return sweep_bands(blocks, banded, kernel, schema)


def sweep_bands(
    blocks: DataFrame, banded: DataFrame, kernel: Callable, schema: str
) -> DataFrame:
    """Like ``sweep``, for parcels that are already partitioned by band."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["block"], batch["parcel"])
        )
        if first_row := [unpack(value) for value in next(rows, ())]:
            remaining_parcels = (unpack(parcel) for _, parcel in rows)
            yield from kernel(
                first_row[0], itertools.chain(first_row[1:], remaining_parcels)
            )

    joined = banded.hint("shuffle_replicate_nl").crossJoin(blocks)
    is_first = F.monotonically_increasing_id() % _ROW_IDS_PER_PARTITION == 0
    return joined.select(
        F.when(is_first, F.col("block")).alias("block"), "parcel"
    ).mapInArrow(apply_kernel, schema)


@dataclass(frozen=True)
class BandedTargets:
    """Staged ``parcels`` of complete vectors, hash-partitioned into ``bands`` and then range-partitioned by id."""

    parcels: DataFrame
    bands: int
    id_type: DataType

    @classmethod
    def pack(cls, targets: Vectors) -> "BandedTargets":
        spark = targets.cells.sparkSession
        num_bands = band_count(spark, targets.size)
        shards_per_band = max(
            1, math.ceil(targets.size / num_bands / parcel_cells(spark))
        )

        def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for cells in batches_to_tables(batches):
                vector_count = len(pc.unique(cells["id"]))
                parcel = pack_vectors(cells, by_feature=True)
                yield pa.record_batch({"vectors": [vector_count], "parcel": parcel})

        def pack_band(band: int) -> DataFrame:
            cells = (
                targets.cells
                if num_bands == 1
                else targets.cells.filter(bucket(num_bands, "id") == band)
            )
            partitioned = cells.repartitionByRange(shards_per_band, "id").withColumn(
                "part", F.spark_partition_id()
            )
            packed = partitioned.mapInArrow(pack_shard, "vectors bigint, parcel binary")
            return packed.withColumn("band", F.lit(band))

        return cls(
            stage(union_all(map(pack_band, range(num_bands)))),
            num_bands,
            targets.cells.schema["id"].dataType,
        )

    def smallest_band(self) -> int:
        """Return the number of vectors in the smallest band."""
        sizes = dict(self.parcels.groupBy("band").sum("vectors").collect())
        return min(sizes.get(band, 0) for band in range(self.bands))


def sweep_cosines(
    queries: Vectors,
    query_count: int,
    targets: BandedTargets,
    rule: MatchRule,
    population: int | None,
) -> DataFrame:
    """Return each query's matches per band. Pass ``population`` only if a single band holds all targets."""
    spark = queries.cells.sparkSession

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in batches_to_tables(batches):
            yield pa.record_batch({"block": pack_vectors(cells, by_feature=False)})

    num_blocks = block_count(
        spark, max(2 * queries.size, query_count * rule.k), tile_cells(spark)
    )
    partitioned = queries.cells.repartitionById(num_blocks, bucket(num_blocks, "id"))
    return sweep(
        partitioned.withColumn("part", F.spark_partition_id()).mapInArrow(
            pack_block, "block binary"
        ),
        targets.parcels.select("band", "parcel"),
        targets.bands,
        partial(swept_matches, rule=rule, population=population),
        match_schema(queries.cells.schema["id"].dataType, targets.id_type),
    )
