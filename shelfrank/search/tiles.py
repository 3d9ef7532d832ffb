"""Partition a search into tiles of bounded size and merge the per-tile results.

Matches are rows of ``id, match_id, rank, similarity, shared``. Per-tile matches also include
the ``overlap`` column that ``merge_matches`` needs.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from shelfrank.functions.scores import descending_score_key, bucket
from shelfrank.operators.combining import union_all
from shelfrank.operators.ranking import running_totals, top_k
from shelfrank.search.kernels.cosine import MatchRule, cosine_matches
from shelfrank.search.kernels.tile import tile_function
from shelfrank.sources.scratch import stage

TILE_CELLS_SETTING = "spark.shelfrank.tileCells"
MATCH_COLUMNS = ("id", "match_id", "rank", "similarity", "shared")
PARCEL_CELLS = 4096

# Maximum fraction of a tile that a single vector, or a single query's posting lists, may occupy.
MAX_TILE_SHARE = 1 / 8

# About 100 MB per side of a tile, the size of a typical partition.
_DEFAULT_TILE_CELLS = 4_000_000


@dataclass(frozen=True)
class Queries:
    """Query vectors as rows of ``id`` and ``entries`` (feature-weight pairs). Rows sharing an id are summed.

    ``barred`` lists each query's excluded targets as ``id, barred_id``. ``size`` is a measured upper bound
    on the total entries and exclusions, and ``count`` is an optional tighter bound on the number of ids.
    """

    rows: DataFrame
    size: int
    barred: DataFrame | None = None
    count: int | None = None

    def barring(self, barred: DataFrame) -> "Queries":
        return Queries(self.rows, self.size + barred.count(), barred, self.count)

    def cells(self) -> DataFrame:
        """Return ``id, feature, weight`` with weights summed per query and feature."""
        exploded = self.rows.select("id", F.inline("entries"))
        return exploded.groupBy("id", "feature").agg(F.sum("weight").alias("weight"))


@dataclass(frozen=True)
class Vectors:
    """Sparse vectors as rows of ``id, feature, weight``, with a measured upper bound on the row count.

    A row with a null feature only records that its id exists, possibly as a zero vector.
    """

    cells: DataFrame
    size: int

    def as_queries(self, longest: int = 0) -> Queries:
        """Build one query row per vector, or several if ``longest`` exceeds the allowed share of a tile."""
        num_chunks = math.ceil(
            longest / (tile_cells(self.cells.sparkSession) * MAX_TILE_SHARE)
        )
        keys = ["id", bucket(num_chunks, "feature")] if num_chunks > 1 else ["id"]
        return Queries(
            self.cells.groupBy(*keys).agg(entries()).select("id", "entries"), self.size
        )


def tile_cells(spark: SparkSession) -> int:
    """Return the number of cells per task, applied separately to queries and targets."""
    return int(spark.conf.get(TILE_CELLS_SETTING, str(_DEFAULT_TILE_CELLS)))


def shard_count(targets: Vectors) -> int:
    return max(1, math.ceil(targets.size / tile_cells(targets.cells.sparkSession)))


def cell() -> Column:
    return F.struct("id", "feature", "weight")


def entries() -> Column:
    """Aggregate a group's cells into a single query's ``entries`` array."""
    return F.collect_list(F.struct("feature", "weight")).alias("entries")


def explode_range(count: Column | int) -> Column:
    """Generate one row for each integer from 0 to ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(count).cast("int") - 1))


def as_parcels(packed: DataFrame) -> DataFrame:
    """Split the ``cells`` array into one array per field, which is far cheaper to replicate across tiles."""
    fields = packed.schema["cells"].dataType.elementType.names
    return packed.selectExpr(
        "*", *(f"cells.{name} AS cell_{name}" for name in fields)
    ).drop("cells")


def match_schema(query_type: DataType, target_type: DataType) -> str:
    return (
        f"id {query_type.simpleString()}, match_id {target_type.simpleString()}, rank int, "
        "similarity double, shared bigint, overlap bigint"
    )


def run_tiles(
    queries: DataFrame,
    parcels: DataFrame,
    tasks: int,
    function: Callable,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Score every tile. Queries, packed target cells and exclusions must all have a ``tile`` column."""
    target_type = parcels.schema["cell_id"].dataType.elementType
    schema = match_schema(queries.schema["id"].dataType, target_type)
    cell_columns = [name for name in parcels.columns if name.startswith("cell_")]
    inputs = [
        queries.select(
            *(
                name
                for name in ("tile", "id", "entries", "base")
                if name in queries.columns
            )
        ),
        parcels.select(
            "tile",
            *cell_columns,
            F.lit(None).cast(ArrayType(target_type)).alias("barred"),
        ),
    ]
    if barred is not None:
        inputs.append(
            barred.groupBy("tile", "id").agg(
                F.collect_list("barred_id").alias("barred")
            )
        )
    # Arrow processes long runs of empty arrays many times faster than runs of null arrays.
    arrays = {
        name: F.expr(f"coalesce({name}, array())")
        for name in ("entries", "barred", *cell_columns)
    }
    tile_rows = union_all(inputs).repartitionById(tasks, "tile").withColumns(arrays)
    return tile_rows.groupBy("tile").applyInArrow(function, schema)


def run_grid(queries: Queries, targets: Vectors, function: Callable) -> DataFrame:
    """Score every query block against every target shard. Blocks and shards contain whole vectors."""
    spark = targets.cells.sparkSession
    num_shards = shard_count(targets)
    min_blocks = math.ceil(spark.sparkContext.defaultParallelism / num_shards)
    num_blocks = max(math.ceil(queries.size / tile_cells(spark)), min_blocks)
    num_chunks = max(1, math.ceil(targets.size / num_shards / PARCEL_CELLS))
    tile = F.expr(f"block * {num_shards} + shard")
    partition_columns = {
        "shard": bucket(num_shards, "id"),
        "piece": bucket(num_chunks, "id", "feature"),
    }
    parcels = (
        targets.cells.withColumns(partition_columns)
        .repartition(num_shards * min(num_blocks, num_chunks), "shard", "piece")
        .groupBy("shard", "piece")
        .agg(F.collect_list(F.struct(*targets.cells.columns)).alias("cells"))
        .transform(as_parcels)
        .withColumn("block", explode_range(num_blocks))
        .withColumn("tile", tile)
    )

    def assign_tiles(df: DataFrame, shard: Column) -> DataFrame:
        assigned = df.select(
            "*", bucket(num_blocks, "id").alias("block"), shard.alias("shard")
        )
        return assigned.withColumn("tile", tile)

    exclusions = (
        None
        if queries.barred is None
        else assign_tiles(queries.barred, bucket(num_shards, "barred_id"))
    )
    return run_tiles(
        assign_tiles(queries.rows, explode_range(num_shards)),
        parcels,
        num_blocks * num_shards,
        function,
        exclusions,
    )


def run_routed_queries(
    queries: DataFrame,
    targets: DataFrame,
    target_shards: DataFrame,
    routes: DataFrame,
    function: Callable,
    barred: DataFrame | None = None,
) -> DataFrame:
    """Score each query against only the target shards it is routed to.

    ``target_shards`` holds each target's ``id, shard`` and the staged ``routes`` each query's
    ``id, size, shard``. A shard whose queries exceed one tile is replicated, with one replica per query block.
    """
    spark = targets.sparkSession
    routes = routes.select("id", "size", "shard")
    total_size = routes.agg(F.sum("size")).first()[0] or 1
    capacity = min(
        tile_cells(spark), math.ceil(total_size / spark.sparkContext.defaultParallelism)
    )
    block_counts = routes.groupBy("shard").agg(
        F.ceil(F.sum("size") / capacity).alias("blocks")
    )
    offsets, num_tiles = running_totals(block_counts, ["shard"], "blocks")
    offsets = stage(offsets)
    tile = F.expr("int(before + block) AS tile")
    assignments = routes.join(offsets, "shard").withColumn(
        "block", bucket(F.col("blocks"), "id")
    )
    target_shards = stage(target_shards.select("id", "shard").join(offsets, "shard"))
    if barred is not None:
        shard_exclusions = barred.join(
            target_shards.selectExpr("id AS barred_id", "shard"), "barred_id"
        )
        barred = shard_exclusions.join(assignments, ["id", "shard"]).select("*", tile)
    parcels = (
        targets.join(target_shards, "id", "left_semi")
        .groupBy("id")
        .agg(F.collect_list(cell()).alias("cells"))
        .transform(as_parcels)
        .join(target_shards, "id")
        .withColumn("block", explode_range(F.col("blocks")))
    )
    routed_queries = queries.join(assignments, "id").select("*", tile)
    return run_tiles(
        routed_queries, parcels.select("*", tile), max(num_tiles, 1), function, barred
    )


def search_all(
    queries: Queries, targets: Vectors, rule: MatchRule, population: int | None = None
) -> DataFrame:
    """Return each query's top cosine matches across all shards.

    ``population`` is the number of targets, including those without cells. It is required for signed rules.
    """
    if shard_count(targets) == 1:
        function = tile_function(cosine_matches, rule=rule, population=population)
        return run_grid(queries, targets, function).select(*MATCH_COLUMNS)
    matches = run_grid(queries, targets, tile_function(cosine_matches, rule=rule))
    return merge_matches(matches, rule, population)


def deduplicate_matches(matches: DataFrame, rule: MatchRule) -> DataFrame:
    """Deduplicate query-target pairs and return each query's final matches. Scores must be non-negative."""
    deduplicated = matches.groupBy("id", "match_id").agg(
        F.max("similarity").alias("similarity"), F.max("shared").alias("shared")
    )
    return merge_matches(deduplicated, rule)


def merge_matches(
    matches: DataFrame, rule: MatchRule, population: int | None = None
) -> DataFrame:
    """Merge partial results over disjoint target sets into each query's final matches.

    If ``rule.k`` is None, all matches are returned unranked.
    """
    if rule.k is None:
        return matches.withColumn("rank", F.lit(None).cast("int")).select(
            *MATCH_COLUMNS
        )
    order = [descending_score_key("similarity"), "match_id"]
    if not rule.signed:
        return top_k(matches, ["id"], order, rule.k).select(*MATCH_COLUMNS)
    # Negative scores rank after all zero scores. A tile omits its overlap only if it fills
    # the top k by itself, in which case overcounting the zeros does not affect the result.
    matches = stage(matches)
    zero_counts = (
        matches.groupBy("id")
        .agg(F.sum("overlap").alias("overlap"), F.min("similarity").alias("lowest"))
        .filter("lowest < 0")
        .selectExpr("id", f"{population - rule.skip_self}L - overlap AS zeros")
    )
    return (
        top_k(matches, ["id"], order, rule.k)
        .join(zero_counts, "id", "left")
        .withColumn("place", F.expr("rank + if(similarity < 0, zeros, 0)"))
        .filter(f"place <= {rule.k}")
        .withColumn("rank", F.col("place").cast("int"))
        .select(*MATCH_COLUMNS)
    )
