"""Find each query's top targets by feature voting, without scoring every query-target pair."""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import descending_score_key, bucket
from shelfrank.operators.combining import union_all
from shelfrank.operators.ranking import add_row_numbers, top_k
from shelfrank.search.kernels.ballots import gathered_votes, pack_queries, pack_postings
from shelfrank.search.kernels.packing import batches_to_tables
from shelfrank.search.kernels.tile import tile_function
from shelfrank.search.kernels.votes import VoteRule, vote_matches
from shelfrank.search.sweeps import band_count, block_count, parcel_cells, sweep
from shelfrank.search.tiles import (
    MAX_TILE_SHARE,
    PARCEL_CELLS,
    Queries,
    Vectors,
    as_parcels,
    explode_range,
    entries,
    match_schema,
    run_grid,
    run_tiles,
    tile_cells,
)
from shelfrank.session import tasks_for
from shelfrank.sources.scratch import stage

# Up to this many of the longest posting lists are counted once per tile instead of once per query.
_SHARED_LISTS = 256


@dataclass(frozen=True)
class VoteInputs:
    """Input tables for scoring with a ``VoteRule``.

    ``askers`` (the queries) and ``targets`` are rows of ``id, base``. ``ballots`` holds query features as
    ``id, feature, weight``, ``barred`` holds exclusions as ``id, barred_id``, and ``postings`` holds target
    features as ``id, feature, weight, base``. ``asker_rows`` is an upper bound on the total query rows.
    ``fixed_rows`` bounds both the total target rows and the rows of any single query.
    """

    askers: DataFrame
    ballots: DataFrame
    barred: DataFrame
    targets: DataFrame
    postings: DataFrame
    asker_rows: int
    fixed_rows: int


def top_n_by_votes(inputs: VoteInputs, rule: VoteRule) -> DataFrame:
    """Return each query's exact top ``rule.n`` targets as ``id, match_id, rank, score``."""
    if inputs.fixed_rows <= tile_cells(inputs.askers.sparkSession):
        query_rows = union_all(
            [inputs.ballots.groupBy("id").agg(entries()), inputs.askers]
        )
        targets = Vectors(
            union_all([inputs.postings, inputs.targets]), inputs.fixed_rows
        )
        queries = Queries(query_rows, inputs.asker_rows, inputs.barred)
        matches = run_grid(queries, targets, tile_function(vote_matches, rule=rule))
    else:
        matches = _vote_by_feature(inputs, rule)
    return matches.selectExpr("id", "match_id", "rank", "similarity AS score")


def _vote_by_feature(inputs: VoteInputs, rule: VoteRule) -> DataFrame:
    """Score each tile of queries against only the posting lists of their features.

    Targets without votes rank in the same order for every query, so a tile needs only a prefix of that
    ranking: ``n`` plus the most targets any of its queries could vote for or exclude. Skewed queries with
    too many votes for one tile are processed separately, with the targets hash-partitioned into lanes.
    """
    spark = inputs.askers.sparkSession
    limit = math.ceil(tile_cells(spark) * MAX_TILE_SHARE)
    num_bands = band_count(spark, inputs.fixed_rows)
    query_counts = inputs.ballots.groupBy("feature").agg(F.count("*").alias("demand"))
    posting_counts = inputs.postings.groupBy("feature").agg(F.count("*").alias("work"))
    feature_stats = stage(posting_counts.join(query_counts, "feature"))
    length_cutoff, shared_cells = _shared_list_limits(
        feature_stats, num_bands * parcel_cells(spark)
    )
    unshared_work = f"if(work <= {length_cutoff}, work, 1)"

    query_rows = union_all([inputs.ballots, inputs.barred, inputs.askers])
    bounds = stage(
        query_rows.groupBy("id").agg(
            F.expr(f"count(*) + count(feature) * {length_cutoff} AS bound")
        )
    )
    max_bound = bounds.agg(F.max("bound")).first()[0] or 0
    results = []
    ranked_targets, _ = add_row_numbers(
        inputs.targets, [descending_score_key("base"), "id"]
    )
    if max_bound > limit:
        agg_exprs = (
            "max(base) AS base",
            "sum(coalesce(work, 1)) AS work",
            f"sum({unshared_work}) AS own",
        )
        skewed = stage(
            query_rows.join(stage(bounds.filter(f"bound > {limit}")), "id", "left_semi")
            .join(feature_stats, "feature", "left")
            .groupBy("id")
            .agg(*map(F.expr, agg_exprs))
            .filter(f"own > {limit}")
        )
        total_work, max_work = skewed.agg(F.sum("work"), F.max("work")).first()
        if total_work:
            num_lanes = math.ceil(max_work / limit)
            query_rows = query_rows.join(skewed, "id", "left_anti")
            num_blocks = math.ceil(
                tasks_for(spark, total_work, tile_cells(spark)) / num_lanes
            )
            top_targets = ranked_targets.filter(f"position <= {max_work + rule.n}")
            results.append(
                _vote_in_lanes(
                    inputs,
                    skewed.select("id", "base"),
                    top_targets,
                    num_blocks,
                    num_lanes,
                    rule,
                )
            )

    num_votes = feature_stats.selectExpr(
        f"coalesce(sum(demand * {unshared_work}), 0)"
    ).first()[0]
    num_blocks = block_count(
        spark, max(num_votes, 2 * inputs.asker_rows), tile_cells(spark)
    )
    top_targets = ranked_targets.filter(
        f"position <= {min(max_bound, limit) + shared_cells + rule.n}"
    ).drop("position")
    cells = union_all(
        [inputs.postings.join(feature_stats, "feature", "left_semi"), top_targets]
    )
    return union_all(
        [
            *results,
            _vote_in_bands(
                query_rows,
                Vectors(cells, inputs.fixed_rows),
                num_blocks,
                num_bands,
                rule,
            ),
        ]
    )


def _shared_list_limits(feature_stats: DataFrame, capacity: int) -> tuple[int, int]:
    """Return a length cutoff such that all longer lists fit in ``capacity``, and a bound on their total size."""
    lengths = [
        row.work
        for row in feature_stats.orderBy(F.desc("work")).take(_SHARED_LISTS + 1)
    ] or [0]
    num_shared = sum(total <= capacity for total in itertools.accumulate(lengths[:-1]))
    return lengths[num_shared], sum(lengths[:num_shared])


def _vote_in_bands(
    query_rows: DataFrame,
    targets: Vectors,
    num_blocks: int,
    num_bands: int,
    rule: VoteRule,
) -> DataFrame:
    """Score query blocks by reading their posting lists from the packed targets, so no list is written twice."""
    capacity = parcel_cells(query_rows.sparkSession)

    def pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches):
            yield pa.record_batch({"block": pack_queries(table)})

    def pack_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches, 2 * capacity):
            yield pa.record_batch(
                {
                    "band": table["band"][:1].combine_chunks(),
                    "parcel": pack_postings(table),
                }
            )

    num_chunks = math.ceil(targets.size / num_bands / capacity)
    chunk = F.when(F.isnull("feature"), bucket(num_chunks, "id")).otherwise(
        bucket(num_chunks, "feature")
    )
    banded = targets.cells.withColumn("band", bucket(num_bands, "id"))
    partitioned = banded.repartitionById(
        num_bands * num_chunks, F.col("band") * num_chunks + chunk
    )
    matches = sweep(
        query_rows.repartitionById(num_blocks, bucket(num_blocks, "id")).mapInArrow(
            pack_block, "block binary"
        ),
        stage(partitioned.mapInArrow(pack_parcels, "band int, parcel binary")),
        num_bands,
        partial(gathered_votes, rule=rule),
        match_schema(query_rows.schema["id"].dataType, banded.schema["id"].dataType),
    )
    return (
        matches
        if num_bands == 1
        else top_k(
            matches, ["id"], [descending_score_key("similarity"), "match_id"], rule.n
        )
    )


def _vote_in_lanes(
    inputs: VoteInputs,
    queries: DataFrame,
    top_targets: DataFrame,
    num_blocks: int,
    num_lanes: int,
    rule: VoteRule,
) -> DataFrame:
    tile = F.expr(f"block * {num_lanes} + lane")
    cells = F.collect_list(F.struct("id", "feature", "weight", "base")).alias("cells")

    def assign_tiles(df: DataFrame) -> DataFrame:
        return df.withColumn("block", bucket(num_blocks, "id")).withColumn("tile", tile)

    query_cells = inputs.ballots.join(queries, "id", "left_semi")
    posting_lists = stage(
        inputs.postings.join(
            stage(query_cells.select("feature").distinct()), "feature", "left_semi"
        )
        .groupBy("feature", bucket(num_lanes, "id").alias("lane"))
        .agg(cells)
        .transform(as_parcels)
    )
    routed_cells = stage(
        assign_tiles(
            query_cells.join(posting_lists.select("feature", "lane"), "feature")
        )
    )
    query_dfs = [
        routed_cells.groupBy("tile", "id").agg(entries()),
        assign_tiles(queries.withColumn("lane", explode_range(num_lanes))),
    ]
    exclusions = assign_tiles(
        inputs.barred.join(queries, "id").withColumn(
            "lane", bucket(num_lanes, "barred_id")
        )
    )
    unvoted = (
        union_all([inputs.postings.limit(0), top_targets])
        .groupBy(
            bucket(num_lanes, "id").alias("lane"),
            F.expr(f"position div {PARCEL_CELLS} AS piece"),
        )
        .agg(cells)
        .transform(as_parcels)
        .repartition(
            tasks_for(queries.sparkSession, num_blocks * num_lanes, 1), "lane", "piece"
        )
        .withColumn("block", explode_range(num_blocks))
        .withColumn("tile", tile)
    )
    voted = (
        routed_cells.select("tile", "feature", "lane")
        .distinct()
        .join(posting_lists, ["feature", "lane"])
    )
    function = tile_function(vote_matches, rule=rule)
    matches = run_tiles(
        union_all(query_dfs),
        union_all([voted, unvoted]),
        num_blocks * num_lanes,
        function,
        exclusions,
    )
    if num_lanes == 1:
        return matches
    return top_k(
        matches, ["id"], [descending_score_key("similarity"), "match_id"], rule.n
    )
