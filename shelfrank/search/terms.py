"""Exact top-k search over non-negative term vectors, using a sweep or, beyond one band, joins.

Each query gets an initial score threshold from its highest-weighted terms and their top postings. Targets
are then searched in slices of increasing size, each raising the threshold for the next. Within a slice,
only the weight products that the threshold cannot prune are summed. A target remains a candidate if its
partial sum plus a bound on the skipped products could reach the top k. Only candidates are fully scored.
"""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.scores import EPSILON, bucket
from shelfrank.operators.combining import broadcast_cross_join, union_all
from shelfrank.operators.ranking import top_k, top_n
from shelfrank.operators.similarity import exact_scores
from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.search.postings import BLOCK, Postings, deduplicate_vectors
from shelfrank.search.sweeps import band_count
from shelfrank.search.term_sweeps import sweep_pools, sweep_terms
from shelfrank.search.tiles import (
    Queries,
    Vectors,
    as_parcels,
    deduplicate_matches,
    explode_range,
    entries,
    merge_matches,
    search_all,
    shard_count,
)
from shelfrank.session import run_concurrently, tasks_for, with_settings
from shelfrank.sources.scratch import stage

# Up to this many shards (one full band), sweeping the targets is cheaper than a join.
_MAX_COPIED_SHARDS = 16

# Approximate number of postings compared in a join, or multiplied in a tile, for the cost of shuffling a row.
_JOINED_PER_ROW = 4
_TILED_PER_ROW = 100

_TASK_POSTINGS = 4_000_000
_TASK_LANE_COLUMNS = ["task", "lane", "lanes"]
_PAIR_KEYS = ["id", "match_id"]

# Lets co-partitioned tables join on additional keys without another shuffle.
_COPARTITIONED_JOIN_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}

_SEED_TERMS = 8

# Approximate postings per top-k slot in the first slice's longest list, and the growth factor between slices.
_FIRST_SLICE_POSTINGS = 64
_SLICE_GROWTH = 8

# Skipped products may add up to this fraction of the score threshold. A higher value would compute fewer
# products, but leave many more candidates to rescore.
_SLACK = 0.7

# Tolerance that widens the bounds so they also hold for ties between rounded scores.
_MARGIN = 2 * EPSILON


def best_matches(queries: Queries, targets: Vectors, rule: MatchRule) -> DataFrame:
    """Return each query's exact top cosine matches. Assumes non-negative weights and no exclusions."""
    if shard_count(targets) <= _MAX_COPIED_SHARDS:
        return sweep_terms(queries, targets, rule)
    query_cells, target_cells = run_concurrently(
        targets.cells.sparkSession,
        lambda: stage(
            _l2_normalize(
                replace(queries, rows=queries.rows.repartition("id")).cells().dropna()
            )
        ),
        lambda: deduplicate_vectors(
            _l2_normalize(targets.cells.dropna()), rule.k + rule.skip_self
        ),
    )
    matches = _search_in_slices(query_cells, target_cells, replace(rule, fill=False))
    if not rule.fill:
        return matches
    unfilled = (
        queries.rows.select("id")
        .distinct()
        .join(matches.filter(f"rank = {rule.k}"), "id", "left_anti")
    )
    pad_ids = top_n(
        targets.cells.selectExpr("id AS match_id").distinct(), ["match_id"], rule.k + 1
    )
    padding = broadcast_cross_join(
        unfilled, pad_ids.selectExpr("match_id", "0D AS similarity", "0L AS shared")
    )
    return deduplicate_matches(
        union_all([matches, _filter_self_matches(padding, rule)]), rule
    )


def fits_one_sweep(targets: Vectors) -> bool:
    num_bands = band_count(targets.cells.sparkSession, targets.size)
    return num_bands == 1 and shard_count(targets) <= _MAX_COPIED_SHARDS


def best_matches_with_exclusions(
    queries: Queries, targets: Vectors, rule: MatchRule, n: int
) -> DataFrame:
    """Return each query's top ``n`` non-excluded ``best_matches``, with the original rank as ``place``."""
    if fits_one_sweep(targets):
        return sweep_pools(queries, targets, rule, n)
    pool = best_matches(replace(queries, barred=None), targets, rule).withColumnRenamed(
        "rank", "place"
    )
    if queries.barred is not None:
        pool = pool.join(
            queries.barred.selectExpr("id", "barred_id AS match_id"),
            _PAIR_KEYS,
            "left_anti",
        )
    return top_k(pool, ["id"], ["place"], n).select(
        *_PAIR_KEYS, "rank", "similarity", "place"
    )


def _l2_normalize(cells: DataFrame) -> DataFrame:
    norm = F.sqrt(F.sum(F.expr("weight * weight")).over(Window.partitionBy("id")))
    return cells.filter("weight > 0").withColumn("weight", F.col("weight") / norm)


def _filter_self_matches(pairs: DataFrame, rule: MatchRule) -> DataFrame:
    return pairs.filter("id != match_id") if rule.skip_self else pairs


def _search_in_slices(
    queries: DataFrame, targets: DataFrame, rule: MatchRule
) -> DataFrame:
    def avg_term_count(cells: DataFrame) -> float:
        return cells.groupBy("id").count().agg(F.avg("count")).first()[0] or 0

    initial_bounds, (max_postings,), avg_query_terms, avg_target_terms = (
        run_concurrently(
            queries.sparkSession,
            lambda: stage(_initial_lower_bounds(queries, targets, rule)),
            targets.groupBy("feature").count().agg(F.max("count")).first,
            partial(avg_term_count, queries),
            partial(avg_term_count, targets),
        )
    )
    shorter_side = "id" if avg_query_terms <= avg_target_terms else "match_id"
    num_steps = int(
        math.log(
            max((max_postings or 0) / (_FIRST_SLICE_POSTINGS * rule.k), 1),
            _SLICE_GROWTH,
        )
    )
    slice_bucket, results = bucket(_SLICE_GROWTH**num_steps, F.lit("slice"), "id"), []
    for end in (_SLICE_GROWTH**step for step in range(num_steps + 1)):
        target_slice = targets.filter(
            slice_bucket.between(end // _SLICE_GROWTH, end - 1)
        )
        kth_scores = [
            df.filter(f"rank = {rule.k}").selectExpr("id", "similarity AS base")
            for df in results
        ]
        thresholds = (
            union_all([initial_bounds, *kth_scores])
            .groupBy("id")
            .agg(F.max("base").alias("base"))
        )
        slice_matches = _search_slice(
            queries, target_slice, thresholds, rule, shorter_side
        )
        results = [stage(merge_matches(union_all([*results, slice_matches]), rule))]
    return results[0]


def _seed_products(queries: DataFrame, targets: DataFrame, places: int) -> DataFrame:
    """Multiply each query's highest-weighted terms by their top ``places`` postings.

    Terms with fewer postings than that have a separate, additional quota.
    """
    top_postings = top_k(
        targets, ["feature"], [-F.col("weight"), "id"], places
    ).groupBy("feature")
    top_postings = stage(
        as_parcels(
            top_postings.agg(F.collect_list(F.struct("id", "weight")).alias("cells"))
        )
    )
    full_flags = top_postings.select(
        "feature", (F.size("cell_id") == places).alias("is_full")
    )
    order = [-F.col("weight"), "feature"]
    seed_terms = top_k(
        queries.join(full_flags, "feature"), ["id", "is_full"], order, _SEED_TERMS
    )
    joined = seed_terms.join(top_postings, "feature").repartition("id")
    pairs = joined.selectExpr(
        "id", "weight", "inline(arrays_zip(cell_id, cell_weight))"
    )
    return pairs.selectExpr(
        "id", "cell_id AS match_id", "weight * cell_weight AS product"
    )


def _initial_lower_bounds(
    queries: DataFrame, targets: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return ``id, base``: a lower bound on the k-th best score, valid because products are non-negative."""
    products = _filter_self_matches(
        _seed_products(queries, targets, rule.k + rule.skip_self), rule
    )
    partial_scores = products.groupBy("id", "match_id").agg(
        F.sum("product").alias("base")
    )
    kth_scores = top_k(partial_scores, ["id"], [-F.col("base")], rule.k).filter(
        f"rank = {rule.k}"
    )
    return kth_scores.select("id", (F.col("base") - _MARGIN).alias("base"))


def _search_slice(
    queries: DataFrame,
    targets: DataFrame,
    thresholds: DataFrame,
    rule: MatchRule,
    shorter_side: str,
) -> DataFrame:
    """Compute exact scores for a superset of the targets that can enter a query's top k.

    A product costs far more in a join than in a tile, so the postings left after pruning are counted first.
    If there are still too many, fall back to a tiled search that uses the queries' score thresholds.
    """
    spark = queries.sparkSession
    postings = Postings.build(targets)
    terms = postings.terms(queries).join(thresholds, "id", "left").fillna(0.0, ["base"])
    reads = postings.reads(terms.withColumn("cutoff", F.col("base") * _SLACK - _MARGIN))
    reads = stage(reads, with_settings(spark, _COPARTITIONED_JOIN_SETTINGS))
    term_stats = queries.groupBy("feature").count().join(postings.lists, "feature")
    (reads, num_tasks), (num_query_cells, num_products), num_target_cells = (
        run_concurrently(
            spark,
            partial(_assign_tasks, reads),
            term_stats.selectExpr(
                "coalesce(sum(count), 0)", "coalesce(sum(double(count) * length), 0)"
            ).first,
            postings.cells.count,
        )
    )
    requests = stage(
        reads.groupBy(*_TASK_LANE_COLUMNS, *BLOCK, "pieces", "size").count()
    )
    fetched, compared = requests.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(sum(size * count), 0)"
    ).first()
    vectors = Vectors(targets, num_target_cells)
    if _is_join_cheaper(
        fetched, compared, 2 * num_query_cells * shard_count(vectors), num_products
    ):
        candidates = _prune_candidates(postings, reads, requests, num_tasks, rule)
        return _rescore_candidates(
            candidates, queries, targets, num_tasks, shorter_side
        ).filter(F.col("similarity") >= rule.floor)
    query_rows = (
        queries.join(reads, "id", "left_semi")
        .groupBy("id")
        .agg(entries())
        .join(thresholds, "id", "left")
    )
    return search_all(Queries(query_rows, queries.count()), vectors, rule)


def _is_join_cheaper(
    fetched: int, compared: int, tile_cells: int, tile_products: float
) -> bool:
    return (
        fetched + compared / _JOINED_PER_ROW
        <= tile_cells + tile_products / _TILED_PER_ROW
    )


def _assign_tasks(reads: DataFrame) -> tuple[DataFrame, int]:
    """Return reads with their ``task``, and the task count. Skewed queries are split into lanes by target."""
    loads = stage(reads.groupBy("id").agg(F.sum("size").alias("work")))
    total_work, max_work = loads.selectExpr(
        "coalesce(sum(work), 0)", "coalesce(max(work), 0)"
    ).first()
    num_tasks = tasks_for(reads.sparkSession, total_work, _TASK_POSTINGS)
    salted = reads.withColumn("lanes", F.lit(1))
    if max_work > _TASK_POSTINGS:
        salted = reads.join(
            loads.select("id", F.ceil(F.col("work") / _TASK_POSTINGS).alias("lanes")),
            "id",
        )
    salted = salted.withColumn("lane", explode_range(F.col("lanes")))
    return (
        salted.withColumn(
            "task", (bucket(num_tasks, "id") + F.col("lane")) % num_tasks
        ),
        num_tasks,
    )


def _prune_candidates(
    postings: Postings,
    reads: DataFrame,
    requests: DataFrame,
    num_tasks: int,
    rule: MatchRule,
) -> DataFrame:
    """Return ``task, id, match_id`` where the upper bound reaches ``base`` and the k-th best lower bound.

    A task fetches each block once for all its queries, so products are aggregated locally without a shuffle.
    The computed products form a prefix in feature order, so the sum of the skipped ones is bounded by both
    ``cutoff`` and the ``rest`` value of the last computed product.
    """
    in_lane = bucket(F.col("lanes"), F.lit("lane"), "match_id") == F.col("lane")
    fetched = postings.fetch(requests).filter(in_lane)
    query_side, target_side = (
        df.drop("size", "pieces").repartitionById(num_tasks, "task")
        for df in (reads, fetched)
    )
    bounds = (
        _filter_self_matches(
            postings.products(
                query_side.join(target_side, [*_TASK_LANE_COLUMNS, *BLOCK])
            ),
            rule,
        )
        .groupBy("task", "id", "match_id")
        .agg(
            F.sum("product").alias("lower"),
            F.expr("min(least(rest, cutoff)) AS rest"),
            F.max("base").alias("base"),
        )
        .withColumn("upper", F.expr(f"lower + greatest(rest, 0) + {_MARGIN}D"))
        .filter("upper >= base")
    )
    rank_window = Window.partitionBy("task", "id").orderBy(F.desc("lower"))
    running_window = rank_window.rowsBetween(Window.unboundedPreceding, 0)
    ranked = bounds.withColumn(
        "last", F.nth_value("lower", rule.k).over(running_window)
    )
    return stage(
        ranked.filter("last IS NULL OR upper >= last").select("task", "id", "match_id")
    )


def _rescore_candidates(
    candidates: DataFrame,
    queries: DataFrame,
    targets: DataFrame,
    num_tasks: int,
    shorter_side: str,
) -> DataFrame:
    """Compute exact scores for the candidates, fetching each full vector once per task."""
    vectors = (
        candidates.select("task", F.col(id_column).alias("id"))
        .distinct()
        .join(cells, "id")
        for id_column, cells in (("id", queries), ("match_id", targets))
    )
    partitioned = (
        df.repartitionById(num_tasks, "task") for df in (candidates, *vectors)
    )
    return stage(
        exact_scores(*partitioned, shorter_side, ["task"]), queries.sparkSession
    )
