"""Search a large catalog by routing each query to a few shards.

A vector is routed only to the shards that own its anchors, a small subset of its terms. Two vectors are
compared in full if they share an anchor. Queries with many anchors, such as user profiles, would be
replicated too often, so they stay in their blocks and the shards are streamed to them instead.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.scores import EPSILON, descending_score_key, bucket
from shelfrank.operators.combining import union_all
from shelfrank.operators.ranking import top_n
from shelfrank.search.kernels.cosine import MatchRule, anchored_matches, cosine_matches
from shelfrank.search.kernels.tile import tile_function
from shelfrank.search.term_sweeps import sweep_terms
from shelfrank.search.tiles import (
    Queries,
    Vectors,
    deduplicate_matches,
    explode_range,
    entries,
    run_routed_queries,
    search_all,
    shard_count,
    tile_cells,
)
from shelfrank.sources.scratch import stage

RECALL = 0.95

_PROBE_QUERIES = 1000

# Route queries to shards only if the average replication factor per cell is within this limit.
_MAX_COPIES = 8

# Shards are a fraction of a tile because a query's cost grows with the size of each shard it is routed to.
_SHARDS_PER_TILE = 16


def search_by_anchor_terms(
    queries: Queries, targets: Vectors, rule: MatchRule, recall: float = RECALL
) -> DataFrame:
    """Find approximate nearest neighbors with exact cosine scores and overall recall of about ``recall`` or more.

    The number of top-weighted terms needed as anchors depends on the data, so it is calibrated by running
    an exact search on a sample of queries and choosing the depth that recovers enough of their matches.
    The same method is used at every data size, and the results do not depend on shard boundaries.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"The recall must be above 0 and at most 1, not {recall}")
    weight_order = [descending_score_key("weight"), "feature"]
    target_terms = _with_depth(targets.cells, weight_order)
    ids = queries.rows.filter(F.array_size("entries") > 0).select("id").distinct()
    probes = _filter_queries(
        queries, stage(top_n(ids, [F.xxhash64("id"), "id"], _PROBE_QUERIES))
    )
    probe_terms = _with_depth(probes.cells(), weight_order)
    required_depths = (
        sweep_terms(replace(probes, count=_PROBE_QUERIES), targets, rule)
        .join(probe_terms, "id")
        .join(
            target_terms.selectExpr("id AS match_id", "feature", "depth AS theirs"),
            ["match_id", "feature"],
        )
        .groupBy("id", "match_id")
        .agg(F.min(F.greatest("depth", "theirs")).alias("depth"))
    )
    max_depth = (
        required_depths.agg(F.percentile("depth", recall)).first()[0] or 0
    ) + EPSILON
    is_anchor = F.col("depth") <= max_depth
    if (
        probe_terms.agg(F.avg(is_anchor.cast("int") * F.col("size"))).first()[0] or 0
    ) > _MAX_COPIES:
        return sweep_terms(queries, targets, rule, max_depth)
    queries = replace(queries, rows=stage(queries.rows))
    query_terms = _with_depth(queries.cells(), weight_order).filter(is_anchor)
    target_terms = target_terms.filter(is_anchor)
    marker_exprs = "id", "-1 - feature AS feature", "0D AS weight"
    marked_queries = union_all(
        [
            queries.rows,
            query_terms.selectExpr(*marker_exprs).groupBy("id").agg(entries()),
        ]
    )
    marked_targets = union_all([targets.cells, target_terms.selectExpr(*marker_exprs)])
    search_fn = tile_function(anchored_matches, rule=rule)
    matches = run_routed_queries(
        marked_queries,
        marked_targets,
        *_assign_shards(query_terms, target_terms),
        search_fn,
        queries.barred,
    )
    return deduplicate_matches(matches, rule)


def _filter_queries(queries: Queries, ids: DataFrame) -> Queries:
    rows = stage(queries.rows.join(ids, "id", "left_semi"))
    filtered = Queries(rows, rows.agg(F.sum(F.array_size("entries"))).first()[0] or 0)
    return (
        filtered
        if queries.barred is None
        else filtered.barring(queries.barred.join(ids, "id", "left_semi"))
    )


def find_pairs_above_threshold(vectors: Vectors, threshold: float) -> DataFrame:
    """Return the distinct vector pairs (``id < match_id``) with cosine similarity of at least ``threshold``.

    Terms are ordered rarest first. The cosine of two unit vectors is bounded by the norm of either suffix
    starting at their first shared term, so using only terms with a large enough suffix norm as anchors
    misses no pairs (prefix filtering, Bayardo et al., WWW 2007).
    """
    rule = MatchRule(k=None, min_similarity=threshold, min_shared=1, skip_self=True)
    if shard_count(vectors) == 1:
        return search_all(vectors.as_queries(), vectors, rule).filter("id < match_id")
    cells_with_freq = vectors.cells.join(
        stage(vectors.cells.groupBy("feature").count()), "feature"
    )
    anchors = _with_depth(cells_with_freq, ["count", "feature"]).filter(
        1 - F.col("depth") >= rule.floor**2 - EPSILON
    )
    search_fn = tile_function(cosine_matches, rule=rule)
    matches = run_routed_queries(
        vectors.as_queries().rows,
        vectors.cells,
        *_assign_shards(anchors, anchors),
        search_fn,
    )
    return deduplicate_matches(matches.filter("id < match_id"), rule)


def _with_depth(cells: DataFrame, order_by: list) -> DataFrame:
    """Compute each cell's ``depth`` (fraction of the squared norm before it) and ``size`` (cells in its vector)."""
    vector_window = Window.partitionBy("id")
    sum_squares = F.sum(F.expr("weight * weight"))
    prefix_sum = sum_squares.over(
        vector_window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    )
    depth = F.coalesce(prefix_sum / sum_squares.over(vector_window), F.lit(0.0))
    return stage(
        cells.select(
            "id",
            "feature",
            depth.alias("depth"),
            F.count("*").over(vector_window).alias("size"),
        )
    )


def _assign_shards(
    query_anchors: DataFrame, target_anchors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the shard assignments for targets and for queries."""
    shard_size = math.ceil(tile_cells(target_anchors.sparkSession) / _SHARDS_PER_TILE)

    # Salt skewed anchors whose targets exceed one shard, and replicate their queries to every salt bucket.
    anchor_stats = stage(
        target_anchors.groupBy("feature").agg(
            F.sum("size").alias("load"),
            F.ceil(F.sum("size") / shard_size).alias("parts"),
        )
    )
    num_shards = max(
        1, math.ceil((anchor_stats.agg(F.sum("load")).first()[0] or 0) / shard_size)
    )
    shard = bucket(num_shards, "feature", "part").alias("shard")
    target_shards = stage(
        target_anchors.join(anchor_stats, "feature")
        .withColumn("part", bucket(F.col("parts"), "id"))
        .select("id", shard)
        .distinct()
    )
    query_shards = stage(
        query_anchors.join(anchor_stats, "feature")
        .withColumn("part", explode_range(F.col("parts")))
        .select("id", "size", shard)
        .distinct()
    )
    return target_shards, query_shards
