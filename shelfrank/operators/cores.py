"""Compute the k-core of the user-book graph in far fewer passes than layer-by-layer peeling.

A node is a row with one of the two ids set and the other null. A plain pass removes nodes with degree below k
and decrements their neighbours' degrees, so a chain loses only its endpoints. Once several such passes have
failed to halve the number of low-degree nodes, nodes are also grouped into connected *regions* of bounded
size, which merge on each pass. Each region is fully peeled within one task, with no intermediate shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import bucket
from shelfrank.operators.cleaning import PAIR_KEY
from shelfrank.operators.combining import union_all
from shelfrank.operators.graph import find_forest_roots, replace_with_roots
from shelfrank.session import tasks_for
from shelfrank.sources.scratch import stage

_PLAIN_PASSES = 4
_PAIRS_PER_REGION = 250_000


def k_core(
    pairs: DataFrame, k: int, pairs_per_region: int = _PAIRS_PER_REGION
) -> DataFrame:
    """Return the largest subset of ``pairs`` in which every user and book has degree at least ``k``.

    The pairs are restaged whenever a quarter of them have been removed. ``pairs_per_region`` is an
    approximate cap on region size and does not affect the result.
    """
    by_node = union_all(pairs.select(id_col) for id_col in PAIR_KEY).groupBy(*PAIR_KEY)
    initial_region = F.xxhash64(F.isnull("user_id"), *PAIR_KEY)
    nodes = stage(
        by_node.agg(F.count("*").alias("degree")).withColumn("region", initial_region)
    )
    staged_degree_sum = None
    slow_passes = prev_below_k = 0
    while True:
        num_below_k, degree_sum = nodes.selectExpr(
            f"count_if(degree < {int(k)})", "sum(degree)"
        ).first()
        if not num_below_k:
            return _induced_subgraph(pairs, nodes)
        staged_degree_sum = staged_degree_sum or degree_sum
        if degree_sum < 0.75 * staged_degree_sum:
            pairs, staged_degree_sum = (
                stage(_induced_subgraph(pairs, nodes)),
                degree_sum,
            )
        slow_passes = slow_passes + (2 * num_below_k > prev_below_k)
        prev_below_k = num_below_k
        if slow_passes > _PLAIN_PASSES:
            nodes = _merge_regions(pairs, nodes, 2 * pairs_per_region)
            nodes = _peel_regions(
                pairs, nodes, k, tasks_for(pairs.sparkSession, degree_sum // 2)
            )
        nodes = _peel_layer(pairs, nodes, k)


def _induced_subgraph(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    user_filtered = pairs.join(nodes.select("user_id"), "user_id", "left_semi")
    return user_filtered.join(nodes.select("book_id"), "book_id", "left_semi").select(
        *pairs.columns
    )


def _join_endpoint_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Inner join both endpoints to ``nodes``, adding ``user_degree, user_region, book_degree, book_region``."""
    for side in ("user", "book"):
        attributes = nodes.selectExpr(
            f"{side}_id", f"degree AS {side}_degree", f"region AS {side}_region"
        )
        pairs = pairs.join(attributes, f"{side}_id")
    return pairs


def _decrement_degrees(nodes: DataFrame, *degree_deltas: DataFrame) -> DataFrame:
    updated = (
        union_all([nodes, *degree_deltas])
        .groupBy(*PAIR_KEY)
        .agg(F.sum("degree").alias("degree"), F.max("region").alias("region"))
    )
    return stage(updated.filter("region IS NOT NULL"))


def _peel_layer(pairs: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    # Staging gives these nodes a known size, so a small set can be broadcast without shuffling the pairs.
    low_degree = stage(nodes.filter(f"degree < {int(k)}").select(*PAIR_KEY))
    degree_deltas = (
        pairs.join(low_degree.select(id_col), id_col, "left_semi").selectExpr(
            neighbor_col, "-1L AS degree"
        )
        for id_col, neighbor_col in (PAIR_KEY, PAIR_KEY[::-1])
    )
    return _decrement_degrees(nodes.filter(f"degree >= {int(k)}"), *degree_deltas)


def _merge_regions(
    pairs: DataFrame, nodes: DataFrame, max_degree_sum: int
) -> DataFrame:
    """Merge each small region into its lowest-id small neighbour, then split oversized groups."""
    small_regions = stage(
        nodes.groupBy("region")
        .agg(F.sum("degree").alias("size"))
        .filter(f"2 * size <= {max_degree_sum}")
    )
    cut_edges = _join_endpoint_attributes(pairs, nodes).filter(
        "user_region != book_region"
    )
    for name in ("user_region", "book_region"):
        cut_edges = cut_edges.join(
            small_regions.withColumnRenamed("region", name), name, "left_semi"
        )
    by_higher_region = cut_edges.groupBy(
        F.greatest("user_region", "book_region").alias("node")
    )
    roots = find_forest_roots(
        by_higher_region.agg(F.min(F.least("user_region", "book_region")).alias("root"))
    )
    grouped = stage(
        replace_with_roots(
            small_regions.withColumn("group", F.col("region")), "group", roots
        )
    )
    split_counts = grouped.groupBy("group").agg(
        F.ceil(F.sum("size") / max_degree_sum).alias("parts")
    )
    split_id = bucket(F.greatest("parts", F.lit(1)), "region")
    region_mapping = grouped.join(split_counts, "group").select(
        F.col("region").alias("node"), F.xxhash64("group", split_id).alias("root")
    )
    return stage(replace_with_roots(nodes, "region", region_mapping))


def _peel_regions(
    pairs: DataFrame, nodes: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Zero the degree of nodes that drop below ``k`` even if all nodes outside their region are retained."""

    def peel_partition(edges: pa.Table) -> pa.Table:
        users, books = (
            edges[id_col].combine_chunks().dictionary_encode() for id_col in PAIR_KEY
        )
        book_offset = len(users.dictionary)
        endpoints = np.concatenate(
            [users.indices.to_numpy(), books.indices.to_numpy() + book_offset]
        )
        counts = np.bincount(endpoints)
        degrees = np.zeros_like(counts)
        offsets = [0, *counts.cumsum().tolist()]
        degrees[endpoints] = np.concatenate(
            [edges["user_degree"].to_numpy(), edges["book_degree"].to_numpy()]
        )
        neighbors = np.roll(endpoints, len(edges))[np.argsort(endpoints)]
        remaining_degrees = degrees.tolist()
        removal_queue = np.flatnonzero(degrees < k).tolist()
        for node in removal_queue:
            for neighbor in neighbors[offsets[node] : offsets[node + 1]].tolist():
                remaining_degrees[neighbor] -= 1
                if remaining_degrees[neighbor] == k - 1:
                    removal_queue.append(neighbor)
        removed = np.array(removal_queue, np.int64)
        user_ids = users.dictionary.take(pa.array(removed, mask=removed >= book_offset))
        book_ids = books.dictionary.take(
            pa.array(removed - book_offset, mask=removed < book_offset)
        )
        return pa.table(
            {"user_id": user_ids, "book_id": book_ids, "degree": -degrees[removed]}
        )

    local_edges = _join_endpoint_attributes(pairs, nodes).filter(
        "user_region = book_region"
    )
    bucketed = local_edges.select(
        *PAIR_KEY,
        "user_degree",
        "book_degree",
        bucket(num_partitions, "user_region").alias("task"),
    )
    by_task = bucketed.repartitionById(num_partitions, "task").groupBy("task")
    return _decrement_degrees(
        nodes, by_task.applyInArrow(peel_partition, nodes.drop("region").schema)
    )
