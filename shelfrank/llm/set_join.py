"""An exact Jaccard similarity join that finds the missing edges between connected components.

Prefix filtering relies on similar sets sharing one of their rarest items (Chaudhuri, Ganti and Kaushik,
2006). Sets that share no such item with another component, or with a set of compatible size, are pruned up
front, which eliminates common boilerplate. The remaining sets form regions connected by shared items.

Sets are compared within *candidate groups*, in tiles of bounded size. A region uses either a single group or
one group per shared item's posting list, whichever replicates less data. The former suits variants of one
text, which share many items, and the latter suits a large, sparse graph of texts. Both find the same
connections. Pairs within a group's largest component are skipped, so the cost of a huge cluster of near
duplicates is limited to comparisons with the few sets outside it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm import arrays
from shelfrank.llm.frames import ROW_KEY, materialize
from shelfrank.operators.combining import union_all
from shelfrank.operators.graph import component_roots, replace_with_roots

# Minimum capacity a set occupies in a block, which bounds the number of sets per block.
_MIN_CAPACITY = 256

_CANDIDATE_GROUP_KEY = ["region", "by_item", "item"]


def find_cross_component_edges(
    sets: DataFrame, min_percent: int, block_items: int = 1 << 17
) -> DataFrame:
    """Return materialized ``high, low`` edges connecting all components with sets at least ``min_percent`` similar.

    ``sets`` has a row key, a ``component`` and distinct ``items``. Each task holds two blocks of sets with
    about ``block_items`` items per block.
    """
    candidates = _find_cross_component_items(sets, min_percent)
    if candidates.isEmpty():
        return candidates.selectExpr("component AS high", "low")
    edges = (
        candidates.filter("low < component")
        .selectExpr("component AS high", "low")
        .distinct()
    )
    roots = component_roots(materialize(edges))
    postings = replace_with_roots(
        candidates.withColumn("region", F.col("component")), "region", roots
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, min_percent)

    tiles = _tiles(_assign_candidate_groups(postings, block_items), sets).groupBy(
        "tile"
    )
    return materialize(tiles.applyInArrow(find_tile_edges, "high long, low long"))


def _find_cross_component_items(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return postings for rare items shared across components, with each item's minimum component as ``low``."""
    items = sets.select(
        *ROW_KEY,
        "component",
        F.size("items").alias("size"),
        F.explode("items").alias("item"),
    )
    shared_item_counts = materialize(items.groupBy("item").count().filter("count > 1"))
    # Items unique to one set rank last by descending frequency, so dropping them leaves other ranks unchanged.
    frequency_rank = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(F.desc("count"), "item")
    )
    ranked = items.join(shared_item_counts, "item").withColumn("place", frequency_rank)
    # The rank of the rarest shared item bounds the overlap, and hence the size of a matching set (``reach``).
    max_match_size = F.expr(
        f"{100 + min_percent}L * place div {min_percent} - size AS reach"
    )
    prefix_items = ranked.filter(f"100L * place >= {min_percent}L * size")
    prefix_items = materialize(
        prefix_items.select("item", *ROW_KEY, "component", "size", max_match_size)
    )
    # The smaller set of a matching pair always satisfies size <= reach.
    item_bounds = prefix_items.groupBy("item").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.expr("min(size) FILTER (WHERE size <= reach) AS least"),
        F.expr("max(reach) FILTER (WHERE size <= reach) AS most"),
    )
    shared = prefix_items.join(
        materialize(item_bounds.filter("low < high AND least <= most")), "item"
    )
    size_compatible = shared.filter("least <= reach AND size <= most")
    capacity = F.greatest("size", F.lit(_MIN_CAPACITY)).alias("room")
    return materialize(
        size_compatible.select("item", *ROW_KEY, "component", capacity, "low")
    )


def _assign_candidate_groups(postings: DataFrame, block_items: int) -> DataFrame:
    """Return one row per set and candidate group it belongs to, with the group's block layout."""
    members = postings.select("region", *ROW_KEY, "component", "room").distinct()
    by_region = materialize(members.selectExpr("*", "false AS by_item", "0L AS item"))
    region_layouts = _plan_block_layouts(by_region, block_items)
    large_regions = region_layouts.filter("rows > 1").selectExpr(
        "region", "load AS whole_load"
    )
    if large_regions.isEmpty():
        return by_region.join(region_layouts, _CANDIDATE_GROUP_KEY)
    by_item = _deduplicate_posting_lists(
        postings.join(large_regions, "region", "left_semi")
    ).select(by_region.columns)
    item_layouts = _plan_block_layouts(by_item, block_items)
    loads = (
        item_layouts.groupBy("region")
        .agg(F.sum("load").alias("load"))
        .join(large_regions, "region")
    )
    split_regions = materialize(loads.filter("load < whole_load").select("region"))
    layouts = union_all(
        [
            region_layouts.join(split_regions, "region", "left_anti"),
            item_layouts.join(split_regions, "region", "left_semi"),
        ]
    )
    return union_all([by_region, by_item]).join(
        materialize(layouts), _CANDIDATE_GROUP_KEY
    )


def _deduplicate_posting_lists(postings: DataFrame) -> DataFrame:
    """Keep one item's postings per distinct posting list, comparing lists by a 128-bit hash."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), *ROW_KEY)).alias(salt)
        for salt in ("left", "right")
    )
    items = (
        postings.groupBy("item")
        .agg(*hashes)
        .groupBy("left", "right")
        .agg(F.min("item").alias("item"))
    )
    deduplicated = postings.join(materialize(items.select("item")), "item")
    return materialize(deduplicated.withColumn("by_item", F.lit(True)))


def _plan_block_layouts(members: DataFrame, block_items: int) -> DataFrame:
    """Compute the block layout of each candidate group.

    The ``largest`` component occupies ``more`` blocks, numbered after the ``rows`` blocks that hold the
    other components. ``load`` is the total capacity used by the group's tiles.
    """
    components = members.groupBy(*_CANDIDATE_GROUP_KEY, "component").agg(
        F.sum("room").alias("room")
    )
    largest_size = F.max("room").cast("double")
    other_size = (F.sum("room") - F.max("room")).cast("double")
    n_row_blocks = F.ceil(other_size / block_items)
    n_largest_blocks = F.ceil(largest_size / block_items)
    layouts = components.groupBy(*_CANDIDATE_GROUP_KEY).agg(
        F.max(F.struct("room", "component")).component.alias("largest"),
        n_row_blocks.alias("rows"),
        n_largest_blocks.alias("more"),
        (
            other_size * (n_row_blocks + n_largest_blocks) + largest_size * n_row_blocks
        ).alias("load"),
    )
    return materialize(layouts)


def _tiles(meetings: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each set to every ``tile`` (block pair) that includes its block.

    ``meetings`` holds the candidate group assignments. ``is_row`` marks sets in the lower-numbered block
    of the pair. Blocks of the largest component are only used as columns.
    """
    blocks = (
        meetings.filter("rows > 0")
        .join(sets.select(*ROW_KEY, "items"), ROW_KEY)
        .withColumn(
            "block",
            F.expr(
                "if(component = largest, rows + pmod(xxhash64(row_id), more), pmod(xxhash64(row_id), rows))"
            ),
        )
    )
    replicated = blocks.withColumn(
        "other", F.expr("explode(sequence(0, rows - 1 + if(block < rows, more, 0)))")
    )
    # Use a separate key so Spark does not leave all of a group's tiles in that group's partition.
    tile_key = "concat_ws(' ', region, item, least(block, other), greatest(block, other)) AS tile"
    return replicated.selectExpr(
        tile_key, "block <= other AS is_row", "component", "items"
    )


def _find_spanning_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare a tile's row block against all of its sets, keeping only edges that merge components."""
    sets = tile["items"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    bounds = arrays.sizes_to_bounds(sizes)
    distinct_items, item_codes = np.unique(
        sets.flatten().to_numpy(), return_inverse=True
    )
    components = tile["component"].to_numpy().copy()
    edges = []
    for i in np.flatnonzero(tile["is_row"].to_numpy()):
        item_mask = np.zeros(len(distinct_items), np.int32)
        item_mask[item_codes[bounds[i] : bounds[i + 1]]] = 1
        overlaps = np.add.reduceat(item_mask[item_codes], bounds[:-1], dtype=np.int64)
        matched = np.unique(
            components[
                (100 + min_percent) * overlaps >= min_percent * (sizes + sizes[i])
            ]
        )
        edges += [(high, matched[0]) for high in matched[1:]]
        components[np.isin(components, matched)] = matched[0]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["high", "low"]
    )
