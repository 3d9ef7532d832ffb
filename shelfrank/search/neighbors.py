"""Exact k-nearest-neighbour search over rating vectors, avoiding a quadratic self-join on popular features.

Query blocks scan bands of packed targets, so each cell is written only once. When the shard count is very
high, each query tile instead receives only the posting lists for its own features, so shuffle volume
scales with the number of co-ratings rather than quadratically with the number of vectors.

Posting lists of popular features are truncated to their highest-magnitude entries. Each retrieved target
includes its weights on all popular features, so its score is exact. A target that was not retrieved shares
only popular features with the query, which gives an upper bound on its score (the threshold algorithm of
Fagin et al., PODS 2001). Results that this bound cannot prove complete are finished by a pruned join on the
popular features, after random projections have raised the score cutoff. Oversized vectors fall back to a
plain join, as do the few queries that overlap with nearly every target and still have too few positive
matches.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.scores import descending_score_key, bucket, rank_key
from shelfrank.operators.combining import union_all
from shelfrank.operators.ranking import top_k
from shelfrank.operators.similarity import unit_vectors
from shelfrank.search.kernels.cosine import MatchRule, cosine_matches
from shelfrank.search.kernels.tile import tile_function
from shelfrank.search.postings import with_sign_and_magnitude
from shelfrank.search.projections import complete_lists
from shelfrank.search.sweeps import BandedTargets, parcel_cells, sweep_cosines
from shelfrank.search.tiles import (
    MATCH_COLUMNS,
    MAX_TILE_SHARE,
    Vectors,
    as_parcels,
    cell,
    merge_matches,
    run_tiles,
    shard_count,
    tile_cells,
)
from shelfrank.session import run_concurrently, tasks_for
from shelfrank.sources.scratch import stage

# Up to this many shards, scanning every shard is cheaper than shuffling the posting lists, which
# writes a cell for nearly every co-rating.
_MAX_COPIED_SHARDS = 256
# Above this many popular features, a target's weights are too expensive to replicate with each posting.
_MAX_CARRIED = 32
# On the first pass, each band returns its expected share of the top k plus this many standard deviations.
_SPARE_DEVIATIONS = 3


def nearest_neighbors(
    vectors: Vectors, rule: MatchRule, population: int, queries: Vectors | None = None
) -> DataFrame:
    """Return each query's top ``rule.k`` matches in ``vectors`` by cosine similarity.

    ``queries`` defaults to ``vectors``. ``population`` is the number of eligible ids, including zero vectors.
    """
    queries = queries or vectors
    if max(map(shard_count, (vectors, queries))) <= _MAX_COPIED_SHARDS:
        return _search_in_bands(queries, vectors, rule, population)
    postings = _PostingLists.build(unit_vectors(vectors.cells), rule)
    results = _search_by_feature(
        stage(unit_vectors(queries.cells)), postings, rule, population
    )
    return merge_matches(union_all(results), rule, population)


def _search_in_bands(
    all_queries: Vectors, vectors: Vectors, rule: MatchRule, population: int
) -> DataFrame:
    """Search the vectors that fit in a parcel with a sweep, falling back to a join for oversized ones."""
    spark = vectors.cells.sparkSession
    (queries, query_count, oversized_queries), (targets, _, oversized_targets) = (
        run_concurrently(
            spark,
            lambda: _split_oversized_vectors(all_queries.cells),
            lambda: _split_oversized_vectors(vectors.cells),
        )
    )
    banded = BandedTargets.pack(targets)
    if oversized_targets is None and banded.bands == 1:
        results = [sweep_cosines(queries, query_count, banded, rule, population)]
    else:
        results = _merge_bands(
            queries, query_count, banded, oversized_targets, rule, population
        )
    if oversized_queries is not None:
        joined = _join_matches(oversized_queries, unit_vectors(vectors.cells), rule)
        results.append(merge_matches(joined, rule, population))
    return union_all(results).select(*MATCH_COLUMNS)


def _merge_bands(
    queries: Vectors,
    query_count: int,
    targets: BandedTargets,
    oversized: DataFrame | None,
    rule: MatchRule,
    population: int,
) -> list[DataFrame]:
    """Return exact top-k results for disjoint query subsets, without shuffling k matches from every band.

    Bands are hash-partitioned, so each holds a similar share of the top k and returns only slightly more.
    A query is rerun with the full k if a band's last match ranks above the k-th merged match, or if a band
    had too few positive and zero scores to rule out negative matches.
    """

    def find_candidates(
        subset: Vectors, subset_count: int, band_rule: MatchRule, join_rule: MatchRule
    ) -> DataFrame:
        joined = (
            []
            if oversized is None
            else [_join_matches(unit_vectors(subset.cells), oversized, join_rule)]
        )
        return union_all(
            [sweep_cosines(subset, subset_count, targets, band_rule, None), *joined]
        )

    mean = rule.k / targets.bands
    band_k = (
        math.ceil(mean + _SPARE_DEVIATIONS * math.sqrt(mean * (1 - 1 / targets.bands)))
        + 1
    )
    if band_k >= rule.k or band_k >= targets.smallest_band():
        return [
            merge_matches(
                find_candidates(queries, query_count, rule, rule), rule, population
            )
        ]

    candidates = find_candidates(
        queries, query_count, replace(rule, k=band_k), replace(rule, signed=False)
    )
    flagged = candidates.selectExpr(
        "id", "match_id", "similarity", "shared", f"rank <=> {band_k} AS is_last"
    )
    merged = top_k(
        flagged, ["id"], [descending_score_key("similarity"), "match_id"], rule.k
    )
    needs_rerun = F.expr(f"similarity < 0 OR (is_last AND rank < {rule.k})")
    matches = stage(
        merged.select(
            *MATCH_COLUMNS,
            F.max(needs_rerun).over(Window.partitionBy("id")).alias("is_open"),
        )
    )
    results = [matches.filter("NOT is_open").drop("is_open")]
    rerun_ids = stage(matches.filter("is_open AND rank = 1").select("id"))
    if rerun_count := rerun_ids.count():
        cells = stage(queries.cells.join(rerun_ids, "id", "left_semi"))
        rerun_candidates = find_candidates(
            Vectors(cells, cells.count()), rerun_count, rule, rule
        )
        results.append(merge_matches(rerun_candidates, rule, population))
    return results


def _split_oversized_vectors(cells: DataFrame) -> tuple[Vectors, int, DataFrame | None]:
    """Return the vectors that fit in a parcel, their count, and the L2-normalised oversized vectors or None."""
    sizes = cells.groupBy("id").count()
    fits = F.col("count") <= parcel_cells(cells.sparkSession)
    cell_count, vector_count, oversized_count = sizes.agg(
        F.sum(F.when(fits, F.col("count"))), F.count_if(fits), F.count_if(~fits)
    ).first()
    if not oversized_count:
        return Vectors(cells, cell_count or 0), vector_count, None
    oversized_ids = stage(sizes.filter(~fits))
    ordinary, oversized = (
        cells.join(oversized_ids, "id", how) for how in ("left_anti", "left_semi")
    )
    return (
        Vectors(ordinary, cell_count or 0),
        vector_count,
        stage(unit_vectors(oversized)),
    )


@dataclass(frozen=True)
class _PostingLists:
    """Target cells labelled by vector ``kind``, with an inverted index over the ordinary vectors."""

    cells: DataFrame
    sizes: dict[str, int]
    heads: DataFrame
    parcels: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, rule: MatchRule) -> "_PostingLists":
        budget = tile_cells(vectors.sparkSession)
        # Self-joining a posting list longer than sqrt(budget) would exceed one tile's budget.
        max_length = max(2 * rule.head, math.isqrt(budget))
        popular = vectors.groupBy("feature").count().filter(f"count > {max_length}")
        flagged = vectors.join(stage(popular), "feature", "left").selectExpr(
            "id", "feature", "weight", "count IS NOT NULL AS popular"
        )
        outliers = (
            flagged.groupBy("id")
            .agg(
                F.when(F.count("*") > budget * MAX_TILE_SHARE, "giant")
                .when(F.count_if("popular") > _MAX_CARRIED, "wide")
                .alias("kind")
            )
            .filter("kind IS NOT NULL")
        )
        cells = stage(
            flagged.join(stage(outliers), "id", "left").fillna("ordinary", ["kind"])
        )
        ordinary = cells.filter("kind = 'ordinary'")
        popular_cells = with_sign_and_magnitude(ordinary.filter("popular"))
        heads = stage(
            top_k(
                popular_cells,
                ["feature", "sign"],
                [-F.col("level"), "id"],
                rule.head + 1,
            )
        )
        popular_by_id = (
            ordinary.filter("popular")
            .groupBy("id")
            .agg(F.collect_list(cell()).alias("carried"))
        )
        indexed_cells = union_all(
            [ordinary.filter("NOT popular"), heads.filter(f"rank <= {rule.head}")]
        )
        entry = F.coalesce(F.array_append("carried", cell()), F.array(cell()))
        parcels = (
            indexed_cells.join(popular_by_id, "id", "left")
            .groupBy("feature")
            .agg(F.flatten(F.collect_list(entry)).alias("cells"))
            .withColumn("length", F.array_size("cells"))
            .transform(as_parcels)
        )
        return cls(
            cells, dict(cells.groupBy("kind").count().collect()), heads, stage(parcels)
        )

    def of_kind(self, kind: str) -> DataFrame:
        return self.cells.filter(F.col("kind") == kind).select(
            "id", "feature", "weight"
        )


def _search_by_feature(
    queries: DataFrame, postings: _PostingLists, rule: MatchRule, population: int
) -> list[DataFrame]:
    """Return matches over disjoint target subsets that together cover every target for every query."""
    spark = queries.sparkSession
    budget = tile_cells(spark)
    work = F.sum(F.coalesce("length", F.lit(1)))
    costs = stage(
        queries.join(postings.parcels.select("feature", "length"), "feature", "left")
        .join(stage(postings.cells.groupBy("feature").count()), "feature", "left")
        .groupBy("id")
        .agg(
            F.count("*").alias("size"),
            work.alias("work"),
            F.sum("count").alias("contacts"),
        )
        .withColumn("heavy", F.col("work") > budget * MAX_TILE_SHARE)
    )
    light_size, light_work = (
        costs.filter("NOT heavy")
        .selectExpr("coalesce(sum(size), 0)", "coalesce(sum(work), 0)")
        .first()
    )
    light_queries = Vectors(
        queries.join(costs.filter("heavy"), "id", "left_anti"), light_size
    )

    num_tiles = tasks_for(spark, light_work, budget)
    tile = bucket(num_tiles, "id").alias("tile")
    parcels = (
        light_queries.cells.select(tile, "feature")
        .distinct()
        .join(postings.parcels, "feature")
    )
    kernel = tile_function(
        cosine_matches, rule=replace(rule, signed=False), whole_targets=False
    )
    matches = stage(
        run_tiles(
            light_queries.as_queries().rows.select("*", tile),
            parcels,
            num_tiles,
            kernel,
        )
    )

    # Negative scores rank below all zeros, so only queries overlapping nearly every target can return them.
    underfilled = costs.join(matches.filter(f"rank = {rule.k}"), "id", "left_anti")
    fallback_ids = stage(
        underfilled.filter(
            f"heavy OR ({rule.signed} AND contacts >= {population - rule.k})"
        ).select("id")
    )
    tiled, matches = (
        df.join(fallback_ids, "id", "left_anti")
        for df in (queries, matches.select(*MATCH_COLUMNS))
    )

    cutoffs = matches.filter(f"rank = {rule.proven}").selectExpr(
        "id", "similarity AS base", "match_id AS last_id"
    )
    incomplete = stage(
        tiled.join(_find_incomplete_queries(tiled, cutoffs, postings, rule), "id")
    )
    if not incomplete.isEmpty():
        partial_matches = stage(matches.join(incomplete, "id", "left_semi"))
        completed = complete_lists(
            partial_matches,
            incomplete,
            postings.of_kind("ordinary"),
            postings.heads,
            rule,
        )
        matches = union_all([matches.join(incomplete, "id", "left_anti"), completed])
    if "wide" in postings.sizes:
        matches = complete_lists(
            stage(matches), stage(tiled), postings.of_kind("wide"), None, rule
        )
    results = [matches.withColumn("overlap", F.lit(1))]
    if "giant" in postings.sizes:
        results.append(_join_matches(tiled, postings.of_kind("giant"), rule))
    if not fallback_ids.isEmpty():
        results.append(
            _join_matches(
                queries.join(fallback_ids, "id", "left_semi"), postings.cells, rule
            )
        )
    return results


def _find_incomplete_queries(
    queries: DataFrame, cutoffs: DataFrame, postings: _PostingLists, rule: MatchRule
) -> DataFrame:
    """Return the ids of queries that may be missing a match because posting lists were truncated.

    An omitted target's weight magnitude is at most ``edge`` in each posting list. To win a tie, it also
    needs a smaller id than the match in ``cutoffs``. If the first omitted id is already larger, the bound
    tightens to ``below``, the next lower magnitude. This prunes even large groups of duplicates in one pass.
    """
    join_keys = ["feature", "sign"]
    first_omitted = postings.heads.filter(f"rank > {rule.head}").selectExpr(
        *join_keys, "level AS edge", "id AS edge_id"
    )
    weight_bounds = (
        with_sign_and_magnitude(postings.cells.filter("kind = 'ordinary' AND popular"))
        .join(first_omitted, join_keys)
        .groupBy(*first_omitted.columns)
        .agg(F.expr("max(if(level < edge, level, 0)) AS below"))
    )
    norm = F.sqrt(F.sum(F.expr("weight * weight")))

    def upper_bound(weight_expr: str) -> Column:
        return F.least(F.sum(F.expr(f"abs(weight) * coalesce({weight_expr}, 0)")), norm)

    score_bounds = (
        with_sign_and_magnitude(queries.join(first_omitted, "feature", "left_semi"))
        .join(stage(weight_bounds), join_keys, "left")
        .join(cutoffs, "id", "left")
        .groupBy("id", rank_key("base").alias("last_key"))
        .agg(
            F.count("*").alias("lists"),
            upper_bound("edge").alias("any_id"),
            upper_bound("if(edge_id > last_id, below, edge)").alias("smaller_id"),
        )
    )
    can_match = F.col("lists") >= rule.min_shared
    if not rule.signed:
        can_match &= F.col("any_id") >= rule.floor
    can_beat_cutoff = (
        F.isnull("last_key")
        | (rank_key("any_id") > F.col("last_key"))
        | (rank_key("smaller_id") >= F.col("last_key"))
    )
    return score_bounds.filter(can_match & can_beat_cutoff).select("id")


def _join_matches(queries: DataFrame, targets: DataFrame, rule: MatchRule) -> DataFrame:
    """Compute all matches by joining on feature, as a fallback for the few vectors too large for a tile."""
    target_cells = targets.selectExpr(
        "id AS match_id", "feature", "weight AS other_weight"
    )
    scored = (
        queries.join(target_cells, "feature")
        .filter("id != match_id" if rule.skip_self else "true")
        .groupBy("id", "match_id")
        .agg(
            F.expr("sum(weight * other_weight) AS similarity"),
            F.count("*").alias("shared"),
        )
    )
    score = F.abs("similarity") if rule.signed else F.col("similarity")
    matches = scored.filter(
        (score >= rule.floor) & (F.col("shared") >= rule.min_shared)
    )
    return matches.withColumn("overlap", F.lit(1))
