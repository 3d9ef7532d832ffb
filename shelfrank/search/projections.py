"""Exact nearest-neighbour search over high-frequency features, such as bestselling books.

Signed random projections (Charikar, STOC 2002) first generate a few similar candidates per query.
Their exact scores raise the cutoff, which prunes nearly all of the long posting lists. The
projections therefore affect only how much data is scanned, never the results.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import EPSILON, rank_key
from shelfrank.operators.combining import union_all
from shelfrank.operators.ranking import running_totals
from shelfrank.operators.similarity import exact_scores
from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.search.postings import Postings, deduplicate_vectors
from shelfrank.search.tiles import deduplicate_matches, explode_range
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import stage

_NUM_SORT_ORDERS = 4
_SIGNATURE_BITS = 28

# A target's direction predicts its score only if the selected features hold this fraction of its squared norm.
_FOCUSED_SHARE = 0.8

# Number of most frequent features whose products are computed exactly for each joined pair of cells.
_CARRIED_FEATURES = 8


def find_lsh_candidates(
    queries: DataFrame, targets: DataFrame, radius: int
) -> DataFrame:
    """Return ``id, match_id`` for the ``radius`` targets on each side of a query in several signature orders.

    Each signature bit records the vector's side of a random hyperplane, so similar vectors share a long
    prefix. Sorting uses range partitioning, which avoids skew even when many signatures are identical.
    """
    sides = [
        queries.selectExpr("*", "0 AS is_target"),
        targets.selectExpr("*", "1 AS is_target"),
    ]
    bits = (
        f"if(sum(weight * xxhash64({bit}, order, feature)) > 0, {1 << bit}, 0)"
        for bit in range(_SIGNATURE_BITS)
    )
    vectors = (
        union_all(sides)
        .withColumn("order", explode_range(_NUM_SORT_ORDERS))
        .groupBy("is_target", "id", "order")
    )
    signatures = stage(vectors.agg(F.expr(" + ".join(bits)).alias("signature")))
    positions, _ = running_totals(
        signatures, ["order", "signature", "is_target", "id"], "is_target"
    )
    positions = stage(positions.select("is_target", "id", "order", "before"))
    probe_expr = (
        f"explode(sequence(before - {radius}, before + {radius - 1})) AS before"
    )
    probes = positions.filter("is_target = 0").selectExpr("id", "order", probe_expr)
    target_positions = positions.filter("is_target = 1").selectExpr(
        "id AS match_id", "order", "before"
    )
    return probes.join(target_positions, ["order", "before"]).select("id", "match_id")


def complete_lists(
    matches: DataFrame,
    queries: DataFrame,
    targets: DataFrame,
    features: DataFrame | None,
    rule: MatchRule,
) -> DataFrame:
    """Complete a partial ranking of positive ``matches``. Queries and targets must be L2-normalised cells.

    If ``features`` is given, any missing target must share only those features with its query.
    """
    rule = replace(rule, signed=False)
    targets = deduplicate_vectors(targets, rule.k + rule.skip_self)

    def filter_features(cells: DataFrame) -> DataFrame:
        return (
            cells
            if features is None
            else stage(cells.join(features, "feature", "left_semi"))
        )

    def score_and_merge(existing: DataFrame, pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter("id != match_id" if rule.skip_self else "true").select(
            "id", "match_id"
        )
        new_pairs = stage(
            pairs.distinct().join(existing, ["id", "match_id"], "left_anti")
        )
        scored = exact_scores(new_pairs, queries, targets)
        new_matches = scored.filter(
            (F.col("similarity") >= rule.floor) & (F.col("shared") >= rule.min_shared)
        )
        return stage(deduplicate_matches(union_all([existing, new_matches]), rule))

    query_cells = filter_features(queries)
    target_cells = filter_features(targets)
    squared_norms = target_cells.groupBy("id").agg(
        F.expr("sum(weight * weight) AS share")
    )
    lsh_targets = target_cells.join(
        squared_norms.filter(F.col("share") >= _FOCUSED_SHARE), "id", "left_semi"
    )
    postings, matches = run_concurrently(
        queries.sparkSession,
        lambda: Postings.build(target_cells, _CARRIED_FEATURES),
        lambda: score_and_merge(
            matches,
            find_lsh_candidates(query_cells, lsh_targets, rule.k + rule.skip_self),
        ),
    )
    cutoffs = matches.filter(f"rank = {rule.proven}").selectExpr(
        "id", "similarity AS base", "match_id AS last_id"
    )
    terms = postings.terms(query_cells).join(cutoffs, "id", "left")
    terms = terms.withColumn(
        "cutoff", F.coalesce(F.col("base") - 2 * EPSILON, F.lit(rule.floor))
    )
    bound = rank_key(F.expr("product + rest + 1e-12"))
    cutoff = rank_key("base")
    can_beat_cutoff = (
        F.isnull("base")
        | (bound > cutoff)
        | ((bound == cutoff) & F.expr("match_id < last_id"))
    )
    products = postings.products(
        postings.fetch(stage(postings.reads(terms, rule.min_shared)))
    )
    return score_and_merge(
        matches,
        products.filter(can_beat_cutoff).filter(f"their_left >= {rule.min_shared - 1}"),
    )
