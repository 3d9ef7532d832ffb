"""Thresholded cosine similarity join on unit vectors, avoiding a full self-join of each heavy reader's books."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import EPSILON
from shelfrank.operators.combining import union_all
from shelfrank.operators.similarity import (
    as_matrix_entries,
    exact_scores,
    similarity_matrix,
)
from shelfrank.search.postings import Postings
from shelfrank.sources.scratch import stage

# Each cell is sampled with probability min(1, rate * |weight|), which keeps the standard error of
# every cosine estimate below 1 / rate.
_SAMPLING_RATE = 20

# A feature with more sampled cells than this is heavy. Other features cost at most this many products per cell.
_HEAVY_CELLS = 512

# Margin above the threshold, equal to two standard errors.
_SIMILARITY_MARGIN = 2 / _SAMPLING_RATE


def strong_similarities(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``id_a < id_b, similarity`` for pairs whose exact cosine similarity is at least ``threshold``.

    Recall is approximate, but nearly all pairs at least 0.1 above the threshold are found.

    Low-weight cells are hash-sampled and divided by their sampling probability, so every estimate is
    unbiased (dimension-independent sampling, Zadeh and Carlsson, 2013). A popular book with n cells keeps on
    the order of sqrt(n). Rarely read books keep all their cells, so a heavy reader's books are paired only if
    an upper bound shows that heavy readers alone could make them highly similar. Apart from those pairs, the
    cost per reader is linear in their book count. Estimates that could reach the threshold are rescored exactly.
    """
    vectors = stage(
        vectors.withColumn(
            "chance", F.least(F.abs("weight") * _SAMPLING_RATE, F.lit(1.0))
        )
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("id", "feature"), 11) / 2**53
    sample = vectors.filter(uniform_hash < F.col("chance")).selectExpr(
        "id", "feature", "weight / chance AS weight"
    )
    heavy_features = stage(
        sample.groupBy("feature").count().filter(f"count > {_HEAVY_CELLS}")
    )
    heavy_cells, light_cells = (
        sample.join(heavy_features, "feature", how)
        for how in ("left_semi", "left_anti")
    )
    vector_stats = union_all(
        [vectors, heavy_cells.selectExpr("id", "abs(weight) AS heavy")]
    ).groupBy("id")
    vector_stats = stage(
        vector_stats.agg(
            F.count("weight").alias("size"),
            F.min("chance").alias("chance"),
            F.expr("coalesce(sqrt(sum(heavy * heavy)), 0) AS norm"),
            F.expr("coalesce(max(heavy), 0) AS peak"),
        )
    )
    # The computed heavy-feature products and the bound on the pruned ones each add at most the product of the norms.
    upper_bound = F.expr(f"greatest(similarity, 0) + 2 * note_a * note_b + {EPSILON}D")
    light_scores = similarity_matrix(
        light_cells, vector_stats.selectExpr("id", "norm AS note").filter("note > 0")
    )
    candidates = light_scores.filter(upper_bound >= threshold).select(
        "id_a", "id_b", "similarity"
    )
    if not heavy_features.isEmpty():
        products = union_all(
            [
                candidates,
                _product_thresholds(stage(heavy_cells), threshold + _SIMILARITY_MARGIN),
            ]
        )
        candidates = products.groupBy("id_a", "id_b").agg(
            F.sum("similarity").alias("similarity")
        )
    for side in "ab":
        side_stats = vector_stats.selectExpr(
            f"id AS id_{side}", f"struct(size, id, chance, norm, peak) AS {side}"
        )
        candidates = candidates.join(side_stats, f"id_{side}")
    pruned_bound = F.expr(
        f"least(a.norm * b.norm, a.peak * b.peak + {_SIMILARITY_MARGIN}D)"
    )
    candidates = stage(
        candidates.filter(F.col("similarity") + pruned_bound >= threshold)
    )
    is_exact = F.expr("a.chance = 1 AND b.chance = 1") & (pruned_bound == 0)
    estimated_pairs = candidates.filter(~is_exact).selectExpr(
        "least(a, b).id AS id", "greatest(a, b).id AS match_id"
    )
    rescored = exact_scores(estimated_pairs, vectors, vectors).filter(
        F.col("similarity") >= threshold
    )
    return union_all(
        [candidates.filter(is_exact), as_matrix_entries(rescored)]
    ).selectExpr("id_a", "id_b", "least(similarity, 1D) AS similarity")


def _product_thresholds(cells: DataFrame, cutoff: float) -> DataFrame:
    """Return the per-feature products that reach ``cutoff`` once the tail bound is added.

    Tail statistics are inflated by ``cutoff / _SIMILARITY_MARGIN``, so the pruned part of a pair's sum
    is less than one product plus the margin.
    """
    postings = Postings.build(cells)
    scaled_tails = {
        name: F.col(name) * (cutoff / _SIMILARITY_MARGIN)
        for name in ("norm", "peak", "total")
    }
    terms = postings.terms(cells).withColumns(scaled_tails | {"cutoff": F.lit(cutoff)})
    products = postings.products(postings.fetch(stage(postings.reads(terms)))).filter(
        "id < match_id"
    )
    return products.selectExpr(
        "id AS id_a", "match_id AS id_b", "product AS similarity"
    )
