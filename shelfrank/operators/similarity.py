"""Unit vectors, stored as ``id, feature, weight`` rows, and full similarity matrices, keyed by id pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import rank_key, meets_threshold, snap_to_zero
from shelfrank.operators.combining import union_all
from shelfrank.search.products import pairwise_dot_products
from shelfrank.sources.scratch import stage


def center_vectors(vectors: DataFrame) -> DataFrame:
    """Mean-center each vector over its stored entries, which turns cosine similarity into a correlation."""
    means = stage(vectors.groupBy("id").agg(F.avg("weight").alias("mean")))
    centered = snap_to_zero(F.expr("weight - mean")).alias("weight")
    return vectors.join(means, "id").select("id", "feature", centered)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize vectors so that dot products equal cosine similarities; zero vectors are dropped."""
    norms = vectors.groupBy("id").agg(F.expr("sqrt(sum(weight * weight)) AS length"))
    with_norms = vectors.join(stage(norms.filter("length > 0")), "id")
    return with_norms.selectExpr("id", "feature", "weight / length AS weight")


def exact_scores(
    pairs: DataFrame,
    queries: DataFrame,
    targets: DataFrame,
    shorter: str = "id",
    within: Sequence[str] = (),
) -> DataFrame:
    """Return ``id, match_id, similarity, shared`` for pairs that share a feature; ``pairs`` must be distinct.

    The cost per pair is the number of vector entries on the ``shorter`` side, 'id' or 'match_id'.
    The columns in ``within`` are used as additional join keys.
    """
    vectors_by_side = {
        "id": queries.select(*within, "id", "feature", "weight"),
        "match_id": targets.selectExpr(
            *within, "id AS match_id", "feature", "weight AS their_weight"
        ),
    }
    pair_features = pairs.select(*within, *vectors_by_side).join(
        vectors_by_side.pop(shorter), [*within, shorter]
    )
    ((longer, longer_vectors),) = vectors_by_side.items()
    shared_features = pair_features.join(
        longer_vectors, [*within, longer, "feature"]
    ).groupBy(*within, "id", "match_id")
    scores = shared_features.agg(
        F.expr("sum(weight * their_weight) AS similarity"), F.count("*").alias("shared")
    )
    return scores.drop(*within)


def as_matrix_entries(scores: DataFrame) -> DataFrame:
    return scores.selectExpr(
        "least(id, match_id) AS id_a", "greatest(id, match_id) AS id_b", "similarity"
    )


def similarity_matrix(
    vectors: DataFrame, metadata: DataFrame | None = None
) -> DataFrame:
    """Return non-zero dot products as ``id_a < id_b, similarity, shared``, with any ``metadata`` for both ids.

    The result has a row for every pair of vectors that share a feature, so the caller must account
    for its size; nearest-neighbor search does not need it. Matrix entries are not shuffled.
    """
    return pairwise_dot_products(vectors, metadata, one_way=True).filter(
        rank_key("similarity") != 0
    )


def full_matrix(vectors: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Return the symmetric ``similarity_matrix``, with 1 on the diagonal for each non-zero vector.

    If ``sums`` is given, each entry includes the ``row_sum`` of its ``id_a``.
    """
    diagonal = (
        vectors.select("id")
        .distinct()
        .selectExpr("id AS id_a", "id AS id_b", "1D AS similarity")
    )
    metadata = None
    if sums is not None:
        diagonal = diagonal.join(sums, "id_a", "left")
        metadata = sums.toDF("id", "note")
    off_diagonal = pairwise_dot_products(vectors, metadata).filter(
        rank_key("similarity") != 0
    )
    return union_all(
        [
            off_diagonal.withColumnRenamed("note_a", "row_sum").select(
                diagonal.columns
            ),
            diagonal,
        ]
    )


def apply_threshold(matrix: DataFrame, threshold: float) -> DataFrame:
    """Drop entries below the threshold, which is equivalent to zeroing them in a sparse matrix."""
    return matrix.filter(meets_threshold("similarity", threshold))


def row_sums(matrix: DataFrame, row_key: str) -> DataFrame:
    return stage(matrix.groupBy(row_key).agg(F.sum("similarity").alias("row_sum")))


def normalize_rows(matrix: DataFrame, row_key: str) -> DataFrame:
    """Add ``weight``, the similarity divided by its row sum; rows that sum to zero are left unscaled.

    No shuffle is needed if the matrix already has a ``row_sum`` column.
    """
    with_sums = (
        matrix
        if "row_sum" in matrix.columns
        else matrix.join(row_sums(matrix, row_key), row_key)
    )
    weight = F.expr("similarity / if(row_sum = 0, 1, row_sum)")
    return with_sums.select(*matrix.columns, weight.alias("weight")).drop("row_sum")
