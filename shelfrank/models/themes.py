"""Themes: k-means clusters of the books' content vectors."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfrank.functions.scores import rank_key
from shelfrank.models.content import BookVectors
from shelfrank.operators.combining import broadcast_cross_join, union_all
from shelfrank.operators.splits import SEED
from shelfrank.sources.bundles import save_bundle
from shelfrank.sources.scratch import stage

_ANGLE_ITERATIONS = 10

# Refining ends once no more than this share of the books has a nearer centre than its own.
_UNCONVERGED_FRACTION = 0.02


@dataclass(frozen=True)
class Themes:
    """``members`` is ``book_id, cluster_id, distance``; ``centres`` is ``cluster_id, term, mean``."""

    members: DataFrame
    centres: DataFrame

    @classmethod
    def fit(cls, vectors: BookVectors, count: int, seed: int = SEED) -> "Themes":
        """Cluster the books with a non-zero vector. Centres are the exact means of their books.

        Sparse vectors are drawn to the vaguest centre, so plain k-means leaves many themes with a
        single book. Books are grouped by angle first, and only then moved to their nearest centres.
        """
        points = stage(_to_sparse_vectors(vectors))
        by_angle = KMeans(
            k=count,
            seed=seed,
            maxIter=_ANGLE_ITERATIONS,
            distanceMeasure="cosine",
            solver="row",
            predictionCol="cluster_id",
        )
        nearest = stage(
            by_angle.fit(points).transform(points).select("book_id", "cluster_id")
        )
        unsettled = books = nearest.count()
        while unsettled > _UNCONVERGED_FRACTION * books:
            assigned = nearest
            cells = vectors.weights.join(assigned, "book_id")
            centres = stage(_compute_centroids(cells, assigned))
            nearest = stage(
                _assign_nearest_centroids(
                    vectors.weights, assigned.select("book_id"), centres
                )
            )
            unsettled = nearest.join(assigned, assigned.columns, "left_anti").count()
        # Over the terms that a book lacks, the difference is the rest of the centre itself.
        square = (
            "sum(pow(weight - mean, 2)) + greatest(max(square) - sum(mean * mean), 0)"
        )
        members = (
            cells.join(centres, ["cluster_id", "term"])
            .groupBy("book_id", "cluster_id")
            .agg(F.expr(f"if({square} < 1e-14, 0, sqrt({square})) AS distance"))
        )
        return cls(members, centres.drop("square"))

    def save(self, folder: str) -> None:
        save_bundle(self.centres.sparkSession, folder, {"centres": self.centres})


def _compute_centroids(cells: DataFrame, assigned: DataFrame) -> DataFrame:
    """``cluster_id, term, mean``, and the ``square`` of each centre's length."""
    return (
        cells.groupBy("cluster_id", "term")
        .agg(F.sum("weight").alias("total"))
        .join(assigned.groupBy("cluster_id").count(), "cluster_id")
        .selectExpr("cluster_id", "term", "total / count AS mean")
        .selectExpr("*", "sum(mean * mean) OVER (PARTITION BY cluster_id) AS square")
    )


def _assign_nearest_centroids(
    weights: DataFrame, books: DataFrame, centres: DataFrame
) -> DataFrame:
    """A unit vector is nearest to the centre c with the lowest |c|^2 - 2 x.c."""
    squares = broadcast_cross_join(
        books, centres.groupBy("cluster_id").agg(F.max("square").alias("cost"))
    )
    products = weights.join(centres, "term").selectExpr(
        "book_id", "cluster_id", "-2 * weight * mean AS cost"
    )
    costs = (
        union_all([squares, products])
        .groupBy("book_id", "cluster_id")
        .agg(F.sum("cost").alias("cost"))
    )
    lowest = F.min_by("cluster_id", F.struct(rank_key("cost"), "cluster_id"))
    return costs.groupBy("book_id").agg(lowest.alias("cluster_id"))


def _to_sparse_vectors(vectors: BookVectors) -> DataFrame:
    """``book_id, features``. SQL has no sparse vector constructor, but can read one from JSON."""
    packed = vectors.weights.groupBy("book_id").agg(
        F.expr("sort_array(collect_list(struct(term_id, weight))) AS cells")
    )
    parts = (
        f"struct(0 AS type, {vectors.vocabulary.count() + 1} AS size, "
        "cells.term_id AS indices, cells.weight AS values)"
    )
    schema = StructType([StructField("features", VectorUDT())])
    parsed = F.from_json(F.expr(f"to_json(struct({parts} AS features))"), schema)
    return packed.select("book_id", parsed["features"].alias("features"))
