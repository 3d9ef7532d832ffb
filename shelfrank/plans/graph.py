"""Graph analysis of the user-book ratings."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.models.collaborative import NEIGHBORS
from shelfrank.operators.cleaning import MIN_RATING_COUNT
from shelfrank.operators.cores import k_core
from shelfrank.operators.graph import connected_components, pagerank
from shelfrank.operators.similarity import normalize_rows
from shelfrank.plans.inputs import Inputs
from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.sources.scratch import stage


def ratings_k_core(
    spark: SparkSession, data_dir: str, *, k: int = MIN_RATING_COUNT
) -> DataFrame:
    """Return the k-core: the pairs left after repeating the minimum-count filter until convergence."""
    return k_core(Inputs(spark, data_dir).pairs, k)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users and books. Collaborative filtering has no signal across them."""
    nodes = connected_components(Inputs(spark, data_dir).pairs)
    counts = nodes.groupBy("component_id").pivot("kind", ["user", "book"]).count()
    component_sizes = stage(
        counts.toDF("component_id", "component_users", "component_books")
    )
    return nodes.join(component_sizes, "component_id").select(
        *nodes.columns, *component_sizes.columns[1:]
    )


def book_centrality(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbors: int = NEIGHBORS,
    follow: float = 0.85
) -> DataFrame:
    """Run PageRank on the book similarity graph, as a fallback ranking robust to one-off five-star ratings."""
    matrix = Inputs(spark, data_dir).matrix
    similar_books = stage(
        matrix.neighbors("book", MatchRule(neighbors, skip_self=True))
    )
    edges = normalize_rows(similar_books, "book_id").selectExpr(
        "book_id AS id", "neighbor_id AS next_id", "weight"
    )
    scores = pagerank(matrix.books.selectExpr("book_id AS id"), edges, follow)
    return scores.toDF("book_id", "score")
