"""Iterative algorithms on the user-book graph. Each pass is staged in shared storage."""

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.models.alternating import PairBlocks, to_dense_blocks
from shelfrank.operators.cleaning import PAIR_KEY
from shelfrank.operators.combining import union_all
from shelfrank.sources.scratch import stage

_STEPS_PER_PASS = 8


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``kind, node_id, component_id`` for each user and book; a component's id is its lowest book id.

    Linking each user's books to that user's lowest book id reduces the problem to a book-only graph.
    """
    users = stage(pairs.groupBy("user_id").agg(F.min("book_id").alias("low")))
    edges = stage(
        pairs.join(users, "user_id")
        .filter("book_id > low")
        .selectExpr("book_id AS high", "low")
        .distinct()
    )
    books = pairs.selectExpr("book_id", "book_id AS component_id").distinct()
    books = stage(replace_with_roots(books, "component_id", component_roots(edges)))
    user_components = users.withColumnRenamed("low", "book_id").join(books, "book_id")
    id_type = (
        "bigint"
        if {dtype for name, dtype in pairs.dtypes if name in PAIR_KEY} == {"bigint"}
        else "string"
    )
    return union_all(
        nodes.selectExpr(
            f"'{kind}' AS kind", f"{id_type}({kind}_id) AS node_id", "component_id"
        )
        for kind, nodes in (("user", user_components), ("book", books))
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest id in its connected component.

    ``edges`` has columns ``high, low`` and should be staged. Each node is contracted into its lowest
    neighbour until no edges remain, which takes a logarithmic number of passes even for a chain.
    """
    mapping = None
    while not edges.isEmpty():
        roots = find_forest_roots(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        )
        contracted = replace_with_roots(
            replace_with_roots(edges, "high", roots), "low", roots
        ).filter("high != low")
        edges = stage(
            contracted.selectExpr(
                "greatest(high, low) AS high", "least(high, low) AS low"
            ).distinct()
        )
        mapping = (
            roots
            if mapping is None
            else stage(union_all([replace_with_roots(mapping, "root", roots), roots]))
        )
    return (
        edges.selectExpr("high AS node", "low AS root") if mapping is None else mapping
    )


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their roots, leaving unmapped ids unchanged."""
    root_lookup = roots.selectExpr(f"node AS {column}", "root AS new_id")
    joined = df.join(root_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("new_id", column)).select(*df.columns)


def find_forest_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``node`` of a forest to its ``root`` by pointer jumping, tripling the distance each pass."""
    parents = stage(parents)
    while not parents.join(
        parents.selectExpr("node AS root"), "root", "left_semi"
    ).isEmpty():
        parents = stage(
            replace_with_roots(
                replace_with_roots(parents, "root", parents), "root", parents
            )
        )
    return parents


def pagerank(
    nodes: DataFrame, edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return PageRank as ``id, score``: the stationary distribution of a random walk over ``nodes``.

    With probability ``follow`` (the damping factor) the walk takes one of the ``edges``
    (``id, next_id, weight``, with weights summing to 1 per id). Otherwise, and always from a dangling
    node, it teleports to a random node.

    Scores are proportional to the solution of x = 1 + follow * inflow(x). If one step changes no
    value by more than r, the relative error is at most r for each value and 2r for each score.
    The edges are partitioned into blocks once, and each step writes only one value per node.
    """
    if not 0 <= follow < 1:
        raise ValueError(
            f"The chance to follow a link must be from 0 to below 1, not {follow}"
        )
    if nodes.isEmpty():
        return nodes.selectExpr("id", "0D AS score")
    self_loops = nodes.selectExpr("id", "id AS next_id", "0D AS weight")
    transitions = stage(
        union_all([edges.select(*self_loops.columns), self_loops]).toDF(
            "source", "id", "rating"
        )
    )
    in_edges = PairBlocks.by_side(transitions, "id", "source")

    def compute_inflow(source_ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return (source_ranks[:, :, 0] * weights).sum(axis=1, keepdims=True)

    ranks = nodes.select("id", F.lit(1 / (1 - follow)).alias("x0"))
    max_residual = np.inf
    while max_residual > tolerance / 2.5:
        rank_blocks, iterates = to_dense_blocks(ranks.select("id", F.array("x0"))), [
            ranks
        ]
        for step in range(1, _STEPS_PER_PASS + 1):
            rank_blocks = in_edges.solve(
                rank_blocks, 1, compute_inflow, lambda inflow: 1 + follow * inflow
            )
            iterates.append(
                in_edges.as_rows(rank_blocks).selectExpr("id", f"vector[0] AS x{step}")
            )
        history = (
            union_all(iterates)
            .groupBy("id")
            .agg(*(F.max(f"x{i}").alias(f"x{i}") for i in range(len(iterates))))
        )
        ranks, max_residual = _extrapolate(stage(history))
    return ranks.select(
        "id", (F.col("x0") / ranks.agg(F.sum("x0")).scalar()).alias("score")
    )


def _extrapolate(history: DataFrame) -> tuple[DataFrame, float]:
    """Return the minimum-residual combination of recent iterates and its maximum absolute residual.

    Plain iteration gains one digit of accuracy per 14 steps when some books mostly link to each other.
    Reduced rank extrapolation needs a third as many; the last iterate is kept if its residual is smaller.
    """
    deltas = [f"(x{i + 1} - x{i})" for i in range(_STEPS_PER_PASS)]
    index_pairs = list(
        itertools.combinations_with_replacement(range(_STEPS_PER_PASS), 2)
    )
    dot_products = history.selectExpr(
        *(f"coalesce(sum({deltas[i]} * {deltas[j]}), 0)" for i, j in index_pairs)
    )
    gram_matrix = np.zeros((_STEPS_PER_PASS, _STEPS_PER_PASS))
    for (i, j), value in zip(index_pairs, dot_products.first()):
        gram_matrix[i, j] = gram_matrix[j, i] = value
    regularization = np.eye(_STEPS_PER_PASS) * (1e-14 * gram_matrix.trace() or 1)
    solution = np.linalg.solve(gram_matrix + regularization, np.ones(_STEPS_PER_PASS))
    candidates = [np.eye(_STEPS_PER_PASS)[-1], solution / solution.sum()]

    def weighted_sum(weights: np.ndarray, terms: list[str]) -> str:
        return " + ".join(
            f"{float(weight)!r}D * {term}" for weight, term in zip(weights, terms)
        )

    residual_norms = history.selectExpr(
        *(
            f"array(sum(abs({weighted_sum(w, deltas)})), max(abs({weighted_sum(w, deltas)})))"
            for w in candidates
        )
    ).first()
    (_, max_residual), best_weights = min(
        zip(residual_norms, candidates), key=lambda item: item[0][0] or 0
    )
    iterate_columns = [f"x{i + 1}" for i in range(_STEPS_PER_PASS)]
    return (
        history.selectExpr(
            "id", f"{weighted_sum(best_weights, iterate_columns)} AS x0"
        ),
        max_residual or 0.0,
    )
