"""Neighbourhood collaborative filtering, user-user and item-item."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import (
    MAX_RATING,
    MIN_RATING,
    descending_score_key,
    clip,
)
from shelfrank.models.base import RECOMMENDATION_COLUMNS, Component
from shelfrank.models.matrix import RatingMatrix
from shelfrank.operators.catalog import top_books_by_mean_rating
from shelfrank.operators.cleaning import PAIR_KEY
from shelfrank.operators.combining import broadcast_cross_join, union_all
from shelfrank.operators.ranking import top_k
from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.search.kernels.votes import VoteRule
from shelfrank.search.means import neighbor_means
from shelfrank.search.tiles import Vectors
from shelfrank.search.votes import VoteInputs, top_n_by_votes
from shelfrank.session import run_concurrently
from shelfrank.sources.bundles import load_bundle, save_bundle
from shelfrank.sources.scratch import stage

# The side of the rating matrix on which each method computes neighbours.
METHOD_SIDES = {"user-user": "user", "item-item": "book"}
NEIGHBORS = 50
CONFIDENCE = 0.5


@dataclass(frozen=True)
class NeighborSettings:
    """Neighbour selection settings. A positive ``min_similarity`` also excludes negative similarities."""

    method: str = "user-user"
    k: int = NEIGHBORS
    metric: str = "cosine"
    min_similarity: float = 0.0
    centered: bool = True

    def __post_init__(self):
        if self.method not in METHOD_SIDES:
            raise ValueError(
                f"Unknown method {self.method!r}; choose from {', '.join(METHOD_SIDES)}"
            )

    @property
    def side(self) -> str:
        return METHOD_SIDES[self.method]

    @property
    def rule(self) -> MatchRule:
        return MatchRule(
            self.k, self.min_similarity, signed=self.min_similarity <= 0, skip_self=True
        )

    def find(
        self, matrix: RatingMatrix, query_ids: DataFrame | None = None
    ) -> DataFrame:
        """Return the nearest neighbours as ``user_id`` or ``book_id`` with ``neighbor_id, rank, similarity``."""
        matrix.require_neighbors()
        return matrix.neighbors(
            self.side, self.rule, self.metric, self.centered, query_ids
        ).drop("shared")


@dataclass(frozen=True, eq=False)
class CollaborativeModel(Component):
    """Predicts a mean rating adjusted by the similarity-weighted ratings available from neighbours.

    Uses the user mean for 'user-user' and the book mean for 'item-item'. Neighbours are selected
    whether or not they have a rating for the target, and a zero matrix entry counts as unrated. ``newer``
    holds updated histories that override those in the matrix when recommending for their users.
    """

    matrix: RatingMatrix
    neighbors: DataFrame
    settings: NeighborSettings
    newer: RatingMatrix | None = None

    @classmethod
    def fit(
        cls,
        matrix: RatingMatrix,
        settings: NeighborSettings = NeighborSettings(),
        asked: DataFrame | None = None,
    ) -> "CollaborativeModel":
        """Fit the model. If ``asked`` (users or pairs) is given, compute only the neighbours it requires."""
        can_filter = asked is not None and f"{settings.side}_id" in asked.columns
        return cls(
            matrix,
            stage(settings.find(matrix, asked if can_filter else None)),
            settings,
        )

    @classmethod
    def fold_in(
        cls, matrix: RatingMatrix, updates: RatingMatrix, k: int = NEIGHBORS
    ) -> "CollaborativeModel":
        """Build a user-user model that recommends for the users in ``updates``, with neighbours from ``matrix``."""
        matrix.require_neighbors()
        settings = NeighborSettings("user-user", k)

        def find_neighbors(join_type: str) -> DataFrame:
            users = updates.users.join(matrix.users, "user_id", join_type)
            rule = replace(settings.rule, skip_self=join_type == "left_semi")
            return stage(
                matrix.neighbors("user", rule, only=users, askers=updates).drop(
                    "shared"
                )
            )

        neighbor_dfs = run_concurrently(
            matrix.cells.sparkSession,
            partial(find_neighbors, "left_semi"),
            partial(find_neighbors, "left_anti"),
        )
        return cls(matrix, union_all(neighbor_dfs), settings, updates)

    @property
    def histories(self) -> RatingMatrix:
        return self.newer or self.matrix

    def with_fewer_neighbors(self, k: int) -> "CollaborativeModel":
        """Return a model equivalent to one fitted with a smaller ``k``."""
        if k > self.settings.k:
            raise ValueError(
                f"The model was fitted with only {self.settings.k} neighbours"
            )
        nearest = self.neighbors.filter(f"rank <= {int(k)}")
        return CollaborativeModel(self.matrix, nearest, replace(self.settings, k=k))

    def save(self, path: str) -> None:
        """Save the neighbours and settings. The matrix is omitted because several models can share it."""
        spark = self.neighbors.sparkSession
        save_bundle(spark, path, {"neighbors": self.neighbors}, asdict(self.settings))

    @classmethod
    def load(cls, path: str, matrix: RatingMatrix) -> "CollaborativeModel":
        tables, settings = load_bundle(matrix.cells.sparkSession, path)
        return cls(matrix, tables["neighbors"], NeighborSettings(**settings))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` and ``basis``: 'rated', 'neighbors', or the name of the fallback mean."""
        evidence = self._evidence(pairs, F.lit(0), 1)
        return evidence.withColumn("answer", self._answer(F.get("votes", 0))).select(
            *pairs.columns, "answer.*"
        )

    def predict_by_count(self, pairs: DataFrame, k_values: Sequence[int]) -> DataFrame:
        """Return the predictions of ``with_fewer_neighbors`` for each ``k`` in ``k_values``, using one lookup."""
        k_values = sorted(set(k_values))
        rank_bucket = sum((F.col("rank") > k).cast("int") for k in k_values)
        evidence = self.with_fewer_neighbors(k_values[-1])._evidence(
            pairs, rank_bucket, len(k_values)
        )
        evidence_by_k = evidence.select(
            "*", F.posexplode(F.lit(k_values)).alias("ring", "k")
        )
        predictions = evidence_by_k.withColumn(
            "answer", self._answer(F.get("votes", "ring"))
        )
        return predictions.select(*pairs.columns, "k", "answer.*")

    def _evidence(self, pairs: DataFrame, rank_bucket: Column, rings: int) -> DataFrame:
        """Add both means, any ``own_rating``, and cumulative neighbour ``votes`` per rank bucket (``ring``)."""
        id_col = f"{self.settings.side}_id"
        totals = self.matrix.totals
        (feature_col,) = (name for name in PAIR_KEY if name != id_col)
        cells = self._cells_of(stage(pairs.select(feature_col).distinct()))
        neighbors = self.neighbors.withColumn("ring", rank_bucket)
        votes = neighbor_means(
            pairs.selectExpr(f"{id_col} AS id", f"{feature_col} AS feature"),
            neighbors.selectExpr(
                f"{id_col} AS id", "neighbor_id AS match_id", "similarity", "ring"
            ),
            Vectors(
                cells.selectExpr(
                    f"{id_col} AS id", f"{feature_col} AS feature", "cell AS weight"
                ),
                totals.pairs,
            ),
            self.settings.k,
            totals.users if self.settings.side == "user" else totals.books,
            rings,
        ).toDF(id_col, feature_col, "votes")
        return (
            pairs.join(
                self.matrix.users.select("user_id", "user_mean"), "user_id", "left"
            )
            .join(self.matrix.books.select("book_id", "book_mean"), "book_id", "left")
            .join(cells.selectExpr(*PAIR_KEY, "rating AS own_rating"), PAIR_KEY, "left")
            .join(votes, PAIR_KEY, "left")
        )

    def _answer(self, vote: Column) -> Column:
        """Build the ``predicted_rating, basis`` struct for a row returned by ``_evidence``."""
        mean_col = f"{self.settings.side}_mean"
        estimate = clip(F.col(mean_col) + vote if self.settings.centered else vote)

        def make_prediction(value: Column, basis: str) -> Column:
            return F.struct(
                value.alias("predicted_rating"), F.lit(basis).alias("basis")
            )

        is_unknown_user = F.isnull("user_mean")
        is_unknown_book = F.isnull("book_mean")
        return (
            F.when(
                is_unknown_user & is_unknown_book,
                make_prediction(F.lit(self.matrix.totals.mean), "global_mean"),
            )
            .when(is_unknown_user, make_prediction(F.col("book_mean"), "book_mean"))
            .when(is_unknown_book, make_prediction(F.col("user_mean"), "user_mean"))
            .when(
                F.isnotnull("own_rating"), make_prediction(F.col("own_rating"), "rated")
            )
            .when(F.isnotnull(vote), make_prediction(estimate, "neighbors"))
            .otherwise(make_prediction(F.col(mean_col), mean_col))
        )

    def candidates(
        self, users: DataFrame, n: int, keep_rated: bool = False
    ) -> DataFrame:
        """Rank all books, even those without neighbour ratings. Unknown users fall back to popular books."""
        cold_start_users = users.join(self.histories.users, "user_id", "left_anti")
        popular = broadcast_cross_join(
            cold_start_users, top_books_by_mean_rating(self.matrix.popularity, n)
        )
        known_users = self.histories.users.join(users, "user_id", "left_semi")
        recommendations = union_all(
            [self._personal_lists(known_users, n, keep_rated), popular]
        )
        return recommendations.selectExpr(*RECOMMENDATION_COLUMNS, "rank AS min_n")

    def _rated_cells(self, matrix: RatingMatrix) -> DataFrame:
        value_col = "centered" if self.settings.centered else "rating"
        return matrix.cells.selectExpr(
            *PAIR_KEY, "rating", f"{value_col} AS cell"
        ).filter("cell != 0")

    def _cells_of(self, ids: DataFrame) -> DataFrame:
        """Return a superset of the nonzero matrix entries for the given distinct user or book ids.

        Filtering lets a small batch scan the matrix without shuffling it. For a large batch the filter
        is skipped, as it would shuffle the matrix on every read and remove few rows.
        """
        (id_col,), cells, totals = (
            ids.columns,
            self._rated_cells(self.matrix),
            self.matrix.totals,
        )
        is_small_batch = 2 * ids.count() < (
            totals.users if id_col == "user_id" else totals.books
        )
        return cells.join(ids, id_col, "left_semi") if is_small_batch else cells

    def _personal_lists(
        self, known_users: DataFrame, n: int, keep_rated: bool
    ) -> DataFrame:
        is_user_based = self.settings.side == "user"
        rated = (
            self._rated_cells(self.histories) if keep_rated else self.histories.cells
        )
        rated = rated.join(known_users, "user_id", "left_semi")
        rule = VoteRule(
            n, is_user_based, self.settings.centered, (MIN_RATING, MAX_RATING)
        )
        unrated_candidates = top_n_by_votes(
            self._election(known_users, rated), rule
        ).selectExpr(
            "id AS user_id",
            "rank",
            "match_id AS book_id",
            "score AS predicted_rating",
            f"{CONFIDENCE}D AS confidence",
        )
        if not keep_rated:
            return unrated_candidates
        rated_candidates = rated.selectExpr(
            *PAIR_KEY, "rating AS predicted_rating", "abs(cell) AS confidence"
        )
        sort_keys = [descending_score_key("predicted_rating"), "book_id"]
        return top_k(
            union_all([unrated_candidates, rated_candidates]), ["user_id"], sort_keys, n
        )

    def _election(self, known_users: DataFrame, rated: DataFrame) -> VoteInputs:
        """Build scoring inputs from neighbours' ratings (user-user) or own ratings and book neighbours (item-item)."""
        totals = self.matrix.totals
        cells = self._rated_cells(self.matrix)
        exclusions = rated.selectExpr("user_id AS id", "book_id AS barred_id")
        num_users, num_ratings = known_users.selectExpr(
            "count(*)", "coalesce(sum(rating_count), 0)"
        ).first()
        neighbor_exprs = "neighbor_id AS feature", "similarity AS weight"
        if self.settings.side == "user":
            includes_all_users = num_users == self.histories.totals.users
            user_neighbors = (
                self.neighbors
                if includes_all_users
                else self.neighbors.join(known_users, "user_id")
            )
            return VoteInputs(
                known_users.selectExpr("user_id AS id", "user_mean AS base"),
                user_neighbors.selectExpr("user_id AS id", *neighbor_exprs),
                exclusions,
                self.matrix.books.selectExpr("book_id AS id", "0D AS base"),
                cells.selectExpr(
                    "book_id AS id",
                    "user_id AS feature",
                    "cell AS weight",
                    "0D AS base",
                ),
                asker_rows=num_users * self.settings.k + num_ratings,
                fixed_rows=totals.pairs,
            )
        user_cells = cells.join(known_users, "user_id", "left_semi")
        neighbors_with_means = self.neighbors.join(self.matrix.books, "book_id")
        return VoteInputs(
            known_users.selectExpr("user_id AS id", "0D AS base"),
            user_cells.selectExpr(
                "user_id AS id", "book_id AS feature", "cell AS weight"
            ),
            exclusions,
            self.matrix.books.selectExpr("book_id AS id", "book_mean AS base"),
            neighbors_with_means.selectExpr(
                "book_id AS id", *neighbor_exprs, "book_mean AS base"
            ),
            asker_rows=2 * num_ratings,
            fixed_rows=totals.books * self.settings.k,
        )
