"""Sparse user-book rating matrix shared by both collaborative filtering methods."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scores import snap_to_zero
from shelfrank.operators.catalog import book_means
from shelfrank.operators.cleaning import PAIR_KEY, drop_sparse
from shelfrank.operators.similarity import center_vectors, unit_vectors
from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.search.neighbors import nearest_neighbors
from shelfrank.search.tiles import Vectors
from shelfrank.session import run_concurrently
from shelfrank.sources.bundles import load_bundle, save_bundle
from shelfrank.sources.scratch import stage

METRICS = ("cosine", "pearson")


@dataclass(frozen=True)
class MatrixTotals:
    pairs: int
    users: int
    books: int
    longest_history: int
    mean: float | None


@dataclass(frozen=True)
class RatingMatrix:
    """User-book ratings with per-user and per-book statistics.

    ``cells`` has ``user_id, book_id, rating, centered``. ``users`` and ``books`` hold ``user_mean``
    or ``book_mean`` and ``rating_count``. ``popularity`` is ``books`` before minimum-count filtering.
    """

    cells: DataFrame
    users: DataFrame
    books: DataFrame
    popularity: DataFrame
    totals: MatrixTotals

    @classmethod
    def build(
        cls, pairs: DataFrame, min_user_ratings: int = 1, min_book_ratings: int = 1
    ) -> "RatingMatrix":
        """Build the matrix from ``pairs``, which is read several times and should be staged."""
        is_filtered = max(min_user_ratings, min_book_ratings) > 1
        filtered = (
            stage(drop_sparse(pairs, min_user_ratings, min_book_ratings))
            if is_filtered
            else pairs
        )

        def aggregate_by_user():
            users = stage(
                filtered.groupBy("user_id").agg(
                    F.avg("rating").alias("user_mean"),
                    F.count("*").alias("rating_count"),
                )
            )
            centered = snap_to_zero(F.expr("rating - user_mean")).alias("centered")
            cells, user_stats = run_concurrently(
                pairs.sparkSession,
                lambda: stage(
                    filtered.join(users, "user_id").select(
                        *PAIR_KEY, "rating", centered
                    )
                ),
                users.selectExpr("count(*)", "coalesce(max(rating_count), 0)").first,
            )
            return cells, users, user_stats

        def aggregate_by_book():
            books = stage(book_means(filtered))
            mean_sql = "try_divide(sum(book_mean * rating_count), sum(rating_count))"
            return (
                books,
                books.selectExpr(
                    "count(*)", "coalesce(sum(rating_count), 0)", mean_sql
                ).first(),
            )

        (cells, users, (user_count, max_history)), (
            books,
            (book_count, pair_count, mean),
        ) = run_concurrently(pairs.sparkSession, aggregate_by_user, aggregate_by_book)
        totals = MatrixTotals(pair_count, user_count, book_count, max_history, mean)
        return cls(
            cells, users, books, book_means(pairs) if is_filtered else books, totals
        )

    def require_pairs(self) -> None:
        if not self.totals.pairs:
            raise ValueError("There is no valid rating to compute similarities from")

    def require_neighbors(self) -> None:
        """Raise ``ValueError`` unless the matrix has at least two users and two books."""
        if min(self.totals.users, self.totals.books) < 2:
            raise ValueError(
                "Collaborative filtering needs at least two users and two books, but "
                f"{self.totals.users} user(s) and {self.totals.books} book(s) remain"
            )

    def vectors(
        self,
        side: str,
        metric: str = "cosine",
        centered: bool = True,
        keep_zeros: bool = False,
    ) -> DataFrame:
        """Return vectors for ``side`` ('user' or 'book') whose cosine similarity equals ``metric``.

        Zero entries are treated as unrated, unless ``keep_zeros`` retains them to count as co-rated.
        """
        if metric not in METRICS:
            raise ValueError(
                f"Unknown similarity metric {metric!r}; choose from {', '.join(METRICS)}"
            )
        id_col, feature_col = {"user": PAIR_KEY, "book": PAIR_KEY[::-1]}[side]
        weight_col = "centered" if centered else "rating"
        cells = self.cells.selectExpr(
            f"{id_col} AS id", f"{feature_col} AS feature", f"{weight_col} AS weight"
        )
        rated = cells if keep_zeros else cells.filter("weight != 0")
        return center_vectors(rated) if metric == "pearson" else rated

    def unit_vectors(
        self, side: str, metric: str = "cosine", keep_zeros: bool = False
    ) -> DataFrame:
        return unit_vectors(self.vectors(side, metric, keep_zeros=keep_zeros))

    def neighbors(
        self,
        side: str,
        rule: MatchRule,
        metric: str = "cosine",
        centered: bool = True,
        only: DataFrame | None = None,
        askers: "RatingMatrix | None" = None,
    ) -> DataFrame:
        """Return nearest neighbours as ``user_id`` or ``book_id`` with ``neighbor_id, rank, similarity, shared``.

        ``only`` restricts the query ids, and ``askers`` supplies the query vectors from another
        matrix. Neither affects the set of candidate neighbours.
        """
        id_col, askers = f"{side}_id", askers or self
        vectors = Vectors(self.vectors(side, metric, centered), self.totals.pairs)
        queries = (
            vectors.cells if askers is self else askers.vectors(side, metric, centered)
        )
        if only is not None:
            queries = queries.join(
                only.selectExpr(f"{id_col} AS id"), "id", "left_semi"
            )
        candidate_count = self.totals.users if side == "user" else self.totals.books
        matches = nearest_neighbors(
            vectors, rule, candidate_count, Vectors(queries, askers.totals.pairs)
        )
        return matches.withColumnsRenamed({"id": id_col, "match_id": "neighbor_id"})

    def save(self, folder: str) -> None:
        tables = {name: getattr(self, name) for name in ("cells", "users", "books")}
        if self.popularity is not self.books:
            tables["popularity"] = self.popularity
        save_bundle(self.cells.sparkSession, folder, tables, asdict(self.totals))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RatingMatrix":
        tables, totals = load_bundle(spark, folder)
        return cls(
            **{"popularity": tables["books"]} | tables, totals=MatrixTotals(**totals)
        )
