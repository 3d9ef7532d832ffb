"""Latent factors of users and books, learned by alternating least squares."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.models.alternating import PAIRS_PER_PART, PairBlocks, to_dense_blocks
from shelfrank.operators.splits import SEED
from shelfrank.search.factors import top_k_inner_products
from shelfrank.search.kernels.equations import dense
from shelfrank.search.kernels.packing import unpack
from shelfrank.search.tiles import Queries, Vectors
from shelfrank.sources.bundles import load_bundle, save_bundle
from shelfrank.sources.scratch import stage


@dataclass(frozen=True)
class FactorSettings:
    """ALS settings. ``interest`` is the implicit-feedback confidence weight; if unset, explicit ratings are fitted.

    ``task_pairs`` is the approximate maximum number of one id's pairs per task. It does not affect the factors.
    """

    rank: int
    penalty: float
    sweeps: int = 8
    interest: float | None = None
    task_pairs: int = PAIRS_PER_PART


@dataclass(frozen=True)
class FactorModel:
    """A fitted ALS model. ``users`` and ``books`` hold the ``factors`` for each id."""

    users: DataFrame
    books: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame, settings: FactorSettings) -> "FactorModel":
        """Initialise user factors from hashed ids, then alternately solve for book and user factors."""
        if pairs.isEmpty():
            raise ValueError("There is no train pair to learn factors from")
        by_user, by_book = PairBlocks.by_user_and_book(pairs, settings.task_pairs)
        scale = (3 / settings.rank) ** 0.5 / 2**63
        initial_factors = F.array(
            *(
                F.xxhash64(F.lit(SEED + dim), "user_id") * scale
                for dim in range(settings.rank)
            )
        )
        users = to_dense_blocks(
            pairs.select("user_id").distinct().withColumn("factors", initial_factors)
        )
        for _ in range(settings.sweeps):
            books = by_book.solve(
                users, settings.rank, *_normal_equations(users, settings)
            )
            users = by_user.solve(
                books, settings.rank, *_normal_equations(books, settings)
            )
        factor_dfs = by_user.as_rows(users), by_book.as_rows(books)
        return cls(
            *(stage(df.withColumnRenamed("vector", "factors")) for df in factor_dfs)
        )

    def with_product(self, pairs: DataFrame) -> DataFrame:
        """Add ``product``, the inner product of the user and book factors; null if either is unknown."""
        joined = pairs.join(
            self.users.withColumnRenamed("factors", "taste"), "user_id", "left"
        )
        product_expr = (
            "aggregate(zip_with(taste, factors, (a, b) -> a * b), 0D, (a, b) -> a + b)"
        )
        return joined.join(self.books, "book_id", "left").selectExpr(
            *pairs.columns, f"{product_expr} AS product"
        )

    def best_unread(self, history: DataFrame, n: int) -> DataFrame:
        """Return ``user_id, rank, book_id, score``: each user's exact top ``n`` inner products outside ``history``."""
        book_entries = self.books.selectExpr(
            "book_id AS id", "posexplode(factors) AS (feature, weight)"
        )
        user_vectors = self.users.selectExpr(
            "user_id AS id",
            "transform(factors, (weight, feature) -> struct(feature, weight)) AS entries",
        )
        queries = Queries(
            user_vectors, self.users.agg(F.sum(F.size("factors"))).first()[0]
        )
        exclusions = history.selectExpr("user_id AS id", "book_id AS barred_id")
        matches = top_k_inner_products(
            queries.barring(exclusions), Vectors(book_entries, book_entries.count()), n
        )
        return matches.selectExpr(
            "id AS user_id", "rank", "match_id AS book_id", "similarity AS score"
        )

    def save(self, path: str) -> None:
        save_bundle(
            self.users.sparkSession, path, {"users": self.users, "books": self.books}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        return cls(**load_bundle(spark, path)[0])


def _normal_equations(
    fixed_blocks: DataFrame, settings: FactorSettings
) -> tuple[Callable, Callable]:
    """Return the functions that accumulate and solve each id's normal equations in one ALS step.

    ``fixed_blocks`` holds all factors of the fixed side, as unobserved pairs also count under implicit feedback.
    """
    rank = settings.rank
    reg_param = settings.penalty
    alpha = settings.interest
    global_gram = 0 if alpha is None else _gram_matrix(fixed_blocks).reshape(rank, rank)

    def accumulate(fixed_vectors: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        targets = ratings if alpha is None else np.full(ratings.shape, 1 + alpha)
        products = fixed_vectors.transpose(0, 2, 1) @ np.dstack(
            [fixed_vectors, targets]
        )
        return np.column_stack(
            [
                products.reshape(len(fixed_vectors), -1),
                np.full(len(fixed_vectors), ratings.shape[1]),
            ]
        )

    def solve(sums: np.ndarray) -> np.ndarray:
        observed_gram, rhs = np.split(
            sums[:, :-1].reshape(-1, rank, rank + 1), [rank], axis=2
        )
        lhs = global_gram + observed_gram * (1 if alpha is None else alpha)
        lhs[:, range(rank), range(rank)] += reg_param * sums[:, -1:]
        return np.linalg.solve(lhs, rhs)[:, :, 0]

    return accumulate, solve


def _gram_matrix(factor_blocks: DataFrame) -> np.ndarray:
    """Return the flattened Gram matrix: the sum of each vector's outer product with itself."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, vectors in (
            dense(unpack(block)) for batch in batches for block in batch["parcel"]
        ):
            gram = (vectors.T @ vectors).ravel()
            yield pa.record_batch({"place": np.arange(len(gram)), "term": gram})

    sums = (
        factor_blocks.mapInArrow(compute_partial_grams, "place bigint, term double")
        .groupBy("place")
        .sum("term")
    )
    return np.array([total for _, total in sorted(sums.collect())])
