"""Baseline rating predictor: global mean plus user bias plus book bias."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.scores import clip
from shelfrank.models.alternating import PairBlocks, to_dense_blocks
from shelfrank.operators.combining import combine_summaries
from shelfrank.sources.bundles import load_bundle, save_bundle
from shelfrank.sources.scratch import stage

REGULARIZATION = 5.0

_TOLERANCE = 4e-4
_SWEEPS_PER_CHECK = 3


@dataclass(frozen=True)
class BiasModel:
    """Fitted biases. ``users`` and ``books`` hold the ``bias`` and number of ``pairs`` for each id."""

    mean: float
    users: DataFrame
    books: DataFrame

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        reg_param: float = REGULARIZATION,
        tolerance: float = _TOLERANCE,
    ) -> "BiasModel":
        """Minimise the squared errors plus ``reg_param`` times the squared biases.

        Alternates between solving for user and book biases. The system is diagonally dominant by
        ``reg_param``, so the error in any bias is bounded by the largest residual divided by ``reg_param``.
        Fitting stops when that bound is within ``tolerance``.
        """
        if reg_param <= 0:
            raise ValueError(f"The penalty must be above 0, not {reg_param}")
        mean = pairs.agg(F.avg("rating")).first()[0]
        if mean is None:
            raise ValueError("There is no train pair to learn biases from")

        by_user, by_book = PairBlocks.by_user_and_book(pairs)

        def solve(
            blocks: PairBlocks, fixed_blocks: DataFrame, shift: float = 0.0
        ) -> DataFrame:
            """Return packed blocks of each id's bias and pair count, subtracting ``shift`` from the fixed biases."""

            def sum_errors(
                fixed_vectors: np.ndarray, ratings: np.ndarray
            ) -> np.ndarray:
                errors = (ratings - mean - (fixed_vectors[:, :, 0] - shift)).sum(axis=1)
                return np.column_stack([errors, np.full(len(errors), ratings.shape[1])])

            def compute_biases(sums: np.ndarray) -> np.ndarray:
                return np.column_stack(
                    [sums[:, 0] / (sums[:, 1] + reg_param), sums[:, 1]]
                )

            return blocks.solve(fixed_blocks, 2, sum_errors, compute_biases)

        def unpack_biases(blocks: PairBlocks, bias_blocks: DataFrame) -> DataFrame:
            rows = blocks.as_rows(bias_blocks)
            return rows.selectExpr(
                blocks.side, "vector[0] AS bias", "bigint(vector[1]) AS pairs"
            )

        zero_biases = to_dense_blocks(
            pairs.select("book_id").distinct().withColumn("vector", F.lit([0.0]))
        )
        user_blocks, shift = solve(by_user, zero_biases), 0.0
        while True:
            for _ in range(_SWEEPS_PER_CHECK):
                previous_biases = unpack_biases(by_user, user_blocks).selectExpr(
                    "user_id", "bias AS earlier"
                )
                book_blocks, shift = solve(by_book, user_blocks, shift), 0.0
                user_blocks = solve(by_user, book_blocks)
            users = unpack_biases(by_user, user_blocks)
            books = unpack_biases(by_book, book_blocks)
            stats = combine_summaries(
                users.join(previous_biases, "user_id").selectExpr(
                    f"max((pairs + {reg_param}D) * abs(bias - earlier)) AS residual",
                    "sum(bias) AS user_sum",
                    "count(*) AS users",
                ),
                books.selectExpr("sum(bias) AS book_sum", "count(*) AS books"),
            ).first()
            if stats.residual <= tolerance * reg_param:
                return cls(mean, stage(users), stage(books))
            # The two bias sums are equal at the optimum. Alternating updates converge slowest in this direction.
            shift = (stats.user_sum - stats.book_sum) / (stats.users + stats.books)

    def with_baseline(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped ``baseline``, using zero bias for unknown users and books."""
        joined = pairs.join(
            self.users.selectExpr("user_id", "bias AS user_bias"), "user_id", "left"
        )
        joined = joined.join(
            self.books.selectExpr("book_id", "bias AS book_bias"), "book_id", "left"
        )
        total_bias = F.expr("coalesce(user_bias, 0) + coalesce(book_bias, 0)")
        return joined.select(*pairs.columns, (total_bias + self.mean).alias("baseline"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        return self.with_baseline(pairs).select(
            *pairs.columns, clip("baseline").alias("predicted_rating")
        )

    def save(self, path: str) -> None:
        tables = {"users": self.users, "books": self.books}
        save_bundle(self.users.sparkSession, path, tables, {"mean": self.mean})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BiasModel":
        tables, settings = load_bundle(spark, path)
        return cls(**settings, **tables)
