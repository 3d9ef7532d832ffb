"""Hybrid recommender that blends a collaborative and a content-based model."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import (
    FALLBACK_CONFIDENCE,
    NEUTRAL_RATING,
    EPSILON,
    descending_score_key,
    clip,
)
from shelfrank.models.base import DEFAULT_LIST_LENGTH, Recommender, validate_list_length
from shelfrank.models.collaborative import CollaborativeModel, NeighborSettings
from shelfrank.models.content import ContentModel
from shelfrank.models.matrix import RatingMatrix
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.cleaning import PAIR_KEY
from shelfrank.operators.combining import union_all
from shelfrank.operators.ranking import top_k
from shelfrank.operators.tfidf import TextSettings
from shelfrank.session import run_concurrently

# Each component generates DEPTH_FACTOR * N candidates for a top-N list.
DEPTH_FACTOR = 2

# The collaborative weight for users with no ratings, and its range as the rating count grows.
_COLD_START_WEIGHT = 0.2
_MIN_WEIGHT = 0.3
_MAX_WEIGHT = 0.7
_SUM_TOLERANCE = 0.01


@dataclass(frozen=True)
class Blend:
    """Blend weights. Unless fixed, the collaborative weight increases with rating count up to ``full_history``."""

    cf_weight: float | None = None
    cb_weight: float | None = None
    full_history: int = 10

    def __post_init__(self):
        if (self.cf_weight is None) != (
            self.cb_weight is None
        ) or self.full_history < 1:
            raise ValueError(
                "A blend takes both weights or neither, and a full history of at least 1"
            )

    @classmethod
    def fixed(cls, cf_weight: float, cb_weight: float) -> "Blend":
        """Use the same weights for all users, normalising them with a warning unless they sum to about 1."""
        total = cf_weight + cb_weight
        if not (cf_weight >= 0 and cb_weight >= 0 and total > 0):
            raise ValueError(
                f"Weights {cf_weight} and {cb_weight} cannot be scaled to a blend"
            )
        if abs(total - 1) > _SUM_TOLERANCE + EPSILON:
            warnings.warn(
                f"The weights add up to {total}; rescaling them to 1", stacklevel=2
            )
            return cls(cf_weight / total, cb_weight / total)
        return cls(float(cf_weight), float(cb_weight))

    def weights(self, rating_count: Column) -> dict[str, Column]:
        """Return ``cf_weight`` and ``cb_weight`` for a user's rating count, treating null as zero."""
        if self.cf_weight is not None:
            return {
                "cf_weight": F.lit(self.cf_weight),
                "cb_weight": F.lit(self.cb_weight),
            }
        slope = (_MAX_WEIGHT - _MIN_WEIGHT) / self.full_history
        weight = (
            F.when(rating_count >= self.full_history, _MAX_WEIGHT)
            .when(rating_count > 0, rating_count * slope + _MIN_WEIGHT)
            .otherwise(_COLD_START_WEIGHT)
        )
        return {"cf_weight": weight, "cb_weight": 1 - weight}


@dataclass(frozen=True, eq=False)
class HybridModel(Recommender):
    """A weighted sum of two models that were fitted on the same pairs."""

    collaborative: CollaborativeModel
    content: ContentModel
    blend: Blend = Blend()

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        catalog: Catalog,
        stop_words: DataFrame,
        neighbor_settings: NeighborSettings = NeighborSettings(),
        text_settings: TextSettings = TextSettings(),
        blend: Blend = Blend(),
    ) -> "HybridModel":
        """Fit both components without minimum-count filtering. ``pairs`` should already be staged."""
        components = run_concurrently(
            pairs.sparkSession,
            lambda: CollaborativeModel.fit(
                RatingMatrix.build(pairs), neighbor_settings
            ),
            lambda: ContentModel.fit(pairs, catalog, stop_words, text_settings),
        )
        return cls(*components, blend)

    def with_weights(self, df: DataFrame) -> DataFrame:
        """Add each user's ``rating_count``, ``cf_weight`` and ``cb_weight``."""
        user_counts = self.collaborative.histories.users.select(
            "user_id", "rating_count"
        )
        with_counts = df.join(user_counts, "user_id", "left").fillna(
            0, ["rating_count"]
        )
        return with_counts.withColumns(self.blend.weights(F.col("rating_count")))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, ``cf_rating``, ``cb_rating`` and ``cf_weight``."""
        return self.blend_predictions(
            self.collaborative.predict(pairs), self.content.predict(pairs)
        )

    def blend_predictions(
        self, cf_predictions: DataFrame, cb_predictions: DataFrame
    ) -> DataFrame:
        """Blend the two components' predictions for the same pairs."""
        cf_ratings = cf_predictions.drop("basis").withColumnRenamed(
            "predicted_rating", "cf_rating"
        )
        joined = cf_ratings.join(
            cb_predictions.selectExpr(*PAIR_KEY, "predicted_rating AS cb_rating"),
            PAIR_KEY,
        )
        blended_rating = clip(F.expr("cf_weight * cf_rating + cb_weight * cb_rating"))
        return self.with_weights(joined).select(
            *joined.columns, "cf_weight", blended_rating.alias("predicted_rating")
        )

    def recommend(
        self, users: DataFrame, n: int = DEFAULT_LIST_LENGTH, keep_rated: bool = False
    ) -> DataFrame:
        """Return blended recommendations, including ``cf_rating`` and ``cb_rating``."""
        num_candidates = DEPTH_FACTOR * validate_list_length(n)
        cf_candidates, cb_candidates = run_concurrently(
            users.sparkSession,
            lambda: self.collaborative.candidates(users, num_candidates, keep_rated),
            lambda: self.content.candidates(users, num_candidates, keep_rated),
        )
        return self.blend_lists(cf_candidates, cb_candidates, n)

    def blend_lists(
        self, cf_candidates: DataFrame, cb_candidates: DataFrame, n: int
    ) -> DataFrame:
        """Return each user's top ``n`` books from the two components' candidates."""
        candidates = union_candidates(cf_candidates, cb_candidates).filter(
            f"min_n <= {DEPTH_FACTOR * n}"
        )
        merged = merge_candidates(candidates, ["user_id"])
        return rank_blended_candidates(self.with_weights(merged), ["user_id"], n)


def union_candidates(cf_candidates: DataFrame, cb_candidates: DataFrame) -> DataFrame:
    """Union both components' candidates, recording the source component in ``part``."""
    by_component = {"cf": cf_candidates, "cb": cb_candidates}
    return union_all(
        df.withColumn("part", F.lit(component))
        for component, df in by_component.items()
    )


def merge_candidates(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot to one row per key and book, using a neutral rating and fallback confidence for a missing component."""
    defaults = {
        "rating": ("predicted_rating", NEUTRAL_RATING),
        "confidence": ("confidence", FALLBACK_CONFIDENCE),
    }
    agg_exprs = [
        F.expr(
            f"coalesce(max({source_col}) FILTER (WHERE part = '{component}'), {default}D) AS {component}_{name}"
        )
        for component in ("cf", "cb")
        for name, (source_col, default) in defaults.items()
    ]
    return candidates.repartition(*keys).groupBy(*keys, "book_id").agg(*agg_exprs)


def rank_blended_candidates(
    merged: DataFrame, keys: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` books per key by blended rating. ``merged`` must have ``cf_weight`` and ``cb_weight``."""
    scored = merged.selectExpr(
        *keys,
        "book_id",
        "cf_weight * cf_rating + cb_weight * cb_rating AS predicted_rating",
        "least(1D, cf_weight * cf_confidence + cb_weight * cb_confidence) AS confidence",
        "cf_rating",
        "cb_rating",
    )
    ranked = top_k(
        scored, keys, [descending_score_key("predicted_rating"), "book_id"], n
    )
    return ranked.select(*keys, "rank", *scored.columns[len(keys) :])
