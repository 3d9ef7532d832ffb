"""Predict ratings for the distinct user-book pairs in the ``score_pairs`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.models.collaborative import NEIGHBORS, NeighborSettings
from shelfrank.models.hybrid import Blend
from shelfrank.operators.cleaning import aggregate_rating_pairs
from shelfrank.operators.combining import union_all
from shelfrank.operators.tfidf import FIELDS, MAX_TERMS, TextSettings
from shelfrank.plans.fitting import Recipe
from shelfrank.plans.inputs import Inputs
from shelfrank.session import run_concurrently


def _predict(spark: SparkSession, data_dir: str, recipe: Recipe) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    train_pairs, score_pairs = run_concurrently(
        spark, lambda: inputs.pairs, lambda: inputs.score_pairs
    )
    return recipe.fit(inputs, train_pairs, score_pairs).predict(score_pairs)


def _collaborative_recipe(settings: NeighborSettings) -> Recipe:
    return Recipe("collaborative", settings, min_user_ratings=1, min_book_ratings=1)


def cf_user_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbors: int = NEIGHBORS,
    metric: str = "cosine",
    min_similarity: float = 0.0,
) -> DataFrame:
    """Predict from similar users ('cosine' or 'pearson'), falling back to means without neighbor ratings."""
    settings = NeighborSettings("user-user", neighbors, metric, min_similarity)
    return _predict(spark, data_dir, _collaborative_recipe(settings))


def cf_item_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbors: int = NEIGHBORS,
    metric: str = "cosine",
    min_similarity: float = 0.0,
) -> DataFrame:
    """Predict from the user's ratings of similar books, falling back to means if there are none."""
    settings = NeighborSettings("item-item", neighbors, metric, min_similarity)
    return _predict(spark, data_dir, _collaborative_recipe(settings))


def cf_pearson_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbors: int = NEIGHBORS,
    min_similarity: float = 0.1,
) -> DataFrame:
    """Predict from item-item neighbors with a Pearson correlation of at least ``min_similarity``."""
    return cf_item_predict(
        spark,
        data_dir,
        neighbors=neighbors,
        metric="pearson",
        min_similarity=min_similarity,
    )


def cf_uncentered_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    method: str = "item-item",
    neighbors: int = NEIGHBORS,
    min_similarity: float = 0.1,
) -> DataFrame:
    """Predict from raw ratings without mean-centering, using only neighbors that meet ``min_similarity``."""
    settings = NeighborSettings(
        method, neighbors, min_similarity=min_similarity, centered=False
    )
    return _predict(spark, data_dir, _collaborative_recipe(settings))


def content_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    max_terms: int = MAX_TERMS,
    min_documents: int = TextSettings.min_documents,
    max_document_share: float = TextSettings.max_document_share,
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Predict the mean of the user's ratings, weighted by each book's similarity to the target book."""
    text_settings = TextSettings.of(
        max_terms, min_documents, max_document_share, fields
    )
    return _predict(spark, data_dir, Recipe("content", text=text_settings))


def hybrid_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbors: int = NEIGHBORS,
    max_terms: int = MAX_TERMS,
) -> DataFrame:
    """Blend user-based and content-based predictions according to the user's rating count."""
    recipe = Recipe("hybrid", NeighborSettings(k=neighbors), TextSettings(max_terms))
    return _predict(spark, data_dir, recipe)


def hybrid_weights(
    spark: SparkSession, data_dir: str, *, full_history: int = Blend.full_history
) -> DataFrame:
    """Return the hybrid blend weights for every user with a rating or a recommendation request."""
    inputs = Inputs(spark, data_dir)
    user_dfs = [
        df.select("user_id").dropna()
        for df in (inputs.ratings, inputs.table("rec_requests"))
    ]
    rating_counts = (
        union_all([aggregate_rating_pairs(inputs.ratings), *user_dfs])
        .groupBy("user_id")
        .agg(F.count("book_id").alias("rating_count"))
    )
    return rating_counts.withColumns(
        Blend(full_history=full_history).weights(F.col("rating_count"))
    )
