"""Run multiple recommenders together, computing each shared component only once."""

from collections import Counter
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.models.base import (
    RECOMMENDATION_COLUMNS,
    Component,
    Recommender,
    truncate_candidates,
)
from shelfrank.models.hybrid import DEPTH_FACTOR, HybridModel
from shelfrank.operators.combining import union_all
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import stage

RecommenderMap = Mapping[str, Recommender]

# Returns each component's candidates for the given users, to at least the required depth.
CandidateProvider = Callable[[DataFrame], Mapping[Component, DataFrame]]


def _get_component_depths(recommenders: RecommenderMap) -> dict[Component, int]:
    """Map each distinct component to its candidate depth, as a multiple of the requested list length."""
    depths = {}
    for model in recommenders.values():
        if isinstance(model, HybridModel):
            depths |= {model.collaborative: DEPTH_FACTOR, model.content: DEPTH_FACTOR}
        else:
            depths.setdefault(model, 1)
    return depths


def _run_components(
    recommenders: RecommenderMap,
    df: DataFrame,
    compute: Callable[[Component, int], DataFrame],
) -> dict[Component, DataFrame]:
    ref_counts = Counter(
        c
        for name, model in recommenders.items()
        for c in _get_component_depths({name: model})
    )

    def run_component(component: Component, depth: int) -> DataFrame:
        return (
            stage(compute(component, depth))
            if ref_counts[component] > 1
            else compute(component, depth)
        )

    depths = _get_component_depths(recommenders)
    results = run_concurrently(
        df.sparkSession, *(partial(run_component, *args) for args in depths.items())
    )
    return dict(zip(depths, results))


def predict_all(recommenders: RecommenderMap, pairs: DataFrame) -> DataFrame:
    """Return one row per pair and ``recommender``, with its ``predicted_rating``."""
    predictions = _run_components(
        recommenders, pairs, lambda component, _: component.predict(pairs)
    )

    def get_predictions(model: Recommender) -> DataFrame:
        if isinstance(model, HybridModel):
            return model.blend_predictions(
                predictions[model.collaborative], predictions[model.content]
            )
        return predictions[model]

    return union_all(
        get_predictions(model).select(
            F.lit(name).alias("recommender"), *pairs.columns, "predicted_rating"
        )
        for name, model in recommenders.items()
    )


def recommend_all(
    recommenders: RecommenderMap,
    users: DataFrame,
    n: int,
    provider: CandidateProvider | None = None,
) -> DataFrame:
    """Return the top ``n`` books per user and ``recommender``, using candidates from ``provider`` if given."""
    if provider:
        candidates = provider(users)
    else:
        candidates = _run_components(
            recommenders, users, lambda c, depth: c.candidates(users, depth * n)
        )

    def get_recommendations(model: Recommender) -> DataFrame:
        if isinstance(model, HybridModel):
            return model.blend_lists(
                candidates[model.collaborative], candidates[model.content], n
            )
        return truncate_candidates(candidates[model], n)

    return union_all(
        get_recommendations(model).select(
            F.lit(name).alias("recommender"), *RECOMMENDATION_COLUMNS
        )
        for name, model in recommenders.items()
    )
