"""Select a recommender by name and fit it on a job's inputs."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, fields, replace
from functools import partial

from pyspark.sql import DataFrame

from shelfrank.models.base import Recommender
from shelfrank.models.collaborative import CollaborativeModel, NeighborSettings
from shelfrank.models.content import ContentModel
from shelfrank.models.hybrid import Blend, HybridModel
from shelfrank.models.matrix import RatingMatrix
from shelfrank.models.panel import RecommenderMap
from shelfrank.models.suite import ModelSuite
from shelfrank.operators.cleaning import MIN_RATING_COUNT
from shelfrank.operators.tfidf import TextSettings
from shelfrank.plans.inputs import Inputs
from shelfrank.session import run_concurrently

RECOMMENDER_TYPES = ("collaborative", "content", "hybrid")

# Serving models are smaller than the defaults.
SERVING_NEIGHBORS = 5
SERVING_TERMS = 500


def fit_serving_models(
    inputs: Inputs,
    train: DataFrame,
    neighbors: int = SERVING_NEIGHBORS,
    max_terms: int = SERVING_TERMS,
) -> ModelSuite:
    return ModelSuite.fit(
        train, inputs.rated_catalog, inputs.stop_words, neighbors, max_terms
    )


@dataclass(frozen=True)
class Recipe:
    """A recommender type and its settings. The minimum rating counts apply only to 'collaborative'."""

    kind: str = "hybrid"
    neighbors: NeighborSettings = NeighborSettings()
    text: TextSettings = TextSettings()
    blend: Blend = Blend()
    min_user_ratings: int = MIN_RATING_COUNT
    min_book_ratings: int = MIN_RATING_COUNT

    def __post_init__(self):
        if self.kind not in RECOMMENDER_TYPES:
            raise ValueError(
                f"Unknown recommender type {self.kind!r}; choose from {', '.join(RECOMMENDER_TYPES)}"
            )

    @classmethod
    def parse(cls, spec: str) -> "Recipe":
        """Parse a type followed by field=value overrides, e.g. 'content use_title=false max_terms=500'."""
        kind, *options = spec.split() or [""]
        overrides = dict(option.partition("=")[::2] for option in options)
        recipe = cls(kind)

        def apply_overrides(settings):
            names = [
                field.name for field in fields(settings) if field.name in overrides
            ]
            return replace(
                settings,
                **{
                    name: _parse_setting_value(
                        getattr(settings, name), overrides.pop(name)
                    )
                    for name in names
                },
            )

        nested_settings = {
            name: apply_overrides(getattr(recipe, name))
            for name in ("neighbors", "text", "blend")
        }
        if unknown := overrides.keys() - {"min_user_ratings", "min_book_ratings"}:
            raise ValueError(f"Unknown recommender options {sorted(unknown)}")
        return replace(apply_overrides(recipe), **nested_settings)

    @property
    def minimums(self) -> tuple[int, int]:
        return (
            (self.min_user_ratings, self.min_book_ratings)
            if self.kind == "collaborative"
            else (1, 1)
        )

    def fit(
        self, inputs: Inputs, pairs: DataFrame, asked: DataFrame | None = None
    ) -> Recommender:
        """Fit the recommender. If ``asked`` is set, the model can score only those users or pairs."""
        return fit_recipes(inputs, pairs, {self.kind: self}, asked)[self.kind]


def _parse_setting_value(default: object, text: str) -> object:
    """Parse ``text`` as the type of the setting's default, or as a float if the default is None."""
    if not isinstance(default, bool):
        return float(text) if default is None else type(default)(text)
    if text not in ("true", "false"):
        raise ValueError(f"A switch is true or false, not {text!r}")
    return text == "true"


def parse_recipes(descriptions: Iterable[str]) -> dict[str, Recipe]:
    """Parse strings such as 'Short Lists: hybrid k=10' into recipes keyed by name. The name is optional."""
    named_specs = [description.rpartition(":")[::2] for description in descriptions]
    recipes = {(name or spec).strip(): Recipe.parse(spec) for name, spec in named_specs}
    if not recipes or len(recipes) < len(named_specs):
        raise ValueError("Give at least one recommender, and no name twice")
    return recipes


def fit_recipes(
    inputs: Inputs,
    pairs: DataFrame,
    recipes: Mapping[str, Recipe],
    asked: DataFrame | None = None,
) -> RecommenderMap:
    """Fit the recipes concurrently, reusing shared rating matrices and component models."""
    cf_configs = {}
    text_configs = {
        recipe.text for recipe in recipes.values() if recipe.kind != "collaborative"
    }
    for recipe in recipes.values():
        if recipe.kind != "content":
            cf_configs.setdefault(recipe.minimums, set()).add(recipe.neighbors)

    def fit_collaborative(min_counts: tuple[int, int]) -> dict:
        matrix = RatingMatrix.build(pairs, *min_counts)
        fit_tasks = (
            partial(CollaborativeModel.fit, matrix, settings, asked)
            for settings in cf_configs[min_counts]
        )
        return {
            (min_counts, model.settings): model
            for model in run_concurrently(inputs.spark, *fit_tasks)
        }

    def fit_content(settings: TextSettings) -> dict:
        return {
            settings: ContentModel.fit(
                pairs, inputs.rated_catalog, inputs.stop_words, settings
            )
        }

    tasks = [partial(fit_collaborative, min_counts) for min_counts in cf_configs]
    tasks += [partial(fit_content, settings) for settings in text_configs]
    models = {
        key: model
        for fitted in run_concurrently(inputs.spark, *tasks)
        for key, model in fitted.items()
    }

    def build_recommender(recipe: Recipe) -> Recommender:
        collaborative = models.get((recipe.minimums, recipe.neighbors))
        content = models.get(recipe.text)
        if recipe.kind == "hybrid":
            return HybridModel(collaborative, content, recipe.blend)
        return content if recipe.kind == "content" else collaborative

    return {name: build_recommender(recipe) for name, recipe in recipes.items()}
