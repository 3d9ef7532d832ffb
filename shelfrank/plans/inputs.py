"""Job input tables and the derived datasets that several jobs share."""

import logging
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.models.content import BookVectors
from shelfrank.models.matrix import RatingMatrix
from shelfrank.operators.catalog import Catalog, link_to_books
from shelfrank.operators.cleaning import aggregate_rating_pairs, filter_valid_ratings
from shelfrank.operators.splits import (
    SEED,
    TEST_SHARE,
    random_split,
    get_train_test,
    stable_split,
    temporal_split,
)
from shelfrank.operators.tfidf import TextSettings
from shelfrank.session import run_concurrently
from shelfrank.sources.scratch import stage
from shelfrank.sources.tables import uses_title_as_book_id, read_table, table_path
from shelfrank.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


class Inputs:
    """Lazily loaded input tables for a job.

    ``data_dir`` may be an upstream job's output directory, in which case its current version is read.
    Tables in ``overrides`` take precedence over those in the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark, self._given = spark, overrides or {}
        published = VersionedFolder(spark, data_dir)
        self.data_dir = published.current() if published.versions() else data_dir

    def has(self, name: str) -> bool:
        return (
            name in self._given
            or table_path(self.spark, self.data_dir, name) is not None
        )

    def table(self, name: str) -> DataFrame:
        return (
            self._given[name]
            if name in self._given
            else read_table(self.spark, self.data_dir, name)
        )

    @cached_property
    def ratings(self) -> DataFrame:
        """The ratings, with missing book IDs looked up in the catalog by title."""
        df = self.table("ratings")
        if "title" not in df.columns:
            return df
        linked = stage(link_to_books(df.filter("book_id IS NULL"), self.table("books")))
        if unmatched_count := linked.filter("link = 'unknown_title'").count():
            log.warning(
                "%d rating row(s) name a title that the catalog lacks and count as invalid",
                unmatched_count,
            )
        return (
            df.filter("book_id IS NOT NULL")
            .unionByName(linked.drop("link"))
            .drop("title")
        )

    @cached_property
    def review_ratings(self) -> DataFrame:
        """The reviews mapped to the ratings schema, with reviewers as users and titles as book IDs."""
        return self.table("reviews").selectExpr(
            "reviewer_id AS user_id", "title AS book_id", "score AS rating"
        )

    @cached_property
    def stop_words(self) -> DataFrame:
        """The ``stop_words`` table, falling back to Spark's default English stop words."""
        if self.has("stop_words"):
            return self.table("stop_words")
        words = StopWordsRemover.loadDefaultStopWords("english")
        return self.spark.range(1).select(F.explode(F.lit(words)).alias("word"))

    @cached_property
    def catalog(self) -> Catalog:
        read_tasks = (
            partial(self.table, name) for name in ("books", "book_tags", "tag_names")
        )
        return Catalog.from_tables(*run_concurrently(self.spark, *read_tasks))

    @cached_property
    def rated_catalog(self) -> Catalog:
        """The ``keyed_catalog``, or a catalog derived from the ratings if there is no ``books`` table."""
        if not self.has("books"):
            return Catalog.from_ratings(filter_valid_ratings(self.ratings))
        return self.keyed_catalog

    @cached_property
    def keyed_catalog(self) -> Catalog:
        """The catalog with the same join key as the ratings: numeric ID, string ID or title."""
        if uses_title_as_book_id(self.ratings):
            return self.catalog.keyed_by_title()
        has_string_ids = [
            ("book_id", "string") in df.dtypes
            for df in (self.ratings, self.catalog.books)
        ]
        if has_string_ids == [False, True]:
            raise ValueError(
                "The books have text ids, but the ratings name them by number"
            )
        return self.catalog.with_text_ids() if any(has_string_ids) else self.catalog

    @cached_property
    def pairs(self) -> DataFrame:
        """The mean valid rating per user-book pair, staged for reuse."""
        return stage(aggregate_rating_pairs(self.ratings))

    @cached_property
    def matrix(self) -> RatingMatrix:
        return RatingMatrix.build(self.pairs)

    @cached_property
    def score_pairs(self) -> DataFrame:
        return stage(self.table("score_pairs").dropna().distinct())

    def holdout(
        self, test_share: float = TEST_SHARE, split: str = "stable", seed: int = SEED
    ) -> tuple[DataFrame, DataFrame]:
        """Split the user-book pairs into train and test sets."""
        if split == "stable":
            return get_train_test(stable_split(self.pairs, test_share, seed))
        if split == "random":
            return get_train_test(
                random_split(aggregate_rating_pairs(self.ratings), test_share, seed)
            )
        if split == "temporal":
            return get_train_test(
                temporal_split(
                    aggregate_rating_pairs(self.ratings, with_time=True),
                    test_share,
                    seed,
                )
            )
        raise ValueError(
            f"Unknown split {split!r}; choose from stable, random, temporal"
        )

    def book_vectors(self, settings: TextSettings = TextSettings()) -> BookVectors:
        valid_ratings = filter_valid_ratings(self.ratings)
        return BookVectors.fit(
            self.rated_catalog, valid_ratings, self.stop_words, settings
        )

    def audience(self, user_id: str | None = None) -> DataFrame:
        """Return all users in the unfiltered ratings, or only ``user_id`` if set, even if it is unknown."""
        if user_id is None:
            return stage(self.ratings.select("user_id").dropna().distinct())
        return single_id_df(self.ratings, "user_id", user_id)


def single_id_df(df: DataFrame, column: str, raw_id: str) -> DataFrame:
    """Return a single-row DataFrame with ``raw_id`` cast to the type of ``column`` in ``df``."""
    data_type = df.schema[column].dataType
    id_df = df.sparkSession.range(1).select(
        F.lit(str(raw_id)).try_cast(data_type).alias(column)
    )
    if id_df.first()[0] is None:
        raise ValueError(
            f"The {column.replace('_', ' ')} {raw_id!r} does not fit the type {data_type.simpleString()}"
        )
    return id_df
