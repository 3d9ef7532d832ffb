"""Base interfaces for recommenders."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

RECOMMENDATION_COLUMNS = (
    "user_id",
    "rank",
    "book_id",
    "predicted_rating",
    "confidence",
)
DEFAULT_LIST_LENGTH = 10


class Recommender(ABC):
    """A fitted model. There is no unfitted state: instances come from ``fit`` or are loaded from storage."""

    @abstractmethod
    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to distinct rows of non-null ``user_id`` and ``book_id``."""

    @abstractmethod
    def recommend(
        self, users: DataFrame, n: int = DEFAULT_LIST_LENGTH, keep_rated: bool = False
    ) -> DataFrame:
        """Return up to ``n`` rows of ``RECOMMENDATION_COLUMNS`` per distinct ``user_id``, known or unknown."""


class Component(Recommender):
    """A recommender whose shorter top-N lists can all be derived by filtering one candidate list."""

    @abstractmethod
    def candidates(
        self, users: DataFrame, n: int, keep_rated: bool = False
    ) -> DataFrame:
        """Return each user's top ``n`` candidates with ``min_n``, the smallest list length that includes the row."""

    def recommend(
        self, users: DataFrame, n: int = DEFAULT_LIST_LENGTH, keep_rated: bool = False
    ) -> DataFrame:
        return truncate_candidates(
            self.candidates(users, validate_list_length(n), keep_rated), n
        )


def validate_list_length(n: int) -> int:
    if n < 1:
        raise ValueError(f"The list length must be at least 1, not {n}")
    return n


def truncate_candidates(candidates: DataFrame, n: int) -> DataFrame:
    return candidates.filter(f"min_n <= {int(n)}").select(*RECOMMENDATION_COLUMNS)
