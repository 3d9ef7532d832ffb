"""Content-based recommendation from the TF-IDF vectors of title, authors and tags."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.scores import (
    NEUTRAL_RATING,
    descending_score_key,
    clip,
    similarity_to_rating,
)
from shelfrank.models.base import RECOMMENDATION_COLUMNS, Component
from shelfrank.operators.catalog import Catalog, top_books_by_catalog_rating
from shelfrank.operators.cleaning import PAIR_KEY
from shelfrank.operators.combining import broadcast_cross_join, union_all
from shelfrank.operators.ranking import top_k
from shelfrank.operators.tfidf import (
    TextSettings,
    fit_vocabulary,
    vectorize,
    compute_tfidf_weights,
)
from shelfrank.search.anchors import (
    RECALL,
    find_pairs_above_threshold,
    search_by_anchor_terms,
)
from shelfrank.search.histories import can_look_up, similarity_weighted_ratings
from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.search.term_sweeps import sweep_history_pools, sweep_sums
from shelfrank.search.terms import (
    best_matches,
    fits_one_sweep,
    best_matches_with_exclusions,
)
from shelfrank.search.tiles import Queries, Vectors, explode_range, entries
from shelfrank.session import tasks_for
from shelfrank.sources.bundles import load_bundle, save_bundle
from shelfrank.sources.scratch import stage

# A top-N list is drawn from the POOL_FACTOR * N nearest books, after filtering out the rated ones.
POOL_FACTOR = 2

# Target entries aggregated per task, and the history size above which a user's terms are salted by ``lane``.
_CELLS_PER_TASK = 1_000_000
_BOOKS_PER_LANE = 20_000


def _to_vectors(weights: DataFrame, size: int) -> Vectors:
    return Vectors(
        weights.selectExpr("book_id AS id", "term_id AS feature", "weight"), size
    )


@dataclass(frozen=True)
class BookVectors:
    """TF-IDF vectors of the rated catalog books.

    ``books`` lists every fitted book with its ``average_rating``. ``weights`` omits books that have
    no term in the ``vocabulary``. ``size`` is the combined row count of ``books`` and ``weights``.
    The number of entries per vector is bounded by the vocabulary size.
    """

    books: DataFrame
    vocabulary: DataFrame
    weights: DataFrame
    size: int
    settings: TextSettings

    @classmethod
    def fit(
        cls,
        catalog: Catalog,
        ratings: DataFrame,
        stop_words: DataFrame,
        settings: TextSettings = TextSettings(),
        require_terms: bool = True,
    ) -> "BookVectors":
        """Fit on the catalog books whose ``book_id`` occurs in ``ratings``."""
        rated_books = catalog.only(ratings.select("book_id").distinct()).books
        books = stage(
            rated_books.select("book_id", "average_rating", *settings.book_fields)
        )
        vocabulary, term_counts = fit_vocabulary(
            Catalog(books, catalog.only(books).tags), stop_words, settings
        )
        weights = stage(compute_tfidf_weights(term_counts, vocabulary))
        rows = union_all(
            [weights.select("book_id", "term_id"), books.select("book_id")]
        )
        num_entries, size = rows.selectExpr("count(term_id)", "count(*)").first()
        if require_terms and not num_entries:
            raise ValueError(
                "No term is left for the content model: the rated catalog books have only stop "
                "words, or terms outside the document limits"
            )
        return cls(
            books.select("book_id", "average_rating"),
            vocabulary,
            weights,
            size,
            settings,
        )

    @property
    def targets(self) -> Vectors:
        return _to_vectors(self.weights, self.size)

    @property
    def all_targets(self) -> Vectors:
        """``targets`` plus the books that have no terms."""
        return _to_vectors(union_all([self.weights, self.books]), self.size)

    def top_terms(self, n: int) -> DataFrame:
        """Return ``book_id, rank, term, score`` for each book's ``n`` highest-weighted terms."""
        ranked = top_k(
            self.weights, ["book_id"], [descending_score_key("weight"), "term"], n
        )
        return ranked.selectExpr("book_id", "rank", "term", "weight AS score")

    def similar_books(self, n: int, query_ids: DataFrame | None = None) -> DataFrame:
        """Return each book's ``n`` nearest neighbours, padded with zero-similarity books in id order."""
        rule = MatchRule(n, fill=True, skip_self=True)
        query_rows = union_all([self.weights, self.books])
        if query_ids is not None:
            query_rows = query_rows.join(query_ids, "book_id", "left_semi")
        return _to_similar_books(
            best_matches(
                _to_vectors(query_rows, self.size).as_queries(), self.all_targets, rule
            )
        )

    def probably_similar_books(self, n: int, recall: float = RECALL) -> DataFrame:
        """Approximate each book's ``n`` nearest neighbours with positive similarity. Scales to any catalog size."""
        rule = MatchRule(n, skip_self=True)
        return _to_similar_books(
            search_by_anchor_terms(
                self.targets.as_queries(), self.targets, rule, recall
            )
        )

    def place(self, new_books: Catalog, n: int) -> DataFrame:
        """Return the ``n`` nearest fitted books with positive similarity for each book unseen during fitting."""
        return _to_similar_books(
            best_matches(self.as_queries(new_books), self.targets, MatchRule(n))
        )

    def as_queries(self, new_books: Catalog) -> Queries:
        """Vectorize new books as search queries without updating the fitted vocabulary."""
        weights = stage(vectorize(new_books, self.vocabulary, self.settings))
        return _to_vectors(weights, weights.count()).as_queries()

    def close_pairs(self, threshold: float) -> DataFrame:
        """Return all pairs ``book_a < book_b`` with ``similarity`` of at least ``threshold``, plus ``shared_terms``."""
        return find_pairs_above_threshold(self.targets, threshold).selectExpr(
            "id AS book_a", "match_id AS book_b", "similarity", "shared AS shared_terms"
        )

    def save(self, path: str) -> None:
        tables = {
            name: getattr(self, name) for name in ("books", "vocabulary", "weights")
        }
        settings = {"size": self.size, "text": asdict(self.settings)}
        save_bundle(self.books.sparkSession, path, tables, settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BookVectors":
        tables, settings = load_bundle(spark, path)
        return cls(
            **tables, size=settings["size"], settings=TextSettings(**settings["text"])
        )


def _to_similar_books(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "id AS book_id", "rank", "match_id AS similar_book_id", "similarity"
    )


def _split_heavy_users(pairs: DataFrame, user_counts: DataFrame) -> list[DataFrame]:
    """Split pairs into those of users whose ``count`` is at most ``_BOOKS_PER_LANE`` and those of heavy users."""
    heavy_users = stage(user_counts.filter(f"count > {_BOOKS_PER_LANE}"))
    return [
        pairs.join(heavy_users, "user_id", join_type)
        for join_type in ("left_anti", "left_semi")
    ]


@dataclass(frozen=True, eq=False)
class ContentModel(Component):
    """Scores a book by its similarity to the books in a user's history.

    Cosine similarity of unit vectors is linear, so each history is first summed into one user profile,
    which avoids pairwise book comparisons.
    """

    vectors: BookVectors
    pairs: DataFrame

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        catalog: Catalog,
        stop_words: DataFrame,
        settings: TextSettings = TextSettings(),
        require_terms: bool = True,
    ) -> "ContentModel":
        return cls(
            BookVectors.fit(catalog, pairs, stop_words, settings, require_terms), pairs
        )

    def history(self, users: DataFrame | None = None) -> DataFrame:
        """Return the ratings of fitted books, optionally filtered to ``users``."""
        ratings = self.pairs.select(*PAIR_KEY, "rating").join(
            self.vectors.books, "book_id", "left_semi"
        )
        return ratings if users is None else ratings.join(users, "user_id", "left_semi")

    def profiles(self) -> DataFrame:
        """Return the mean vector of each user's books as ``user_id, term, weight, book_count``."""
        weights = self._cells_by_user(self.history().select(*PAIR_KEY))
        sums = weights.groupBy("user_id", "lane", "term_id", "book_count").agg(
            F.sum("weight").alias("total")
        )
        with_terms = sums.join(
            F.broadcast(self.vectors.vocabulary.select("term_id", "term")), "term_id"
        )
        return with_terms.selectExpr(
            "user_id", "term", "total / book_count AS weight", "book_count"
        )

    def audiences(self, new_books: Catalog, n: int) -> DataFrame:
        """Return ``book_id, rank, user_id, similarity`` for each new book's top ``n`` profiles with similarity > 0."""
        _, profiles = self._summed_profiles(self.history())
        matches = sweep_sums(self.vectors.as_queries(new_books), profiles, MatchRule(n))
        return matches.selectExpr(
            "id AS book_id", "rank", "match_id AS user_id", "similarity"
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` and ``basis``: 'content', 'history_mean' if no terms overlap, or 'neutral'."""
        history = self.history(stage(pairs.select("user_id").distinct()))
        estimates = self._estimates(union_all([history, pairs.select(*PAIR_KEY)]))
        means = stage(
            history.groupBy("user_id").agg(F.avg("rating").alias("history_mean"))
        )
        joined = (
            pairs.join(means, "user_id", "left")
            .join(
                self.vectors.books.selectExpr("book_id", "true AS is_fitted"),
                "book_id",
                "left",
            )
            .join(estimates, PAIR_KEY, "left")
        )
        is_cold_start = F.isnull("is_fitted") | F.isnull("history_mean")
        return joined.select(
            *pairs.columns,
            F.when(is_cold_start, NEUTRAL_RATING)
            .otherwise(clip(F.coalesce("estimate", "history_mean")))
            .alias("predicted_rating"),
            F.when(is_cold_start, "neutral")
            .when(F.isnull("estimate"), "history_mean")
            .otherwise("content")
            .alias("basis"),
        )

    def candidates(
        self, users: DataFrame, n: int, keep_rated: bool = False
    ) -> DataFrame:
        """Rank books by profile similarity. Users with no fitted books fall back to the top-rated catalog books."""
        known_users, matches = self._nearest_books(
            stage(self.history(users).select(*PAIR_KEY)), n, keep_rated
        )
        personalized = matches.withColumnsRenamed(
            {"id": "user_id", "match_id": "book_id"}
        ).withColumns(
            {
                "predicted_rating": similarity_to_rating("similarity"),
                "confidence": F.col("similarity"),
                "min_n": F.expr(f"greatest(rank, int(ceil(place / {POOL_FACTOR})))"),
            }
        )
        cold_start_users = users.join(known_users, "user_id", "left_anti")
        popular = broadcast_cross_join(
            cold_start_users, top_books_by_catalog_rating(self.vectors.books, n)
        )
        recommendations = union_all(
            [personalized, popular.withColumn("min_n", F.col("rank"))]
        )
        return recommendations.select(*RECOMMENDATION_COLUMNS, "min_n")

    def probably_best_unread(self, n: int, recall: float = RECALL) -> DataFrame:
        """Approximate each user's ``n`` nearest unrated books with positive similarity. Scales to any catalog size."""
        history = self.history()
        _, profiles = self._summed_profiles(history)
        exclusions = history.selectExpr("user_id AS id", "book_id AS barred_id")
        matches = search_by_anchor_terms(
            profiles.barring(exclusions), self.vectors.targets, MatchRule(n), recall
        )
        return matches.select(
            F.col("id").alias("user_id"),
            F.col("match_id").alias("book_id"),
            "rank",
            "similarity",
            similarity_to_rating("similarity").alias("predicted_rating"),
        )

    def _nearest_books(
        self, history: DataFrame, n: int, keep_rated: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the users in ``history`` and their matches, pre-aggregating histories too large for one block."""
        books = self.vectors.all_targets
        rule = MatchRule(POOL_FACTOR * n, fill=True)

        def search_by_join(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
            users, profiles = self._summed_profiles(pairs)
            if not keep_rated:
                profiles = profiles.barring(pairs.toDF("id", "barred_id"))
            return users, best_matches_with_exclusions(profiles, books, rule, n)

        if not (fits_one_sweep(books) and can_look_up(history, books)):
            return search_by_join(history)
        (user_counts, num_entries, max_history_size), match_dfs = (
            self._measure(history),
            [],
        )
        if max_history_size > _BOOKS_PER_LANE:
            history, heavy_history = _split_heavy_users(history, user_counts)
            match_dfs.append(search_by_join(heavy_history)[1])
        match_dfs.append(
            sweep_history_pools(
                history,
                user_counts.count(),
                num_entries,
                books,
                rule,
                n,
                not keep_rated,
            )
        )
        return user_counts, union_all(match_dfs)

    def _estimates(self, pairs: DataFrame) -> DataFrame:
        """Compute ``estimate`` for unrated pairs, using salted aggregation for histories too large for one block."""
        if not can_look_up(pairs, self.vectors.targets):
            return self._estimates_in_lanes(pairs)
        user_counts, num_entries, max_history_size = self._measure(pairs)
        if max_history_size <= _BOOKS_PER_LANE:
            return similarity_weighted_ratings(pairs, num_entries, self.vectors.targets)
        regular_pairs, heavy_pairs = _split_heavy_users(pairs, user_counts)
        return union_all(
            [
                similarity_weighted_ratings(
                    regular_pairs, num_entries, self.vectors.targets
                ),
                self._estimates_in_lanes(heavy_pairs),
            ]
        )

    def _estimates_in_lanes(self, pairs: DataFrame) -> DataFrame:
        term_window = Window.partitionBy("user_id", "lane", "term_id")
        sum_exprs = {
            "plain": "sum(if(rating IS NULL, NULL, weight))",
            "rated": "sum(weight * rating)",
        }
        return (
            self._cells_by_user(pairs)
            .withColumns(
                {
                    name: F.expr(expr).over(term_window)
                    for name, expr in sum_exprs.items()
                }
            )
            .filter("rating IS NULL AND plain IS NOT NULL")
            .groupBy(*PAIR_KEY)
            .agg(F.expr("sum(weight * rated) / sum(weight * plain) AS estimate"))
        )

    def _measure(self, pairs: DataFrame) -> tuple[DataFrame, float, int]:
        """Return the pair ``count`` per user, the estimated total of vector entries, and the maximum count."""
        user_counts = stage(pairs.groupBy("user_id").count())
        num_pairs, max_count = user_counts.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()
        return (
            user_counts,
            num_pairs * self.vectors.size / max(self.vectors.books.count(), 1),
            max_count,
        )

    def _cells_by_user(self, pairs: DataFrame) -> DataFrame:
        """Expand each pair into its book's ``term_id, weight`` rows, partitioned by user and salt (``lane``).

        Each vector is shuffled as a single map and exploded only after repartitioning. All entries for a
        given user and term share one salt value. ``book_count`` is the user's number of pairs.
        """
        vector = F.map_from_entries(
            F.collect_list(F.struct("term_id", "weight"))
        ).alias("vector")
        packed = stage(self.vectors.weights.groupBy("book_id").agg(vector))
        user_counts = stage(
            pairs.groupBy("user_id").agg(F.count("*").alias("book_count"))
        )
        num_entries = (
            (user_counts.agg(F.sum("book_count")).first()[0] or 0)
            * self.vectors.size
            / max(packed.count(), 1)
        )
        num_salts = F.ceil(F.col("book_count") / _BOOKS_PER_LANE)
        vector_slice = F.map_filter(
            "vector", lambda term_id, _: term_id % num_salts == F.col("lane")
        )
        return (
            pairs.join(user_counts, "user_id")
            .join(packed, "book_id")
            .withColumn("lane", explode_range(num_salts))
            .withColumn(
                "vector",
                F.when(num_salts == 1, F.col("vector")).otherwise(vector_slice),
            )
            .repartition(
                tasks_for(pairs.sparkSession, num_entries, _CELLS_PER_TASK),
                "user_id",
                "lane",
            )
            .selectExpr(
                *pairs.columns,
                "book_count",
                "lane",
                "explode(vector) AS (term_id, weight)",
            )
        )

    def _summed_profiles(self, history: DataFrame) -> tuple[DataFrame, Queries]:
        """Return the users in ``history`` and queries representing the sums of their book vectors.

        Summation is normally deferred to the search. Only histories with more than ``max_terms``
        vector entries are pre-aggregated, which bounds their size.
        """
        max_terms = self.vectors.settings.max_terms
        packed = stage(
            self.vectors.targets.as_queries().rows.withColumnRenamed("id", "book_id")
        )
        history_vectors = history.join(packed, "book_id", "left")
        users = stage(
            history_vectors.groupBy("user_id").agg(
                F.sum(F.array_size("entries")).alias("size")
            )
        )
        num_users, num_entries, num_heavy_users = users.selectExpr(
            "count(*)",
            f"coalesce(sum(least(coalesce(size, 0), {max_terms})), 0)",
            f"count_if(size > {max_terms})",
        ).first()
        if num_heavy_users:
            heavy_users = users.filter(f"size > {max_terms}")
            aggregated = (
                history_vectors.join(heavy_users, "user_id", "left_semi")
                .select("user_id", F.inline("entries"))
                .groupBy("user_id", "feature")
                .agg(F.sum("weight").alias("weight"))
                .groupBy("user_id")
                .agg(entries())
            )
            history_vectors = union_all(
                [history_vectors.join(heavy_users, "user_id", "left_anti"), aggregated]
            )
        return users, Queries(
            history_vectors.selectExpr("user_id AS id", "entries"),
            num_entries,
            count=num_users,
        )
