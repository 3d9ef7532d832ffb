"""Book and tag metadata, and builders for the published book and user tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.labels import (
    PLACEHOLDER_PREFIX,
    display_name,
    display_title,
    profile_type,
)
from shelfrank.functions.scores import (
    FALLBACK_CONFIDENCE,
    NEUTRAL_RATING,
    descending_score_key,
    nan_to_null,
)
from shelfrank.operators.cleaning import to_partial_sums, filter_valid_ratings
from shelfrank.operators.combining import union_all
from shelfrank.operators.ranking import top_n
from shelfrank.sources.scratch import stage


@dataclass(frozen=True)
class Catalog:
    """``books`` has one row per book; ``tags`` has one per book and tag, with its count in ``times``.

    Tags are stored as counts until a job needs the concatenated text, so the content model's cost
    depends only on a book's distinct tags, even if it has millions of tag rows.
    """

    books: DataFrame
    tags: DataFrame

    @classmethod
    def from_tables(
        cls, books: DataFrame, book_tags: DataFrame, tag_names: DataFrame
    ) -> "Catalog":
        """Build a catalog, joining tags on ``source_book_id`` if both tables have it, else on ``book_id``."""
        common_columns = set(books.columns) & set(book_tags.columns)
        join_key = "source_book_id" if "source_book_id" in common_columns else "book_id"
        if join_key not in common_columns:
            raise ValueError(
                "The books and their tags share no id; name it with --source-id-column"
            )
        valid_names = tag_names.filter("tag_name != ''")
        tag_key = (
            F.col(join_key).try_cast(books.schema[join_key].dataType).alias("tag_key")
        )
        tag_counts = book_tags.groupBy(tag_key, "tag_id").agg(
            F.count("*").alias("times")
        )
        book_keys = books.select("book_id", tag_key)
        tags = tag_counts.join(valid_names, "tag_id").join(book_keys, "tag_key")
        return cls(books, tags.select("book_id", "tag_name", "times"))

    @classmethod
    def from_ratings(cls, pairs: DataFrame) -> "Catalog":
        """Build a fallback catalog of all rated books, using each book's id as its title."""
        rated_ids = pairs.select("book_id").distinct()
        books = rated_ids.selectExpr(
            "book_id",
            "string(book_id) AS title",
            "string(NULL) AS authors",
            "string(NULL) AS image_url",
            "double(NULL) AS average_rating",
        )
        return cls(
            books,
            rated_ids.limit(0).selectExpr("book_id", "'' AS tag_name", "0L AS times"),
        )

    def keyed_by_title(self) -> "Catalog":
        """Rekey the catalog for ratings that identify books by title, keeping the lowest-id book per title."""
        by_title = self.books.filter("title IS NOT NULL").groupBy(
            F.col("title").alias("title_key")
        )
        canonical_ids = stage(by_title.agg(F.min("book_id").alias("book_id")))

        def rekey(df: DataFrame) -> DataFrame:
            rekeyed = df.join(canonical_ids, "book_id").withColumn(
                "book_id", F.col("title_key")
            )
            return rekeyed.drop("title_key")

        return Catalog(rekey(self.books), rekey(self.tags))

    def with_text_ids(self) -> "Catalog":
        """Cast ``book_id`` to string to match ratings that use string ids, such as ISBNs."""
        string_id = F.col("book_id").cast("string")
        return Catalog(
            self.books.withColumn("book_id", string_id),
            self.tags.withColumn("book_id", string_id),
        )

    def only(self, included: DataFrame) -> "Catalog":
        """Filter the catalog to books whose ``book_id`` appears in ``included``."""
        return self._filter(included, "left_semi")

    def without(self, excluded: DataFrame) -> "Catalog":
        return self._filter(excluded, "left_anti")

    def _filter(self, df: DataFrame, how: str) -> "Catalog":
        ids = df.select("book_id")
        return Catalog(
            self.books.join(ids, "book_id", how), self.tags.join(ids, "book_id", how)
        )

    def with_tag_text(self) -> DataFrame:
        """Return the books with ``tags``: space-separated tag names in code point order, including duplicates."""
        tag_text_expr = F.expr("""array_join(flatten(transform(
                   sort_array(collect_list(struct(tag_name, times))),
                   tag -> array_repeat(tag.tag_name, int(tag.times)))), ' ') AS tags""")
        tag_texts = self.tags.groupBy("book_id").agg(tag_text_expr)
        return self.books.join(tag_texts, "book_id", "left").fillna("", ["tags"])


def link_to_books(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Fill in missing ``book_id`` values by exact ``title`` match, using the lowest id if several books match.

    Adds ``link``: 'id', 'unlisted_id', 'title', 'shared_title', 'unknown_title' or 'no_book'.
    """
    catalog_id = F.col("book_id").try_cast(ratings.schema["book_id"].dataType)
    title_lookup = books.groupBy("title").agg(
        F.min(catalog_id).alias("book_id"), F.count("*").alias("books")
    )
    id_lookup = books.select(catalog_id.alias("book_id"), F.lit(1).alias("books"))
    by_id = ratings.filter("book_id IS NOT NULL").join(id_lookup, "book_id", "left")
    by_title = (
        ratings.filter("book_id IS NULL")
        .drop("book_id")
        .join(stage(title_lookup), "title", "left")
    )
    title_link = (
        F.when(F.isnull("title"), "no_book")
        .when(F.isnull("books"), "unknown_title")
        .when(F.col("books") > 1, "shared_title")
        .otherwise("title")
    )
    id_link = F.when(F.isnull("books"), "unlisted_id").otherwise("id")
    linked = union_all(
        [by_id.withColumn("link", id_link), by_title.withColumn("link", title_link)]
    )
    return linked.select(*ratings.columns, "link")


def rated_book_ids(ratings: DataFrame) -> DataFrame:
    return filter_valid_ratings(ratings).select("book_id").distinct()


def build_books_table(catalog: Catalog, ratings: DataFrame) -> DataFrame:
    """All catalog books without NaN, and a placeholder for each rated book that the catalog lacks."""
    cleaned_doubles = {
        name: nan_to_null(name)
        for name, dtype in catalog.books.dtypes
        if dtype == "double"
    }
    placeholders = (
        rated_book_ids(ratings)
        .join(catalog.books, "book_id", "left_anti")
        .select(
            "book_id",
            F.concat(F.lit(PLACEHOLDER_PREFIX), F.col("book_id").cast("string")).alias(
                "title"
            ),
            F.lit("").alias("tags"),
        )
    )

    def add_display_columns(books: DataFrame, is_placeholder: bool) -> DataFrame:
        return books.withColumns(
            {
                "display_title": display_title("title"),
                "is_placeholder": F.lit(is_placeholder),
            }
        )

    catalog_books = catalog.with_tag_text().withColumns(cleaned_doubles)
    return union_all(
        [
            add_display_columns(catalog_books, False),
            add_display_columns(placeholders, True),
        ]
    )


def build_users_table(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings into one row per user: display name, rating count, mean and profile type."""
    return build_users_from_sums(to_partial_sums(ratings))


def build_users_from_sums(partial_sums: DataFrame) -> DataFrame:
    totals = partial_sums.groupBy("user_id").agg(
        F.sum("rows").alias("rating_count"),
        F.expr("sum(total) / sum(rows) AS avg_rating"),
    )
    return totals.select(
        "user_id",
        display_name("user_id").alias("display_name"),
        "rating_count",
        "avg_rating",
        profile_type("rating_count").alias("profile_type"),
    )


def book_means(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("book_id").agg(
        F.avg("rating").alias("book_mean"), F.count("*").alias("rating_count")
    )


def top_books_by_mean_rating(means: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` books from ``book_means`` by mean rating, breaking ties by higher rating count."""
    top_books = top_n(
        means, [descending_score_key("book_mean"), -F.col("rating_count"), "book_id"], n
    )
    return top_books.select(
        "rank",
        "book_id",
        F.col("book_mean").alias("predicted_rating"),
        "rating_count",
        F.lit(FALLBACK_CONFIDENCE).alias("confidence"),
    )


def top_books_by_catalog_rating(books: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` books by supplier rating; books without one rank last and default to 3."""
    cleaned = books.withColumn("average_rating", nan_to_null("average_rating"))
    sort_keys = [F.isnull("average_rating"), F.expr("0 - average_rating"), "book_id"]
    return top_n(cleaned, sort_keys, n).withColumns(
        {
            "predicted_rating": F.coalesce("average_rating", F.lit(NEUTRAL_RATING)),
            "confidence": F.lit(FALLBACK_CONFIDENCE),
        }
    )
