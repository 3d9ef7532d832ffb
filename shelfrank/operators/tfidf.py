"""TF-IDF vectors of books, with smoothed IDF and L2 normalization."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.text import normalize_whitespace, extract_terms
from shelfrank.operators.catalog import Catalog
from shelfrank.operators.combining import union_all
from shelfrank.operators.ranking import top_n
from shelfrank.sources.scratch import stage

MAX_TERMS = 5000
FIELDS = ("title", "authors", "tags")


@dataclass(frozen=True)
class TextSettings:
    """Settings for selecting document fields and filtering the vocabulary.

    A term must appear in at least ``min_documents`` books and in at most ``max_document_share`` of
    all books. The ``max_terms`` most frequent qualifying terms are kept.
    """

    max_terms: int = MAX_TERMS
    min_documents: int = 1
    max_document_share: float = 0.8
    use_title: bool = True
    use_authors: bool = True
    use_tags: bool = True

    def __post_init__(self):
        if self.max_terms < 1:
            raise ValueError(
                f"The vocabulary size must be at least 1, not {self.max_terms}"
            )

    @classmethod
    def of(
        cls,
        max_terms: int,
        min_documents: int,
        max_document_share: float,
        fields: Sequence[str],
    ) -> "TextSettings":
        """Create settings with only the given fields enabled."""
        if unknown := set(fields) - set(FIELDS):
            raise ValueError(
                f"Unknown fields {sorted(unknown)}; choose from {', '.join(FIELDS)}"
            )
        return cls(
            max_terms,
            min_documents,
            max_document_share,
            *(field in fields for field in FIELDS),
        )

    @property
    def book_fields(self) -> list[str]:
        field_flags = {"title": self.use_title, "authors": self.use_authors}
        return [field for field, enabled in field_flags.items() if enabled]


def _concat_text_fields(fields: list[str]) -> Column:
    return F.concat_ws(" ", F.lit(""), *fields)


def _document_fragments(catalog: Catalog, settings: TextSettings) -> DataFrame:
    """Return each book's document as ``text`` fragments, with their occurrence counts in ``times``."""
    fragments = [
        catalog.books.select(
            "book_id",
            _concat_text_fields(settings.book_fields).alias("text"),
            F.expr("1L AS times"),
        )
    ]
    if settings.use_tags:
        fragments.append(catalog.tags.withColumnRenamed("tag_name", "text"))
    return union_all(fragments)


def _all_documents_blank(catalog: Catalog, settings: TextSettings) -> bool:
    return (
        _document_fragments(catalog, settings)
        .filter(normalize_whitespace("text") != "")
        .isEmpty()
    )


def documents(
    catalog: Catalog, stop_words: DataFrame, settings: TextSettings
) -> DataFrame:
    """Return each book's ``content`` and ordered ``terms``, falling back to ids if all documents are blank."""
    fields = settings.book_fields + ["tags"] * settings.use_tags
    texts = stage(
        catalog.with_tag_text().select(
            "book_id",
            normalize_whitespace(_concat_text_fields(fields)).alias("content"),
        )
    )
    if texts.filter("content != ''").isEmpty():
        texts = texts.selectExpr("book_id", "string(book_id) AS content")
    filtered_terms = (
        texts.select(
            "book_id", F.posexplode(extract_terms("content")).alias("place", "word")
        )
        .join(stop_words, "word", "left_anti")
        .groupBy("book_id")
        .agg(F.expr("sort_array(collect_list(struct(place, word))).word AS terms"))
    )
    return texts.join(filtered_terms, "book_id", "left").withColumn(
        "terms", F.expr("coalesce(terms, array())")
    )


def count_terms(
    catalog: Catalog, stop_words: DataFrame | None, settings: TextSettings
) -> DataFrame:
    """Return term frequencies over each book's full document as ``book_id, term, occurrences``."""
    terms = _document_fragments(catalog, settings).withColumn(
        "term", F.explode(extract_terms("text"))
    )
    if stop_words is not None:
        terms = terms.join(stop_words.selectExpr("word AS term"), "term", "left_anti")
    return terms.groupBy("book_id", "term").agg(F.sum("times").alias("occurrences"))


def fit_vocabulary(
    catalog: Catalog, stop_words: DataFrame, settings: TextSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary (``term_id, term, doc_count, term_count, idf``) and the term counts used to fit it."""
    term_counts = stage(count_terms(catalog, stop_words, settings))
    if term_counts.isEmpty() and _all_documents_blank(catalog, settings):
        term_counts = count_terms(
            Catalog.from_ratings(catalog.books), stop_words, TextSettings()
        )
    book_count = catalog.books.count()
    candidates = (
        term_counts.groupBy("term")
        .agg(F.count("*").alias("doc_count"), F.sum("occurrences").alias("term_count"))
        .filter(
            F.col("doc_count").between(
                settings.min_documents, settings.max_document_share * book_count
            )
        )
    )
    top_terms = top_n(candidates, [-F.col("term_count"), "term"], settings.max_terms)
    vocabulary = top_terms.selectExpr(
        "rank AS term_id",
        *candidates.columns,
        f"ln({book_count + 1}D / (doc_count + 1)) + 1 AS idf",
    )
    return stage(vocabulary), term_counts


def compute_tfidf_weights(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``book_id, term_id, term, occurrences, weight``, at most one row per book and vocabulary term."""
    tfidf = F.expr("occurrences * idf")
    norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("book_id")))
    return term_counts.join(vocabulary, "term").select(
        "book_id", "term_id", "term", "occurrences", (tfidf / norm).alias("weight")
    )


def vectorize(
    catalog: Catalog, vocabulary: DataFrame, settings: TextSettings
) -> DataFrame:
    """Compute TF-IDF vectors for any catalog using a previously fitted vocabulary."""
    return compute_tfidf_weights(count_terms(catalog, None, settings), vocabulary)
