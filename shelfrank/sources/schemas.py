"""Declared schemas for all input tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Column names and data types of a table.

    A file must contain the ``required`` columns. Missing ``if_present`` columns are omitted, because
    jobs behave differently without them; any other missing columns are filled with nulls.
    An ``optional`` table may be absent altogether. ``alias`` is an alternative file name.
    """

    columns: dict[str, str]
    required: tuple[str, ...]
    if_present: tuple[str, ...] = ()
    optional: bool = False
    alias: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


# Case-sensitive header aliases that rating files use for each standard column.
RATING_HEADERS = {
    "user_id": ("user_id", "User_id"),
    "book_id": ("book_id", "Book_id", "Id"),
    "title": ("title", "Title"),
    "rating": ("rating", "Rating", "review/score"),
    "rated_at": ("timestamp",),
}

# The retailer's review export: the file name substring that identifies it, and the only headers used.
REVIEW_FILE_MARKER = "Books_rating.csv"
REVIEW_HEADERS = {"user_id": "User_id", "title": "Title", "rating": "review/score"}

_RATING_COLUMNS = {
    "user_id": "bigint",
    "book_id": "bigint",
    "rating": "double",
    "rated_at": "timestamp",
}
_BOOK_COLUMNS = {
    "book_id": "bigint",
    "source_book_id": "bigint",
    "title": "string",
    "authors": "string",
    "average_rating": "double",
    "image_url": "string",
    "small_image_url": "string",
    "original_publication_year": "double",
    "language_code": "string",
}

LAYOUTS = {
    "ratings": Layout(
        _RATING_COLUMNS, ("user_id", "book_id", "rating"), if_present=("rated_at",)
    ),
    "rating_updates": Layout(
        {"update_id": "bigint", **_RATING_COLUMNS, "received_at": "timestamp"},
        ("update_id", "user_id", "book_id", "rating", "received_at"),
    ),
    "rating_lines": Layout(
        {"file_name": "string", "line_no": "bigint", "line_text": "string"},
        ("file_name", "line_no", "line_text"),
    ),
    "reviews": Layout(
        {
            "reviewer_id": "string",
            "edition_code": "string",
            "title": "string",
            "score": "double",
            "reviewed_at": "timestamp",
            "review_text": "string",
        },
        ("reviewer_id", "title", "score"),
    ),
    "books": Layout(
        _BOOK_COLUMNS, ("book_id",), if_present=("source_book_id",), optional=True
    ),
    "book_updates": Layout(
        {"change_id": "bigint", **_BOOK_COLUMNS, "changed_at": "timestamp"},
        ("change_id", "book_id", "changed_at"),
        if_present=("source_book_id",),
    ),
    "book_tags": Layout(
        {
            "source_book_id": "bigint",
            "book_id": "bigint",
            "tag_id": "bigint",
            "tag_count": "bigint",
        },
        ("tag_id",),
        if_present=("source_book_id", "book_id"),
        optional=True,
    ),
    "tag_names": Layout(
        {"tag_id": "bigint", "tag_name": "string"},
        ("tag_id", "tag_name"),
        optional=True,
        alias="tags",
    ),
    "stop_words": Layout({"word": "string"}, ("word",)),
    "score_pairs": Layout(
        {"user_id": "bigint", "book_id": "bigint"}, ("user_id", "book_id")
    ),
    "rec_requests": Layout(
        {
            "request_id": "bigint",
            "user_id": "bigint",
            "algorithm": "string",
            "n": "int",
            "cf_weight": "double",
            "requested_at": "timestamp",
        },
        ("request_id", "user_id"),
    ),
    "shown_books": Layout(
        {
            "entry_id": "bigint",
            "ranker": "string",
            "user_id": "bigint",
            "slot": "int",
            "book_id": "bigint",
            "shown_at": "timestamp",
        },
        ("entry_id", "ranker", "user_id", "slot", "book_id"),
    ),
}
