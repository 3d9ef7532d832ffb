"""A small ratings dataset full of edge cases. All names, texts and malformed lines are synthetic."""

import csv
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.sources.schemas import LAYOUTS

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
NAN, INFINITY = float("nan"), float("inf")
MAX_BIGINT_ID = 2**63 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_WORDS = [
    a + b
    for a in ("dra", "sto", "lé", "мор", "ka_", "ヌア")
    for b in ("gon", "rm", "n", "7", "ya")
]
_EDGE_CASE_TITLES = [
    None,
    "",
    " \t",
    "Book #7 and Others",
    'A "quoted", back\\slashed\ntitle ',
    "no break space\r\nand\rreturns",
    "café CAFÉ café 📖",
    "The The",
    "twin dragon",
    "twin dragon",
]
_FILES = {
    "a/plain.csv": [
        "user_id,book_id,rating,timestamp",
        "1,10,4.5,1700000000",
        "1,10,4.5,1700000000",
        "",
        "2,+11,-1,-5",
        ",,,",
        "3, 12,4 ,1e9",
        "4,9223372036854775808,1e0,99999999999999999",
        '5,13,"4,5",yesterday',
        '6,14,3,"cut off',
        '7,1"5,3,0',
        '8,"16"x,3,0',
        "9,17",
        "9,17,3,0,",
    ],
    "b/Books_rating.csv": [
        "Id,Title,User_id,Rating,review/score",
        '7,"A ""B"", C",R1,1,5.0',
        '8,"",R2,1,x',
    ],
    "c/Books_rating.csv": ["Id,Title,User_id,Rating", "7,T,R1,1"],
    "d/marked.csv": [
        '﻿"User_id",title,Rating,rating,extra',
        "R3, spaced ,2,5," + '"' + 'x""' * 9000 + '"',
    ],
    "e/shouting.csv": ["USER_ID,BOOK_ID,RATING", "1,2,3"],
    "f/header_only.csv": ["Id,review/score"],
    "g/broken_header.csv": ['rating,"user_id', "1,2"],
    "h/one_column.csv": ["rating", "3", '""'],
}


def write_table(path, name, rows, drop=()):
    """Write tuples to Parquet in the column order of the table's schema, omitting the columns in ``drop``."""
    drop = {"book_id"} if name == "book_tags" and not drop else drop
    schema = pa.schema(
        (c, _ARROW_TYPES[dtype])
        for c, dtype in LAYOUTS[name].columns.items()
        if c not in drop
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_site(data_dir, **tables):
    for name, rows in tables.items():
        write_table(f"{data_dir}/{name}.parquet", name, rows)
    return str(data_dir)


def write_review_export(data_dir, reviews):
    """Write reviews as a retailer's CSV export, with multiline text in which one line resembles a record."""
    with open(
        f"{data_dir}/Books_rating.csv", "w", encoding="utf-8", newline=""
    ) as file:
        records = [
            (code, title, 'Fine.\n"7,Fake,R1,5.0', user, score)
            for user, code, title, score in reviews
        ]
        csv.writer(file).writerows(
            [("Id", "Title", "review/text", "User_id", "review/score"), *records]
        )


def generate_edge_case_tables(seed=7):
    """Generate rows for every table, with hot keys, duplicates, a disconnected component and invalid values."""
    rng = random.Random(seed)
    book_ids = [*range(-2, 88), MAX_BIGINT_ID]
    user_ids = [*range(-3, 110), MAX_BIGINT_ID]

    def random_time(days=60):
        return START_TIME + timedelta(hours=rng.randrange(24 * days))

    def maybe_replace(value, *replacements):
        return rng.choice(replacements) if rng.random() < 0.06 else value

    def random_phrase(max_words):
        return " ".join(rng.choices(_WORDS, k=rng.randint(1, max_words)))

    def make_book(book_id, title):
        authors = (
            random_phrase(2) if title and title not in _EDGE_CASE_TITLES[2:] else None
        )
        source_id = rng.randrange(1000, 1080) if authors else None
        avg_rating = maybe_replace(rng.randint(30, 45) / 10, None, NAN)
        return (
            book_id,
            source_id,
            title,
            authors,
            avg_rating,
            f"m/{book_id}",
            None,
            maybe_replace(-44.0, NAN),
            "en",
        )

    def make_rating(user_id, book_id):
        rating = maybe_replace(
            rng.choice([1, 2, 2.5, 3, 4, 4, 5, 5]), None, NAN, INFINITY, 0, -1, 5.5
        )
        return (
            maybe_replace(user_id, user_id, None),
            maybe_replace(book_id, book_id, None),
            rating,
            maybe_replace(random_time(), None),
        )

    def sample_book_id():
        return rng.choice([0, rng.choice(book_ids[:20]), rng.choice(book_ids)])

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    catalog_ids = [*book_ids[:78], *range(200, 206)]
    books = [
        make_book(b, title)
        for b, title in zip(
            catalog_ids, _EDGE_CASE_TITLES + [random_phrase(4) for _ in catalog_ids]
        )
    ]
    ratings = [
        make_rating(u, sample_book_id())
        for u in user_ids
        for _ in range(rng.choice([1, 2, 4, 8, 25]))
    ]
    ratings += [(5, b, rng.randint(1, 5), START_TIME) for b in book_ids]
    ratings += [(u, b, 5 - 3 * b, START_TIME) for u in range(120, 130) for b in (0, 1)]
    ratings += [(130, b, 5, START_TIME) for b in range(4)] + [
        (131, 3, NAN, None),
        (131, None, 4, None),
    ]
    ratings += [
        (u, u + step + 200, 2 + step, random_time())
        for u in range(140, 150)
        for step in range(3)
    ]
    user_pool = [*user_ids, 131, 999, None]
    rating_updates = [
        (i, *make_rating(rng.choice(user_pool), sample_book_id()), random_time(5))
        for i in range(150)
    ]
    rating_updates += [
        (200 + i, *row[:2], 3, row[3], random_time(5))
        for i, row in enumerate(ratings[::40] * 2)
    ]
    impressions = [
        (
            rng.choice(["editors", "Editors", "mail"]),
            u,
            rng.randint(1, 12),
            sample_book_id(),
            random_time(),
        )
        for u in [*user_ids[:25], 999]
        for _ in range(rng.choice([1, 6, 70]))
    ]
    impressions += [
        ("mail", 6, rng.randint(1, 99), b, START_TIME) for b in [*book_ids, 0, 0, 777]
    ]
    impressions += [
        ("edge", 120, 1, 0, START_TIME - timedelta(days=14, microseconds=-offset))
        for offset in (0, 1)
    ]
    requests = [
        (
            i,
            rng.choice([*user_pool, *[None] * 9]),
            maybe_replace(
                rng.choice(["cf-user", "cf-item", "content", "hybrid", None]),
                "Hybrid",
                "",
            ),
            maybe_replace(rng.choice([1, 2, 5, 20, None]), 0, 21),
            maybe_replace(rng.choice([None, None, 0, 0.35, 1]), NAN, -0.1, 60),
            random_time(),
        )
        for i in range(160)
    ]
    reviews = [
        (
            rng.choice(["", "a", "A", "é", "📖", "￮", None, *_WORDS[:12]]),
            "code",
            title,
            rating,
        )
        for title in [*_EDGE_CASE_TITLES, *(row[2] for row in books[10:40])]
        for rating in rng.choices([1, 2, 3, 4, 5, 5, 0, NAN], k=rng.randint(2, 9))
    ]
    book_updates = [
        (
            i,
            *make_book(rng.choice([*catalog_ids[:12], 300]), random_phrase(3)),
            random_time(1),
        )
        for i in range(30)
    ]
    tag_names = [
        None,
        "",
        "nan",
        "the",
        "--",
        " Two  Words ",
        *(w + "-" + random_phrase(1) for w in _WORDS),
    ]
    book_tags = [
        (maybe_replace(rng.randrange(1000, 1085), None), rng.randrange(40), -1)
        for _ in range(200)
    ]
    return {
        "ratings": with_duplicates(ratings),
        "rating_updates": with_duplicates(
            [*rating_updates, (900, 998, 888, 4, None, START_TIME)]
        ),
        "rating_lines": [
            *(
                (name, n, line)
                for name, lines in _FILES.items()
                for n, line in enumerate(lines, 1)
            ),
            ("i/no_header.csv", 2, "1,2,3"),
        ],
        "reviews": with_duplicates(reviews),
        "books": books,
        "book_updates": with_duplicates(
            [*book_updates, (99, *make_book(20, None), START_TIME)]
        ),
        "book_tags": with_duplicates(
            book_tags + [(source_id, 6, 1) for source_id in range(1000, 1080)]
        ),
        "tag_names": list(enumerate(tag_names)),
        "stop_words": [("the",), ("and",), ("no",)],
        "score_pairs": with_duplicates(
            [
                (rng.choice(user_pool), maybe_replace(sample_book_id(), 777, 200, None))
                for _ in range(400)
            ]
            + [(999, 777), (130, 1)]
        ),
        "rec_requests": with_duplicates(requests),
        "shown_books": with_duplicates(
            [(i, *entry) for i, entry in enumerate(impressions)]
        ),
    }
