"""Expected output rows for the model-based jobs, computed by brute force."""

import copy
import csv
import math
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cached_property
from itertools import product
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq

from tests import brute_force as bf

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
ALGORITHMS = {
    "cf-user": ("CF User-User", "Based on ratings from similar users"),
    "cf-item": (
        "CF Item-Item",
        "Because users who liked similar books also liked this",
    ),
    "content": (
        "Content-Based",
        "Matches your reading profile based on title, author & genre tags",
    ),
    "hybrid": ("Hybrid", "Blended from collaborative and content signals"),
}


def _nan_to_none(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def _build_ranked_rows(keys, get_ranking):
    return [
        (key, rank, *entry)
        for key in keys
        for rank, entry in enumerate(get_ranking(key), 1)
    ]


def _parse_csv_line(line):
    field = r'(?:"(?:[^"]|"")*"|[^",]*)'
    return (
        (next(csv.reader([line])) or [""])
        if re.fullmatch(f"{field}(?:,{field})*", line)
        else None
    )


class ExpectedResults:
    """Each public method without arguments is named after a job and returns that job's expected rows."""

    def __init__(self, data_dir, extra_ratings=(), book_updates=()):
        self.data_dir = data_dir
        self.rating_rows = [
            *self.rows("ratings", "user_id", "book_id", "rating"),
            *extra_ratings,
        ]
        self.pairs = bf.mean_rating_by_pair(self.rating_rows)
        self.train, self.test = bf.holdout(self.pairs)
        self.relevant = bf.histories(
            {pair: r for pair, r in self.test.items() if r >= 3}
        )
        self.users = {row[0] for row in self.rating_rows} - {None}
        self.asked = {
            pair
            for pair in self.rows("score_pairs", "user_id", "book_id")
            if None not in pair
        }
        self.stop_words = {word for (word,) in self.rows("stop_words", "word")}
        tag_names = dict(self.rows("tag_names", "tag_id", "tag_name"))
        book_tags = self.rows("book_tags", "source_book_id", "tag_id")
        self.tags = bf.group_by_key(
            (b, tag_names[t])
            for b, t in book_tags
            if b is not None and tag_names.get(t)
        )
        self.books = {
            book["book_id"]: self._tagged(book)
            for book in [*self._records("books"), *book_updates]
        }

    def rows(self, table, *columns):
        return [
            tuple(record[name] for name in columns) for record in self._records(table)
        ]

    def _records(self, table):
        return pq.read_table(f"{self.data_dir}/{table}.parquet").to_pylist()

    def _tagged(self, book):
        return book | {
            "tags": " ".join(sorted(self.tags.get(book["source_book_id"], [])))
        }

    def _shown(self, book, *columns):
        record = self.books.get(book, {"title": f"Book #{book}", "tags": ""})
        return tuple(_nan_to_none(record.get(name)) for name in columns)

    @staticmethod
    def _text(book, fields=("title", "authors", "tags")):
        return " ".join(" ".join(book[field] or "" for field in fields).split())

    def content_on(
        self,
        pairs,
        max_terms=5000,
        fields=("title", "authors", "tags"),
        limits=(1, 0.8),
    ):
        texts = {b: self._text(book, fields) for b, book in self.books.items()}
        avg_ratings = {b: book["average_rating"] for b, book in self.books.items()}
        return bf.Content(pairs, texts, self.stop_words, avg_ratings, max_terms, limits)

    def panel_on(self, pairs, k=50, max_terms=5000):
        user_cf = bf.Collaborative(pairs, "user", k)
        content = self.content_on(pairs, max_terms)
        return {
            "CF User-User": user_cf,
            "CF Item-Item": bf.Collaborative(pairs, "book", k),
            "Content-Based": content,
            "Hybrid": bf.Hybrid(pairs, user_cf, content),
        }

    @cached_property
    def full(self):
        return self.panel_on(self.pairs)

    @cached_property
    def trained(self):
        return self.panel_on(self.train)

    @cached_property
    def served(self):
        return self.panel_on(self.train, 5, 500)

    def lists_of(self, model, n=10, **options):
        return _build_ranked_rows(
            self.users, lambda user: model.recommend(user, n, **options)
        )

    def predictions_of(self, model):
        return [(*pair, *model.predict(*pair)) for pair in self.asked]

    @cached_property
    def _files(self):
        """Map each file name to its column indices, data line count and accepted rows."""
        column_aliases = {
            "user": ["user_id", "User_id"],
            "book_id": ["book_id", "Book_id", "Id"],
            "title": ["title", "Title"],
            "rating": ["rating", "Rating", "review/score"],
            "time": ["timestamp"],
        }
        files = {}
        lines = self.rows("rating_lines", "file_name", "line_no", "line_text")
        for name, file_lines in bf.group_by_key(
            (f, (n, text)) for f, n, text in lines
        ).items():
            header = (
                _parse_csv_line(dict(file_lines).get(1, "").removeprefix("\ufeff"))
                or []
            )
            review_columns = {"User_id", "Title", "review/score"}
            if "Books_rating.csv" in name and {"User_id", "Title"} <= set(header):
                header = [
                    column if column in review_columns else "" for column in header
                ]
            col_indices = {
                column: min(
                    (
                        i
                        for i, header_name in enumerate(header)
                        if header_name in aliases
                    ),
                    default=None,
                )
                for column, aliases in column_aliases.items()
            }
            data_lines = [
                (n, _parse_csv_line(text)) for n, text in file_lines if n != 1 and text
            ]
            accepted = [
                (
                    name,
                    n,
                    *self._typed(
                        *("" if i is None else fields[i] for i in col_indices.values())
                    ),
                )
                for n, fields in data_lines
                if col_indices["rating"] is not None
                and fields
                and len(fields) == len(header)
            ]
            files[name] = col_indices, len(data_lines), accepted
        return files

    @staticmethod
    def _typed(user, book, title, rating, timestamp):
        def parse_int(text, low, high):
            return (
                int(text)
                if re.fullmatch("[+-]?[0-9]+", text) and low <= int(text) < high
                else None
            )

        seconds = parse_int(timestamp, -62135596800, 253402300800)
        return (
            user or None,
            parse_int(book, -(2**63), 2**63),
            title or None,
            (
                float(rating)
                if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", rating)
                else None
            ),
            None if seconds is None else EPOCH + timedelta(seconds=seconds),
        )

    def ingest_rating_files(self):
        return [row for _, _, accepted in self._files.values() for row in accepted]

    def link_ingested_ratings(self):
        ids_by_title = bf.group_by_key(
            (book["title"], b) for b, book in self.books.items()
        )
        rows = []
        for name, line, user, book, title, rating, _ in self.ingest_rating_files():
            if book is not None:
                link = "id" if book in self.books else "unlisted_id"
            elif title is None or title not in ids_by_title:
                link = "no_book" if title is None else "unknown_title"
            else:
                book, link = min(ids_by_title[title]), (
                    "title" if len(ids_by_title[title]) == 1 else "shared_title"
                )
            rows.append(
                (
                    name,
                    line,
                    user,
                    book,
                    rating,
                    link,
                    bool(bf.mean_rating_by_pair([(user, book, rating)])),
                )
            )
        return rows

    def ingest_review_export(self):
        reviews = self.rows("reviews", "reviewer_id", "title", "score")
        return [
            (u or None, t or None, r if r is not None and math.isfinite(r) else None)
            for u, t, r in reviews
        ]

    def rating_file_audit(self):
        rows = []
        for name, (col_indices, num_lines, accepted) in self._files.items():
            loadable = col_indices["rating"] is not None
            book_key_columns = [
                c
                for c in ("book_id", "title")
                if loadable and col_indices[c] is not None
            ]
            num_unrated = sum(row[5] is None for row in accepted)
            counts = num_lines, len(accepted), num_unrated, num_lines - len(accepted)
            rows.append((name, loadable, next(iter(book_key_columns), None), *counts))
        return rows

    def user_pearson_neighbors(self):
        model = self.full["CF User-User"]
        nonzero_mask = (model.cells != 0).astype(float)
        overlap_counts = nonzero_mask @ nonzero_mask.T
        scores = np.where(overlap_counts >= 3, model.similarity, 0).clip(0)
        return [
            (user, model.users[j], rank, score, int(overlap_counts[i, j]))
            for i, user in enumerate(model.users)
            for j, rank, score in bf.nearest(scores[i], i, 50)
        ]

    def content_strings(self):
        texts = {b: self._text(self.books[b]) for b in self.full["Content-Based"].books}
        return [(b, text, bf.terms(text, self.stop_words)) for b, text in texts.items()]

    def _similar(self, book, n, model=None):
        model = model or self.full["Content-Based"]
        if book not in model.place:
            return []
        scores = model.similarity[model.place[book]]
        return [
            (model.books[j], scores[j])
            for j in bf.descending(scores)
            if model.books[j] != book
        ][:n]

    def similar_books(self):
        return _build_ranked_rows(
            self.books,
            lambda book: [
                (b, s, 1 + 4 * s, *self._shown(b, "title", "authors", "image_url"))
                for b, s in self._similar(book, 8)
            ],
        )

    def book_detail_pages(self):
        detail_columns = ["authors", "average_rating", "image_url", "small_image_url"]
        detail_columns += ["original_publication_year", "language_code", "tags"]
        return [
            (
                book,
                self._shown(book, "title")[0] or "Unknown",
                *self._shown(book, *detail_columns),
                [
                    (b, *self._shown(b, "title", "authors", "image_url"), s)
                    for b, s in self._similar(book, 6)
                ],
            )
            for book in self.books.keys() | {b for _, b in self.pairs}
        ]

    def new_book_neighbors(self):
        model = self.full["Content-Based"]
        return [
            (b, rank, model.books[idx], score)
            for b in self.books.keys() - model.books
            for idx, rank, score in bf.nearest(
                model.vectors @ model.vector(self._text(self.books[b])), None, 10
            )
        ]

    def new_book_audiences(self):
        model = self.full["Content-Based"]
        users = sorted(model.history)
        profiles = bf.l2_normalize(
            np.array(
                [
                    sum(model.vectors[model.place[b]] for b in model.history[u])
                    for u in users
                ]
            )
        )
        return [
            (b, rank, users[idx], score, 1 + 4 * score)
            for b in self.books.keys() - model.books
            for idx, rank, score in bf.nearest(
                profiles @ model.vector(self._text(self.books[b])), None, 10
            )
        ]

    def cf_pearson_predict(self):
        return self.predictions_of(
            bf.Collaborative(self.pairs, "book", floor=0.1, pearson=True)
        )

    def cf_user_predict(self):
        return self.predictions_of(self.full["CF User-User"])

    def cf_item_predict(self):
        return self.predictions_of(self.full["CF Item-Item"])

    def cf_uncentered_predict(self):
        return self.predictions_of(
            bf.Collaborative(self.pairs, "book", centered=False, floor=0.1)
        )

    def content_predict(self):
        return self.predictions_of(self.full["Content-Based"])

    def hybrid_predict(self):
        model = self.full["Hybrid"]
        return [
            (u, b, cf, cb, model.weight(u), r)
            for u, b, r, cf, cb in self.predictions_of(model)
        ]

    def recommend(self):
        return self.lists_of(self.full["Hybrid"])

    def recommend_keep_rated(self):
        return self.lists_of(self.full["Hybrid"], keep_rated=True)

    def recommend_collaborative(self):
        return self.lists_of(bf.Collaborative(self.pairs, minimum=3))

    def cf_item_recommend(self):
        return self.lists_of(self.full["CF Item-Item"])

    def recommend_content(self):
        return self.lists_of(self.full["Content-Based"])

    def hybrid_fixed_weight_recommend(self):
        model = bf.Hybrid(
            self.pairs, self.full["CF Item-Item"], self.full["Content-Based"]
        )
        return self.lists_of(model, weight=0.6)

    def recommend_from_reviews(self):
        rows = self.rows("reviews", "reviewer_id", "title", "score")
        pairs = bf.mean_rating_by_pair(
            bf.filter_by_min_count([row for row in rows if 1 <= (row[2] or 0) <= 5], 3)
        )
        content = bf.Content(
            pairs, {title: title for _, title in pairs}, self.stop_words
        )
        model = bf.Hybrid(pairs, bf.Collaborative(pairs), content)
        return _build_ranked_rows(
            {user for user, _ in pairs}, lambda user: model.recommend(user, 10)
        )

    def test_lists(self, model):
        return {
            u: [entry[0] for entry in model.recommend(u, 20)]
            for u in {u for u, _ in self.test}
        }

    def _accuracy(self, model, test=None, cutoffs=(5, 10, 20), relevance_threshold=3):
        """Return RMSE, MAE, precision at each cutoff, recall at each cutoff, and coverage."""
        test = test or self.test
        recs = {
            u: [entry[0] for entry in model.recommend(u, 20)]
            for u in {u for u, _ in test}
        }
        relevant = bf.histories(
            {pair: r for pair, r in test.items() if r >= relevance_threshold}
        )
        means = [
            fmean(
                bf.precision_recall(recs[u], books, k)[metric_idx]
                for u, books in relevant.items()
            )
            for metric_idx in (0, 1)
            for k in cutoffs
        ]
        coverage = len(set().union(*recs.values())) / len({b for _, b in test})
        return (*bf.prediction_errors(model, test), *means, coverage)

    def cross_validate_recommenders(self):
        rows = []
        for fold in range(5):
            train, test = bf.holdout(self.pairs, fold)
            models = self.panel_on(train)
            models["Content Without Titles"] = self.content_on(
                train, fields=("authors", "tags"), limits=(2, 0.8)
            )
            for name in ("CF Item-Item", "Content Without Titles", "Hybrid"):
                rows.append(
                    (
                        name,
                        fold,
                        len(test),
                        *self._accuracy(models[name], test, [10], 2),
                    )
                )
        return rows

    def evaluate(self):
        return [self._accuracy(self.trained["Hybrid"])]

    def compare_recommenders(self):
        models = {"Collaborative": bf.Collaborative(self.train, minimum=3)}
        models |= {name: self.trained[name] for name in ("Content-Based", "Hybrid")}
        return [(name, *self._accuracy(model)) for name, model in models.items()]

    def precompute_serving_store(self):
        return [
            (name, *self._accuracy(model)[:-1]) for name, model in self.served.items()
        ]

    def evaluate_beyond_accuracy(self):
        popularity = Counter(b for _, b in self.train)
        num_users = len({u for u, _ in self.train})

        def compute_ranking_metrics(books, relevant):
            precision, recall = bf.precision_recall(books, relevant, 10)
            hit_ranks = [rank for rank, book in enumerate(books, 1) if book in relevant]
            ideal_dcg = sum(
                1 / math.log2(rank + 2) for rank in range(min(len(relevant), 10))
            )
            return (
                2 * precision * recall / (precision + recall or 1),
                1 / hit_ranks[0] if hit_ranks else 0,
                sum(1 / math.log2(rank + 1) for rank in hit_ranks if rank <= 10)
                / ideal_dcg,
            )

        def compute_metrics(recs):
            return (
                *np.mean(
                    [
                        compute_ranking_metrics(recs[u], relevant)
                        for u, relevant in self.relevant.items()
                    ],
                    0,
                ),
                fmean(
                    bf.diversity(books, self.served["CF Item-Item"])[1]
                    for books in recs.values()
                ),
                fmean(
                    fmean([-math.log2(popularity[b] / num_users) for b in books] or [0])
                    for books in recs.values()
                ),
                len(set().union(*recs.values())) / len(popularity),
            )

        return [
            (name, *compute_metrics(self.test_lists(model)))
            for name, model in self.served.items()
        ]

    def metric_leaderboard(self):
        metrics = [
            "rmse",
            "mae",
            *(f"{m}_at_{k}" for m in ("precision", "recall") for k in (5, 10, 20)),
        ]
        reversed_results = self.precompute_serving_store()[::-1]
        rows = []
        for idx, metric in enumerate(metrics, 1):
            direction, select_best = ("lower", min) if idx <= 2 else ("higher", max)
            best = select_best(reversed_results, key=lambda row: round(row[idx], 9))
            rows.append((metric, direction, best[0], best[idx]))
        return rows

    def metric_radar(self):
        axes = "Rating Accuracy", "Precision@10", "Recall@10", "Coverage", "Diversity"
        return [
            (accuracy[0], axis, value)
            for accuracy, extended in zip(
                self.precompute_serving_store(), self.evaluate_beyond_accuracy()
            )
            for axis, value in zip(
                axes,
                (
                    1 - accuracy[1] / 5,
                    accuracy[4],
                    accuracy[7],
                    extended[6],
                    extended[4],
                ),
            )
        ]

    @staticmethod
    def _errors_by(models, test, get_segment):
        segments = bf.group_by_key(
            (get_segment(pair[0]), (pair, rating)) for pair, rating in test.items()
        )
        return [
            (name, segment, len(ratings), *bf.prediction_errors(model, dict(ratings)))
            for name, model in models.items()
            for segment, ratings in segments.items()
        ]

    def temporal_backtest(self):
        rows = self.rows("ratings", "user_id", "book_id", "rating", "rated_at")
        timestamps = bf.group_by_key(
            ((u, b), t) for u, b, r, t in rows if t and 1 <= (r or 0) <= 5
        )
        ordered = sorted(
            self.pairs,
            key=lambda p: (p not in timestamps, max(timestamps.get(p, [EPOCH])), p),
        )
        cutoff = 4 * len(ordered) // 5
        train, test = (
            {pair: self.pairs[pair] for pair in split}
            for split in (ordered[:cutoff], ordered[cutoff:])
        )
        train_users = {user for user, _ in train}
        return self._errors_by(
            self.panel_on(train), test, lambda user: user in train_users
        )

    def errors_by_profile(self):
        rating_counts = self.trained["Hybrid"].sizes
        segments = {20: "power_user", 10: "active", 1: "casual", 0: "new"}
        return self._errors_by(
            self.trained,
            self.test,
            lambda u: next(s for n, s in segments.items() if rating_counts[u] >= n),
        )

    def neighbor_count_sweep(self):
        rows = []
        for (method, by), k in product(
            (("user-user", "user"), ("item-item", "book")), (5, 10, 20, 50)
        ):
            model = bf.Collaborative(self.train, by, k)
            neighbor_coverage = fmean(
                model.predict(*pair)[1] == "neighbors" for pair in self.test
            )
            rows.append(
                (method, k, *bf.prediction_errors(model, self.test), neighbor_coverage)
            )
        return rows

    def content_field_ablation(self):
        rows = []
        for flags in filter(any, product((True, False), repeat=3)):
            fields = [
                field
                for field, enabled in zip(("title", "authors", "tags"), flags)
                if enabled
            ]
            model = self.content_on(self.train, fields=fields)
            rows.append(
                (*flags, len(model.vocabulary), *bf.prediction_errors(model, self.test))
            )
        return rows

    def _parts_and_truth(self, pairs):
        model = self.trained["Hybrid"]
        return np.array(
            [(*model.predict(*pair)[1:], self.test[pair]) for pair in pairs]
        ).T

    def hybrid_weight_sweep(self):
        cf, cb, y_true = self._parts_and_truth(self.test)
        rows = [
            (p, *bf.rmse_and_mae(p / 100 * cf + (1 - p / 100) * cb - y_true))
            for p in range(0, 101, 5)
        ]
        best = min(rows, key=lambda row: round(row[1], 9))
        return [(*row, row is best) for row in rows]

    def learned_blend_weights(self):
        model, rows = self.trained["Hybrid"], []
        for size, pairs in bf.group_by_key(
            (min(model.sizes[u], 10), (u, b)) for u, b in self.test
        ).items():
            cf, cb, y_true = self._parts_and_truth(pairs)
            default_weight = learned_weight = model.weight(pairs[0][0])
            if np.abs(cf - cb).max() > 1e-9:
                learned_weight = np.linalg.lstsq((cf - cb)[:, None], y_true - cb)[0][
                    0
                ].clip(0, 1)
            rmse = [
                bf.rmse_and_mae(w * cf + (1 - w) * cb - y_true)[0]
                for w in (default_weight, learned_weight)
            ]
            rows.append((size, len(pairs), default_weight, learned_weight, *rmse))
        return rows

    def list_diversity(self):
        entries = set(
            self.rows("shown_books", "entry_id", "ranker", "user_id", "book_id")
        )
        return [
            (
                *key,
                *bf.diversity(books, self.full["CF Item-Item"]),
                len(set(books)) / len(books) if len(books) > 1 else 0.0,
            )
            for key, books in bf.group_by_key(
                ((r, u), b) for _, r, u, b in entries
            ).items()
        ]

    @cached_property
    def _answers(self):
        responses = []
        for request in {
            record["request_id"]: record for record in self._records("rec_requests")
        }.values():
            algorithm = (
                "hybrid" if request["algorithm"] is None else request["algorithm"]
            )
            n = 10 if request["n"] is None else request["n"]
            weight = request["cf_weight"]
            errors = {
                "bad_n": not 1 <= n <= 20,
                "bad_weight": weight is not None and not 0 <= weight <= 1,
                "bad_algorithm": algorithm not in ALGORITHMS,
            }
            status = next((error for error, failed in errors.items() if failed), "ok")
            books = []
            if status == "ok":
                options = {"weight": weight} if algorithm == "hybrid" else {}
                books = self.served[ALGORITHMS[algorithm][0]].recommend(
                    request["user_id"], n, **options
                )
            responses.append(
                (request["request_id"], request["user_id"], algorithm, n, status, books)
            )
        return responses

    def serve_requests(self):
        def explain(algorithm, confidence):
            level = (
                "strong"
                if confidence >= 0.7
                else "moderate" if confidence >= 0.4 else "weak"
            )
            return f"{ALGORITHMS[algorithm][1]} ({level} match)"

        detail_columns = "title", "authors", "image_url", "average_rating"
        return [
            (
                request,
                rank,
                user,
                name,
                b,
                *self._shown(b, *detail_columns),
                r,
                c,
                explain(name, round(c, 9)),
            )
            for request, user, name, _, _, books in self._answers
            for rank, (b, r, c, *_) in enumerate(books, 1)
        ]

    def stream_serve_requests(self):
        return [
            (*request, [entry[0] for entry in books])
            for *request, books in self._answers
        ]

    def book_lookup(self, book, n=8):
        model, terms = self.served["Content-Based"], []
        if book not in self.books and all(
            book != rated_book for _, rated_book in self.pairs
        ):
            return book, False, *[None] * 5, [], []
        if book in model.place:
            weights = zip(model.vocabulary, model.vectors[model.place[book]])
            terms = [
                term
                for _, term in sorted((-round(w, 9), term) for term, w in weights if w)
            ][:10]
        title, *details = self._shown(
            book, "title", "authors", "average_rating", "image_url", "tags"
        )
        similar = [
            (b, self.books[b]["title"], score)
            for b, score in self._similar(book, n, model)
        ]
        return book, True, title or "Unknown", *details, similar, terms

    def serve_book_lookups(self):
        return [
            self.book_lookup(book)
            for (book,) in set(self.rows("shown_books", "book_id"))
        ]

    def serve_users(self):
        ratings = bf.group_by_key(
            (row[0], row[2])
            for row in self.rating_rows
            if bf.mean_rating_by_pair([row])
        )
        neighbors = bf.group_by_key(
            (u, (neighbor, s))
            for u, neighbor, _, s in self.served["CF User-User"].neighbor_rows()
        )
        segments = {20: "power_user", 10: "active", 1: "casual"}
        return [
            (
                u,
                f"User {u}",
                len(r),
                fmean(r),
                next(segments[n] for n in segments if len(r) >= n),
                neighbors.get(u, []),
            )
            for u, r in ratings.items()
        ]

    def serve_metrics(self):
        best_models = [
            (metric, best_model)
            for metric, _, best_model, _ in self.metric_leaderboard()
        ]
        return [
            (name, metric, value, name == best_model)
            for name, *values in self.precompute_serving_store()
            for (metric, best_model), value in zip(best_models, values)
        ]

    @cached_property
    def after_feeds(self):
        """Expected results after appending valid rating updates and upserting each book's latest update."""
        book_updates = sorted(
            self._records("book_updates"),
            key=lambda row: (row["changed_at"], row["change_id"]),
        )
        return ExpectedResults(
            self.data_dir, [update[:3] for update in self._valid_updates], book_updates
        )

    def refresh_serving_store(self):
        updated = self.after_feeds
        users = {user for user, _ in self.after_feeds.pairs}
        before, after = (
            _build_ranked_rows(users, lambda u: state.served["Hybrid"].recommend(u, 10))
            for state in (self, updated)
        )
        old_ranks = {(user, book): rank for user, rank, book, *_ in before}
        return [
            (u, rank, b, *updated._shown(b, "title"), r, c, old_ranks.get((u, b)))
            for u, rank, b, r, c, *_ in after
        ]

    def serve_cold_start(self):
        explanation = "Popular book — highly rated by many readers"
        return [
            (
                rank,
                b,
                *self._shown(b, "title", "authors", "image_url", "average_rating"),
                r,
                c,
                explanation,
            )
            for rank, (b, r, c) in enumerate(
                self.served["Content-Based"].popular[:10], 1
            )
        ]

    def serving_store_reload(self):
        return [
            (*pair, *(m.predict(*pair)[0] for m in self.served.values()))
            for pair in self.asked
        ]

    @cached_property
    def _valid_updates(self):
        rows = self.rows(
            "rating_updates", "update_id", "user_id", "book_id", "rating", "received_at"
        )
        return list(
            {
                row[0]: row[1:] for row in rows if bf.mean_rating_by_pair([row[1:4]])
            }.values()
        )

    def stream_prediction_error(self):
        model = self.full["CF Item-Item"]
        updates_by_day = bf.group_by_key(
            (ts.date(), (u, b, r)) for u, b, r, ts in self._valid_updates
        )
        return [
            (
                day,
                len(updates),
                sum(u not in model.row or b not in model.column for u, b, _ in updates),
                *bf.rmse_and_mae(model.predict(u, b)[0] - r for u, b, r in updates),
            )
            for day, updates in updates_by_day.items()
        ]

    def stream_fresh_recommendations(self):
        updates = [update[:3] for update in self._valid_updates]
        pairs = bf.mean_rating_by_pair(self.rating_rows + updates)
        content = copy.copy(self.full["Content-Based"])
        content.history = bf.histories(
            {pair: r for pair, r in pairs.items() if pair[1] in content.place}
        )
        histories = bf.histories(pairs)

        def recommend_with_fold_in(user):
            collaborative = bf.FoldInModel(self.full["CF User-User"], histories[user])
            return bf.Hybrid(
                [(user, b) for b in histories[user]], collaborative, content
            ).recommend(user, 10)

        return _build_ranked_rows(
            {user for user, _, _ in updates}, recommend_with_fold_in
        )

    def item_neighbors_refresh(self):
        old_ranks = {
            row[:2]: row[2] for row in self.full["CF Item-Item"].neighbor_rows()
        }
        pairs = bf.mean_rating_by_pair(
            self.rating_rows + [update[:3] for update in self._valid_updates]
        )
        return [
            (*row, old_ranks.get(row[:2]))
            for row in bf.Collaborative(pairs, "book").neighbor_rows()
        ]

    def content_model_refresh(self):
        model = self.full["Content-Based"]
        book_updates = sorted(
            self._records("book_updates"),
            key=lambda row: (row["changed_at"], row["change_id"]),
        )
        new_vectors = {
            update["book_id"]: model.vector(self._text(self._tagged(update)))
            for update in book_updates
        }
        terms = list(model.vocabulary)
        return [
            (book, terms[idx], vector[idx], book in new_vectors)
            for book, vector in (
                dict(zip(model.books, model.vectors)) | new_vectors
            ).items()
            for idx in np.flatnonzero(vector)
        ]

    def ratings_k_core(self):
        core = list(self.pairs)
        while (pruned := bf.filter_by_min_count(core, 3)) != core:
            core = pruned
        return [(*pair, self.pairs[pair]) for pair in core]

    def rating_graph_components(self):
        edges = [(("user", u), ("book", b)) for u, b in self.pairs]
        adjacency = bf.group_by_key(edges + [edge[::-1] for edge in edges])
        unvisited, rows = set(adjacency), []
        while unvisited:
            component = [unvisited.pop()]
            for node in component:
                neighbors = unvisited.intersection(adjacency[node])
                unvisited -= neighbors
                component += neighbors
            books = [node_id for node_type, node_id in component if node_type == "book"]
            summary = min(books), len(component) - len(books), len(books)
            rows += [(*node, *summary) for node in component]
        return rows
