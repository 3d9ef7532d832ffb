"""Reference implementations of the recommenders and metrics, using dense matrices and loops on small inputs."""

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, groupby
from statistics import fmean

import numpy as np


def group_by_key(items):
    """Group ``(key, value)`` items into ``{key: [values]}``."""
    groups = defaultdict(list)
    for key, value in items:
        groups[key].append(value)
    return dict(groups)


def mean_rating_by_pair(rows):
    """Aggregate the valid ``(user, book, rating)`` rows into ``{(user, book): mean rating}``."""
    valid = (((u, b), r) for u, b, r in rows if None not in (u, b, r) and 1 <= r <= 5)
    return {pair: fmean(ratings) for pair, ratings in group_by_key(valid).items()}


def histories(pairs):
    return {
        u: dict(ratings)
        for u, ratings in group_by_key(
            (u, (b, r)) for (u, b), r in pairs.items()
        ).items()
    }


def holdout(pairs, fold=4, seed=42):
    test = {
        (u, b): r
        for (u, b), r in pairs.items()
        if (1000003 * u + 7919 * b + seed) % 100 // 20 == fold
    }
    return {pair: r for pair, r in pairs.items() if pair not in test}, test


def filter_by_min_count(rows, minimum):
    """Filter ``(user, book, ...)`` rows to books, then users, with at least ``minimum`` rows."""
    for key_idx in (1, 0):
        counts = Counter(row[key_idx] for row in rows)
        rows = [
            row
            for row in rows
            if row[key_idx] is not None and counts[row[key_idx]] >= minimum
        ]
    return rows


def l2_normalize(matrix):
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms == 0, 1, norms)


def descending(scores):
    """Return indices in descending order of rounded score, breaking ties by lowest index."""
    return np.argsort(-np.round(scores, 9), kind="stable")


def nearest(scores, query_idx, k):
    """Return ``(index, rank, score)`` for the top ``k`` excluding ``query_idx``, then drop zero scores."""
    top_k = [idx for idx in descending(scores)[: k + 1] if idx != query_idx][:k]
    return [
        (i, rank, scores[i])
        for rank, i in enumerate(top_k, 1)
        if round(scores[i], 9) != 0
    ]


def _snap_to_zero(values):
    return np.where(np.abs(values) <= 1e-9, 0, values)


def _mean_center(matrix, mask):
    means = (matrix * mask).sum(1, keepdims=True) / np.maximum(
        mask.sum(1, keepdims=True), 1
    )
    return _snap_to_zero((matrix - means) * mask)


class Collaborative:
    def __init__(
        self, pairs, by="user", k=50, minimum=1, centered=True, floor=0.0, pearson=False
    ):
        by_book = group_by_key((b, r) for (_, b), r in pairs.items())
        ranked_books = sorted(
            by_book, key=lambda b: (-round(fmean(by_book[b]), 9), -len(by_book[b]), b)
        )
        self.popular = [(b, fmean(by_book[b]), 0.3) for b in ranked_books]
        filtered_pairs = filter_by_min_count(list(pairs), minimum)
        self.by = by
        self.users, self.books = (
            sorted({pair[key_idx] for pair in filtered_pairs}) for key_idx in (0, 1)
        )
        self.row = {u: i for i, u in enumerate(self.users)}
        self.column = {b: j for j, b in enumerate(self.books)}
        self.stars = np.zeros((len(self.users), len(self.books)))
        for u, b in filtered_pairs:
            self.stars[self.row[u], self.column[b]] = pairs[u, b]
        is_rated = self.stars > 0
        self.user_means = self.stars.sum(1) / is_rated.sum(1)
        self.book_means = self.stars.sum(0) / is_rated.sum(0)
        self.mean = self.stars[is_rated].mean()
        self.cells = _mean_center(self.stars, is_rated) if centered else self.stars

        matrix = self.cells if by == "user" else self.cells.T
        vectors = l2_normalize(_mean_center(matrix, matrix != 0) if pearson else matrix)
        self.similarity = vectors @ vectors.T
        if floor > 0:
            self.similarity[np.round(self.similarity, 9) < floor] = 0
        self.neighbors = [
            nearest(scores, i, k) for i, scores in enumerate(self.similarity)
        ]
        weights = np.zeros_like(self.similarity)
        for i, neighbors in enumerate(self.neighbors):
            for j, _, score in neighbors:
                weights[i, j] = score
        weight_sums = np.abs(weights) @ (matrix != 0)
        baseline = (self.user_means if by == "user" else self.book_means)[:, None]
        preds = (weights @ matrix) / np.where(weight_sums == 0, 1, weight_sums) + (
            baseline if centered else 0
        )
        scores = np.where(weight_sums > 0, preds.clip(1, 5), baseline)
        has_neighbors = weight_sums > 0
        self.scores, self.informed = (
            (scores, has_neighbors) if by == "user" else (scores.T, has_neighbors.T)
        )

    def neighbor_rows(self):
        ids = self.users if self.by == "user" else self.books
        return [
            (ids[i], ids[j], rank, score)
            for i, neighbors in enumerate(self.neighbors)
            for j, rank, score in neighbors
        ]

    def predict(self, user, book):
        i, j = self.row.get(user), self.column.get(book)
        if i is None:
            return (
                (self.mean, "global_mean")
                if j is None
                else (self.book_means[j], "book_mean")
            )
        if j is None:
            return self.user_means[i], "user_mean"
        if self.cells[i, j]:
            return self.stars[i, j], "rated"
        return self.scores[i, j], (
            "neighbors" if self.informed[i, j] else f"{self.by}_mean"
        )

    def recommend(self, user, n, keep_rated=False):
        if user not in self.row:
            return self.popular[:n]
        user_vector = self.cells[self.row[user]]
        ratings = self.stars[self.row[user]]
        scores = np.where(user_vector != 0, ratings, self.scores[self.row[user]])
        order = descending(scores)
        if not keep_rated:
            order = order[ratings[order] == 0]
        return [
            (self.books[j], scores[j], abs(user_vector[j]) or 0.5) for j in order[:n]
        ]


class FoldInModel:
    """Fold one user's updated rating history into a fitted user-user model without refitting it."""

    def __init__(self, model, history):
        self.model, self.history = model, history

    def recommend(self, user, n, keep_rated=False):
        model = self.model
        mean = fmean(self.history.values())
        norm = np.linalg.norm(
            _snap_to_zero(np.array(list(self.history.values())) - mean)
        )
        user_vector = _snap_to_zero(
            np.array([self.history.get(b, mean) - mean for b in model.books])
        )
        weights = np.zeros(len(model.users))
        for i, _, score in nearest(
            l2_normalize(model.cells) @ user_vector / (norm or 1),
            model.row.get(user),
            50,
        ):
            weights[i] = score
        weight_sums = np.abs(weights) @ (model.cells != 0)
        scores = (
            mean + weights @ model.cells / np.where(weight_sums == 0, 1, weight_sums)
        ).clip(1, 5)
        ranked = ((model.books[j], scores[j], 0.5) for j in descending(scores))
        return [entry for entry in ranked if entry[0] not in self.history][:n]


def terms(text, stop_words=()):
    char_groups = groupby(
        text.lower(), lambda c: c == "_" or unicodedata.category(c)[0] in "LN"
    )
    tokens = ("".join(chars) for is_word, chars in char_groups if is_word)
    return [token for token in tokens if len(token) > 1 and token not in stop_words]


class Content:
    def __init__(
        self,
        pairs,
        texts,
        stop_words,
        avg_ratings=None,
        max_terms=5000,
        limits=(1, 0.8),
    ):
        self.books = sorted({b for _, b in pairs} & set(texts))
        self.place = {b: j for j, b in enumerate(self.books)}
        self.history = histories(
            {pair: r for pair, r in pairs.items() if pair[1] in self.place}
        )
        if not any(texts[b].strip() for b in self.books):
            texts = {b: str(b) for b in self.books}
        documents = [terms(texts[b], stop_words) for b in self.books]
        term_counts = Counter(term for document in documents for term in document)
        doc_freq = Counter(term for document in documents for term in set(document))
        candidates = [
            term
            for term in term_counts
            if limits[0] <= doc_freq[term] <= limits[1] * len(documents)
        ]
        top_terms = sorted(candidates, key=lambda term: (-term_counts[term], term))[
            :max_terms
        ]
        self.vocabulary = {term: idx for idx, term in enumerate(top_terms)}
        self.idf = np.array(
            [math.log((1 + len(documents)) / (1 + doc_freq[t])) + 1 for t in top_terms]
        )
        self.vectors = np.array([self.vector(texts[b]) for b in self.books])
        self.similarity = self.vectors @ self.vectors.T
        valid_avgs = {
            b: r
            for b, r in (avg_ratings or {}).items()
            if r is not None and not math.isnan(r)
        }
        ranked_books = sorted(
            self.books, key=lambda b: (b not in valid_avgs, -valid_avgs.get(b, 0), b)
        )
        self.popular = [(b, valid_avgs.get(b, 3.0), 0.3) for b in ranked_books]

    def vector(self, text):
        indices = [
            self.vocabulary[term] for term in terms(text) if term in self.vocabulary
        ]
        return l2_normalize(
            np.bincount(np.array(indices, int), minlength=len(self.idf)) * self.idf
        )

    def profile_cosines(self, user):
        rated_indices = [self.place[b] for b in self.history[user]]
        norm = math.sqrt(self.similarity[np.ix_(rated_indices, rated_indices)].sum())
        return self.similarity[rated_indices].sum(0) / (norm or 1)

    def predict(self, user, book):
        if book not in self.place or user not in self.history:
            return 3.0, "neutral"
        ratings = list(self.history[user].values())
        cosines = self.similarity[
            self.place[book], [self.place[b] for b in self.history[user]]
        ]
        if not cosines.any():
            return fmean(ratings), "history_mean"
        return np.average(ratings, weights=cosines), "content"

    def recommend(self, user, n, keep_rated=False):
        if user not in self.history:
            return self.popular[:n]
        cosines = self.profile_cosines(user)
        candidates = [
            (self.books[j], 1 + 4 * cosines[j], cosines[j])
            for j in descending(cosines)[: 2 * n]
        ]
        return [
            entry
            for entry in candidates
            if keep_rated or entry[0] not in self.history[user]
        ][:n]


class Hybrid:
    def __init__(self, pairs, collaborative, content):
        self.sizes = Counter(u for u, _ in pairs)
        self.parts = collaborative, content

    def weight(self, user):
        return 0.3 + 0.04 * min(self.sizes[user], 10) if self.sizes[user] else 0.2

    def predict(self, user, book):
        cf, cb = (model.predict(user, book)[0] for model in self.parts)
        w = self.weight(user)
        return w * cf + (1 - w) * cb, cf, cb

    def recommend(self, user, n, keep_rated=False, weight=None):
        w = self.weight(user) if weight is None else weight
        cf, cb = (
            {b: scores for b, *scores in model.recommend(user, 2 * n, keep_rated)}
            for model in self.parts
        )
        blended = []
        for book in cf.keys() | cb.keys():
            (r1, c1), (r2, c2) = cf.get(book, (3.0, 0.3)), cb.get(book, (3.0, 0.3))
            blended.append(
                (book, w * r1 + (1 - w) * r2, min(1.0, w * c1 + (1 - w) * c2), r1, r2)
            )
        return sorted(blended, key=lambda entry: (-round(entry[1], 9), entry[0]))[:n]


def rmse_and_mae(errors):
    """Return the RMSE and MAE of the given prediction errors."""
    abs_errors = np.abs(list(errors))
    return math.sqrt(np.mean(abs_errors**2)), abs_errors.mean()


def prediction_errors(model, test):
    return rmse_and_mae(
        model.predict(*pair)[0] - rating for pair, rating in test.items()
    )


def precision_recall(books, relevant, k):
    hits = sum(book in relevant for book in books[:k])
    return hits / (len(books[:k]) or 1), hits / len(relevant)


def diversity(books, item_model):
    """Return the pair count and mean pairwise dissimilarity of the books known to the model."""
    indices = [item_model.column[book] for book in books if book in item_model.column]
    distances = [1 - item_model.similarity[a, b] for a, b in combinations(indices, 2)]
    return len(distances), fmean(distances) if distances else 0.0
