"""Compute user profiles and rating estimates from a block of user-book pairs and sharded book vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.search.kernels.packing import pack, spans
from shelfrank.search.kernels.terms import pack_terms
from shelfrank.search.kernels.tile import Lists, codes

_CHUNK_CELLS = 1 << 17


def pack_pairs(rows: pa.Table) -> pa.Array:
    """Pack ``user_id, book_id`` rows with an optional ``rating``, sorted by user and book."""
    rows = rows.sort_by([("user_id", "ascending"), ("book_id", "ascending")])
    users, books = (
        rows[name].combine_chunks().dictionary_encode()
        for name in ("user_id", "book_id")
    )
    return pack(
        users.dictionary,
        books.dictionary,
        users.indices,
        books.indices,
        *rows.columns[2:],
    )


def pack_books(entries: pa.Table) -> pa.Array:
    """Pack sparse entries with an integer ``feature``, grouped by vector and without normalization."""
    entries = entries.drop_null()
    ids = entries["id"].combine_chunks().dictionary_encode()
    order = np.argsort(id_codes := ids.indices.to_numpy())
    return pack(
        ids.dictionary,
        np.bincount(id_codes),
        *entries.select(["feature", "weight"]).take(order).columns,
    )


def _lookup_book_vectors(books: pa.Array, parcels: Iterator[list[pa.Array]]) -> Lists:
    matched_entries = []
    for ids, *arrays in parcels:
        lengths, terms, weights = (array.to_numpy() for array in arrays)
        matched = np.flatnonzero((book_codes := codes(ids, books)) >= 0)
        entry_idx = spans((lengths.cumsum() - lengths)[matched], lengths[matched])
        matched_entries.append(
            (
                book_codes[matched].repeat(lengths[matched]),
                terms[entry_idx],
                weights[entry_idx],
            )
        )
    return Lists(*map(np.concatenate, zip(*matched_entries)), len(books))


def summed_profiles(
    block: list[pa.Array], parcels: Iterator[list[pa.Array]], barring: bool
) -> Iterator[pa.RecordBatch]:
    """Yield one query ``block`` in which each user's profile is the sum of their book vectors.

    If ``barring`` is set, those books are excluded from the user's matches.
    """
    users, books, user_codes, book_codes = block
    vectors = _lookup_book_vectors(books, parcels)
    book_idx = book_codes.to_numpy()
    lengths = vectors.lengths[book_idx]
    entry_idx = spans(vectors.starts[book_idx], lengths)
    terms = vectors.members[entry_idx].astype(np.int32)
    weights = vectors.weights[entry_idx]
    entries = pa.StructArray.from_arrays([terms, weights], ["feature", "weight"])
    entry_lists = pa.ListArray.from_arrays(np.append(0, lengths.cumsum()), entries)
    columns = {"id": users.take(user_codes), "entries": entry_lists}
    exclusions = {"barred_id": books.take(book_codes)} if barring else {}
    yield pa.record_batch({"block": pack_terms(pa.table(columns | exclusions))})


def likeness_means(
    block: list[pa.Array], parcels: Iterator[list[pa.Array]]
) -> Iterator[pa.RecordBatch]:
    """Yield a similarity-weighted mean rating as the ``estimate`` for each distinct unrated pair.

    Pairs are omitted unless the book shares a term with one that the user has rated.
    """
    users, books, user_codes, book_codes, ratings = block
    vectors = _lookup_book_vectors(books, parcels)
    user_codes = user_codes.to_numpy()
    book_codes = book_codes.to_numpy()
    is_rated = pc.is_valid(ratings).to_numpy(zero_copy_only=False)
    rating_values = ratings.fill_null(0).to_numpy()
    chunk_ids = (
        np.bincount(user_codes, vectors.lengths[book_codes]).cumsum() // _CHUNK_CELLS
    )
    for chunk in np.split(
        np.arange(len(user_codes)), np.flatnonzero(np.diff(chunk_ids[user_codes])) + 1
    ):
        lengths = vectors.lengths[book_codes[chunk]]
        entry_idx, pair_idx = spans(
            vectors.starts[book_codes[chunk]], lengths
        ), chunk.repeat(lengths)
        keys = (user_codes[pair_idx].astype(np.int64) << 32) | vectors.members[
            entry_idx
        ]
        weights, (_, groups) = vectors.weights[entry_idx], np.unique(
            keys, return_inverse=True
        )
        profiles = (
            np.bincount(groups, weights * values[pair_idx])
            for values in (rating_values, is_rated)
        )
        weighted_sums, weight_totals = (
            np.bincount(pair_idx - chunk[0], weights * sums[groups], len(chunk))
            for sums in profiles
        )
        selected = np.flatnonzero(~is_rated[chunk] & (weight_totals > 0))
        pair_keys = (user_codes[chunk[selected]].astype(np.int64) << 32) | book_codes[
            chunk[selected]
        ]
        selected = selected[np.unique(pair_keys, return_index=True)[1]]
        yield pa.record_batch(
            {
                "user_id": users.take(user_codes[chunk[selected]]),
                "book_id": books.take(book_codes[chunk[selected]]),
                "estimate": weighted_sums[selected] / weight_totals[selected],
            }
        )
