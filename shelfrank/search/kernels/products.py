"""Dot products computed and aggregated within the same task."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.search.kernels.packing import pack, spans
from shelfrank.search.kernels.tile import Lists, codes

_CHUNK_PRODUCTS = 1 << 16
_CHUNK_PAIRS = 1 << 19

# A list item's vector uses lookups instead of a full scan if it has more entries than this in a shard.
_LONG_VECTOR = 256


def pack_noted(rows: pa.Table, by_feature: bool) -> pa.Array:
    """Pack sparse entries grouped by feature (posting lists) or by id, with an optional ``note`` per id."""
    ids, features = (
        pc.unique(rows[name]).drop_null().sort() for name in ("id", "feature")
    )
    coords = (codes(rows["id"], ids), codes(rows["feature"], features))
    notes = np.zeros(0)
    if "note" in rows.column_names:
        notes = np.bincount(coords[0], rows["note"].fill_null(0).to_numpy())
    groups, members = coords[::-1] if by_feature else coords
    lists = Lists(
        groups, members, rows["weight"].to_numpy(), len(features if by_feature else ids)
    )
    lengths = lists.lengths.astype(np.int32)
    members = lists.members.astype(np.int32)
    return pack(ids, features, notes, lengths, members, lists.weights)


class _PackedVectors:
    """Sparse vectors deserialized from the output of ``pack_noted``."""

    def __init__(self, arrays: list[pa.Array]):
        self.ids, self.features, *numeric_arrays = arrays
        self.notes, self.lengths, self.members, self.weights = (
            array.to_numpy() for array in numeric_arrays
        )
        self.starts = self.lengths.cumsum() - self.lengths

    def chunks(
        self, groups: np.ndarray, list_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Explode each row's referenced list into (row index, entry index) arrays.

        ``groups`` must be sorted. Each chunk contains only complete groups.
        """
        lengths = self.lengths[list_idx]
        for chunk in _chunk_by_owner(groups, lengths, _CHUNK_PRODUCTS):
            yield chunk.repeat(lengths[chunk]), spans(
                self.starts[list_idx[chunk]], lengths[chunk]
            )


def _chunk_by_owner(
    groups: np.ndarray, costs: np.ndarray, target_cost: int
) -> Iterator[np.ndarray]:
    """Chunk the indices of sorted ``groups`` at roughly ``target_cost`` each, never splitting a group."""
    group_starts = np.flatnonzero(np.diff(groups, prepend=-1))
    boundaries = group_starts[
        np.diff((costs.cumsum() - costs)[group_starts] // target_cost, prepend=-1) > 0
    ]
    return itertools.starmap(
        np.arange, itertools.pairwise([*boundaries.tolist(), len(groups)])
    )


def _factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (left, right) pairs as two arrays, plus each input row's pair index."""
    keys = (left.astype(np.int64, copy=False) << 32) | right
    order = np.argsort(keys, kind="stable")
    groups = np.empty(len(keys), np.int64)
    is_first = np.diff(keys[order], prepend=-1) > 0
    groups[order], keys = is_first.cumsum() - 1, keys[order[is_first]]
    return keys >> 32, keys & 0xFFFFFFFF, groups


def pack_lists(rows: pa.Table) -> pa.Array:
    """Pack rows containing a ``list`` key and its member ``ids``."""
    ids = pc.list_flatten(rows["ids"]).combine_chunks().dictionary_encode()
    return pack(
        rows["list"], pc.list_value_length(rows["ids"]), ids.dictionary, ids.indices
    )


def list_products(
    block: list[pa.Array], parcels: Iterator[list[pa.Array]]
) -> Iterator[pa.RecordBatch]:
    """For each list, yield the sum of its items' ``notes`` and the sum of their pairwise dot products.

    Shards must be partitioned by feature, with entries grouped by vector within each shard.
    """
    list_ids, sizes, ids, id_codes = block
    list_codes, (notes, totals) = np.arange(len(list_ids)).repeat(
        sizes.to_numpy()
    ), np.zeros((2, len(list_ids)))
    for shard in map(_PackedVectors, parcels):
        vector_idx = codes(ids, shard.ids)[id_codes.to_numpy()]
        list_idx = list_codes[vector_idx >= 0]
        vector_idx = vector_idx[vector_idx >= 0]
        np.add.at(notes, list_idx, shard.notes[vector_idx])
        is_long = shard.lengths[vector_idx] > _LONG_VECTOR
        scan_list_idx = list_idx[~is_long]
        for row_idx, entry_idx in shard.chunks(scan_list_idx, vector_idx[~is_long]):
            group_list_idx, _, groups = _factorize_pairs(
                scan_list_idx[row_idx], shard.members[entry_idx]
            )
            weights = shard.weights[entry_idx]
            sums = np.bincount(groups, weights)
            sum_squares = np.bincount(groups, weights**2)
            np.add.at(totals, group_list_idx, (sums**2 - sum_squares) / 2)
        if is_long.any():
            _add_long_pairs(totals, shard, list_idx, vector_idx, is_long)
    yield pa.record_batch({"list": list_ids, "notes": notes, "similarity": totals})


def _add_long_pairs(
    totals: np.ndarray,
    shard: _PackedVectors,
    list_idx: np.ndarray,
    vector_idx: np.ndarray,
    is_long: np.ndarray,
) -> None:
    """Add the dot products of pairs that include a long vector to ``totals``.

    For each distinct pair, the shorter vector's entries are looked up in the longer vector.
    """
    keys = (np.arange(len(shard.ids)).repeat(shard.lengths) << 32) | shard.members
    long_idx = np.flatnonzero(is_long)
    starts = list_idx.searchsorted(list_idx[long_idx])
    sizes = np.bincount(list_idx)[list_idx[long_idx]]
    for chunk in _chunk_by_owner(long_idx, sizes, _CHUNK_PAIRS):
        left = long_idx[chunk].repeat(sizes[chunk])
        right = spans(starts[chunk], sizes[chunk])
        dedup_mask = ~is_long[right] | (left < right)
        a = vector_idx[left[dedup_mask]]
        b = vector_idx[right[dedup_mask]]
        longer, shorter, pairs = _factorize_pairs(
            *np.where(shard.lengths[a] > shard.lengths[b], (a, b), (b, a))
        )
        products = np.zeros(len(longer))
        for row_idx, entry_idx in shard.chunks(np.arange(len(longer)), shorter):
            lookup_keys = (longer[row_idx] << 32) | shard.members[entry_idx]
            indices = keys.searchsorted(lookup_keys).clip(max=len(keys) - 1)
            matched_weights = shard.weights[indices] * (keys[indices] == lookup_keys)
            np.add.at(products, row_idx, shard.weights[entry_idx] * matched_weights)
        np.add.at(totals, list_idx[left[dedup_mask]], products[pairs])


def pair_products(
    block: list[pa.Array], parcels: Iterator[list[pa.Array]], one_way: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the dot product of each vector with every other vector that shares a feature with it.

    ``one_way`` keeps only pairs with ``id_a < id_b``. Shards must contain complete vectors as posting lists.
    """
    left = _PackedVectors(block)
    left_ids = left.ids.to_numpy(zero_copy_only=False)
    id_codes = np.arange(len(left.ids)).repeat(left.lengths)
    for right in map(_PackedVectors, parcels):
        right_ids = right.ids.to_numpy(zero_copy_only=False)
        skip_start = right_ids.searchsorted(left_ids) * (not one_way)
        skip_end = right_ids.searchsorted(left_ids, "right")
        feature_codes = codes(left.features, right.features)[left.members]
        left_codes = id_codes[feature_codes >= 0]
        weights = left.weights[feature_codes >= 0]
        for row_idx, entry_idx in right.chunks(
            left_codes, feature_codes[feature_codes >= 0]
        ):
            a = left_codes[row_idx]
            b = right.members[entry_idx]
            selected = np.flatnonzero((b < skip_start[a]) | (b >= skip_end[a]))
            if not len(selected):
                continue
            a, b, groups = _factorize_pairs(a[selected], b[selected])
            columns = {
                "id_a": left.ids.take(a),
                "id_b": right.ids.take(b),
                "similarity": np.bincount(
                    groups,
                    weights[row_idx[selected]] * right.weights[entry_idx[selected]],
                ),
                "shared": np.bincount(groups),
            }
            if len(left.notes):
                columns |= {"note_a": left.notes[a], "note_b": right.notes[b]}
            yield pa.record_batch(columns)
