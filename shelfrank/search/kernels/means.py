"""Similarity-weighted sums of neighbor values for a block of (id, feature) pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.search.kernels.packing import pack, spans
from shelfrank.search.kernels.tile import codes

_CHUNK_LOOKUPS = 1 << 18


def pack_cells(entries: pa.Table) -> pa.Array:
    """Pack ``id, feature, weight`` rows, sorted by an encoded (id, feature) composite key."""
    ids, features = (
        entries[name].combine_chunks().dictionary_encode() for name in ("id", "feature")
    )
    keys = (ids.indices.to_numpy().astype(np.int64) << 32) | features.indices.to_numpy()
    order = np.argsort(keys)
    return pack(
        ids.dictionary,
        features.dictionary,
        keys[order],
        entries["weight"].to_numpy()[order],
    )


def pack_queries(rows: pa.Table) -> pa.Array:
    """Pack query pairs (``id, feature``) and their neighbor edges (``id, match_id, similarity, ring``)."""
    pairs = rows.select(["id", "feature"]).drop_null().sort_by("id")
    edges = rows.select(["id", "match_id", "similarity", "ring"]).drop_null()
    ids = pairs["id"].combine_chunks().dictionary_encode()
    sources = codes(edges["id"], ids.dictionary)
    edges = edges.filter(sources >= 0)
    sources = sources[sources >= 0].astype(np.int32)
    return pack(
        ids.dictionary, ids.indices, pairs["feature"], sources, *edges.columns[1:]
    )


def neighbor_sums(
    block: list[pa.Array], parcels: Iterator[list[pa.Array]], rings: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``id, feature, ring, total, mass`` for each pair and ring where a neighbor has the feature."""
    (
        ids,
        query_codes,
        query_features,
        sources,
        neighbor_ids,
        similarities,
        edge_rings,
    ) = block
    sources = sources.to_numpy()
    similarities = similarities.to_numpy()
    sizes = np.bincount(query_codes.to_numpy())
    starts, (weighted_sums, weight_totals) = sizes.cumsum() - sizes, np.zeros(
        (2, len(query_features) * rings)
    )
    for shard_ids, features, keys, weights in parcels:
        keys = keys.to_numpy()
        neighbor_codes = codes(neighbor_ids, shard_ids)
        feature_codes = codes(query_features, features)
        edges = np.flatnonzero(neighbor_codes >= 0)
        edges = edges[np.argsort(neighbor_codes[edges])]
        chunk_ids = sizes[sources[edges]].cumsum() // _CHUNK_LOOKUPS
        for chunk in np.split(edges, np.flatnonzero(np.diff(chunk_ids)) + 1):
            pairs = spans(starts[sources[chunk]], sizes[sources[chunk]])
            chunk = chunk.repeat(sizes[sources[chunk]])
            lookup_keys = (neighbor_codes[chunk] << 32) | feature_codes[pairs]
            indices = keys.searchsorted(lookup_keys).clip(max=len(keys) - 1)
            matched = np.flatnonzero(keys[indices] == lookup_keys)
            slots = pairs[matched] * rings + edge_rings.to_numpy()[chunk[matched]]
            np.add.at(
                weighted_sums,
                slots,
                similarities[chunk[matched]] * weights.to_numpy()[indices[matched]],
            )
            np.add.at(weight_totals, slots, np.abs(similarities[chunk[matched]]))
    pairs = (slots := np.flatnonzero(weight_totals)) // rings
    key_columns = {
        "id": ids.take(query_codes.take(pairs)),
        "feature": query_features.take(pairs),
    }
    sums = {
        "ring": (slots % rings).astype(np.int32),
        "total": weighted_sums[slots],
        "mass": weight_totals[slots],
    }
    yield pa.record_batch(key_columns | sums)
