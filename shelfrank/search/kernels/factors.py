"""Maximum inner product search over low-dimensional dense vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.search.kernels.packing import pack
from shelfrank.search.kernels.tile import OUTPUT_ROWS, codes

_QUERY_BLOCK = 1024
_TARGET_BLOCK = 256


def pack_factors(rows: pa.Table, width: int) -> pa.Array:
    """Sum ``entries`` into one dense vector per id and pack the vectors by descending norm.

    Any exclusions are packed with them, sorted by vector index.
    """
    nonempty = rows.filter(pc.list_value_length(rows["entries"]).to_numpy() > 0)
    ids = pc.unique(nonempty["id"]).sort()
    id_codes = codes(nonempty["id"], ids).repeat(
        pc.list_value_length(nonempty["entries"]).to_numpy()
    )
    features, weights = (
        column.to_numpy() for column in pc.list_flatten(nonempty["entries"]).flatten()
    )
    vectors = np.bincount(
        id_codes * width + features, weights, len(ids) * width
    ).reshape(len(ids), width)
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    exclusions = []
    if "barred_id" in rows.column_names:
        exclusion_rows = rows.select(["id", "barred_id"]).drop_null()
        id_codes = codes(exclusion_rows["id"], ids.take(order))
        exclusion_order = np.argsort(id_codes)
        exclusions = [
            id_codes[exclusion_order],
            exclusion_rows["barred_id"].take(exclusion_order),
        ]
    return pack(ids.take(order), vectors[order].ravel(), *exclusions)


def product_matches(
    block: list[pa.Array], shards: Iterator[list[pa.Array]], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` inner products for each query, including zero and negative scores.

    Each shard's targets are scanned by descending norm, and a query is pruned once the product of
    the two norms cannot exceed its top-k threshold (Teflioudi et al., SIGMOD 2015).
    """
    ids, values, *exclusions = block
    queries = values.to_numpy().reshape(len(ids), width)
    candidate_ids = None
    scores = np.full((len(ids), k), -np.inf)
    indices = np.zeros((len(ids), k), np.int64)
    for target_ids, values in shards:
        targets = values.to_numpy().reshape(len(target_ids), width)
        excl_queries, excl_targets = (
            (exclusions[0].to_numpy(), codes(exclusions[1], target_ids))
            if exclusions
            else np.zeros((2, 0), int)
        )
        excl_queries = excl_queries[excl_targets >= 0]
        excl_targets = excl_targets[excl_targets >= 0]
        # Reindex candidates: this shard's targets come first, then earlier targets still in a query's top k.
        is_filled = np.isfinite(scores)
        previous_ids = target_ids[:0] if candidate_ids is None else candidate_ids
        in_top_k = np.bincount(indices[is_filled], minlength=len(previous_ids)) > 0
        indices[is_filled] = (in_top_k.cumsum() - 1 + len(target_ids))[
            indices[is_filled]
        ]
        indices[~is_filled] = 0
        candidate_ids = pa.concat_arrays([target_ids, previous_ids.filter(in_top_k)])
        for start in range(0, len(ids), _QUERY_BLOCK):
            chunk = slice(start, start + _QUERY_BLOCK)
            excl_slice = slice(*excl_queries.searchsorted([chunk.start, chunk.stop]))
            _update_top_k(
                scores[chunk],
                indices[chunk],
                queries[chunk],
                targets,
                (excl_queries[excl_slice] - start, excl_targets[excl_slice]),
            )
    id_ranks = np.argsort(pc.sort_indices(candidate_ids).to_numpy())
    for start in range(0, len(ids), step := OUTPUT_ROWS // k + 1):
        chunk = slice(start, start + step)
        order = np.lexsort((id_ranks[indices[chunk]], -scores[chunk]))
        sorted_scores, matches = (
            np.take_along_axis(array[chunk], order, axis=1)
            for array in (scores, indices)
        )
        rows, ranks = valid_indices = np.nonzero(np.isfinite(sorted_scores))
        yield pa.record_batch(
            {
                "id": ids.take(start + rows),
                "match_id": candidate_ids.take(matches[valid_indices]),
                "rank": ranks.astype(np.int32) + 1,
                "similarity": sorted_scores[valid_indices],
            }
        )


def _update_top_k(
    top_scores: np.ndarray,
    top_rows: np.ndarray,
    queries: np.ndarray,
    targets: np.ndarray,
    exclusions: tuple,
) -> None:
    """Update each query's unsorted top-k scores and row indices in place.

    ``targets`` must be sorted by descending norm.
    """
    (excl_queries, excl_targets), k = exclusions, top_scores.shape[1]
    query_norms = np.linalg.norm(queries, axis=1)
    thresholds = top_scores.min(axis=1)
    for start in range(0, len(targets), _TARGET_BLOCK):
        chunk = targets[start : start + _TARGET_BLOCK]
        is_active = query_norms * np.linalg.norm(chunk[0]) > thresholds
        if not is_active.any():
            break
        # One row per target lets the per-query maximum be computed in a few long vectorized passes.
        products = chunk @ queries[is_active].T
        in_chunk = (
            is_active[excl_queries]
            & (excl_targets >= start)
            & (excl_targets < start + len(chunk))
        )
        products[
            excl_targets[in_chunk] - start,
            is_active.cumsum()[excl_queries[in_chunk]] - 1,
        ] = -np.inf
        is_improved = products.max(axis=0) > thresholds[is_active]
        improved = np.flatnonzero(is_active)[is_improved]
        products = products.T[is_improved]
        chunk_rows = np.broadcast_to(
            np.arange(start, start + len(chunk)), products.shape
        )
        scores = np.hstack([top_scores[improved], products])
        rows = np.hstack([top_rows[improved], chunk_rows])
        top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
        top_scores[improved] = np.take_along_axis(scores, top_indices, axis=1)
        top_rows[improved] = np.take_along_axis(rows, top_indices, axis=1)
        thresholds[improved] = top_scores[improved].min(axis=1)
