"""Solve for each id's vector in a block of rating pairs, holding the other side's vectors fixed."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.search.kernels.packing import pack
from shelfrank.search.kernels.tile import codes

_CHUNK_PAIRS = 4096
_PARCEL_VALUES = 1_000_000


def pack_pairs(pairs: pa.Table) -> pa.Array:
    """Pack the ``id, other, rating`` rows of one block ``number``. ``is_split`` marks ids that span blocks."""
    ids, other_ids = (pc.unique(pairs[name]).sort() for name in ("id", "other"))
    id_codes = codes(pairs["id"], ids)
    other_codes = codes(pairs["other"], other_ids)
    order = np.argsort((id_codes << 32) | other_codes)
    is_split = np.zeros(len(ids), np.int8)
    is_split[id_codes] = pairs["is_split"].to_numpy()
    adjacency = np.bincount(id_codes).astype(np.int32), other_codes[order].astype(
        np.int32
    )
    return pack(
        pairs["number"][:1],
        ids,
        other_ids,
        is_split,
        *adjacency,
        pairs["rating"].to_numpy()[order],
    )


def pack_dense(ids: pa.Array, vectors: np.ndarray) -> Iterator[pa.Array]:
    for start in range(0, len(ids), step := _PARCEL_VALUES // vectors.shape[1] + 1):
        yield pack(ids[start : start + step], vectors[start : start + step].ravel())


def dense(parcel: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    ids, values = parcel
    return ids, values.to_numpy().reshape(len(ids), -1)


def _lookup_vectors(
    other_ids: pa.Array, parcels: Iterable[list[pa.Array]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each shard, yield the matching indices into ``other_ids`` (must be sorted) and their vectors."""
    lookup_ids = other_ids.to_numpy(zero_copy_only=False)
    for ids, vectors in map(dense, parcels):
        ids = ids.to_numpy(zero_copy_only=False)
        indices = lookup_ids.searchsorted(ids).clip(max=len(lookup_ids) - 1)
        is_match = lookup_ids[indices] == ids
        yield indices[is_match], vectors[is_match]


def picked_vectors(
    block: list[pa.Array], parcels: Iterable[list[pa.Array]]
) -> Iterator[pa.RecordBatch]:
    block_number, _, other_ids, *_ = block
    for indices, vectors in _lookup_vectors(other_ids, parcels):
        for packed in pack_dense(other_ids.take(indices), vectors):
            yield pa.record_batch({"number": block_number, "parcel": packed})


def solved_vectors(
    block: list[pa.Array],
    parcels: Iterable[list[pa.Array]],
    add_up: Callable,
    finish: Callable,
) -> Iterator[pa.RecordBatch]:
    """Yield solved vectors in ``parcel`` for ids entirely in this block, and partial ``sums`` for split ids."""
    _, ids, other_ids, *arrays = block
    is_split, lengths, other_codes, ratings = (array.to_numpy() for array in arrays)
    other_vectors = None
    starts = lengths.cumsum() - lengths
    for indices, vectors in _lookup_vectors(other_ids, parcels):
        if other_vectors is None:
            other_vectors = np.zeros((len(other_ids), vectors.shape[1]))
        other_vectors[indices] = vectors
    for split_flag, column in enumerate(("parcel", "sums")):
        selected = np.flatnonzero(is_split == split_flag)
        results = []
        if not len(selected):
            continue
        order = np.argsort(lengths[selected], kind="stable")
        for length_group in np.split(
            selected[order], np.flatnonzero(np.diff(lengths[selected[order]])) + 1
        ):
            length = int(lengths[length_group[0]])
            for offset in range(
                0, len(length_group), step := _CHUNK_PAIRS // length + 1
            ):
                indices = starts[
                    length_group[offset : offset + step], None
                ] + np.arange(length)
                sums = add_up(other_vectors[other_codes[indices]], ratings[indices])
                results.append(sums if split_flag else finish(sums))
        for packed in pack_dense(
            ids.take(selected), np.concatenate(results)[np.argsort(order)]
        ):
            null_columns = dict.fromkeys(("parcel", "sums"), pa.nulls(1, pa.binary()))
            yield pa.record_batch(null_columns | {column: packed})
