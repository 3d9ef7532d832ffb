"""Convert a tile's Arrow rows to NumPy arrays, and its matches back to Arrow record batches."""

import copy
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores are rounded to multiples of this step before comparison.
ROUNDING_STEP = 1e-9

OUTPUT_ROWS = 100_000
_STRIPES_PER_RANK = 32


class Matches(NamedTuple):
    """Ranked targets for one query; the ranks of negative scores are offset by ``zeros``.

    ``overlap`` counts the query's non-zero scores, and is only set when it can affect that offset.
    """

    query: int
    targets: np.ndarray
    scores: np.ndarray
    shared: np.ndarray | None = None
    overlap: int = 0
    zeros: int = 0


class Lists:
    """CSR-style sparse matrix with ``count`` rows, where owners are row indices and members are column indices.

    Duplicate entries are summed if ``add`` is set, and deduplicated otherwise.
    Members are sorted, so downstream sums do not depend on input row order.
    """

    def __init__(
        self,
        owners: np.ndarray,
        members: np.ndarray,
        weights: np.ndarray,
        count: int,
        add: bool = False,
    ):
        keys = (owners.astype(np.int64) << 32) | members
        del owners, members
        order = np.argsort(keys)
        # Drop unknown owners and members: their code is -1, which makes the key negative.
        order = order[np.count_nonzero(keys < 0) :]
        keys = keys[order]
        weights = weights[order]
        del order
        if (is_duplicate := keys[1:] == keys[:-1]).any():
            starts = np.flatnonzero(np.concatenate([[True], ~is_duplicate]))
            keys = keys[starts]
            weights = np.add.reduceat(weights, starts) if add else weights[starts]
        self._hold(
            np.bincount(keys >> 32, minlength=count),
            np.bitwise_and(keys, 0xFFFFFFFF, keys),
            weights,
        )

    def _hold(
        self, lengths: np.ndarray, members: np.ndarray, weights: np.ndarray
    ) -> None:
        self.lengths, self.members, self.weights = lengths, members, weights
        self.ends = self.lengths.cumsum()
        self.starts = self.ends - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The row index of each entry, computed on demand because it is rarely needed."""
        return np.arange(len(self.lengths)).repeat(self.lengths)

    def only(self, mask: np.ndarray) -> "Lists":
        filtered = copy.copy(self)
        lengths = np.bincount(self.owners[mask], minlength=len(self.lengths))
        filtered._hold(lengths, self.members[mask], self.weights[mask])
        return filtered

    def scale_to_unit(self, vector_indices: np.ndarray) -> None:
        """L2-normalize each vector in place; ``vector_indices`` maps each entry to its vector."""
        norms = np.sqrt(np.bincount(vector_indices, self.weights**2))
        self.weights /= np.where(norms > 0, norms, 1)[vector_indices]

    def of(self, owner: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.starts[owner], self.ends[owner])
        return self.members[span], self.weights[span]

    def chain(
        self, owners: np.ndarray, factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Concatenate the members and weights of the given rows, repeating each row's factor per entry."""
        lengths = self.lengths[owners]
        indices = (self.ends[owners] - lengths.cumsum()).repeat(lengths)
        indices += np.arange(len(indices))
        return self.members[indices], self.weights[indices], factors.repeat(lengths)


def codes(values: pa.Array | pa.ChunkedArray, dictionary: pa.Array) -> np.ndarray:
    """Return each value's index in the dictionary, or -1 if it is missing."""
    return pc.index_in(values, dictionary).fill_null(-1).to_numpy().astype(np.int64)


def _compact_copy(values: pa.ChunkedArray, dictionary: pa.Array | None) -> np.ndarray:
    """Convert values to NumPy; with a dictionary, encode them as int32, using half the memory of ``codes``."""
    encoded = (
        values if dictionary is None else pc.index_in(values, dictionary).fill_null(-1)
    )
    return encoded.to_numpy()


class Tile:
    """In-memory sparse indexes for one tile.

    ``postings`` maps features to targets, ``queries`` maps queries to features, and ``barred``
    maps queries to excluded targets. Target codes preserve id order, so breaking ties by code
    is equivalent to breaking them by id.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        table = pa.Table.from_batches(list(batches))
        columns = dict(zip(table.column_names, table.columns))
        del table
        self.query_ids = pc.unique(columns["id"]).drop_null()
        self.query_count, query_codes = len(self.query_ids), codes(
            columns.pop("id"), self.query_ids
        )
        self._bases = np.zeros(self.query_count)
        if (bases := columns.pop("base", None)) is not None:
            self._bases[query_codes[pc.is_valid(bases).to_numpy()]] = (
                bases.drop_null().to_numpy()
            )
        lengths = {
            name: pc.list_value_length(columns[name]) for name in ("entries", "barred")
        }
        sizes = {
            name: counts.fill_null(0).to_numpy() for name, counts in lengths.items()
        }
        columns = {
            name: pc.list_flatten(columns[name]) for name in columns if name != "tile"
        }
        columns["feature"], columns["weight"] = columns.pop("entries").flatten()
        feature_arrays = [
            pc.unique(columns[name]) for name in ("cell_feature", "feature")
        ]
        vocabulary = (
            pc.unique(pa.chunked_array(feature_arrays, feature_arrays[0].type))
            .drop_null()
            .sort()
        )
        self.target_ids = pc.unique(columns["cell_id"]).sort()
        self.target_count = len(self.target_ids)

        # To limit peak memory, replace the Arrow columns with compact copies before sorting and free each after use.
        dictionaries = dict.fromkeys(["cell_feature", "feature"], vocabulary)
        dictionaries |= dict.fromkeys(["cell_id", "barred"], self.target_ids)
        pop_col = {
            name: _compact_copy(columns.pop(name), dictionaries.get(name))
            for name in list(columns)
        }.pop
        del bases
        pa.default_memory_pool().release_unused()
        targets = pop_col("cell_id")
        self.target_bases = np.zeros(self.target_count)
        self.target_bases[targets] = pop_col("cell_base", 0)
        self.postings = Lists(
            pop_col("cell_feature"), targets, pop_col("cell_weight"), len(vocabulary)
        )
        self.queries = Lists(
            query_codes.repeat(sizes["entries"]),
            pop_col("feature"),
            pop_col("weight"),
            self.query_count,
            add=True,
        )
        exclusion_queries = query_codes.repeat(sizes["barred"])
        self.barred = Lists(
            exclusion_queries,
            pop_col("barred"),
            np.zeros(len(exclusion_queries)),
            self.query_count,
        )
        self.everyone = np.arange(self.target_count)
        self._slots = np.zeros(self.target_count, np.int64)

    def bar_own_ids(self) -> None:
        """Add self-matches (targets with the query's own id) to the exclusions."""
        owners = np.concatenate([self.barred.owners, np.arange(self.query_count)])
        members = np.concatenate(
            [self.barred.members, codes(self.query_ids, self.target_ids)]
        )
        self.barred = Lists(owners, members, np.zeros(len(members)), self.query_count)

    def query_bases(self) -> np.ndarray:
        """Return each query's ``base``, or 0 if none of its rows provides one."""
        return self._bases

    def slots(self, targets: np.ndarray, excluded: np.ndarray) -> np.ndarray:
        """Map each entry to its target's aggregation slot; excluded targets map to ``len(targets)``."""
        self._slots[targets] = np.arange(len(targets))
        self._slots[excluded] = len(targets)
        return self._slots[targets]


def top_k_threshold(scores: np.ndarray, k: int | None) -> float:
    """Return a lower bound on the top ``k`` scores, including ties."""
    if k is None or len(scores) < k:
        return -np.inf
    if len(scores) > 4 * (num_stripes := _STRIPES_PER_RANK * k):
        # At least k scores reach the k-th largest stripe maximum, and selecting among maxima is much faster.
        scores = (
            scores[: len(scores) // num_stripes * num_stripes]
            .reshape(-1, num_stripes)
            .max(axis=0)
        )
    return np.partition(scores, -k)[-k] - ROUNDING_STEP


def top_k_indices(
    indices: np.ndarray, targets: np.ndarray, scores: np.ndarray, k: int | None
) -> np.ndarray:
    """Return the top ``k`` indices by descending rounded score, breaking ties by target."""
    return indices[
        np.lexsort((targets[indices], -np.rint(scores[indices] / ROUNDING_STEP)))[:k]
    ]


def _record_batch(tile: Tile, matches: list[Matches]) -> pa.RecordBatch:
    queries, targets, scores, shared, overlaps, zero_counts = zip(*matches)
    sizes = np.array([len(query_targets) for query_targets in targets])
    starts = sizes.cumsum() - sizes
    scores = np.concatenate(scores)
    ranks = (
        np.arange(len(scores))
        + 1
        - starts.repeat(sizes)
        + np.repeat(zero_counts, sizes) * (scores < 0)
    )
    overlap = np.zeros_like(ranks)
    overlap[starts] = overlaps
    return pa.record_batch(
        {
            "id": tile.query_ids.take(np.repeat(queries, sizes)),
            "match_id": tile.target_ids.take(np.concatenate(targets)),
            "rank": ranks.astype(np.int32),
            "similarity": scores,
            "shared": (
                np.zeros_like(ranks) if shared[0] is None else np.concatenate(shared)
            ),
            "overlap": overlap,
        }
    )


def tile_function(search_fn: Callable[..., Iterator[Matches]], **options) -> Callable:
    """Wrap a search function for ``applyInArrow``, streaming its output in batches regardless of size."""

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = Tile(batches)
        buffer, num_rows = [], 0
        for matches in search_fn(tile, **options):
            if len(matches.targets):
                buffer.append(matches)
                num_rows += len(matches.targets)
            if num_rows >= OUTPUT_ROWS:
                yield _record_batch(tile, buffer)
                buffer, num_rows = [], 0
        if buffer:
            yield _record_batch(tile, buffer)

    return search_tile
