"""Top-k cosine search for a block of queries, updated incrementally over a stream of target shards."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.search.kernels.cosine import MatchRule, fingerprints, max_scan_length
from shelfrank.search.kernels.packing import pack, spans
from shelfrank.search.kernels.tile import OUTPUT_ROWS, ROUNDING_STEP, Lists, codes

# Sort key layout, from high to low bits: negated rounded score, shard number, target index within the shard.
_TARGET_BITS, _CODE_BITS = 26, 32
_TARGET_MASK = (1 << _TARGET_BITS) - 1
_CODE_MASK = (1 << _CODE_BITS) - 1
_NO_MATCH = np.iinfo(np.int64).max

# Number of products summed per chunk, sized to fit in the CPU cache.
_CHUNK_PRODUCTS = 1 << 16
# Maximum number of long posting lists per shard that get a lookup table; the rest are scanned.
_LOOKUP_TABLES = 32


def pack_vectors(cells: pa.Table, by_feature: bool) -> pa.Array:
    """L2-normalize and serialize the complete vectors of one ``part``, as posting lists or row by row."""
    ids, features = (
        pc.unique(cells[name]).drop_null().sort() for name in ("id", "feature")
    )
    coords = codes(cells["id"], ids), codes(cells["feature"], features)
    owners, members = coords[::-1] if by_feature else coords
    lists = Lists(
        owners,
        members,
        cells["weight"].to_numpy(),
        len(features if by_feature else ids),
    )
    lists.scale_to_unit(lists.members if by_feature else lists.owners)
    lengths = lists.lengths.astype(np.int32)
    members = lists.members.astype(np.int32)
    return pack(cells["part"][:1], ids, features, lengths, members, lists.weights)


class _PackedVectors:
    """Deserialized output of ``pack_vectors``."""

    def __init__(self, arrays: list[pa.Array]):
        part, self.ids, self.features, *sparse_arrays = arrays
        self.part = part[0].as_py()
        self.lengths, self.members, self.weights = (
            array.to_numpy() for array in sparse_arrays
        )
        self.starts = self.lengths.cumsum() - self.lengths


class _BlockShardPair:
    """Scores a block against a shard, using lookup tables for ``long_features`` and scanning the rest."""

    def __init__(
        self,
        block: _PackedVectors,
        shard: _PackedVectors,
        long_features: np.ndarray,
        rule: MatchRule,
    ):
        self.shard = shard
        self.rule = rule
        num_queries = len(block.ids)
        self.own = (
            codes(block.ids, shard.ids) if rule.skip_self else np.full(num_queries, -1)
        )
        features = codes(block.features, shard.features)[block.members]
        matched = np.flatnonzero(features >= 0)
        queries = np.arange(num_queries).repeat(block.lengths)[matched]
        features = features[matched]
        weights = block.weights[matched]
        self.contacts = np.bincount(
            queries, shard.lengths[features], num_queries
        ).astype(np.int64)

        self.ours = np.zeros((len(long_features), num_queries))
        self.theirs = np.zeros((len(long_features), len(shard.ids)))
        self.we_have, self.they_have = np.zeros(self.ours.shape, bool), np.zeros(
            self.theirs.shape, bool
        )
        is_long = np.isin(features, long_features)
        query_coords = long_features.searchsorted(features[is_long]), queries[is_long]
        self.ours[query_coords], self.we_have[query_coords] = weights[is_long], True
        self.mass = (self.ours**2).sum(axis=0) * (
            self.we_have.sum(axis=0) >= rule.min_shared
        )
        indices = spans(shard.starts[long_features], shard.lengths[long_features])
        tables = np.arange(len(long_features)).repeat(shard.lengths[long_features])
        postings = Lists(
            tables, shard.members[indices], shard.weights[indices], len(long_features)
        )
        target_coords = postings.owners, postings.members
        self.theirs[target_coords], self.they_have[target_coords] = (
            postings.weights,
            True,
        )
        hashes = fingerprints(postings, len(shard.ids))
        order = np.argsort(hashes, kind="stable")
        self.copy_number = np.empty_like(order)
        self.copy_number[order] = np.arange(len(order)) - hashes[order].searchsorted(
            hashes[order]
        )

        queries = queries[~is_long]
        features = features[~is_long]
        self.weights = weights[~is_long]
        self.list_starts = shard.starts[features]
        self.list_lengths = shard.lengths[features]
        self.sizes = np.bincount(queries, minlength=num_queries)
        self.starts = self.sizes.cumsum() - self.sizes
        self.scanned = np.bincount(queries, self.list_lengths, num_queries).astype(
            np.int64
        )

    def ends(self, max_copies: int) -> list[tuple]:
        """Split each long posting list by sign and sort both sides by descending absolute weight.

        Targets that are identical on all long lists count as duplicates; at most ``max_copies`` are kept.
        """
        sides = []
        for query_weights, target_weights in zip(self.ours, self.theirs):
            for sign in (1, -1):
                targets = np.flatnonzero(
                    (sign * target_weights > 0) & (self.copy_number < max_copies)
                )
                targets = targets[np.argsort(-sign * target_weights[targets])]
                sides.append(
                    (sign * query_weights, targets, -sign * target_weights[targets])
                )
        return sides

    def depths(
        self, sides: list[tuple], queries: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return how many entries of each posting list side must be read for each query.

        A target that shares only long lists with the query scores sum(q * w). To reach a score s
        it needs w >= s * q / sum(q * q) on at least one of them.
        """
        depths = np.zeros((len(sides), len(queries)), np.int64)
        sq_norms = self.mass[queries]
        for depth, (query_weights, _, negated) in zip(depths, sides):
            weights = query_weights[queries]
            active = np.flatnonzero((weights > 0) & (thresholds**2 <= sq_norms))
            depth[active] = negated.searchsorted(
                -thresholds[active] * weights[active] / sq_norms[active], "right"
            )
        return depths

    def scores(
        self, queries: np.ndarray, sides: list[tuple], depths: np.ndarray
    ) -> tuple:
        """Score the candidate pairs from the scanned lists and the first ``depths`` entries of ``sides``.

        Returns row indices into ``queries``, targets, scores and shared feature counts, sorted by row.
        """
        rows = np.arange(len(queries)) << _TARGET_BITS
        cells = spans(self.starts[queries], self.sizes[queries])
        lengths = self.list_lengths[cells]
        indices = spans(self.list_starts[cells], lengths)
        scanned = rows.repeat(self.scanned[queries]) | self.shard.members[indices]
        probed = (
            rows.repeat(depth) | targets[spans(0, depth)]
            for depth, (_, targets, _) in zip(depths, sides)
        )
        pairs = np.concatenate([scanned, *probed])
        products = np.zeros(len(pairs))
        np.multiply(
            self.shard.weights[indices],
            self.weights[cells].repeat(lengths),
            products[: len(indices)],
        )

        index_bits = len(pairs).bit_length()
        pairs <<= index_bits
        pairs |= np.arange(len(pairs))
        pairs.sort()
        order = pairs & ((1 << index_bits) - 1)
        pairs >>= index_bits
        is_first = np.ones(len(pairs), bool)
        is_first[1:] = pairs[1:] != pairs[:-1]
        groups, pairs = is_first.cumsum(), pairs[is_first]
        rows, targets = pairs >> _TARGET_BITS, pairs & _TARGET_MASK
        scores = np.bincount(groups, products[order])[1:].astype(float, copy=False)
        for query_weights, target_weights in zip(self.ours, self.theirs):
            scores += query_weights[queries][rows] * target_weights[targets]
        if (self_targets := self.own[queries]).max() >= 0:
            scores[self_targets[rows] == targets] = 0
        if not self.rule.min_shared:
            return rows, targets, scores, None
        shared = np.bincount(groups, order < len(indices))[1:]
        for query_mask, target_mask in zip(self.we_have, self.they_have):
            shared += query_mask[queries][rows] & target_mask[targets]
        return rows, targets, scores * (shared >= self.rule.min_shared), shared


def _chunk_by_cost(costs: np.ndarray, k: int) -> list[np.ndarray]:
    """Group indices with non-zero cost into bounded-cost chunks whose items differ in load by less than 2x."""
    active = np.flatnonzero(costs)
    active = active[np.argsort(costs[active], kind="stable")]
    load = costs[active] + k
    chunk_ids = load.cumsum() // _CHUNK_PRODUCTS + np.log2(load).astype(np.int64)
    return (
        np.split(active, np.flatnonzero(np.diff(chunk_ids)) + 1) if len(active) else []
    )


class _TopKAccumulator:
    """Tracks each query's running top k (unsorted) and a lower bound on its number of zero-score targets."""

    def __init__(self, block: _PackedVectors, rule: MatchRule):
        self.block = block
        self.rule = rule
        num_queries = len(block.ids)
        self.keys = np.full((num_queries, rule.k), _NO_MATCH)
        self.scores = np.zeros((num_queries, rule.k))
        self.shared = np.zeros((num_queries, rule.k), np.int32)
        self.to_beat = np.full(num_queries, rule.floor)
        self.zeros = np.zeros(num_queries, np.int64)
        self.others = np.zeros(num_queries, np.int64)
        self.target_ids = {}

    def meet(self, shard: _PackedVectors) -> None:
        self.target_ids[shard.part] = pa.concat_arrays([shard.ids])
        long_features = np.flatnonzero(shard.lengths > max_scan_length(len(shard.ids)))
        long_features = np.sort(
            long_features[
                np.argsort(-shard.lengths[long_features], kind="stable")[
                    :_LOOKUP_TABLES
                ]
            ]
        )
        scorer = _BlockShardPair(self.block, shard, long_features, self.rule)
        self._add_positive(scorer)
        if self.rule.signed:
            self._add_negative(scorer)

    def _add_positive(self, scorer: _BlockShardPair) -> None:
        """Add positive matches, reading the long lists progressively deeper until the rest can be pruned.

        Remaining duplicates can be skipped once the number read exceeds k plus the number of scanned targets.
        """
        pending = np.flatnonzero(scorer.contacts)
        k = self.rule.k
        max_copies = 2 * k
        while len(pending):
            sides = scorer.ends(max_copies)
            remaining = [pending[:0]]
            depths = scorer.depths(sides, pending, self.to_beat[pending]).clip(
                max=2 * max_copies
            )
            for chunk in _chunk_by_cost(
                scorer.scanned[pending] + depths.sum(axis=0), k
            ):
                queries = pending[chunk]
                rows, _, scores, _ = candidates = scorer.scores(
                    queries, sides, depths[:, chunk]
                )
                updated, top_k = self._merged(
                    scorer, queries, candidates, scores >= self.to_beat[queries][rows]
                )
                kth_score = -(top_k[0].max(axis=1) >> _CODE_BITS) * ROUNDING_STEP
                self.to_beat[queries[updated]] = np.maximum(
                    self.to_beat[queries[updated]], kth_score - ROUNDING_STEP
                )
                required_depth = scorer.depths(
                    sides, queries, self.to_beat[queries]
                ).max(axis=0, initial=0)
                has_enough_copies = max_copies > k + scorer.scanned[queries]
                is_done = required_depth < np.where(
                    has_enough_copies, 2 * max_copies + 1, max_copies
                )
                self._keep(
                    queries[updated[is_done[updated]]],
                    [array[is_done[updated]] for array in top_k],
                )
                remaining.append(queries[~is_done])
            pending = np.concatenate(remaining)
            max_copies = 4 * max_copies

    def _add_negative(self, scorer: _BlockShardPair) -> None:
        """Add negative matches.

        These rank after all zero scores, so only queries that overlap nearly every target can have any.
        """
        target_counts = len(scorer.shard.ids) - (scorer.own >= 0)
        zero_counts = (target_counts - scorer.contacts).clip(min=0)
        unfilled = np.flatnonzero(self.zeros + zero_counts < self.rule.k)
        unfilled = unfilled[
            (self.zeros + zero_counts)[unfilled] + (self.keys[unfilled] < 0).sum(axis=1)
            < self.rule.k
        ]
        if len(unfilled):
            full_scan = _BlockShardPair(
                self.block, scorer.shard, unfilled[:0], self.rule
            )
            for chunk in _chunk_by_cost(full_scan.scanned[unfilled], self.rule.k):
                queries = unfilled[chunk]
                rows, _, scores, _ = candidates = full_scan.scores(queries, [], [])
                overlap = np.bincount(
                    rows[np.abs(scores) >= self.rule.floor], minlength=len(queries)
                )
                zero_counts[queries] = target_counts[queries] - overlap
                updated, top_k = self._merged(
                    full_scan, queries, candidates, scores <= -self.rule.floor
                )
                self._keep(queries[updated], top_k)
        self.zeros += zero_counts
        self.others += target_counts

    def _merged(
        self,
        scorer: _BlockShardPair,
        queries: np.ndarray,
        candidates: tuple,
        eligible: np.ndarray,
    ) -> tuple:
        """Return the query rows with eligible candidates and their merged top-k keys, scores and shared counts."""
        (rows, targets, scores, shared), selected, k = (
            candidates,
            np.flatnonzero(eligible),
            self.rule.k,
        )
        quantized = np.rint(scores[selected] / ROUNDING_STEP).astype(np.int64)
        keys = (
            (-quantized << _CODE_BITS)
            | (scorer.shard.part << _TARGET_BITS)
            | targets[selected]
        )
        counts = np.bincount(rows[selected])
        updated = np.flatnonzero(counts)
        width = k + counts.max(initial=0)
        row_offsets = np.arange(len(updated)) * width
        merged = []
        indices = spans(row_offsets + k, counts[updated])
        new_values = [keys, scores[selected]] + (
            [] if shared is None else [shared[selected]]
        )
        for current, values in zip((self.keys, self.scores, self.shared), new_values):
            combined = np.full(
                (len(updated), width), 0 if merged else _NO_MATCH, current.dtype
            )
            combined[:, :k], combined.ravel()[indices] = (
                current[queries[updated]],
                values,
            )
            merged.append(combined)
        top_indices = (
            np.argpartition(merged[0], k - 1, axis=1)[:, :k] + row_offsets[:, None]
        )
        return updated, [combined.ravel()[top_indices] for combined in merged]

    def _keep(self, queries: np.ndarray, top_k: list[np.ndarray]) -> None:
        for current, values in zip((self.keys, self.scores, self.shared), top_k):
            current[queries] = values

    def ranked(self, population: int | None) -> Iterator[pa.RecordBatch]:
        target_ids = pa.concat_arrays(list(self.target_ids.values()))
        k = self.rule.k
        sizes = [*map(len, self.target_ids.values())]
        offsets = np.zeros(max(self.target_ids) + 1, np.int64)
        offsets[list(self.target_ids)] = np.cumsum(sizes) - sizes
        overlap = self.others - self.zeros
        zero_counts = (
            population - self.rule.skip_self - overlap if population else self.zeros
        )
        for start in range(0, len(self.keys), step := OUTPUT_ROWS // k + 1):
            order = np.argsort(self.keys[start : start + step], axis=1)
            keys = np.take_along_axis(self.keys[start : start + step], order, axis=1)
            rows, positions = np.nonzero(keys != _NO_MATCH)
            ranks = (
                positions
                + 1
                + np.where(keys[rows, positions] > 0, zero_counts[start + rows], 0)
            )
            rows, positions, ranks = (
                column[ranks <= k] for column in (rows, positions, ranks)
            )
            queries = start + rows
            targets = keys[rows, positions] & _CODE_MASK
            slots = order[rows, positions]
            is_unfilled = self.rule.signed & (
                (keys < 0).sum(axis=1) + zero_counts[start : start + step] < k
            )
            yield pa.record_batch(
                {
                    "id": self.block.ids.take(queries),
                    "match_id": target_ids.take(
                        offsets[targets >> _TARGET_BITS] + (targets & _TARGET_MASK)
                    ),
                    "rank": ranks.astype(np.int32),
                    "similarity": self.scores[queries, slots],
                    "shared": self.shared[queries, slots].astype(np.int64),
                    "overlap": overlap[queries]
                    * (is_unfilled[rows] & (positions == 0)),
                }
            )


def swept_matches(
    block: list[pa.Array],
    shards: Iterator[list[pa.Array]],
    rule: MatchRule,
    population: int | None,
) -> Iterator[pa.RecordBatch]:
    """Return a block's top-k matches across shards, which are numbered in id order but may arrive in any order.

    ``population`` is the total target count, including zero vectors, when the shards cover all non-zero targets.
    """
    accumulator = _TopKAccumulator(_PackedVectors(block), rule)
    for shard in shards:
        accumulator.meet(_PackedVectors(shard))
    return accumulator.ranked(population)
