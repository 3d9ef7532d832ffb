"""Top-k cosine search for a block of term vectors, updated incrementally over a stream of target shards."""

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.search.kernels.cosine import MatchRule, deduplicate_targets
from shelfrank.search.kernels.packing import pack, spans
from shelfrank.search.kernels.tile import (
    OUTPUT_ROWS,
    ROUNDING_STEP,
    Lists,
    top_k_indices,
    codes,
    top_k_threshold,
)

# Sentinel score for an empty slot or an excluded target. Safe because weights are never negative.
_NO_MATCH = -1.0

# Approximate cost of computing a product from a target's vector, relative to using a posting list.
_LOOKUP_COST = 2


def pack_terms(table: pa.Table, anchor_depth: float | None = None) -> pa.Array:
    """L2-normalize and serialize complete vectors, along with any exclusions.

    Accepts one row per cell or rows of ``entries``, summing the weights of repeated terms.
    With ``anchor_depth``, a cell is an anchor if higher-weighted cells make up at most that
    fraction of the squared norm.
    """
    ids = pc.unique(table["id"]).drop_null().sort()
    owners = codes(table["id"], ids)
    if "entries" in table.column_names:
        owners = owners.repeat(
            pc.list_value_length(table["entries"]).fill_null(0).to_numpy()
        )
        raw_features, weights = pc.list_flatten(table["entries"]).flatten()
    else:
        raw_features = table["feature"]
        weights = table["weight"]
    features = pc.unique(raw_features).drop_null().sort()
    vectors = Lists(
        owners, codes(raw_features, features), weights.to_numpy(), len(ids), add=True
    )
    anchors = (
        np.zeros(0, np.int8)
        if anchor_depth is None
        else _select_anchors(vectors, anchor_depth)
    )
    vectors.scale_to_unit(vectors.owners)
    terms = vectors.members.astype(np.min_scalar_type(len(features)))
    exclusions = []
    if "barred_id" in table.column_names:
        excluded_pairs = table.select(["id", "barred_id"]).drop_null()
        exclusions = [codes(excluded_pairs["id"], ids), excluded_pairs["barred_id"]]
    return pack(
        ids, features, vectors.lengths, terms, vectors.weights, anchors, *exclusions
    )


def _select_anchors(vectors: Lists, anchor_depth: float) -> np.ndarray:
    owners = vectors.owners
    order = np.lexsort((-np.floor(vectors.weights / ROUNDING_STEP + 0.5), owners))
    squares = vectors.weights[order] ** 2
    fractions = squares / np.bincount(owners, squares)[owners]
    prefix_sums = fractions.cumsum() - fractions
    anchors = np.zeros(len(order), np.int8)
    anchors[order] = prefix_sums - prefix_sums[vectors.starts[owners]] <= anchor_depth
    return anchors


class _PackedVectors:
    """Deserialized output of ``pack_terms``."""

    def __init__(self, arrays: list[pa.Array]):
        (self.ids, self.features), self._bars = arrays[:2], arrays[6:]
        self.lengths, self.terms, self.weights, anchors = (
            array.to_numpy() for array in arrays[2:6]
        )
        self.is_anchor, self.bounds = anchors.view(bool), np.concatenate(
            [[0], self.lengths.cumsum()]
        )

    def barred(self, target_ids: pa.Array, named: bool, own: bool) -> Lists:
        """Return each vector's excluded targets: explicit exclusions if ``named``, self-matches if ``own``."""
        pairs = [np.zeros((2, 0), np.int64)]
        if named and self._bars:
            pairs.append([self._bars[0].to_numpy(), codes(self._bars[1], target_ids)])
        if own:
            pairs.append([np.arange(len(self.ids)), codes(self.ids, target_ids)])
        owners, targets = np.hstack(pairs)
        return Lists(owners, targets, np.zeros(len(owners)), len(self.ids))


class _Postings:
    """Inverted index of selected shard cells by block term. Lists are stored as bytes for fast concatenation."""

    def __init__(self, terms: np.ndarray, count: int, *columns: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.lengths = np.bincount(terms, minlength=count)
        ends = self.lengths.cumsum().tolist()
        self._lists = [
            (
                np.array(
                    [
                        values[start:end].tobytes()
                        for start, end in zip([0, *ends], ends)
                    ],
                    object,
                ),
                values.dtype,
            )
            for values in (column[order] for column in columns)
        ]

    def chain(self, terms: np.ndarray) -> list[np.ndarray]:
        return [
            np.frombuffer(b"".join(buffers.take(terms).tolist()), dtype)
            for buffers, dtype in self._lists
        ]


class _BlockShardPair:
    """Scores a block against a shard using the block's term codes, plus one code for out-of-vocabulary terms."""

    def __init__(
        self,
        block: _PackedVectors,
        shard: _PackedVectors,
        rule: MatchRule,
        barred: Lists,
    ):
        self.block = block
        self.shard = shard
        self.rule = rule
        self.barred = barred
        self.everyone = np.arange(len(shard.ids))
        num_terms = len(block.features) + 1
        targets = self.everyone.repeat(shard.lengths)
        cells = SimpleNamespace(
            owners=shard.terms, members=targets, weights=shard.weights
        )
        mask = deduplicate_targets(
            cells, len(shard.ids), rule.k + barred.lengths.max(initial=0)
        )[targets]
        block_codes = codes(shard.features, block.features) % num_terms
        self.terms = block_codes.astype(np.min_scalar_type(num_terms))[shard.terms]
        self.postings = _Postings(
            self.terms[mask], num_terms, targets[mask], shard.weights[mask]
        )
        self._sums = np.zeros(len(shard.ids))
        self.anchors = None
        if len(block.is_anchor):
            mask &= shard.is_anchor
            self.anchors = _Postings(self.terms[mask], num_terms, targets[mask])
            self._slots = np.zeros_like(self.everyone)
            self._query = np.zeros(num_terms)

    def best(self, start: int, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return unsorted top-k targets and scores for the queries from ``start``, given a threshold per query."""
        k = self.rule.k
        min_score = self.rule.floor
        bounds = self.block.bounds[start:]
        targets = np.zeros((len(thresholds), k), np.int64)
        scores = np.full((len(thresholds), k), _NO_MATCH)
        score_fn = self._all_scores if self.anchors is None else self._anchored_scores
        for row, threshold in enumerate(thresholds.tolist()):
            excluded, _ = self.barred.of(start + row)
            candidates, sums = score_fn(slice(bounds[row], bounds[row + 1]), excluded)
            hits = (
                sums
                >= (
                    threshold
                    if threshold > min_score
                    else max(threshold, top_k_threshold(sums, k))
                )
            ).nonzero()[0]
            if len(hits) > k:
                hit_scores = sums[hits]
                hits = top_k_indices(
                    hits[hit_scores >= top_k_threshold(hit_scores, k)],
                    candidates,
                    sums,
                    k,
                )
            elif self.rule.fill and threshold == min_score:
                head = sums[: k + len(excluded)]
                hits = np.concatenate(
                    [hits, np.flatnonzero((head >= 0) & (head < threshold))]
                )[:k]
            if len(hits):
                targets[row, : len(hits)], scores[row, : len(hits)] = (
                    candidates[hits],
                    sums[hits],
                )
        return targets, scores

    def _all_scores(
        self, query: slice, barred: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        terms = self.block.terms[query]
        targets, target_weights = self.postings.chain(terms)
        products = self.block.weights[query].repeat(self.postings.lengths.take(terms))
        products *= target_weights
        self._sums.fill(0)
        np.add.at(self._sums, targets, products)
        self._sums[barred] = _NO_MATCH
        return self.everyone, self._sums

    def _anchored_scores(
        self, query: slice, barred: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the targets that share an anchor with the query, and their scores over all terms."""
        terms = self.block.terms[query]
        (candidates,) = self.anchors.chain(terms[self.block.is_anchor[query]])
        self._slots[candidates] = indices = np.arange(len(candidates))
        self._slots[barred] = -1
        candidates = candidates[self._slots[candidates] == indices]
        lengths = self.shard.lengths[candidates]
        if lengths.sum() * _LOOKUP_COST >= self.postings.lengths.take(terms).sum():
            return candidates, self._all_scores(query, barred)[1][candidates]
        cells = spans(self.shard.bounds[candidates], lengths)
        self._query[terms] = self.block.weights[query]
        products = self._query.take(self.terms[cells]) * self.shard.weights[cells]
        self._query[terms] = 0
        return candidates, np.add.reduceat(products, lengths.cumsum() - lengths)


class _TopKAccumulator:
    """Tracks each query's running top k in rank order. Targets are stored as indices into the sorted ``ids``."""

    def __init__(self, block: _PackedVectors, rule: MatchRule, shown: int | None):
        self.block = block
        self.rule = rule
        self.shown = shown
        self.ids = None
        shape = (len(block.ids), rule.k)
        step = OUTPUT_ROWS // rule.k + 1
        self.targets = np.zeros(shape, np.int64)
        self.scores = np.full(shape, _NO_MATCH)
        self.chunks = [
            slice(start, start + step) for start in range(0, len(block.ids), step)
        ]

    def meet(self, shard: _PackedVectors) -> None:
        excluded = self.block.barred(
            shard.ids, named=self.shown is None, own=self.rule.skip_self
        )
        scorer = _BlockShardPair(self.block, shard, self.rule, excluded)
        indices = self._admit(shard.ids)
        for rows in self.chunks:
            targets, scores = scorer.best(
                rows.start,
                (self.scores[rows, -1] - ROUNDING_STEP).clip(self.rule.floor),
            )
            targets = np.hstack([self.targets[rows], indices[targets]])
            scores = np.hstack([self.scores[rows], scores])
            keys = (-np.rint(scores / ROUNDING_STEP).astype(np.int64) << 32) | targets
            top_indices = np.argsort(keys, axis=1, kind="stable")[:, : self.rule.k]
            self.targets[rows] = np.take_along_axis(targets, top_indices, axis=1)
            self.scores[rows] = np.take_along_axis(scores, top_indices, axis=1)

    def _admit(self, shard_ids: pa.Array) -> np.ndarray:
        """Merge a shard's ids into the sorted ids still referenced by a top-k list, and return their indices."""
        previous_ids = shard_ids[:0] if self.ids is None else self.ids
        is_filled = self.scores >= 0
        is_referenced = (
            np.bincount(self.targets[is_filled], minlength=len(previous_ids)) > 0
        )
        combined = pa.concat_arrays([previous_ids.filter(is_referenced), shard_ids])
        order = pc.sort_indices(combined).to_numpy()
        indices = np.empty(len(combined), np.int64)
        self.ids, indices[order] = combined.take(order), np.arange(len(combined))
        self.targets[is_filled] = indices[is_referenced.cumsum() - 1][
            self.targets[is_filled]
        ]
        return indices[len(combined) - len(shard_ids) :]

    def ranked(self) -> Iterator[pa.RecordBatch]:
        excluded = self.block.barred(self.ids, named=self.shown is not None, own=False)
        excluded_keys = (excluded.owners << 32) | excluded.members
        queries = np.arange(len(self.scores))
        for rows in self.chunks:
            targets = self.targets[rows]
            scores = self.scores[rows]
            is_eligible = (scores >= 0) & ~np.isin(
                (queries[rows, None] << 32) | targets, excluded_keys
            )
            ranks = is_eligible.cumsum(axis=1, dtype=np.int32)
            selected = np.nonzero(is_eligible & (ranks <= (self.shown or self.rule.k)))
            yield pa.record_batch(
                {
                    "id": self.block.ids.take(queries[rows][selected[0]]),
                    "match_id": self.ids.take(targets[selected]),
                    "rank": ranks[selected],
                    "similarity": scores[selected],
                    "place": selected[1].astype(np.int32) + 1,
                }
            )


def term_matches(
    block: list[pa.Array],
    shards: Iterator[list[pa.Array]],
    rule: MatchRule,
    shown: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """Return a block's top-k matches across shards, which may arrive in any order.

    With ``shown``, exclusions are applied after top-k selection: excluded targets still count
    towards ``place``, and the first ``shown`` remaining targets are ranked.
    """
    accumulator = _TopKAccumulator(_PackedVectors(block), rule, shown)
    for shard in shards:
        accumulator.meet(_PackedVectors(shard))
    return accumulator.ranked()
