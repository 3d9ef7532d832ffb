"""Top-k cosine similarity search over sparse vectors using an inverted index."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfrank.search.kernels.tile import (
    ROUNDING_STEP,
    Lists,
    Matches,
    Tile,
    top_k_indices,
    top_k_threshold,
)

# A posting list is long if it exceeds both this length and this fraction of the targets. The fraction
# caps the combined lookup tables of all long lists at eight times the tile size.
_LONG_LIST = 512
_LONG_LIST_FRACTION = 1 / 8
# Products per target above which a query uses dense accumulation over all targets.
_DENSE_FRACTION = 1 / 6
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MatchRule:
    """Criteria for selecting a query's matches. Ties are broken by ascending id.

    ``k`` limits the matches per query; None keeps all that reach ``min_similarity``. Only positive
    scores match, with two exceptions. With ``signed``, zero scores count toward ``k`` but are not
    returned, and negative scores rank after them. With ``fill``, for non-negative vectors, results
    are padded with zero-score targets. A positive ``min_shared`` requires that many shared features
    and enables counting them. A search may stop early once the top ``proven_share`` of the results is
    guaranteed exact; the remaining ranks then hold the best candidates seen so far.
    """

    k: int | None
    min_similarity: float = 0.0
    signed: bool = False
    fill: bool = False
    min_shared: int = 0
    skip_self: bool = False
    proven_share: float = 1.0

    def __post_init__(self):
        if self.k is not None and self.k < 1:
            raise ValueError(f"The number of matches must be at least 1, not {self.k}")
        if not 0 < self.proven_share <= 1:
            raise ValueError(
                f"The recall must be above 0 and at most 1, not {self.proven_share}"
            )

    @property
    def proven(self) -> int | None:
        return self.k and math.ceil(round(self.k * self.proven_share, 9))

    @property
    def floor(self) -> float:
        """The lowest score that, rounded to 9 decimals, is positive and at least ``min_similarity``."""
        return (
            max(1, round(self.min_similarity / ROUNDING_STEP)) - 0.5
        ) * ROUNDING_STEP

    @property
    def head(self) -> int:
        """The number of entries to read from a long posting list before a pruning bound is known."""
        return 4 * (self.k or 0)


class _Candidates(NamedTuple):
    """Scored candidate targets. Scores below ``to_beat`` cannot be in the top k."""

    targets: np.ndarray
    scores: np.ndarray
    shared: np.ndarray | None
    to_beat: float

    def best(self, query: int, eligible: np.ndarray, k: int | None) -> Matches:
        top_indices = top_k_indices(eligible.nonzero()[0], self.targets, self.scores, k)
        shared_counts = None if self.shared is None else self.shared[top_indices]
        return Matches(
            query, self.targets[top_indices], self.scores[top_indices], shared_counts
        )


class _LongPostingList:
    """A posting list that avoids full scans through lookups by target and weight-ordered reads per sign."""

    def __init__(self, targets: np.ndarray, weights: np.ndarray, target_count: int):
        self.weight_of = np.zeros(target_count)
        self.has = np.zeros(target_count, bool)
        self.weight_of[targets], self.has[targets] = weights, True
        self._ends = {}
        for sign in (1, -1):
            indices = np.flatnonzero(weights * sign > 0)
            indices = indices[np.argsort(-np.abs(weights[indices]), kind="stable")]
            self._ends[sign] = targets[indices], -np.abs(weights[indices])

    def read(
        self, query_weight: float, min_count: int, min_weight: float
    ) -> np.ndarray:
        """Return targets whose weight has the query's sign, by descending absolute weight.

        Includes the first ``min_count`` and all with an absolute weight of at least ``min_weight``.
        """
        targets, negated_weights = self._ends[1 if query_weight > 0 else -1]
        return targets[
            : max(min_count, negated_weights.searchsorted(-min_weight, "right"))
        ]


def max_scan_length(target_count: int) -> float:
    """Return the length above which a posting list uses lookups instead of a full scan."""
    return max(_LONG_LIST, target_count * _LONG_LIST_FRACTION)


def fingerprints(postings: Lists, target_count: int) -> np.ndarray:
    """Hash each target's entries in the given posting lists."""
    hashes = postings.owners.astype(np.uint64)
    for addend in (
        1,
        np.rint(postings.weights * 1e12).astype(np.int64).view(np.uint64),
        0,
    ):
        hashes += addend
        hashes *= _HASH_FACTOR
        hashes ^= hashes >> 32
    target_hashes = np.zeros(target_count, np.uint64)
    np.add.at(target_hashes, postings.members, hashes)
    return target_hashes


def deduplicate_targets(
    postings: Lists, target_count: int, max_copies: int
) -> np.ndarray:
    """Return a mask keeping the first ``max_copies`` targets per distinct vector, as they win all ties."""
    hashes = fingerprints(postings, target_count)
    order = np.argsort(hashes, kind="stable")
    keep_mask = np.ones(target_count, bool)
    keep_mask[order[max_copies:]] = (
        hashes[order[max_copies:]] != hashes[order[:-max_copies]]
    )
    return keep_mask


def _deduplicate_postings(postings: Lists, target_count: int, max_copies: int) -> Lists:
    keep_mask = deduplicate_targets(postings, target_count, max_copies)[
        postings.members
    ]
    return postings if keep_mask.all() else postings.only(keep_mask)


class _Scorer:
    """Retrieves and scores candidates one query at a time."""

    def __init__(self, tile: Tile, rule: MatchRule):
        self.tile = tile
        self.rule = rule
        self.postings = tile.postings
        if rule.k and tile.postings.lengths.max(initial=0) > _LONG_LIST:
            max_copies = rule.k + tile.barred.lengths.max(initial=0)
            self.postings = _deduplicate_postings(
                tile.postings, tile.target_count, max_copies
            )
        self.is_long = self.postings.lengths > max_scan_length(tile.target_count)
        self.long_lists = {
            feature: _LongPostingList(*self.postings.of(feature), tile.target_count)
            for feature in np.flatnonzero(self.is_long)
        }

    def everything(
        self, features: np.ndarray, weights: np.ndarray, barred: np.ndarray
    ) -> _Candidates:
        """Score every target that shares a feature with the query."""
        targets, target_weights, query_weights = self.tile.postings.chain(
            features, weights
        )
        return self._add_up(targets, target_weights * query_weights, [], barred)

    def contenders(
        self,
        features: np.ndarray,
        weights: np.ndarray,
        barred: np.ndarray,
        floor: float,
    ) -> _Candidates:
        """Score a superset of the targets that can reach the top k with a score of at least ``floor``."""
        lookups = []
        if self.long_lists and (is_long := self.is_long[features]).any():
            long_lists = map(self.long_lists.get, features[is_long].tolist())
            lookups = list(zip(long_lists, weights[is_long].tolist()))
            features = features[~is_long]
            weights = weights[~is_long]
        scanned_targets, products, query_weights = self.postings.chain(
            features, weights
        )
        products *= query_weights
        if (
            len(scanned_targets) > self.tile.target_count * _DENSE_FRACTION
            and not self.rule.min_shared
        ):
            return self._add_up_densely(scanned_targets, products, lookups, barred)
        norm_sq = sum(weight * weight for _, weight in lookups)
        if norm_sq < floor**2 or len(lookups) < self.rule.min_shared:
            return self._add_up(scanned_targets, products, lookups, barred)

        # A target that shares only long lists with the query scores sum(q * w). To reach a score s
        # it needs w >= s * q / sum(q * q) on at least one of them, so lower weights can be pruned.
        def get_candidates(score: float) -> list[np.ndarray]:
            prefixes = (
                postings.read(w, self.rule.head, score * abs(w) / norm_sq)
                for postings, w in lookups
                if w
            )
            return [scanned_targets, *prefixes]

        scored = self._add_up(
            np.concatenate(get_candidates(np.inf)), products, lookups, barred
        )
        is_exact = self.rule.proven_share == 1
        threshold = max(
            floor,
            (
                scored.to_beat
                if is_exact
                else top_k_threshold(scored.scores, self.rule.proven)
            ),
        )
        if threshold**2 <= norm_sq:
            expanded = get_candidates(threshold)
            if sum(map(len, expanded)) > len(scored.targets):
                return self._add_up(np.concatenate(expanded), products, lookups, barred)
        return scored

    def _add_up_densely(
        self,
        targets: np.ndarray,
        products: np.ndarray,
        lookups: list,
        barred: np.ndarray,
    ) -> _Candidates:
        """Score all targets in a dense array, which is faster when the query overlaps many of them."""
        scores = np.bincount(targets, products, self.tile.target_count)
        for long_list, weight in lookups:
            scores += weight * long_list.weight_of
        scores[barred] = 0
        return _Candidates(
            self.tile.everyone, scores, None, top_k_threshold(scores, self.rule.k)
        )

    def _add_up(
        self,
        targets: np.ndarray,
        products: np.ndarray,
        lookups: list,
        barred: np.ndarray,
    ) -> _Candidates:
        """Accumulate each target's score in one slot. Duplicate slots and excluded targets score 0."""
        count = len(targets)
        slots = self.tile.slots(targets, barred)
        scanned_slots = slots[: len(products)]
        scores = np.bincount(scanned_slots, products, count + 1)[:count].astype(
            float, copy=False
        )
        shared_counts = (
            np.bincount(scanned_slots, None, count + 1)[:count]
            if self.rule.min_shared
            else None
        )
        for long_list, weight in lookups:
            scores += weight * long_list.weight_of[targets]
            if shared_counts is not None:
                shared_counts += long_list.has[targets]
        if lookups:
            scores *= slots == np.arange(count)
        if shared_counts is not None:
            scores *= shared_counts >= self.rule.min_shared
        return _Candidates(
            targets, scores, shared_counts, top_k_threshold(scores, self.rule.k)
        )


def cosine_matches(
    tile: Tile,
    rule: MatchRule,
    whole_targets: bool = True,
    population: int | None = None,
) -> Iterator[Matches]:
    """Yield the cosine matches for each query. The tile must contain complete query vectors.

    Partial target vectors must come from already normalized vectors. ``population`` is the total target
    count, including zero vectors, when the tile contains all nonzero targets. A query's base is a score
    that ``rule.k`` targets are already known to reach.
    """
    tile.queries.scale_to_unit(tile.queries.owners)
    if whole_targets:
        tile.postings.scale_to_unit(tile.postings.members)
    if rule.skip_self:
        tile.bar_own_ids()
    scorer = _Scorer(tile, rule)
    for query, floor in enumerate(
        np.maximum(tile.query_bases() - ROUNDING_STEP, rule.floor).tolist()
    ):
        (features, weights), (excluded, _) = tile.queries.of(query), tile.barred.of(
            query
        )
        candidates = scorer.contenders(features, weights, excluded, floor)
        top = candidates.best(
            query, candidates.scores >= max(floor, candidates.to_beat), rule.k
        )
        missing_count = (rule.k or 0) - len(top.targets)
        if missing_count > 0 and rule.fill:
            first_targets = tile.everyone[: rule.k + len(excluded)]
            padding = np.setdiff1d(
                first_targets, np.concatenate([top.targets, excluded])
            )[:missing_count]
            top = Matches(
                query,
                np.concatenate([top.targets, padding]),
                np.pad(top.scores, (0, len(padding))),
            )
        elif missing_count > 0 and rule.signed:
            eligible_count = (
                population - rule.skip_self
                if population
                else tile.target_count - len(excluded)
            )
            if eligible_count - tile.postings.lengths[features].sum() < missing_count:
                candidates = scorer.everything(features, weights, excluded)
                is_nonzero = np.abs(candidates.scores) >= rule.floor
                zero_count = eligible_count - is_nonzero.sum()
                top = candidates.best(
                    query, is_nonzero, rule.k - min(zero_count, missing_count)
                )
                top = top._replace(
                    overlap=eligible_count - zero_count, zeros=zero_count
                )
        yield top


def anchored_matches(tile: Tile, rule: MatchRule) -> Iterator[Matches]:
    """Yield each query's top matches among targets that share an anchor (a zero-weight feature) with it."""
    tile.queries.scale_to_unit(tile.queries.owners)
    tile.postings.scale_to_unit(tile.postings.members)
    if rule.skip_self:
        tile.bar_own_ids()
    for query in range(tile.query_count):
        targets, target_weights, query_weights = tile.postings.chain(
            *tile.queries.of(query)
        )
        candidates = np.setdiff1d(targets[query_weights == 0], tile.barred.of(query)[0])
        scores = np.bincount(targets, target_weights * query_weights)[candidates]
        eligible = scores >= max(rule.floor, top_k_threshold(scores, rule.k))
        yield _Candidates(candidates, scores, None, 0).best(query, eligible, rule.k)
