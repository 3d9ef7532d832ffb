"""Top-n search that scores targets by a weighted mean over the posting lists of each query's features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfrank.search.kernels.tile import (
    ROUNDING_STEP,
    Matches,
    Tile,
    top_k_indices,
    top_k_threshold,
)

# Minimum length at which a query's longest posting list uses lookups instead of a full scan.
_LONG_LIST = 2048


@dataclass(frozen=True)
class VoteRule:
    """Scoring configuration for a query's top ``n`` targets.

    A target with no votes scores the sum of the query and target baselines. With votes, it scores
    sum(q * w) divided by sum(|q|) if ``weighted_by_query``, or by sum(|w|) otherwise. That mean is
    added to the baselines if ``relative``, then clipped to ``limits``. Ties go to the smaller id.
    """

    n: int
    weighted_by_query: bool
    relative: bool
    limits: tuple[float, float]


class _LongPostingList:
    """A long posting list, split by weight sign and presorted for candidate pruning.

    A target found only in this list is offset from its baseline by the query weight times the sign
    of its own weight. Each side therefore ranks the same for all queries, except for ties from clipping.
    """

    def __init__(
        self, tile: Tile, feature: int, bases: np.ndarray, by_base: np.ndarray
    ):
        self.feature, (self.targets, self.weights) = feature, tile.postings.of(feature)
        self.outsiders = by_base[~np.isin(by_base, self.targets)]
        self._bases = bases[self.targets]
        sides = {sign: np.flatnonzero(sign * self.weights > 0) for sign in (1, -1)}
        self._sides = [
            (sign, by_id, top_k_indices(by_id, self.targets, self._bases, None))
            for sign, by_id in sides.items()
        ]

    def relevant(
        self, base: float, weight: float, known: np.ndarray, rule: VoteRule
    ) -> np.ndarray:
        """Return the list indices of the ``known`` targets and of any others that could rank in the top n."""
        indices = self.targets.searchsorted(known).clip(max=len(self.targets) - 1)
        candidates = [np.unique(indices[self.targets[indices] == known])]
        num_required = rule.n + len(candidates[0])
        for sign, by_id, by_base in self._sides:
            head, depth = by_base[:num_required], num_required
            min_score = self._bases[head].min(initial=np.inf) + base + sign * weight
            tie_threshold = rule.limits[1] - ROUNDING_STEP / 2 - base - sign * weight
            while min_score >= rule.limits[1] - ROUNDING_STEP and depth < len(by_id):
                if (
                    np.count_nonzero(self._bases[by_id[:depth]] >= tie_threshold)
                    >= num_required
                ):
                    break
                depth *= 2
            candidates += [head, by_id[:depth]]
        return np.unique(np.concatenate(candidates))


def vote_matches(tile: Tile, rule: VoteRule) -> Iterator[Matches]:
    """Yield each query's top n targets in the tile, including targets with no votes."""
    target_bases = tile.target_bases
    by_base = top_k_indices(tile.everyone, tile.everyone, target_bases, None)
    # Track the last query that voted on or excluded each target, to avoid a reset between queries.
    last_seen_by = np.full(tile.target_count, -1)
    longest = np.full(tile.query_count, -1)
    lengths = tile.postings.lengths[tile.queries.members]
    if rule.relative and not rule.weighted_by_query:
        by_length = lengths.argsort()[np.count_nonzero(lengths < _LONG_LIST) :]
        longest[tile.queries.owners[by_length]] = tile.queries.members[by_length]

    query_bases = tile.query_bases().tolist()
    long_list = None
    for query in longest.argsort().tolist():
        (features, weights), (excluded, _) = tile.queries.of(query), tile.barred.of(
            query
        )
        base = query_bases[query]
        fallback_targets = by_base
        if longest[query] < 0:
            targets, target_weights, query_weights = tile.postings.chain(
                features, weights
            )
        else:
            if long_list is None or long_list.feature != longest[query]:
                long_list = _LongPostingList(
                    tile, longest[query], target_bases, by_base
                )
            scan_mask = features != long_list.feature
            fallback_targets = long_list.outsiders
            scanned = tile.postings.chain(features[scan_mask], weights[scan_mask])
            weight = weights[~scan_mask][0]
            probed = long_list.relevant(
                base, weight, np.concatenate([scanned[0], excluded]), rule
            )
            looked_up = (
                long_list.targets[probed],
                long_list.weights[probed],
                np.full(len(probed), weight),
            )
            targets, target_weights, query_weights = map(
                np.concatenate, zip(scanned, looked_up)
            )
        slots = tile.slots(targets, excluded)
        weight_sums = np.bincount(
            slots, np.abs(query_weights if rule.weighted_by_query else target_weights)
        )
        (indices,) = (weight_sums[: len(targets)] > 0).nonzero()
        voted = targets[indices]
        estimates = (
            np.bincount(slots, target_weights * query_weights)[indices]
            / weight_sums[indices]
        )
        if rule.relative:
            estimates += base + target_bases[voted]

        last_seen_by[voted] = last_seen_by[excluded] = query
        head = fallback_targets[: rule.n + len(voted) + len(excluded)]
        unvoted = head[last_seen_by[head] != query][: rule.n]

        targets = np.concatenate([voted, unvoted])
        scores = np.concatenate(
            [estimates.clip(*rule.limits), base + target_bases[unvoted]]
        )
        (candidates,) = (scores >= top_k_threshold(scores, rule.n)).nonzero()
        top_indices = top_k_indices(candidates, targets, scores, rule.n)
        yield Matches(query, targets[top_indices], scores[top_indices])
