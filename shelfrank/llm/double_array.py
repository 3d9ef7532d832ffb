"""Double-array trie (Aoe, 1989) for a single shard of sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfrank.llm import arrays

ROOT = 0
FREE = -1


class DoubleArray(NamedTuple):
    """A trie in which node ``s`` has a child in slot ``t = base[s] + code`` if ``check[t] == s``."""

    base: np.ndarray
    check: np.ndarray

    @classmethod
    def pack(cls, codes: np.ndarray, bounds: np.ndarray) -> "DoubleArray":
        """Build a trie from sequences of dense codes. Sequences that share a prefix must be contiguous."""
        parents, labels = _build_edges(codes, bounds)
        bases = _assign_bases_first_fit(parents, labels)
        slots = np.concatenate([[ROOT], bases[parents] + labels])
        base = np.zeros(slots.max() + 1, np.int64)
        check = np.full(slots.max() + 1, FREE)
        base[slots], check[slots[1:]] = bases, slots[parents]
        return cls(base, check)

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each node's child for the given code, or ``FREE`` if there is none."""
        slots = self.base[nodes] + codes
        in_bounds = (slots > ROOT) & (slots < len(self.check))
        return np.where(
            in_bounds & (self.check.take(slots, mode="clip") == nodes), slots, FREE
        )

    def walk(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse sequences stored in the trie, yielding the positions read and nodes reached per depth."""
        positions = bounds[:-1]
        ends = bounds[1:]
        nodes = np.full(len(bounds) - 1, ROOT)
        while (is_active := positions < ends).any():
            positions = positions[is_active]
            ends = ends[is_active]
            nodes = self.step(nodes[is_active], codes[positions])
            yield positions, nodes
            positions = positions + 1


def _build_edges(
    codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and edge label of each non-root node.

    Each sequence adds nodes from the position where it first differs from the previous sequence.
    """
    sizes = np.diff(bounds)
    positions = np.arange(len(codes))
    starts = bounds[:-1].repeat(sizes)
    prev_sizes = np.concatenate([[0], sizes[:-1]]).repeat(sizes)
    depths = positions - starts
    mismatch_counts = arrays.sizes_to_bounds(
        (depths >= prev_sizes) | (codes != codes[positions - prev_sizes])
    )
    is_new = mismatch_counts[1:] > mismatch_counts[starts]
    by_depth = np.argsort(depths, kind="stable")
    nodes = is_new.cumsum()
    nodes[by_depth] = nodes[by_depth][
        np.maximum.accumulate(positions * is_new[by_depth])
    ]
    return np.where(depths > 0, nodes[positions - 1], ROOT)[is_new], codes[is_new]


def _assign_bases_first_fit(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign base offsets by first fit in descending child count. Single-child nodes fill the gaps."""
    child_counts = np.bincount(parents, minlength=len(parents) + 1)
    sorted_labels = labels[np.lexsort((labels, parents))]
    child_bounds = arrays.sizes_to_bounds(child_counts)
    bases = np.zeros(len(child_counts), np.int64)
    occupied_mask = 1 << ROOT
    for node in np.argsort(-child_counts, kind="stable")[
        : np.count_nonzero(child_counts > 1)
    ].tolist():
        child_labels = sorted_labels[
            child_bounds[node] : child_bounds[node + 1]
        ].tolist()
        conflict_mask = child_mask = 0
        for label in child_labels:
            conflict_mask |= occupied_mask >> (label - child_labels[0])
            child_mask |= 1 << (label - child_labels[0])
        slot = (~conflict_mask & (conflict_mask + 1)).bit_length() - 1
        bases[node], occupied_mask = (
            slot - child_labels[0],
            occupied_mask | child_mask << slot,
        )
    is_single_child = child_counts[parents] == 1
    used_slots = np.concatenate([[ROOT], (bases[parents] + labels)[~is_single_child]])
    free_slots = np.flatnonzero(np.bincount(used_slots, minlength=len(bases)) == 0)
    bases[parents[is_single_child]] = (
        free_slots[: is_single_child.sum()] - labels[is_single_child]
    )
    return bases
