"""Group the passages of a text by MinHash signature using Cartesian trees.

Based on Peng, Wang and Deng, "Near-duplicate sequence search at scale" (2023). Tokens are word shingles.
In the Cartesian tree of their hashes, a node with the range [left, right] represents all subsequences
in that range that contain the node: its hash is their MinHash. There are about two such *compact windows*
per passage length, instead of one window per word. Intersecting the compact windows of a band of hash
functions yields *intervals* of passages that share a signature.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfrank.llm import arrays
from shelfrank.llm.frames import ROW_KEY

# ``start`` and ``end`` give the byte range of an interval's passages; its first MinHash is at ``anchor``.
INTERVAL_SCHEMA = "signature long, row_id long, version int, start int, end int, anchor int, occurrences int"


class SignatureSettings(NamedTuple):
    """LSH parameters. Passages are candidates if all ``rows`` MinHashes match in any of the ``bands``."""

    token_words: int
    bands: int
    rows: int


def compact_windows(
    hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``left, node, right`` for the Cartesian tree nodes that span at least ``width`` positions.

    Among equal 32-bit hashes, the leftmost is closest to the root. A node qualifies if it is the minimum of
    some window of ``width``. Its ancestors span wider ranges, so the tree is built from these nodes only.
    """
    keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    minima = arrays.window_minima(keys, width)
    keys = np.concatenate([minima[:1], minima[1:][minima[1:] != minima[:-1]]])
    nodes = (keys & 0xFFFFFFFF).view(np.int64)
    left = np.append(nodes, -1)[_previous_smaller_indices(keys)] + 1
    right = (
        np.append(nodes[::-1], len(hashes))[_previous_smaller_indices(keys[::-1])][::-1]
        - 1
    )
    return left, nodes, right


def _previous_smaller_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's nearest preceding smaller key, or -1, using binary lifting."""
    sparse_table = [np.append(np.uint64(0), keys + 1)]
    for level in range(len(keys).bit_length()):
        previous, step = sparse_table[-1], 1 << level
        sparse_table.append(
            np.concatenate(
                [previous[:step], np.minimum(previous[step:], previous[:-step])]
            )
        )
    indices = np.arange(len(keys))
    for level in reversed(range(len(sparse_table))):
        indices -= (sparse_table[level].take(indices) > sparse_table[0][1:]) << level
    return indices - 1


def signature_intervals(
    texts: pa.RecordBatch, min_words: int, plan: SignatureSettings
) -> list:
    """Compute the ``INTERVAL_SCHEMA`` columns for a batch with row keys and a ``data`` column.

    Repetitive text is collapsed before the shuffle. Passages that appear verbatim earlier in the same text
    are emitted as runs with ``occurrences`` = 0. Adjacent intervals with the same signature are merged into
    one with ``occurrences`` = 2.
    """
    words = arrays.tokenize_on_whitespace(texts["data"])
    tokens = arrays.window_hashes(words.hashes, plan.token_words)
    hashes32 = (tokens >> 32).astype(np.uint32)
    width = min_words - plan.token_words + 1
    is_valid = arrays.valid_window_mask(words.bounds, min_words)
    is_repeat = _flag_self_repeats(words, np.flatnonzero(is_valid), min_words)
    starts, ends = arrays.find_true_runs(is_repeat, words.bounds)
    intervals = [(tokens[starts], starts, ends, starts, np.zeros_like(starts))]

    is_first_occurrence = np.append(is_valid & ~is_repeat, False)
    text_boundaries = np.diff(is_first_occurrence, prepend=False)
    text_boundaries[words.bounds] = True
    multipliers = np.random.default_rng(plan).integers(
        1 << 32, size=(plan.bands, plan.rows), dtype=np.uint32
    )
    for band, band_multipliers in enumerate(multipliers | 1):
        trees, boundaries = [], text_boundaries.copy()
        for multiplier in band_multipliers:
            left, nodes, _ = compact_windows(hashes32 * multiplier, width)
            trees.append((np.maximum(left, nodes - width + 1), nodes))
            boundaries[trees[-1][0]] = True
        boundaries = np.flatnonzero(boundaries)
        interval_idx = np.flatnonzero(is_first_occurrence[boundaries])
        starts, ends = boundaries[interval_idx], boundaries[interval_idx + 1]
        min_nodes = [
            nodes[arrays.owners(window_starts, starts)]
            for window_starts, nodes in trees
        ]
        signature = np.full(len(starts), band, np.uint64)
        for nodes in min_nodes:
            signature = arrays.mix64(signature + tokens[nodes])
        run_starts = np.flatnonzero(
            text_boundaries[starts] | (signature != np.roll(signature, 1))
        )
        counts = np.diff(run_starts, append=len(starts))
        intervals.append(
            (
                signature[run_starts],
                starts[run_starts],
                ends[run_starts + counts - 1],
                min_nodes[0][run_starts],
                counts.clip(max=2),
            )
        )

    signature, starts, ends, anchors, occurrences = map(np.concatenate, zip(*intervals))
    row_idx = arrays.owners(words.bounds, starts)
    shift = -words.byte_bounds[row_idx]
    byte_offsets = (
        words.starts[starts],
        words.ends[ends + min_words - 2],
        words.starts[anchors],
    )
    keys = texts.select(ROW_KEY).take(row_idx).columns
    return [
        signature.view(np.int64),
        *keys,
        *(offset + shift for offset in byte_offsets),
        occurrences,
    ]


def _flag_self_repeats(
    words: arrays.TokenizedTexts, starts: np.ndarray, min_words: int
) -> np.ndarray:
    """Flag the positions in ``starts`` whose passage also occurs earlier in the same text."""
    text_ids = np.repeat(
        np.arange(len(words.bounds) - 1, dtype=np.uint64), np.diff(words.bounds)
    )
    hashes = arrays.window_hashes(words.hashes + text_ids, min_words)[starts]
    sorted_hashes = np.sort(hashes)
    duplicate_buckets = np.zeros(1 << 18, bool)
    duplicate_buckets[
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]] >> 46
    ] = True
    candidates = np.flatnonzero(duplicate_buckets[hashes >> 46])
    is_repeat = np.zeros(len(words.hashes), bool)
    is_repeat[
        starts[
            np.delete(candidates, np.unique(hashes[candidates], return_index=True)[1])
        ]
    ] = True
    return is_repeat
