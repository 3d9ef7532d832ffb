"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array for a single shard.

Based on Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009),
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009). A text is an array
of non-negative symbols terminated by a unique 0 sentinel.
"""

import numpy as np

from shelfrank.llm.arrays import sizes_to_bounds, concat_ranges

_COMPARE_BATCH_SIZE = 1 << 20

# Below this many slots, a plain loop is faster than vectorized operations.
_SHORT_BLOCK_SIZE = 96


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    partially_sorted = _induced_sort(
        text, is_s_type, lms_positions[_stable_argsort(text[lms_positions])]
    )
    order = (np.cumsum(is_lms) - 1)[partially_sorted[is_lms[partially_sorted]]]
    names = _name_lms_substrings(text, lms_positions, order)
    if names.max() + 1 < len(names):
        order = build_suffix_array(names)
    return _induced_sort(text, is_s_type, lms_positions[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. The type of a run of equal symbols depends on the symbol after it."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], True)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings in ``order``; equal substrings share a rank."""
    starts = lms_positions[order]
    sizes = (np.diff(lms_positions, append=len(text) - 1) + 1)[order]
    differs = sizes[1:] != sizes[:-1]
    same_size = np.flatnonzero(~differs)
    indices = concat_ranges(starts[same_size], sizes[same_size])
    mismatches = (
        text[indices]
        != text[
            indices
            + np.repeat(starts[same_size + 1] - starts[same_size], sizes[same_size])
        ]
    )
    differs[same_size] = (
        np.diff(sizes_to_bounds(mismatches)[sizes_to_bounds(sizes[same_size])]) > 0
    )
    ranks = sizes_to_bounds(differs)
    names = np.empty(len(order), np.int16 if ranks[-1] < 1 << 15 else np.int32)
    names[order] = ranks
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes from the sorted LMS suffixes, then the S-type suffixes from the L-type."""
    max_symbol = int(text.max())
    n_l_type, n_s_type = (
        np.bincount(2 * text.astype(np.intp) + is_s_type, None, 2 * max_symbol + 2)
        .reshape(-1, 2)
        .T
    )
    n_lms = np.bincount(text[lms_positions], minlength=max_symbol + 1)
    forward_slots = _scan(text, ~is_s_type, n_l_type, lms_positions, n_lms)
    # The sentinel suffix has no successor to induce it, so seed it along with the L-type suffixes.
    induce_mask = np.append(is_s_type[:-1], False)
    n_l_type[0], n_s_type[0], n_lms[0] = 1, 0, 0
    l_suffixes = forward_slots[
        concat_ranges(sizes_to_bounds(n_l_type + n_lms)[:-1], n_l_type)
    ]
    return _scan(
        max_symbol - text, induce_mask, n_s_type[::-1], l_suffixes[::-1], n_l_type[::-1]
    )[::-1]


def _scan(
    text: np.ndarray,
    induce_mask: np.ndarray,
    n_to_induce: np.ndarray,
    seeds: np.ndarray,
    n_seeds: np.ndarray,
) -> np.ndarray:
    """Run one induction pass, inserting each suffix's predecessor at its bucket head if ``induce_mask`` selects it.

    Counts are per bucket. All slots before the first empty one are final, so they can be processed as a block.
    """
    heads = sizes_to_bounds(n_to_induce + n_seeds)
    slots = np.full(heads[-1], -1)
    slots[concat_ranges(heads[:-1] + n_to_induce, n_seeds)] = seeds
    prev_bucket = np.roll(text | (induce_mask.view(np.int8) - 1), 1)
    offset, lookahead = 0, _SHORT_BLOCK_SIZE
    while offset < len(slots):
        block = slots[offset : offset + lookahead]
        if block[min_index := block.argmin()] < 0:
            block = block[:min_index]
        if len(block) < _SHORT_BLOCK_SIZE:
            _induce_sequentially(
                slots[offset : offset + _SHORT_BLOCK_SIZE].data,
                prev_bucket.data,
                heads.data,
                slots.data,
            )
            offset += _SHORT_BLOCK_SIZE
            continue
        offset = offset + len(block)
        lookahead = 4 * len(block)
        buckets = prev_bucket.take(block)
        order = _stable_argsort(buckets)[np.count_nonzero(buckets < 0) :]
        buckets = buckets.take(order)
        is_boundary = np.ones(len(order) + 1, bool)
        np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
        (bounds,) = is_boundary.nonzero()
        target_buckets = buckets.take(bounds[:-1]).astype(np.intp)
        base_offsets = heads.take(target_buckets) - bounds[:-1]
        slots[base_offsets.repeat(bounds[1:] - bounds[:-1]) + np.arange(len(order))] = (
            block.take(order) - 1
        )
        heads[target_buckets] = base_offsets + bounds[1:]
    return slots


def _induce_sequentially(
    block: memoryview, prev_bucket: memoryview, heads: memoryview, slots: memoryview
) -> None:
    for suffix in block:
        if (bucket := prev_bucket[suffix]) >= 0:
            slots[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``symbols``.

    NumPy's stable sort only uses radix sort up to 16 bits; wider symbols sort faster packed with their indices.
    """
    if symbols.itemsize <= 2:
        return symbols.argsort(kind="stable")
    return (
        np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols))) & 0xFFFFFFFF
    )


def compute_permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix length with its suffix array predecessor.

    Only irreducible values, where the symbols preceding the two suffixes differ, need a comparison. Every
    other value is one less than the value at the previous position.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    prev_symbols = np.roll(text, 1)
    positions = np.arange(len(text))
    pending = np.flatnonzero(prev_symbols != prev_symbols[predecessors])
    match_ends, depth = positions.copy(), 0
    while len(pending):
        width = (
            1 if depth < 16 else max(1, min(depth, _COMPARE_BATCH_SIZE // len(pending)))
        )
        offsets = np.arange(depth, depth + width)[:, None]
        equal = text.take(pending + offsets, mode="clip") == text.take(
            predecessors[pending] + offsets, mode="clip"
        )
        n_matched = (
            equal[0] if width == 1 else np.logical_and.accumulate(equal).sum(axis=0)
        )
        match_ends[pending] += n_matched
        pending = pending[n_matched == width]
        depth = depth + width
    return np.maximum.accumulate(match_ends) - positions
