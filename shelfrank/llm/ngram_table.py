"""Extract word n-grams from a chunk of texts and intern them in an open-addressing hash table."""

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from shelfrank.llm import arrays

# The five XXH64 primes, and the input length at which XXH64 switches to processing stripes.
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_STRIPE_BYTES = 32


class Grams(NamedTuple):
    """N-gram occurrences stored as byte ranges of ``data``, with the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_n: int, max_n: int) -> "Grams":
        """Extract all n-grams of ``min_n`` to ``max_n`` words.

        Text is split on ASCII punctuation and whitespace, and A-Z is lowercased.
        """
        data, byte_bounds = arrays.flatten_bytes(texts)
        data = arrays.normalize_ascii(np.insert(data, byte_bounds[1:], ord(" ")))
        in_word = data != ord(" ")
        word_edges = np.flatnonzero(np.diff(in_word, prepend=False))
        bounds = np.searchsorted(
            word_edges[::2], byte_bounds + np.arange(len(byte_bounds))
        )
        in_word[word_edges[1::2]] = True
        offsets = arrays.sizes_to_bounds(word_edges[1::2] - word_edges[::2] + 1)
        word_counts = np.diff(bounds)
        text_indices = np.arange(len(word_counts)).repeat(word_counts)
        ngram_ranges = []
        for n in range(min_n, max_n + 1):
            starts = np.flatnonzero(arrays.valid_window_mask(bounds, n))
            ngram_ranges.append(
                (
                    offsets[starts],
                    offsets[starts + n] - offsets[starts] - 1,
                    text_indices[starts],
                )
            )
        return cls(data[in_word], *map(np.concatenate, zip(*ngram_ranges)), word_counts)

    def spelled(self, indices: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        starts = self.starts[indices]
        return [
            data[start:end]
            for start, end in zip(
                starts.tolist(), (starts + self.sizes[indices]).tolist()
            )
        ]


class GramTable(NamedTuple):
    """Hash table with each slot's n-gram ``bucket`` and ``count`` (0 if empty), and each occurrence's ``slot``."""

    bucket: np.ndarray
    count: np.ndarray
    slot: np.ndarray

    @classmethod
    def intern(cls, ngrams: Grams, keys: np.ndarray, n_buckets: int) -> "GramTable":
        """Build the table by vectorized linear probing. Occurrences share a slot only if their keys and bytes match."""
        capacity = 1 << (len(keys) * 3 // 2).bit_length()
        limbs = arrays.pack_limbs(ngrams.data)
        table = np.full(capacity, -1)
        slot = keys.view(np.int64) & (capacity - 1)
        pending = np.arange(len(keys))
        while len(pending):
            probed_slots = slot[pending]
            is_empty = table[probed_slots] < 0
            table[probed_slots[is_empty]] = pending[is_empty]
            occupants = table[probed_slots]
            is_match = (keys[occupants] == keys[pending]) & (
                ngrams.sizes[occupants] == ngrams.sizes[pending]
            )
            to_verify = np.flatnonzero(is_match & (occupants != pending))
            incoming = pending[to_verify]
            existing = occupants[to_verify]
            is_match[to_verify] = arrays.byte_ranges_equal(
                limbs,
                ngrams.starts[incoming],
                ngrams.starts[existing],
                ngrams.sizes[incoming],
            )
            pending = pending[~is_match]
            slot[pending] = (slot[pending] + 1) & (capacity - 1)
        used_slots = np.flatnonzero(table >= 0)
        bucket = np.zeros(capacity, np.int64)
        bucket[used_slots] = (
            np.fromiter(map(zlib.crc32, ngrams.spelled(table[used_slots])), np.int64)
            % n_buckets
        )
        return cls(bucket, np.bincount(slot, minlength=capacity), slot)


def xxhash64(ngrams: Grams) -> np.ndarray:
    """Return the XXH64 hash (seed 0) of every occurrence. Short n-grams are batched by byte length."""
    limbs = arrays.pack_limbs(ngrams.data)
    hashes = np.zeros(len(ngrams.sizes), np.uint64)
    size_classes = np.minimum(ngrams.sizes, _STRIPE_BYTES).astype(np.uint8)
    size_groups = np.split(
        np.argsort(size_classes, kind="stable"), np.bincount(size_classes).cumsum()[:-1]
    )
    for size, indices in enumerate(size_groups):
        if size == _STRIPE_BYTES:
            hashes[indices] = np.fromiter(
                map(xxhash.xxh64_intdigest, ngrams.spelled(indices)), np.uint64
            )
        elif len(indices):
            hashes[indices] = _hash_short_inputs(limbs, ngrams.starts[indices], size)
    return hashes


def _hash_short_inputs(limbs: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> (64 - bits)

    p1, p2, p3, p4, p5 = _PRIMES
    state = np.full(len(starts), p5) + size
    for offset in range(0, size - 7, 8):
        state = (
            rotate_left(state ^ rotate_left(limbs[starts + offset] * p2, 31) * p1, 27)
            * p1
            + p4
        )
    if size & 4:
        state = (
            rotate_left(state ^ (limbs[starts + (size & ~7)] & 0xFFFFFFFF) * p1, 23)
            * p2
            + p3
        )
    for offset in range(size & ~3, size):
        state = rotate_left(state ^ (limbs[starts + offset] & 0xFF) * p5, 11) * p1
    state = (state ^ state >> 33) * p2
    state = (state ^ state >> 29) * p3
    return state ^ state >> 32
