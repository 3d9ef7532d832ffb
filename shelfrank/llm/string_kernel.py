"""A vectorized gap-weighted subsequence kernel on words (Lodhi et al., JMLR 2002)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm import arrays

# Hash bits that identify a subsequence; the remaining bits of the 32-bit key store its skip count.
_CODE_BITS = 22
_SKIP_BITS = 32 - _CODE_BITS
NUM_CODES = 1 << _CODE_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_WORDS = 1024


class SubsequenceFeatures(NamedTuple):
    """Sparse, L2-normalized subsequence vectors for ``words``; ``starts`` holds each vector's offset."""

    words: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return self.words.repeat(np.diff(self.starts, append=len(self.codes)))


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on common subsequences of ``shortest`` to ``longest`` characters.

    Both word boundaries count as characters. A subsequence may skip up to ``skips`` characters in total,
    and each skip multiplies its weight by ``decay``. The kernel is normalized so self-similarity is 1.
    """

    shortest: int = 3
    longest: int = 4
    skips: int = 2
    decay: float = 0.7

    def __post_init__(self):
        if not (
            2 <= self.shortest <= self.longest
            and 0 <= self.skips < 64
            and 0 < self.decay <= 1
        ):
            raise ValueError(
                f"Need 2 <= shortest <= longest, 0 to 63 skips and a decay up to 1, not {self}"
            )

    def features(self, words: pa.Array) -> Iterator[SubsequenceFeatures]:
        """Yield the kernel's explicit feature vectors in blocks of equal-length words."""
        lengths = pc.utf8_length(words).to_numpy()
        text = arrays.flatten_bytes(words)[0].tobytes().decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        starts = arrays.sizes_to_bounds(lengths)
        for length in np.unique(lengths[lengths + 2 >= self.shortest]):
            word_indices = np.flatnonzero(lengths == length)
            for block in np.split(
                word_indices, range(_BLOCK_WORDS, len(word_indices), _BLOCK_WORDS)
            ):
                chars = np.full((length + 2, len(block)), ord(" "), np.uint32)
                chars[1:-1] = code_points[starts[block] + np.arange(length)[:, None]]
                yield self._block_features(block, chars)

    def _block_features(
        self, word_indices: np.ndarray, chars: np.ndarray
    ) -> SubsequenceFeatures:
        span_hashes, keys = [(1, chars * _HASH_MULTIPLIER)], []
        for length in range(2, self.longest + 1):
            span_hashes = [
                (span, hashes ^ hashes >> 15) for span, hashes in span_hashes
            ]
            span_hashes = [
                (
                    new_span,
                    (hashes[: span - new_span] + chars[new_span - 1 :])
                    * _HASH_MULTIPLIER,
                )
                for span, hashes in span_hashes
                for new_span in range(
                    span + 1, min(len(chars), length + self.skips) + 1
                )
            ]
            if length >= self.shortest:
                keys += [
                    hashes >> _SKIP_BITS << _SKIP_BITS | (span - length)
                    for span, hashes in span_hashes
                ]
        keys = np.sort(np.ascontiguousarray(np.concatenate(keys).T), axis=1)
        codes = keys >> _SKIP_BITS
        is_first = np.ones(keys.shape, bool)
        is_first[:, 1:] = codes[:, 1:] != codes[:, :-1]
        weights = (self.decay ** np.arange(self.skips + 1)).astype(np.float32)
        values = weights.take(keys.ravel() & (1 << _SKIP_BITS) - 1)
        is_first = is_first.ravel()
        duplicates = np.flatnonzero(~is_first)
        summed = values[is_first]
        np.add.at(
            summed, duplicates - np.arange(len(duplicates)) - 1, values[duplicates]
        )
        n_features = keys.shape[1] - np.bincount(
            duplicates // keys.shape[1], minlength=len(word_indices)
        )
        starts = arrays.sizes_to_bounds(n_features)[:-1]
        summed /= np.sqrt(np.add.reduceat(summed * summed, starts)).repeat(n_features)
        return SubsequenceFeatures(
            word_indices, starts, codes.ravel()[is_first], summed
        )

    def fold(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the words' feature vectors as a dense array indexed by subsequence code."""
        feature_weights = np.zeros(NUM_CODES, np.float32)
        weights = weights.astype(np.float32)
        for block in self.features(words):
            np.add.at(
                feature_weights, block.codes, block.values * weights[block.owners]
            )
        return feature_weights

    def against(self, words: pa.Array, feature_weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each word's feature vector with a weighted sum from ``fold``.

        The cost does not depend on the number of words in that sum.
        """
        products = np.zeros(len(words))
        for block in self.features(words):
            products[block.words] = np.add.reduceat(
                feature_weights.take(block.codes) * block.values, block.starts
            )
        return products

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        products = np.zeros((len(words), len(landmarks)), np.float32)
        landmark_features = [
            (block.codes, block.owners, block.values)
            for block in self.features(landmarks)
        ]
        if not landmark_features:
            return products
        codes, columns, values = map(np.concatenate, zip(*landmark_features))
        order = np.argsort(codes)
        codes = codes[order]
        columns = columns[order]
        values = values[order]
        for block in self.features(words):
            match_starts = codes.searchsorted(block.codes)
            n_matches = codes.searchsorted(block.codes, "right") - match_starts
            matches = arrays.concat_ranges(match_starts, n_matches)
            flat_indices = (
                block.owners.repeat(n_matches) * len(landmarks) + columns[matches]
            )
            np.add.at(
                products.ravel(),
                flat_indices,
                block.values.repeat(n_matches) * values[matches],
            )
        return products
