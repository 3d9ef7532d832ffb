"""Array routines that tasks apply to a chunk of texts at once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LOWERCASE_TABLE = bytes(range(256)).lower()
_WHITESPACE_TO_SPACE = bytes(
    _SPACE if bytes([code]).isspace() else code for code in _LOWERCASE_TABLE
)
_NON_ALNUM_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in _LOWERCASE_TABLE
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where each of the consecutive stretches with these sizes begins, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..., start + size - 1`` of every pair, one after the other."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def owners(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The stretch in which each position lies."""
    return np.searchsorted(bounds, positions, side="right") - 1


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the runs of true flags within each stretch."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[:-1] & flags[1:]
    joined[bounds] = False
    return np.flatnonzero(flags & ~joined[:-1]), np.flatnonzero(flags & ~joined[1:]) + 1


def valid_window_mask(bounds: np.ndarray, width: int) -> np.ndarray:
    """For each position, whether a window of this width that starts there stays in its stretch."""
    fits = np.ones(bounds[-1], bool)
    tails = np.minimum(np.diff(bounds), width - 1)
    fits[concat_ranges(bounds[1:] - tails, tails)] = False
    return fits


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def window_hashes(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """A hash of every ``width`` consecutive positions, where each value stands for ``covered`` of them."""
    while covered < width:
        step = min(covered, width - covered)
        values = values[:-step] * GOLDEN_RATIO_64 + values[step:]
        values ^= values >> 32
        covered += step
    return values * _MIX_MULTIPLIERS[0]


def pack_limbs(data: np.ndarray, width: int = 8) -> np.ndarray:
    """For each byte, the next ``width`` bytes (8 at most) as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    numbers = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return numbers if width >= 8 else numbers & _LOW_BYTE_MASKS[width]


def byte_ranges_equal(
    numbers: np.ndarray, left: np.ndarray, right: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Whether the non-empty stretches at ``left`` and ``right`` agree, given the ``limbs`` of their data."""
    differences = (numbers[left] ^ numbers[right]) & _LOW_BYTE_MASKS[
        np.minimum(sizes, 8)
    ]
    long = np.flatnonzero(sizes > 8)
    counts = (sizes[long] - 1) // 8
    pair = np.repeat(long, counts)
    skipped = concat_ranges(np.ones_like(counts), counts) * 8
    rest = numbers[left[pair] + skipped] ^ numbers[right[pair] + skipped]
    differences[
        pair[rest & _LOW_BYTE_MASKS[np.minimum(sizes[pair] - skipped, 8)] != 0]
    ] = 1
    return differences == 0


def normalize_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case, and a space for all of ASCII but its letters and digits."""
    return np.frombuffer(data.tobytes().translate(_NON_ALNUM_TO_SPACE), np.uint8)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and the bounds of the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


class TokenizedTexts(NamedTuple):
    """The words of several texts in a row. ``starts`` and ``ends`` count bytes from the first text."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    byte_bounds: np.ndarray


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """What stands between ASCII white space, with A-Z in lower case."""
    data, bounds = flatten_bytes(texts)
    return _tokenize(
        np.frombuffer(data.tobytes().translate(_WHITESPACE_TO_SPACE), np.uint8), bounds
    )


def tokenize_without_punctuation(texts: pa.Array) -> TokenizedTexts:
    """Lower-case words without the punctuation of ASCII, Latin-1 and U+2000 to U+207F."""
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(bytearray(data).translate(_NON_ALNUM_TO_SPACE), np.uint8)
    latin = np.flatnonzero(data == 0xC2)
    wide = np.flatnonzero(data == 0xE2)
    data[latin[:, None] + np.arange(2)] = _SPACE
    data[wide[data[wide + 1] <= 0x81][:, None] + np.arange(3)] = _SPACE
    return _tokenize(data, bounds)


def _tokenize(data: np.ndarray, byte_bounds: np.ndarray) -> TokenizedTexts:
    starts, ends = find_true_runs(data != _SPACE, byte_bounds)
    sizes, numbers = ends - starts, pack_limbs(data)
    hashes = (numbers[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    ) * GOLDEN_RATIO_64
    long = np.flatnonzero(sizes > 8)
    counts = (sizes[long] - 1) // 8
    word = np.repeat(long, counts)
    skipped = concat_ranges(np.ones_like(counts), counts) * 8
    rest = (
        numbers[starts[word] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word] - skipped, 8)]
    )
    hashes[long] += np.add.reduceat(
        mix64(rest + skipped.view(np.uint64) * GOLDEN_RATIO_64),
        sizes_to_bounds(counts)[:-1],
    )
    return TokenizedTexts(
        mix64(hashes), np.searchsorted(starts, byte_bounds), starts, ends, byte_bounds
    )
