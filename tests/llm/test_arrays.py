import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import arrays

TEXTS = st.lists(
    st.text("aAbé\0 \t\n\x0b\xa0.,’—漢", max_size=40), min_size=1, max_size=5
)


def assert_hashes_match_tokens(actual, expected):
    tokens = [token for doc_tokens in expected for token in doc_tokens]
    assert np.diff(actual.bounds).tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, actual.hashes)))
        == len(set(tokens))
        == len(set(actual.hashes))
    )


@settings(deadline=None)
@given(TEXTS)
def test_tokenize_on_whitespace_splits_on_ascii_whitespace(texts):
    actual = arrays.tokenize_on_whitespace(pa.array(["skipped", *texts])[1:])
    assert_hashes_match_tokens(
        actual, [text.encode().lower().split() for text in texts]
    )


@settings(deadline=None)
@given(TEXTS)
def test_tokenize_without_punctuation_ignores_case_and_punctuation(texts):
    assert_hashes_match_tokens(
        arrays.tokenize_without_punctuation(pa.array(texts)),
        [re.findall(r"\w+", t.lower()) for t in texts],
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_window_minima_and_hashes_match_slices(values, width):
    slices = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    values_array = np.array(values, np.uint64)
    assert arrays.window_minima(values_array, width).tolist() == list(map(min, slices))
    hashes = arrays.window_hashes(values_array, width)
    assert (
        len(set(zip(slices, hashes, strict=True)))
        == len(set(slices))
        == len(set(hashes))
    )
