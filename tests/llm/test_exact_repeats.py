import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import exact_repeats, queries
from shelfrank.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    SAMPLE_DIR,
    create_df,
    generate_text,
    read_sample_texts,
    replace_words,
)


def brute_force_exact_repeats(texts, min_bytes):
    seen = set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(data[start : start + min_bytes])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removed_mask), len(
            re.findall(b"\1+", removed_mask)
        ), kept_bytes


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=30),
    st.integers(1, 6),
    st.lists(st.integers(1, 300), max_size=9),
)
def test_suffix_array_and_lcp_match_brute_force(pattern, num_repeats, tail):
    text = [*pattern * num_repeats, *tail, *pattern, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array(np.array(text, np.int16))
    assert suffix_array.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert compute_permuted_lcp(np.array(text, np.int16), suffix_array)[
        suffix_array
    ].tolist() == [0, *expected_lcp]


def test_sample_exact_repeats_match_brute_force(spark):
    expected = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_exact_repeats(read_sample_texts(), 100)
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.exact_repeats(spark, SAMPLE_DIR), expected)


@pytest.mark.parametrize("min_bytes, shard_bytes", [(100, 4000), (7, 600)])
def test_splitting_oversized_shards_preserves_result(
    spark, monkeypatch, min_bytes, shard_bytes
):
    base = generate_text(90, "base")
    line = generate_text(12, "line")[:80]
    texts = [base] * 40 + [replace_words(base, [pos]) for pos in range(0, 90, 7)]
    texts += [
        f"{generate_text(15, seed)} {line} {generate_text(15, -1 - seed)}"
        for seed in range(60)
    ]
    texts += [
        texts[-1][30:-30],
        "a" * 100,
        "b" * 101,
        "c" * 900,
        "xy" * 300,
        "é" * 51,
        "ü" * 50,
        None,
        "",
    ]
    texts += ["q" * 60, "q" * 60, base[:99], base[5:105], base[200:] + base[:200]]
    texts_by_id = {(i * 37) % 211 - 100: text for i, text in enumerate(texts)}
    search_calls = []
    original_search = exact_repeats._search
    monkeypatch.setattr(
        exact_repeats,
        "_search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )
    deduplicated_df = exact_repeats.remove_exact_repeats(
        create_df(spark, texts_by_id.items()), min_bytes, shard_bytes
    )
    actual_df = deduplicated_df.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"
    )
    assert_same_rows(actual_df, brute_force_exact_repeats(texts_by_id, min_bytes))
    assert len(search_calls) > 1


def test_kept_text_drops_partial_utf8_characters(spark):
    deduplicated_df = exact_repeats.remove_exact_repeats(
        create_df(spark, [(1, "abcdé"), (2, "x abcdè y")]), min_bytes=4
    )
    assert deduplicated_df.filter("doc_id = 2").select(
        "kept_bytes", "kept_text"
    ).first() == (b"x \xa8 y", "x  y")
