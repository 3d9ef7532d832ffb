"""Test importance resampling against a pure Python reference. The generated texts are synthetic."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfrank.llm.importance import HashedNgrams, fit_importance, resample
from shelfrank.llm.ngram_table import Grams, GramTable, xxhash64
from shelfrank.llm.queries import benchmark_like_sample
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    SAMPLE_DIR,
    create_df,
    generate_text,
    run_sql,
    read_sample_table,
    read_sample_texts,
)

TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "B", "É", "😀", " ", "_.", "\0", "longword"])).map(
        "".join
    )
)


def extract_ngrams(text, min_n=1, max_n=1):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    widths = range(min_n, max_n + 1)
    return [
        b" ".join(words[start : start + width])
        for width in widths
        for start in range(len(words) - width + 1)
    ]


def brute_force_importance_sample(docs, targets, features, percent=10):
    def hash_to_buckets(text):
        return [
            zlib.crc32(ngram) % features.buckets
            for ngram in extract_ngrams(text, features.shortest, features.longest)
        ]

    raw_counts, target_counts = (
        Counter(b for text in texts for b in hash_to_buckets(text))
        for texts in (docs.values(), targets)
    )
    raw_total = raw_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    rows = []
    for doc_id, text in docs.items():
        ratios = [
            (target_counts[b] + 1) * raw_total / ((raw_counts[b] + 1) * target_total)
            for b in hash_to_buckets(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        uniform = (
            int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        rows.append(
            (
                doc_id,
                len(ratios),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
            )
        )
    candidates = sorted(
        (-score, doc_id)
        for doc_id, *_, score in rows
        if len(extract_ngrams(docs[doc_id])) >= 20
    )
    ranks = {
        doc_id: rank
        for rank, (_, doc_id) in enumerate(
            candidates[: percent * len(candidates) // 100], 1
        )
    }
    return [(*row, ranks.get(row[0])) for row in rows]


@settings(deadline=None)
@given(TEXTS)
def test_ngrams_and_hashes_match_reference(texts):
    ngrams = Grams.of(pa.array(texts, pa.string()), 1, 3)
    ngram_bytes = ngrams.spelled(np.arange(len(ngrams.sizes)))
    expected = [
        (doc_index, ngram)
        for doc_index, text in enumerate(texts)
        for ngram in extract_ngrams(text, 1, 3)
    ]
    assert sorted(zip(ngrams.owners.tolist(), ngram_bytes)) == sorted(expected)
    assert xxhash64(ngrams).tolist() == [
        xxhash.xxh64_intdigest(ngram) for ngram in ngram_bytes
    ]


@settings(deadline=None)
@given(TEXTS, st.sampled_from([0, 3, 2**64 - 1]))
def test_hash_collisions_do_not_merge_distinct_ngrams(texts, mask):
    ngrams = Grams.of(pa.array(texts, pa.string()), 1, 2)
    table = GramTable.intern(ngrams, xxhash64(ngrams) & mask, 97)
    ngram_bytes = ngrams.spelled(np.arange(len(ngrams.sizes)))
    assert table.count[table.slot].tolist() == [
        ngram_bytes.count(ngram) for ngram in ngram_bytes
    ]
    assert table.bucket[table.slot].tolist() == [
        zlib.crc32(ngram) % 97 for ngram in ngram_bytes
    ]


def test_benchmark_like_sample_matches_brute_force_and_sql(spark):
    expected = brute_force_importance_sample(
        read_sample_texts(), read_sample_texts("benchmark").values(), HashedNgrams(1, 1)
    )
    actual = benchmark_like_sample(spark, SAMPLE_DIR).toArrow()
    table_names = ("documents", "benchmark")
    assert_same_rows(actual, expected)
    assert_same_rows(
        actual,
        run_sql(
            "benchmark_like_sample",
            **{name: read_sample_table(name) for name in table_names},
        ),
    )


def test_resampling_favors_target_distribution(spark):
    target_syllables = ["zo", "qui", "fen"]
    other_syllables = ["ba", "ke", "mi"]
    texts = {
        n: generate_text(
            15 + n % 30, n, target_syllables if n % 10 == 0 else other_syllables
        )
        for n in range(-5, 400)
    }
    texts |= {400: None, 401: "", 402: "?!"}
    targets = [generate_text(3000, "target", target_syllables), None]
    features = HashedNgrams(1, 2, 1000)
    docs_df = create_df(spark, texts.items()).repartition(5)
    resampled_df = resample(
        docs_df, fit_importance(docs_df, create_df(spark, enumerate(targets)), features)
    )
    rows = resampled_df.select(
        "doc_id", "n_features", "weight", "score", "rank"
    ).collect()
    assert_same_rows(rows, brute_force_importance_sample(texts, targets, features))
    assert np.mean([row.doc_id % 10 == 0 for row in rows if row["rank"]]) > 0.5


def test_score_ties_are_broken_by_lowest_doc_id(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.llm.importance._gumbel_noise", lambda seed: F.lit(0))
    docs_df = create_df(
        spark, [(n, generate_text(30, "same")) for n in (9, 3, 3, 7, 5)]
    )
    resampled_df = resample(
        docs_df, fit_importance(docs_df, docs_df.limit(0)), percent=50
    )
    assert_same_rows(
        resampled_df.select("doc_id", "rank"),
        [(3, 1), (3, 1), (5, 2), (7, None), (9, None)],
    )


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="shortest"):
        HashedNgrams(2, 1)
    with pytest.raises(ValueError, match="percent"):
        resample(None, None, percent=101)
