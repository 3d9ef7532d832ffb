import math
from collections import Counter

import pytest

from shelfrank.llm import queries
from shelfrank.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tests.llm.corpus import SAMPLE_DIR, create_df, read_sample_table

DDL = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(sizes):
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        s
        for s in weights
        if remaining_budget * weights[s] / sum(weights.values()) > 2 * sizes[s]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets | {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def test_sample_source_mix_matches_redistributed_targets(spark, capsys):
    docs = {row["doc_id"]: row for row in read_sample_table().to_pylist()}
    sizes = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(doc["text"].encode().split())
    targets = compute_expected_targets(sizes)
    mix_df = queries.source_mix(spark, SAMPLE_DIR)
    rows = mix_df.collect()
    assert len(rows) == len(docs)
    for row in rows:
        source = docs[row.doc_id]["source"]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken / row.size in (
            math.floor(row.target / sizes[source]),
            math.ceil(row.target / sizes[source]),
        )
    mix_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_mix_approximates_targets_and_is_independent_of_partitioning(spark):
    sources = ["web"] * 6 + ["books", "books", None, "unweighted"]
    docs_df = create_df(
        spark, [(n, "word " * (1 + n % 7), sources[n % 10]) for n in range(20_000)], DDL
    )
    weight_rows = [
        ("web", 3.0),
        ("books", 1.0),
        ("books", 2.0),
        (None, 9.0),
        ("absent", 5.0),
        ("unweighted", None),
    ]
    weights_df = create_df(spark, weight_rows, WEIGHTS_SCHEMA)
    mix_df = mix_sources(docs_df, weights_df, budget=0.7)
    sampled_sizes = dict(mix_df.groupBy("source").sum("size").collect())
    assert sampled_sizes == pytest.approx(
        {None: 16_000, "web": 24_000, "books": 16_000}, rel=0.03
    )
    copies = mix_df.select("doc_id", "copy").collect()
    assert len(set(copies)) == len(copies)
    assert set(copies) == set(
        mix_sources(docs_df.repartition(5), weights_df, budget=0.7)
        .select("doc_id", "copy")
        .collect()
    )
    assert set(copies) != set(
        mix_sources(docs_df, weights_df, budget=0.7, seed=1)
        .select("doc_id", "copy")
        .collect()
    )


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    docs_df = create_df(
        spark,
        [
            (n, "x", source)
            for n, source in enumerate(["é", None, "a", "Z", "a", "😀", "￮"])
        ],
        DDL,
    )
    actual = dict(cyclic_weights(docs_df, [3, 1, 2]).collect())
    assert actual == {"Z": 3, "a": 1, "é": 2, "￮": 3, "😀": 1, None: 2}


def test_oversized_budget_is_capped_by_max_rate(spark):
    docs_df = create_df(spark, [(1, "a b", "x"), (2, "c", "y"), (3, "", "empty")], DDL)
    plan_df = plan_mix(docs_df, cyclic_weights(docs_df, [1]), budget=9, max_rate=3)
    assert dict(plan_df.select("doc_id", "copies").collect()) == {1: 3, 2: 3, 3: 0}
