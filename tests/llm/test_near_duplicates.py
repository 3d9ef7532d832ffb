import itertools
import random

import numpy as np
import pytest

from shelfrank.llm import arrays, queries, set_join
from shelfrank.llm.near_duplicates import MinMaxHash, group_near_duplicates
from shelfrank.llm.set_join import find_cross_component_edges
from shelfrank.operators.graph import component_roots
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    SAMPLE_DIR,
    create_df,
    generate_text,
    read_sample_texts,
    replace_words,
)


def extract_shingles(text, shingle_size):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def label_connected_components(sets, labels):
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def brute_force_near_duplicates(texts, shingle_size):
    shingle_sets = {
        doc_id: extract_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    labels = label_connected_components(
        shingle_sets, {doc_id: doc_id for doc_id in shingle_sets}
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    ]


def test_sample_near_duplicate_groups_match_brute_force(spark):
    expected = brute_force_near_duplicates(read_sample_texts(), 4)
    assert not all(row[3] for row in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, SAMPLE_DIR), expected)


def test_finds_all_near_duplicates_in_skewed_buckets(spark):
    rng = random.Random(1)
    base = generate_text(120, "base")
    boilerplate = generate_text(70, "boilerplate")
    positions = range(5, 115, 10)
    texts = [
        replace_words(base, rng.sample(positions, rng.randint(2, 6)))
        for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng.randint(4, 14), seed)}" for seed in range(60)
    ]
    texts += [
        " ".join(generate_text(400, "chain").split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [
        "a b c d e f g h i",
        "A  B\tc d e f g h",
        "a b c d e f",
        "one two",
        "ONE two",
        "É",
        "é",
        " ",
        None,
    ]
    rng.shuffle(texts)
    grouped_df = group_near_duplicates(create_df(spark, enumerate(texts)))
    actual_df = grouped_df.select("doc_id", "n_shingles", "component_id", "kept")
    assert_same_rows(actual_df, brute_force_near_duplicates(dict(enumerate(texts)), 5))


def test_exact_similarity_join_finds_edges_across_tiles(spark):
    rng = random.Random(2)
    sets = {node: set(rng.sample(range(21), 17)) for node in range(90)}
    labels = {node: 0 if node < 30 else node for node in sets}
    rows = [(node, 0, labels[node], sorted(items)) for node, items in sets.items()]
    sets_df = create_df(
        spark, rows, "row_id long, version int, component long, items array<long>"
    )
    expected = [
        (node, root)
        for node, root in label_connected_components(sets, labels).items()
        if root != labels[node]
    ]
    assert 0 < len(expected) < 60
    assert_same_rows(
        component_roots(find_cross_component_edges(sets_df, 80, block_items=2000)),
        expected,
    )


def test_large_candidate_group_compares_only_sets_sharing_an_item(spark, monkeypatch):
    tile_dfs, original_tiles = [], set_join._tiles
    monkeypatch.setattr(
        set_join,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    for num_sets in (100, 400):
        # Consecutive sets share a rare item, but every tenth pair is just below the Jaccard threshold.
        starts = itertools.accumulate(
            3 if node % 10 == 0 else 2 for node in range(num_sets)
        )
        sets = {
            node: {*range(start, start + 4), *range(-16, 0)}
            for node, start in enumerate(starts)
        }
        rows = [(node, 0, node, sorted(items)) for node, items in sets.items()]
        sets_df = create_df(
            spark, rows, "row_id long, version int, component long, items array<long>"
        )
        labels = label_connected_components(sets, {node: node for node in sets})
        assert len(set(labels.values())) == num_sets // 10
        actual_df = component_roots(
            find_cross_component_edges(sets_df, 80, block_items=512)
        )
        assert_same_rows(
            actual_df, [(node, root) for node, root in labels.items() if root != node]
        )
        # Each candidate pair produces three rows: one set in a tile of its own, and both in a shared tile.
        assert tile_dfs[-1].count() <= 3 * num_sets


def test_min_max_hash_gives_unbiased_jaccard_estimate():
    items = arrays.mix64(np.arange(1, 401, dtype=np.uint64))
    hasher = MinMaxHash(bands=2, rows=4000)
    signature_a, signature_b = hasher.signatures(
        np.concatenate([items[:300], items[100:]]), np.array([0, 300, 600])
    )
    assert (signature_a[:4000] < signature_a[4000:]).all()
    assert (signature_a == signature_b).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.5, 0.5], abs=0.03
    )
    assert MinMaxHash().miss_probability(0.8) < 1e-6
