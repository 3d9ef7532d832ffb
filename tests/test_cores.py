"""Tests comparing the k-core operator with a reference that peels one layer at a time."""

import random

import pytest

from shelfrank.operators import cores
from tests import brute_force as bf
from tests.helpers import assert_same_rows


def compute_k_core(pairs, k):
    """Return the k-core and the number of layers peeled to reach it."""
    num_layers = 0
    while (remaining := bf.filter_by_min_count(pairs, k)) != pairs:
        pairs, num_layers = remaining, num_layers + 1
    return pairs, num_layers


def generate_core_with_chain(num_users):
    """Generate a chain of users that ends in a complete bipartite block.

    Each user shares books with the next two. IDs are randomized.
    """
    rng = random.Random(num_users)
    user_ids, book_ids = (rng.sample(range(10**6), num_users + 5) for _ in range(2))
    chain = [(user, user + step) for user in range(num_users) for step in range(3)]
    biclique = [(num_users + a, num_users + b) for a in range(5) for b in range(5)]
    return [(user_ids[user], book_ids[book]) for user, book in chain + biclique]


def test_chain_of_1000_users_converges_in_few_passes(spark, monkeypatch):
    passes, peel_layer = [], cores._peel_layer
    monkeypatch.setattr(
        cores, "_peel_layer", lambda *args: passes.append(1) or peel_layer(*args)
    )
    pairs = generate_core_with_chain(1000)
    core, num_layers = compute_k_core(pairs, 3)
    assert_same_rows(
        cores.k_core(spark.createDataFrame(pairs, "user_id long, book_id long"), 3),
        core,
    )
    assert len(core) == 25 and num_layers >= 500 and len(passes) <= 12


@pytest.mark.parametrize("region_pairs", [40, 100_000])
def test_k_core_is_independent_of_region_size(spark, monkeypatch, region_pairs):
    monkeypatch.setattr(cores, "_PLAIN_PASSES", 0)
    rng = random.Random(1)
    random_pairs = {
        (rng.randrange(150), rng.choice([0, rng.randrange(90), rng.randrange(90)]))
        for _ in range(640)
    }
    pairs = [
        (f"reader {user}", book)
        for user, book in [*random_pairs, *generate_core_with_chain(15)]
    ]
    core, _ = compute_k_core(pairs, 3)
    assert 25 < len(core) < len(pairs)
    assert_same_rows(
        cores.k_core(
            spark.createDataFrame(pairs, "user_id string, book_id long"),
            3,
            region_pairs,
        ),
        core,
    )


def test_skips_region_merge_when_layers_shrink_quickly(spark, monkeypatch):
    monkeypatch.setattr(cores, "_merge_regions", None)
    biclique = [(-user, -book) for user in range(2) for book in range(2)]
    edges = [
        (node, node // 3, depth)
        for depth in range(7)
        for node in range(3**depth, 2 * 3**depth)
    ]
    tree = [
        (parent, node) if depth % 2 else (node, parent) for node, parent, depth in edges
    ]
    assert compute_k_core(biclique + tree, 2)[0] == biclique
    pairs_df = spark.createDataFrame(biclique + tree, "user_id long, book_id long")
    assert_same_rows(cores.k_core(pairs_df, 2), biclique)
