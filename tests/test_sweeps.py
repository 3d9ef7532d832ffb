"""Test that sweeps over packed targets return exact top-k results while writing each cell only once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.search.kernels.cosine import MatchRule
from shelfrank.search.neighbors import nearest_neighbors
from shelfrank.search.tiles import TILE_CELLS_SETTING, Vectors
from shelfrank.session import with_settings
from tests import brute_force as bf
from tests.helpers import assert_same_rows
from tests.test_bounded_joins import brute_force_top_k
from tests.test_search import (
    SIGNED_MATCH_RULE,
    matrix_to_vectors,
    brute_force_matches,
    check_in_parallel,
    generate_random_vectors,
    generate_skewed_vectors,
)
from tests.work import measure_shuffle_write_bytes


def with_tile_size(spark, cells):
    return with_settings(spark, {TILE_CELLS_SETTING: str(cells)})


def test_neighbor_search_shuffles_cells_instead_of_co_ratings(spark, tmp_path):
    spark = with_tile_size(spark, 8000)
    vectors = generate_random_vectors(3000, [0.55] + [0.02] * 500)
    results = []
    targets = matrix_to_vectors(spark, vectors)

    def search():
        results.append(
            nearest_neighbors(targets, SIGNED_MATCH_RULE, len(vectors))
            .drop("shared")
            .toArrow()
        )

    shuffle_bytes = measure_shuffle_write_bytes(spark, tmp_path, search)
    assert_same_rows(
        results[0],
        brute_force_top_k(vectors, vectors, SIGNED_MATCH_RULE.k, skip_self=True),
    )
    assert shuffle_bytes < 60 * targets.size


@pytest.mark.parametrize("cells, parcels_per_band", [(4000, 32), (2000, 2)])
def test_bands_and_oversized_vectors_do_not_change_top_k(
    spark, monkeypatch, cells, parcels_per_band
):
    monkeypatch.setattr("shelfrank.search.sweeps._PARCELS_PER_BAND", parcels_per_band)
    spark, vectors = with_tile_size(spark, cells), generate_skewed_vectors()

    def check(rule):
        actual_df = nearest_neighbors(
            matrix_to_vectors(spark, vectors), rule, len(vectors)
        )
        assert_same_rows(actual_df.drop("shared"), brute_force_matches(vectors, rule))

    rules = [
        SIGNED_MATCH_RULE,
        MatchRule(3, 0.75, skip_self=True),
        MatchRule(3, min_shared=3, skip_self=True),
    ]
    check_in_parallel(spark, check, rules)


@pytest.mark.parametrize("parcels_per_band", [32, 2])
def test_zero_scores_rank_above_negative_scores_across_shards(
    spark, monkeypatch, parcels_per_band
):
    monkeypatch.setattr("shelfrank.search.sweeps._PARCELS_PER_BAND", parcels_per_band)
    rule = MatchRule(57, signed=True, skip_self=True)

    def check(densities):
        vectors = generate_random_vectors(60, densities)
        expected = brute_force_matches(vectors, rule)
        assert any(score < 0 for *_, score in expected)
        actual_df = nearest_neighbors(
            matrix_to_vectors(with_tile_size(spark, 60), vectors), rule, len(vectors)
        )
        assert_same_rows(actual_df.drop("shared"), expected)

    check_in_parallel(spark, check, [[0.05] * 50, [0.95, 0.5, 0.1]])


def test_hot_feature_ties_are_broken_by_smallest_string_id_across_shards(spark):
    rng = np.random.default_rng(4)
    vectors = np.zeros((2400, 801))
    vectors[:, 0] = rng.choice([-1, 1], 2400)
    vectors[np.arange(2400), rng.integers(1, 801, 2400)] = rng.choice([-1, 1], 2400)
    targets = matrix_to_vectors(with_tile_size(spark, 3600), vectors)
    string_id_df = targets.cells.withColumns(
        {name: F.format_string("é%04d", name) for name in ("id", "feature")}
    )
    expected = [
        (f"é{a:04}", f"é{b:04}", *rest)
        for a, b, *rest in brute_force_matches(
            bf.l2_normalize(vectors), SIGNED_MATCH_RULE
        )
    ]
    assert_same_rows(
        nearest_neighbors(
            Vectors(string_id_df, targets.size), SIGNED_MATCH_RULE, 2400
        ).drop("shared"),
        expected,
    )


def test_each_band_shuffles_only_its_quota_of_top_k_candidates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfrank.search.sweeps._PARCELS_PER_BAND", 1)
    rule = MatchRule(50, signed=True, skip_self=True)
    vectors = generate_random_vectors(1500, [0.3] * 20)
    results = []
    # Force one task per staged file to mimic how large files are read.
    spark = with_settings(spark, {"spark.sql.files.openCostInBytes": "1g"})
    targets = matrix_to_vectors(
        with_tile_size(spark, np.count_nonzero(vectors) * 2 // 5), vectors
    )

    def search():
        results.append(
            nearest_neighbors(targets, rule, len(vectors)).drop("shared").toArrow()
        )

    shuffle_bytes = measure_shuffle_write_bytes(spark, tmp_path, search)
    assert_same_rows(results[0], brute_force_matches(vectors, rule))
    assert shuffle_bytes < 50 * len(results[0])


def test_top_k_results_truncated_by_band_quota_are_completed(spark, monkeypatch):
    monkeypatch.setattr("shelfrank.search.sweeps._PARCELS_PER_BAND", 1)
    monkeypatch.setattr("shelfrank.search.neighbors._SPARE_DEVIATIONS", 0)
    rule = MatchRule(12, signed=True, skip_self=True)
    vectors = np.zeros((150, 202))
    vectors[:, :2] = np.random.default_rng(2).uniform(0.1, 1, (150, 2))
    # The first five vectors have negative similarity to the rest; the last exceeds the parcel size limit.
    vectors[:5] *= -1
    vectors[-1, 2:] = 0.001
    expected = brute_force_matches(bf.l2_normalize(vectors), rule)
    assert any(score < 0 for *_, score in expected)
    actual_df = nearest_neighbors(
        matrix_to_vectors(with_tile_size(spark, 200), vectors), rule, len(vectors)
    )
    assert_same_rows(actual_df.drop("shared"), expected)
