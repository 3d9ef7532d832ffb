"""Test that pairs below the similarity threshold are filtered in the task that scores them."""

import numpy as np

from shelfrank.search.strong_pairs import strong_similarities
from tests.helpers import assert_same_rows
from tests.test_search import matrix_to_vectors, generate_random_vectors
from tests.work import measure_shuffle_write_bytes


def test_pairs_below_threshold_are_not_shuffled(spark, tmp_path):
    vectors = generate_random_vectors(800, [0.08] * 300)
    results = []
    cells_df = matrix_to_vectors(spark, vectors).cells
    similarities = np.triu(vectors @ vectors.T, 1)

    def search():
        results.append(strong_similarities(cells_df, 0.21).toArrow())

    shuffle_bytes = measure_shuffle_write_bytes(spark, tmp_path, search)
    assert_same_rows(
        results[0],
        [(a, b, similarities[a, b]) for a, b in np.argwhere(similarities >= 0.21)],
    )
    assert shuffle_bytes < 5 * np.count_nonzero(similarities)
