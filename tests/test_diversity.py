"""Tests for computing intra-list diversity at scale without materializing a row per pair of entries."""

import numpy as np
import pyarrow as pa

from shelfrank.operators.metrics import diversity
from tests.helpers import assert_same_rows
from tests.test_search import matrix_to_vectors, generate_random_vectors
from tests.work import measure_shuffle_write_bytes


def test_diversity_shuffles_entries_instead_of_entry_pairs(spark, tile_cells, tmp_path):
    """The lists include unknown books, duplicates, and three bestsellers with dense vectors."""
    tile_cells(30_000)
    vectors = generate_random_vectors(400, [0.03] * 1500)
    results = []
    vectors[:3] = generate_random_vectors(3, [0.9] * 1500)
    recommendations = np.random.default_rng(1).integers(0, 420, (2000, 20))
    user_ids = np.arange(2000).repeat(20)
    entries_df = spark.createDataFrame(
        pa.table({"user_id": user_ids, "book_id": recommendations.ravel()})
    )
    books_df = spark.range(400).toDF("book_id")
    cells_df = matrix_to_vectors(spark, vectors).cells

    def generate_expected_rows(cosines):
        for user, book_ids in enumerate(recommendations):
            known_ids = book_ids[book_ids < 400]
            similarities = cosines[np.ix_(known_ids, known_ids)][
                np.triu_indices(len(known_ids), 1)
            ]
            yield user, len(similarities), 1 - similarities.mean(), len(
                set(book_ids)
            ) / 20

    def compute_diversity():
        results.append(diversity(entries_df, books_df, cells_df, ["user_id"]).toArrow())

    shuffle_bytes = measure_shuffle_write_bytes(spark, tmp_path, compute_diversity)
    assert_same_rows(results[0], generate_expected_rows(vectors @ vectors.T))
    assert shuffle_bytes < 1_500_000
