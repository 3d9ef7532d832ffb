"""Test that fitted factors are independent of partitioning and minimize the regularized loss."""

import numpy as np
import pytest
from shelfrank.models.factors import FactorModel, FactorSettings
from shelfrank.plans.inputs import Inputs
from tests import brute_force as bf
from tests.helpers import assert_same_rows


def test_splitting_ratings_per_id_does_not_change_factors(spark, odd_site):
    ratings_df = Inputs(spark, odd_site.data_dir).pairs
    unsplit, split = (
        FactorModel.fit(ratings_df, FactorSettings(3, 0.1, 2, 5.0, max_pairs))
        for max_pairs in (10_000, 7)
    )
    assert_same_rows(split.users, unsplit.users)
    assert_same_rows(split.books, unsplit.books)


@pytest.mark.parametrize("interest", [None, 5.0])
def test_user_factors_minimize_regularized_loss(spark, odd_site, interest):
    model = FactorModel.fit(
        Inputs(spark, odd_site.data_dir).pairs, FactorSettings(3, 0.1, 1, interest)
    )
    book_ids, book_factors = map(np.array, zip(*model.books.collect()))
    histories = bf.histories(odd_site.pairs)
    for user_id, user_factors in model.users.collect():
        ratings = np.array([histories[user_id].get(book_id, 0) for book_id in book_ids])
        targets, weights = (
            (ratings, ratings > 0)
            if interest is None
            else (ratings > 0, 1 + interest * (ratings > 0))
        )
        gradient = weights * (
            book_factors @ user_factors - targets
        ) @ book_factors + 0.1 * len(histories[user_id]) * np.array(user_factors)
        assert np.abs(gradient).max() < 1e-9
