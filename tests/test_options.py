"""Tests for job parameters and error handling."""

import logging
import math

import pytest
from shelfrank.models.hybrid import Blend
from shelfrank.operators.cleaning import aggregate_rating_pairs
from shelfrank.operators.splits import random_split
from shelfrank.plans import (
    prediction,
    preparation,
    profiling,
)
from shelfrank.plans.fitting import Recipe
from shelfrank.plans.inputs import Inputs
from tests import brute_force as bf
from tests.helpers import assert_same_rows, collect_rows, run_sql
from tests.small_site import generate_edge_case_tables, write_site, write_table


def test_single_user_fit_computes_only_that_users_neighbors(spark, odd_site):
    inputs = Inputs(spark, odd_site.data_dir)
    model = Recipe("collaborative").fit(
        inputs, inputs.pairs, asked=inputs.audience("5")
    )
    assert {row.user_id for row in model.neighbors.collect()} == {5}


def test_pearson_with_min_similarity(spark, odd_site):
    predictions_df = prediction.cf_item_predict(
        spark, odd_site.data_dir, metric="pearson", min_similarity=0.2
    )
    model = bf.Collaborative(odd_site.pairs, "book", floor=0.2, pearson=True)
    assert_same_rows(predictions_df, odd_site.predictions_of(model))


def test_preprocessing_applies_rating_range_and_min_counts(spark, odd_site):
    options = {
        "min_rating": 0,
        "max_rating": 4,
        "min_user_ratings": 6,
        "min_book_ratings": 6,
    }
    in_range = [
        row for row in odd_site.rating_rows if row[2] is not None and 0 <= row[2] <= 4
    ]
    cleaned_df = preparation.preprocess_ratings(spark, odd_site.data_dir, **options)
    assert_same_rows(cleaned_df.drop("rated_at"), bf.filter_by_min_count(in_range, 6))


def test_random_split_depends_only_on_seed(spark, odd_site):
    pairs_df = aggregate_rating_pairs(Inputs(spark, odd_site.data_dir).ratings)
    baseline, repartitioned, reseeded = (
        set(collect_rows(random_split(df, 0.3, seed).filter("split = 'test'")))
        for df, seed in ((pairs_df, 1), (pairs_df.repartition(5), 1), (pairs_df, 2))
    )
    assert baseline == repartitioned != reseeded
    assert len(baseline) == len(reseeded) == math.ceil(3 * len(odd_site.pairs) / 10)


def test_temporal_split_falls_back_to_random_without_timestamps(spark, tmp_path):
    write_table(
        tmp_path / "ratings.parquet",
        "ratings",
        generate_edge_case_tables()["ratings"],
        drop={"rated_at"},
    )
    splits = (
        job(spark, str(tmp_path))
        for job in (preparation.split_temporal, preparation.split_random)
    )
    assert_same_rows(*splits)


def test_quality_warnings_are_logged(spark, tmp_path, caplog):
    data_dir = write_site(tmp_path, ratings=[(n, n, 5) for n in range(200)])
    assert profiling.validation_report(spark, data_dir).first().warning_count == 4
    assert (
        len(
            [record for record in caplog.records if record.name.startswith("shelfrank")]
        )
        == 4
    )


def test_blend_weights_not_summing_to_one_are_normalized():
    with pytest.warns(UserWarning, match="rescaling"):
        assert Blend.fixed(3, 1) == Blend(0.75, 0.25)
    assert Blend.fixed(0.6, 0.405) == Blend(0.6, 0.405)


@pytest.mark.parametrize(
    ("job", "options", "message"),
    [
        (
            prediction.cf_user_predict,
            {"metric": "jaccard"},
            "Unknown similarity metric",
        ),
        (prediction.content_predict, {"fields": ["cover"]}, "Unknown fields"),
    ],
)
def test_invalid_options_raise_descriptive_errors(
    spark, odd_site, job, options, message
):
    with pytest.raises(ValueError, match=message):
        job(spark, odd_site.data_dir, **options)


@pytest.mark.parametrize(
    "job",
    [
        profiling.validation_report,
        profiling.data_quality_checks,
        preparation.preprocess_retention,
        preparation.min_count_sweep,
        preparation.split_temporal,
    ],
)
def test_empty_ratings_produce_nulls_and_zeros(spark, tmp_path, job):
    data_dir = write_site(tmp_path, ratings=[], reviews=[])
    assert_same_rows(job(spark, data_dir), run_sql(job.__name__, data_dir))
