"""Tests for physical plan properties that affect performance on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from shelfrank.operators.cleaning import filter_by_min_count
from shelfrank.operators.ranking import add_row_numbers, top_k
from shelfrank.plans import catalogs, preparation
from shelfrank.session import temporary_defaults


@pytest.fixture
def configure(spark):
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    apply_settings(dict(original_settings))


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_site, capsys):
    assert "review_text" not in get_query_plan(
        preparation.preprocess_reviews(spark, odd_site.data_dir), capsys
    )
    plan = get_query_plan(catalogs.popular_by_ratings(spark, odd_site.data_dir), capsys)
    assert "rated_at" not in plan and re.search(
        r"PushedFilters: .*LessThanOrEqual\(rating,5.0\)", plan
    )


def test_top_k_is_limited_before_the_shuffle(spark, capsys):
    top_df = top_k(
        spark.range(100).withColumn("group", F.col("id") % 2), ["group"], ["id"], 3
    )
    assert "row_number(), 3, Partial" in get_query_plan(top_df, capsys)


def test_skew_join_splits_hot_key_partition(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "xxhash64(id) AS user_id", "if(id % 3 = 0, 0, id % 997) AS book_id"
    )
    filtered_df = filter_by_min_count(skewed_df, "book_id", 3)
    assert len(filtered_df.collect()) == 30_000
    assert "skew=true" in get_query_plan(filtered_df, capsys)


def test_rows_are_numbered_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df, count = add_row_numbers(spark.range(1000), [-F.col("id")])
    assert count == 1000 and numbered_df.filter("position = 1000 - id").count() == 1000


def test_temporary_defaults_keep_explicit_values_and_reset_on_exit(spark):
    session = spark.newSession()
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with temporary_defaults(session, {explicit_key: "5", unset_key: "7"}):
        assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
            "8",
            "7",
        )
    assert session.conf.get(unset_key, None) is None
