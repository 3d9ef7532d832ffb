"""Tests for counting hits across many recommendation lists."""

from shelfrank.operators.metrics import precision_recall
from shelfrank.session import with_settings
from tests.helpers import assert_same_rows
from tests.work import measure_shuffle_write_bytes


def test_hits_are_counted_without_shuffling_a_row_per_recommendation(spark, tmp_path):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    spark = with_settings(spark, settings)
    results = []
    book_expr = "id * 618034 % 1000003 AS book_id"
    ranked_df = spark.range(100_000).selectExpr(
        "id div 20 AS user_id", "int(1 + id % 20) AS rank", book_expr
    )
    # Each user has three relevant books: those at ranks 3 and 8, and one that is not recommended.
    relevant_df = ranked_df.filter("rank IN (3, 8, 9)").selectExpr(
        "user_id", "if(rank = 9, -1, book_id) AS book_id"
    )
    metrics_df = precision_recall(
        ranked_df, relevant_df.selectExpr("*", "4D AS rating"), ["user_id"], (5, 30)
    )
    shuffle_bytes = measure_shuffle_write_bytes(
        spark, tmp_path, lambda: results.append(metrics_df.toArrow())
    )
    expected_by_cutoff = (5, 1, 1 / 5, 1 / 3, 2 / 8), (30, 2, 2 / 20, 2 / 3, 4 / 23)
    assert_same_rows(
        results[0], [(user, *row) for user in range(5000) for row in expected_by_cutoff]
    )
    assert shuffle_bytes < 15 * 100_000
