"""Test a worked example with five users and six books, small enough to verify by hand."""

import pyarrow as pa
import pytest

from shelfrank.models.collaborative import CollaborativeModel, NeighborSettings
from shelfrank.models.hybrid import HybridModel
from shelfrank.operators import graph, metrics
from shelfrank.plans.inputs import Inputs
from shelfrank.sources.scratch import scratch_scope
from tests.helpers import assert_same_rows, collect_rows
from tests.small_site import write_site

RATINGS_BY_USER = {
    1: {10: 5, 20: 3, 30: 4},
    2: {10: 4, 20: 2, 40: 5},
    3: {10: 1, 30: 5, 40: 2, 50: 4},
    4: {20: 4, 50: 1},
    5: {60: 3},
}
BOOK_TEXTS = {
    10: "red dragon castle ann lee fantasy epic",
    20: "dragon quest ann lee fantasy",
    30: "space station bob ray scifi epic",
    40: "space dragon bob ray scifi fantasy",
    50: "garden cooking cat fox food",
    60: "cooking space cat fox food scifi",
}


def create_df(spark, columns, rows):
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), columns.split()))


@pytest.fixture(scope="module")
def hybrid(session, tmp_path_factory):
    ratings = [
        (user, book, rating)
        for user, history in RATINGS_BY_USER.items()
        for book, rating in history.items()
    ]
    books = [(book, None, text) for book, text in BOOK_TEXTS.items()]
    empty_tables = dict.fromkeys(("book_tags", "tag_names", "stop_words"), ())
    data_dir = write_site(
        tmp_path_factory.mktemp("six"), ratings=ratings, books=books, **empty_tables
    )
    inputs = Inputs(session, data_dir)
    with scratch_scope(session):
        yield HybridModel.fit(inputs.pairs, inputs.catalog, inputs.stop_words)


def assert_predicts(spark, model, expected):
    rows = model.predict(create_df(spark, "user_id book_id", expected)).collect()
    assert {row[:2]: row.predicted_rating for row in rows} == pytest.approx(
        expected, abs=1e-6
    )


def test_user_based_predictions(spark, hybrid):
    cold_start = {(9, 10): 3.333333, (9, 99): 3.307692, (1, 99): 4}
    assert_predicts(
        spark,
        hybrid.collaborative,
        {(1, 50): 4.31966, (2, 30): 1.666667, (1, 60): 4} | cold_start,
    )
    assert_predicts(
        spark,
        hybrid.collaborative.with_fewer_neighbors(2),
        {(3, 20): 1.5, (4, 10): 4.5},
    )


def test_item_based_predictions(spark, hybrid):
    model = CollaborativeModel.fit(
        hybrid.collaborative.matrix, NeighborSettings("item-item")
    )
    assert_predicts(
        spark, model, {(1, 40): 4.5, (1, 50): 2.517649, (4, 10): 3.742813, (4, 30): 3}
    )


def test_content_predictions(spark, hybrid):
    assert_predicts(
        spark,
        hybrid.content,
        {(1, 40): 3.953758, (1, 50): 4, (3, 20): 1.33949, (9, 10): 3},
    )


def test_hybrid_recommendations(spark, hybrid):
    recommendations_df = hybrid.recommend(create_df(spark, "user_id", [(4,)]), 3)
    assert_same_rows(
        recommendations_df.selectExpr(
            "rank", "book_id", "round(predicted_rating, 6)", "round(confidence, 6)"
        ),
        [
            (1, 60, 2.855582, 0.511396),
            (2, 10, 2.496061, 0.439078),
            (3, 40, 1.833191, 0.318022),
        ],
    )


def test_ranking_metrics(spark):
    ranked_df = create_df(
        spark,
        "user_id rank book_id",
        [(1, *e) for e in enumerate([40, 20, 10, 60, 30], 1)],
    )
    relevant_df = create_df(
        spark, "user_id book_id rating", [(1, book, 4.0) for book in (10, 30, 40)]
    )
    (scores,) = collect_rows(
        metrics.precision_recall(ranked_df, relevant_df, ["user_id"], [3])
    )
    assert scores == pytest.approx((1, 3, 2, 2 / 3, 2 / 3, 2 / 3))
    assert metrics.ndcg(
        ranked_df, relevant_df, ["user_id"], 3
    ).first().ndcg == pytest.approx(0.703918)


def test_long_path_graph_is_single_connected_component(spark):
    book_ids = [i * 37 % 101 for i in range(101)] + list(range(101, 200))
    edges_df = create_df(
        spark,
        "user_id book_id",
        [(u, b) for u in range(199) for b in book_ids[u : u + 2]],
    )
    assert_same_rows(
        graph.connected_components(edges_df).groupBy("component_id").count(), [(0, 399)]
    )
