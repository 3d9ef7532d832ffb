"""Rating error metrics and recommendation list metrics.

A list is a group of rows with the same values of ``keys``, which must include ``user_id``.
Duplicate books in a list are counted once per occurrence.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.scores import EPSILON, as_column
from shelfrank.operators.cleaning import PAIR_KEY
from shelfrank.operators.combining import union_all
from shelfrank.operators.ranking import top_k
from shelfrank.operators.similarity import (
    as_matrix_entries,
    exact_scores,
    similarity_matrix,
)
from shelfrank.search.products import sum_products_within_lists
from shelfrank.search.tiles import tile_cells
from shelfrank.session import run_concurrently, tasks_for
from shelfrank.sources.scratch import stage

RELEVANT_STARS = 3.0
CUTOFFS = (5, 10, 20)

# Default popularity for unrated books, and the lower bound applied before taking the logarithm.
_UNKNOWN_POPULARITY = 0.5
_MIN_POPULARITY = 1e-10

# Maximum list length and user history length for which diversity enumerates book pairs.
_SHORT_LIST = 64
_SHORT_HISTORY = 64
# Maximum fan-out per book when joining short lists to users with long histories.
_MAX_BROADCAST_USERS = 64


def error_metrics(predicted: Column | str = "predicted_rating") -> list[Column]:
    """Return ``rmse`` and ``mae`` aggregates of a prediction against ``rating``; null for empty input."""
    error = F.abs(F.col("rating") - as_column(predicted))
    return [F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("mae")]


def relevant_pairs(pairs: DataFrame, min_rating: float = RELEVANT_STARS) -> DataFrame:
    return pairs.filter(F.col("rating") >= min_rating).select(*PAIR_KEY, "rating")


def precision_recall(
    ranked: DataFrame,
    relevant: DataFrame,
    keys: Sequence[str],
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Compute hits, precision, recall and F1 per ``k`` for each list whose user has relevant books.

    Precision divides by the list length for lists shorter than ``k``. The top entries of each list are
    collected into one array and joined to the user's ``relevant`` pairs, which must be distinct.
    """
    cutoffs = list(map(int, cutoffs))
    top_entries = F.collect_list(
        F.when(F.col("rank") <= max(cutoffs), F.struct("rank", "book_id"))
    )
    shown_counts = [
        F.expr(f"count_if(rank <= {k}) AS shown_{index}")
        for index, k in enumerate(cutoffs)
    ]
    cutoff_structs_sql = ", ".join(
        f"struct({k} AS k, max(shown_{index}) AS shown, "
        f"sum(array_size(filter(hit_ranks, rank -> rank <= {k}))) AS hits)"
        for index, k in enumerate(cutoffs)
    )
    return (
        ranked.groupBy(*keys)
        .agg(top_entries.alias("head"), *shown_counts)
        .join(relevant.selectExpr("user_id", "book_id AS liked_id"), "user_id")
        .withColumn(
            "hit_ranks", F.expr("filter(head, entry -> entry.book_id = liked_id).rank")
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("wanted"),
            F.expr(f"array({cutoff_structs_sql}) AS cutoffs"),
        )
        .select(*keys, "wanted", F.inline("cutoffs"))
        .selectExpr(
            *keys,
            "k",
            "hits",
            "hits / shown AS precision_at_k",
            "hits / wanted AS recall_at_k",
            "2 * hits / (shown + wanted) AS f1_at_k",
        )
    )


def ndcg(
    ranked: DataFrame, relevant: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Compute binary ``ndcg`` and rating-weighted ``ndcg_graded`` at ``k`` for users with relevant books."""

    def build_dcg_aggregates(prefix: str) -> list[Column]:
        return [
            F.expr(
                f"sum(if(rating IS NULL, 0, 1) / log2(rank + 1)) AS {prefix}_binary"
            ),
            F.expr(f"sum(coalesce(rating, 0) / log2(rank + 1)) AS {prefix}_graded"),
        ]

    ideal_ranking = top_k(relevant, ["user_id"], [-F.col("rating"), "book_id"], k)
    return (
        ranked.filter(f"rank <= {int(k)}")
        .select(*keys, "rank", "book_id")
        .join(relevant, PAIR_KEY, "left")
        .groupBy(*keys)
        .agg(*build_dcg_aggregates("own"))
        .join(
            ideal_ranking.groupBy("user_id").agg(*build_dcg_aggregates("ideal")),
            "user_id",
        )
        .selectExpr(
            *keys,
            "own_binary / ideal_binary AS ndcg",
            "own_graded / ideal_graded AS ndcg_graded",
        )
    )


def reciprocal_rank(
    entries: DataFrame,
    relevant: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Compute ``reciprocal_rank`` for each list that contains a relevant book.

    The rank of the first hit is found by counting the entries up to it, which avoids sorting the lists.
    """
    keyed_entries = entries.select(*keys, "book_id", F.struct(*order_by).alias("place"))
    first_hits = (
        keyed_entries.join(relevant, PAIR_KEY, "left_semi")
        .groupBy(*keys)
        .agg(F.min("place").alias("hit"))
    )
    up_to_hit = keyed_entries.join(stage(first_hits), list(keys)).filter("place <= hit")
    return up_to_hit.groupBy(*keys).agg(F.expr("1 / count(*) AS reciprocal_rank"))


def novelty(entries: DataFrame, pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``list_length`` and ``novelty``, the mean self-information of a list's books in bits."""
    user_count = pairs.agg(F.count_distinct("user_id")).scalar()
    rating_counts = pairs.groupBy("book_id").count()
    popularity = stage(
        rating_counts.select(
            "book_id", (F.col("count") / user_count).alias("popularity")
        )
    )
    popularity_sql = (
        f"greatest(coalesce(popularity, {_UNKNOWN_POPULARITY}D), {_MIN_POPULARITY}D)"
    )
    return (
        entries.join(popularity, "book_id", "left")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("list_length"),
            F.expr(f"avg(abs(log2({popularity_sql}))) AS novelty"),
        )
    )


def diversity(
    entries: DataFrame, known_books: DataFrame, vectors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``diversity``, the mean cosine distance over a list's ``pair_count`` pairs of known books.

    Also returns ``unique_share``, the fraction of distinct books. ``vectors`` are the books' unit vectors.
    A join shuffles one row per pair of entries, so short lists use a tiled sweep once their pairs exceed one tile.
    """
    list_sizes = stage(entries.groupBy(*keys).count())
    is_short = f"count <= {_SHORT_LIST}"
    entry_count, estimated_pairs, long_list_count = list_sizes.selectExpr(
        f"sum(if({is_short}, count, 0))",
        f"coalesce(sum(if({is_short}, count * count / 2, 0)), 0)",
        f"count_if(NOT {is_short})",
    ).first()
    needs_cast = entries.schema["book_id"].dataType != vectors.schema["id"].dataType
    if estimated_pairs <= tile_cells(entries.sparkSession) or needs_cast:
        totals = [_list_totals_by_join(entries, known_books, vectors, keys)]
    else:
        totals = []
        if long_list_count:
            long_lists = stage(list_sizes.filter(f"NOT {is_short}"))
            totals = [
                _list_totals_by_join(
                    entries.join(long_lists, list(keys), "left_semi"),
                    known_books,
                    vectors,
                    keys,
                )
            ]
            entries = entries.join(long_lists, list(keys), "left_anti")
        totals.append(
            _list_totals_by_sweep(entries, entry_count, known_books, vectors, keys)
        )
    mean_distance_sql = "1 - try_divide(coalesce(similarity, 0), pair_count)"
    return (
        union_all(totals)
        .withColumn("pair_count", F.expr("known * (known - 1) div 2"))
        .selectExpr(
            *keys,
            "pair_count",
            f"if({mean_distance_sql} >= {EPSILON}D, {mean_distance_sql}, 0D) AS diversity",
            "if(length > 1, books / length, 0D) AS unique_share",
        )
    )


def _list_totals_by_sweep(
    entries: DataFrame,
    entry_count: int,
    known_books: DataFrame,
    vectors: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Compute the same totals as ``_list_totals_by_join`` for short lists with ``entry_count`` total entries."""
    distinct_books_sql = (
        "array_size(array_distinct(ids)) + int(length > array_size(ids)) AS books"
    )
    lists = (
        entries.groupBy(*keys)
        .agg(F.collect_list("book_id").alias("ids"), F.count("*").alias("length"))
        .select(
            F.struct(*keys, F.expr(distinct_books_sql), "length").alias("list"), "ids"
        )
    )
    known_ids = known_books.selectExpr("book_id AS id", "1D AS note")
    totals = sum_products_within_lists(
        lists, entry_count, vectors.join(known_ids, "id", "left_semi"), known_ids
    )
    return totals.selectExpr("list.*", "bigint(notes) AS known", "similarity")


def _list_totals_by_join(
    entries: DataFrame, known_books: DataFrame, vectors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each list's ``length``, distinct ``books``, ``known`` entries and their total ``similarity``."""

    def count_books() -> tuple[DataFrame, DataFrame]:
        book_counts = stage(
            entries.groupBy(*keys, "book_id")
            .agg(F.count("*").alias("times"))
            .join(
                known_books.selectExpr("book_id", "true AS is_known"), "book_id", "left"
            )
        )
        list_stats = book_counts.groupBy(*keys).agg(
            F.count("*").alias("books"),
            F.sum("times").alias("length"),
            F.expr("sum(if(is_known, times, 0)) AS known"),
        )
        return book_counts, stage(
            list_stats.withColumn("list", F.monotonically_increasing_id())
        )

    listed_vectors = vectors.join(
        stage(entries.selectExpr("book_id AS id").distinct()), "id", "left_semi"
    )
    (book_counts, list_stats), (cells, matrix) = run_concurrently(
        entries.sparkSession,
        count_books,
        partial(_split_by_history_length, listed_vectors),
    )
    known_entries = book_counts.filter("is_known").join(list_stats, list(keys))
    estimated_pairs = list_stats.selectExpr(
        f"coalesce(sum(pow(least(books, {_SHORT_LIST}), 2) / 2), 0)"
    ).first()[0]
    totals = _similarity_within_lists(
        known_entries.selectExpr(
            "list", "book_id AS id", "times", f"books > {_SHORT_LIST} AS is_long"
        ),
        cells,
        matrix,
        tasks_for(entries.sparkSession, estimated_pairs),
    )
    return list_stats.join(totals, "list", "left").drop("list")


def _split_by_history_length(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flag cells of long histories as ``is_heavy``; build a similarity matrix, with diagonal, from the rest."""
    heavy_users = stage(
        vectors.groupBy("feature").count().filter(f"count > {_SHORT_HISTORY}")
    )
    cells = stage(
        vectors.join(heavy_users, "feature", "left").selectExpr(
            *vectors.columns, "count IS NOT NULL AS is_heavy"
        )
    )
    light_cells = cells.filter("NOT is_heavy")
    diagonal = light_cells.groupBy(
        F.col("id").alias("id_a"), F.col("id").alias("id_b")
    ).agg(F.expr("sum(weight * weight) AS similarity"))
    return cells, stage(
        union_all([similarity_matrix(light_cells).drop("shared"), diagonal])
    )


def _similarity_within_lists(
    entries: DataFrame, cells: DataFrame, matrix: DataFrame, num_partitions: int
) -> DataFrame:
    """Sum the cosine similarities over all pairs of entries in each ``list``.

    Cosine similarity is a sum over users, so it can be split by user. Short lists look up their pairs
    in the matrix built from short histories. Long lists and long histories are never expanded into
    pairs: a user contributes ((sum of w)^2 - sum of w^2) / 2 over the books they share with the list.
    For a popular book, that join would fan out to all of its heavy users, so short lists also look up
    the heavy users' contribution to that book's similarities in the matrix.
    """
    heavy_cells = cells.filter("is_heavy")
    heavy_user_counts = stage(heavy_cells.groupBy("id").count())
    short_list_entries = (
        entries.filter("NOT is_long")
        .join(heavy_user_counts, "id", "left")
        .fillna(0, ["count"])
    )
    short_lists = short_list_entries.groupBy("list").agg(
        F.collect_list(F.struct("count", "id", "times")).alias("books")
    )
    pairs = (
        stage(short_lists)
        .repartition(num_partitions, "list")
        .selectExpr("list", "books", "explode(books) AS a")
        .selectExpr("list", "a", "explode(books) AS b")
        .filter("a.id < b.id OR (a.id = b.id AND a.times > 1)")
    )
    high_fanout_pairs = pairs.filter(
        f"greatest(a.count, b.count) > {_MAX_BROADCAST_USERS}"
    ).selectExpr("least(a, b).id AS id", "greatest(a, b).id AS match_id")
    heavy_scores = stage(
        exact_scores(stage(high_fanout_pairs.distinct()), heavy_cells, heavy_cells)
    )
    similarity_lookup = union_all([matrix, as_matrix_entries(heavy_scores)])
    pair_count_sql = (
        "double(a.times) * if(a.id = b.id, (a.times - 1) / 2, b.times) AS times"
    )
    pair_contributions = (
        pairs.selectExpr("list", "a.id AS id_a", "b.id AS id_b", pair_count_sql)
        .join(similarity_lookup, ["id_a", "id_b"])
        .selectExpr("list", "times * similarity AS similarity")
    )
    low_fanout_entries = short_list_entries.filter(f"count <= {_MAX_BROADCAST_USERS}")
    joined_cells = [
        low_fanout_entries.join(heavy_cells, "id"),
        entries.filter("is_long").join(cells, "id"),
    ]
    contribution_sql = (
        "(pow(sum(times * weight), 2) - sum(times * weight * weight)) / 2 AS similarity"
    )
    user_contributions = (
        union_all(joined_cells).groupBy("list", "feature").agg(F.expr(contribution_sql))
    )
    return (
        union_all([pair_contributions, user_contributions])
        .groupBy("list")
        .agg(F.sum("similarity").alias("similarity"))
    )
