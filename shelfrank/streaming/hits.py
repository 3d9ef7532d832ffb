"""Match recommendation impressions to subsequent positive ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.dates import DAY_MICROS, period_index
from shelfrank.operators.cleaning import PAIR_KEY, filter_valid_ratings
from shelfrank.operators.metrics import RELEVANT_STARS
from shelfrank.streaming.runner import StreamRun


def stream_list_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = 14,
    work_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Append an impression to the ``hits`` table once its user rates the book positively within the window.

    This is the online counterpart of precision. Either stream may lag by any amount, so the join keeps
    both sides in the state store. Ratings are pre-aggregated to their first and last timestamp per user,
    book and window-length period, to avoid a cross product of each pair's impressions and ratings.
    """
    window_micros = window_days * DAY_MICROS
    rated_micros = F.unix_micros("rated_at")
    with StreamRun(spark, data_dir, work_dir, files_per_batch, poll_seconds) as run:
        impressions = run.feed("shown_books")
        ratings = filter_valid_ratings(run.feed("ratings"))
        rating_spans = (
            ratings.filter(
                (F.col("rating") >= RELEVANT_STARS) & F.isnotnull("rated_at")
            )
            .groupBy(*PAIR_KEY, period_index("rated_at", window_micros).alias("period"))
            .agg(F.min(rated_micros).alias("first"), F.max(rated_micros).alias("last"))
        )
        rating_spans = run.relay(
            "rating_spans", rating_spans, lambda df: df, rating_spans.schema.toDDL()
        )
        run.append_to_table(
            "hits",
            _entries_rated_in_window(
                impressions, rating_spans, window_micros
            ).dropDuplicates(["entry_id"]),
        )
    return run.table("hits", impressions)


def _entries_rated_in_window(
    impressions: DataFrame, rating_spans: DataFrame, window_micros: int
) -> DataFrame:
    """Return impressions with a rating in their attribution window. The result may contain duplicates.

    The window covers the end of the impression's period and the start of the next, so it is enough
    to check the last rating of the former and the first rating of the latter.
    """
    shown_period = period_index("shown_at", window_micros)
    window_start = F.unix_micros("shown_at")
    candidates = impressions.withColumn(
        "period", F.explode(F.array(shown_period, shown_period + 1))
    )
    in_window = F.when(
        F.col("period") == shown_period, F.col("last") >= window_start
    ).otherwise(F.col("first") < window_start + window_micros)
    return (
        candidates.join(rating_spans, [*PAIR_KEY, "period"])
        .filter(in_window)
        .select(impressions.columns)
    )
