"""Numeric column expressions for ratings and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating scale bounds and midpoint, and the confidence assigned to non-personalized recommendations.
MIN_RATING = 1.0
MAX_RATING = 5.0
NEUTRAL_RATING = 3.0
FALLBACK_CONFIDENCE = 0.3

# Differences below this are floating-point noise.
EPSILON = 1e-9


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def rank_key(score: Column | str) -> Column:
    """Quantize a score to integer units of 1e-9 so that summation order cannot break ties."""
    return F.floor(as_column(score) * 1e9 + 0.5)


def descending_score_key(score: Column | str) -> Column:
    """Return an ascending sort key that puts the highest score first."""
    return -rank_key(score)


def meets_threshold(score: Column | str, threshold: float) -> Column:
    return rank_key(score) >= round(threshold * 1e9)


def snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= EPSILON, 0.0).otherwise(value)


def clip(
    value: Column | str, low: float = MIN_RATING, high: float = MAX_RATING
) -> Column:
    """Clamp a non-null value to a range, which defaults to the rating scale."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), as_column(value))


def similarity_to_rating(similarity: Column | str) -> Column:
    """Linearly rescale a similarity in [0, 1] to the rating scale."""
    return as_column(similarity) * (MAX_RATING - MIN_RATING) + MIN_RATING


def is_valid_rating() -> Column:
    """Check that a row has a user id, a book id and an in-range rating. Never evaluates to null."""
    return F.expr(
        "user_id IS NOT NULL AND book_id IS NOT NULL AND rating IS NOT NULL "
        f"AND rating >= {MIN_RATING}D AND rating <= {MAX_RATING}D"
    )


def sample_stddev(value: Column | str) -> Column:
    """Aggregate to the sample standard deviation, returning exactly 0 if two or more values are all equal."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.stddev_samp(value))


def bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket in ``[0, num_buckets)``. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
