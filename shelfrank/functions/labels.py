"""User-facing labels and recommendation explanations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.scores import as_column, meets_threshold

# User-facing strings.
PLACEHOLDER_PREFIX = "Book #"
UNKNOWN_TITLE = "Unknown"
COLD_START_EXPLANATION = "Popular book — highly rated by many readers"
EXPLANATIONS = {
    "cf-user": "Based on ratings from similar users",
    "cf-item": "Because users who liked similar books also liked this",
    "content": "Matches your reading profile based on title, author & genre tags",
    "hybrid": "Blended from collaborative and content signals",
}

# Minimum rating count for each profile type and minimum confidence for each match level.
POWER_USER_RATINGS = 20
ACTIVE_USER_RATINGS = 10
STRONG_MATCH = 0.7
MODERATE_MATCH = 0.4


def profile_type(rating_count: Column | str) -> Column:
    """Classify a user as 'power_user', 'active' or 'casual', or null if they have no ratings."""
    count = as_column(rating_count)
    return (
        F.when(count >= POWER_USER_RATINGS, "power_user")
        .when(count >= ACTIVE_USER_RATINGS, "active")
        .when(count > 0, "casual")
    )


def display_title(title: Column | str) -> Column:
    return F.coalesce(F.nullif(title, F.lit("")), F.lit(UNKNOWN_TITLE))


def display_name(user_id: Column | str) -> Column:
    return F.concat(F.lit("User "), as_column(user_id).cast("string"))


def explanation(algorithm: Column | str, confidence: Column | str) -> Column:
    """Build a recommendation's explanation from its algorithm and confidence."""
    explanation_map = F.map_from_arrays(
        F.lit(list(EXPLANATIONS)), F.lit(list(EXPLANATIONS.values()))
    )
    match_level = (
        F.when(meets_threshold(confidence, STRONG_MATCH), "strong")
        .when(meets_threshold(confidence, MODERATE_MATCH), "moderate")
        .otherwise("weak")
    )
    return F.concat(
        explanation_map[as_column(algorithm)],
        F.lit(" ("),
        match_level,
        F.lit(" match)"),
    )
