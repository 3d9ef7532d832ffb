"""Text expressions for the content model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a run of two or more letters, numbers or underscores, in any script.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}+"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, WHITE_SPACE_PATTERN, " "))


def extract_terms(text: Column | str) -> Column:
    """Tokenize the text into lowercase terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
