"""Point-in-time matching of captures against URL blocklists and allowlists, as of each fetch time.

A list entry has ``list_name, pattern, action, listed_at`` and optionally ``expires_at``. A pattern is a
domain, which also matches its subdomains, with an optional path prefix matched on whole segments
(``example.com/shop``). The action is 'block', 'allow' or 'remove', which takes the pattern off the list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.frames import join_results, materialize

# In ascending order of precedence.
ACTIONS = ("remove", "allow", "block")

# Parses a URL or pattern: scheme and user info, host (group 1), port, and path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*\]|[^\s/?#:]*+)"
    r"(?::[0-9]*+)?+([^?#]*)"
)
_RULE_KEY = ["list_name", "pattern"]


def _extract_host(url_col: str) -> Column:
    host = F.rtrim(F.lower(F.regexp_extract(url_col, _URL_PATTERN, 1)), F.lit("."))
    return F.nullif(host, F.lit(""))


def _extract_path_segments(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url_col, _URL_PATTERN, 2)), "/"), ""
    )


def _period_index(timestamp_col: str, period_days: int) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / (period_days * 86_400))


def build_validity_intervals(entries: DataFrame, period_days: int = 7) -> DataFrame:
    """Return each entry's validity interval as ``list_name, pattern, action, valid_from, valid_to``.

    An entry is valid from its date until it expires or the next entry for the same list and pattern
    supersedes it; a null ``valid_to`` is open-ended. Ties on date are broken by action (block, then allow,
    then remove), then by latest expiry. Entries without a host, a date or a known action are ignored.
    A null list name is treated as a regular value.
    """
    expiry = F.col("expires_at") if "expires_at" in entries.columns else F.lit(None)
    normalized = entries.filter(_extract_host("pattern").isNotNull()).select(
        F.col("list_name").cast("string"),
        F.concat_ws(
            "/", _extract_host("pattern"), _extract_path_segments("pattern")
        ).alias("pattern"),
        F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("precedence"),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        expiry.cast("timestamp").alias("expires_at"),
    )
    top_entry = F.max(
        F.struct("precedence", F.isnull("expires_at"), "expires_at")
    ).alias("entry")
    changes = normalized.filter("precedence > 0 AND valid_from IS NOT NULL").groupBy(
        *_RULE_KEY, "valid_from"
    )
    bucket_key = F.struct(
        *_RULE_KEY, _period_index("valid_from", period_days).alias("period")
    )
    changes = materialize(changes.agg(top_entry).withColumn("slot", bucket_key))

    # Bucket each pattern's history by period, so a long history is never sorted in a single task.
    buckets = changes.groupBy("slot").agg(F.min("valid_from").alias("first"))
    next_bucket_start = F.lead("first").over(
        Window.partitionBy("slot.list_name", "slot.pattern").orderBy("first")
    )
    next_in_bucket = F.lead("valid_from").over(
        Window.partitionBy("slot").orderBy("valid_from")
    )
    intervals = changes.join(
        buckets.select("slot", next_bucket_start.alias("later")), "slot"
    ).select(
        *_RULE_KEY,
        F.lit(list(ACTIONS))[F.col("entry.precedence") - 1].alias("action"),
        "valid_from",
        F.least(F.coalesce(next_in_bucket, "later"), "entry.expires_at").alias(
            "valid_to"
        ),
    )
    return intervals.filter(
        "action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def filter_urls(
    captures: DataFrame, entries: DataFrame, period_days: int = 7
) -> DataFrame:
    """Annotate captures (``url, fetched_at``) using the matching list entries active at fetch time.

    ``n_active`` counts those entries. The best match supplies ``list_name, pattern, action, valid_from``
    and is chosen by longest domain, then longest path, then block over allow, then smallest list name.
    ``blocked`` is true if its action is 'block'. Intervals include their start and exclude their end.
    ``period_days`` sets the bin size of the range join and does not affect the result.

    Captures without a fetch time or a host (e.g. a null or empty url) match nothing and are not blocked;
    the same applies to all captures if there are no entries. Hosts and paths may be of any length, and
    duplicate rows get the same result. Existing output columns are overwritten, and empty input gives
    empty output.
    """
    intervals = build_validity_intervals(entries, period_days).withColumns(
        {
            "labels": F.size(F.split(F.substring_index("pattern", "/", 1), r"\.")),
            "depth": F.size(F.split("pattern", "/")) - 1,
        }
    )
    intervals = materialize(intervals)
    join_keys = {
        "url_key": F.unhex(F.md5("url")),
        "fetched_at": F.col("fetched_at").cast("timestamp"),
    }
    fetches = (
        captures.select("url", *(expr.alias(name) for name, expr in join_keys.items()))
        .dropna()
        .distinct()
    )
    candidates = _expand_candidate_patterns(
        fetches, *intervals.agg(F.max("labels"), F.max("depth")).first()
    )
    matched = candidates.join(
        materialize(intervals.select("pattern").distinct()), "pattern", "left_semi"
    )
    matched = materialize(
        matched.select(
            *join_keys,
            "pattern",
            _period_index("fetched_at", period_days).alias("period"),
        )
    )

    period_intervals = (
        matched.select("pattern", "period").distinct().join(intervals, "pattern")
    )
    last_period = F.coalesce(_period_index("valid_to", period_days), "period")
    overlapping = materialize(
        period_intervals.filter(
            F.col("period").between(
                _period_index("valid_from", period_days), last_period
            )
        )
    )
    active = matched.join(overlapping, ["pattern", "period"]).filter(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    entry_cols = ["list_name", "pattern", "action", "valid_from"]
    best_match = F.min(
        F.struct(
            -F.col("labels"), -F.col("depth"), F.col("action") != "block", *entry_cols
        )
    )
    results = active.groupBy(*join_keys).agg(
        F.count("*").alias("n_active"), best_match.alias("entry")
    )
    results = materialize(
        results.select(
            *join_keys, "n_active", *(f"entry.{name}" for name in entry_cols)
        )
    )
    return join_results(captures, results, join_keys).withColumns(
        {
            "n_active": F.coalesce("n_active", F.lit(0)),
            "blocked": F.col("action").eqNullSafe("block"),
        }
    )


def _expand_candidate_patterns(
    fetches: DataFrame, max_labels: int | None, max_depth: int | None
) -> DataFrame:
    """Explode each fetch into every ``pattern`` that could match it, up to the longest listed pattern."""
    parsed = fetches.withColumns(
        {
            "labels": F.split(_extract_host("url"), r"\."),
            "segments": _extract_path_segments("url"),
        }
    )
    label_counts = F.sequence(
        F.lit(1), F.least(F.size("labels"), F.lit(max_labels or 1))
    )
    depths = F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_depth or 0)))
    exploded = parsed.dropna(subset="labels").withColumn(
        "count", F.explode(label_counts)
    )
    domain = F.array_join(F.slice("labels", -F.col("count"), "count"), ".")
    pattern = F.concat_ws("/", domain, F.slice("segments", 1, "depth"))
    return exploded.withColumn("depth", F.explode(depths)).withColumn(
        "pattern", pattern
    )
