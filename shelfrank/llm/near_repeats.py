"""Remove near-duplicate passages, using compact windows for candidate generation.

Each interval from ``compact_windows`` is joined to the earliest interval with the same signature, and the
aligned passages are verified by comparing their shingle sets. Passages that differ from the earliest one,
for example because they share only a boilerplate line, then go through the exact ``passage_join`` along
with it. This checks every text variant that shares a signature without expanding signatures into all pairs.
"""

import functools

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays
from shelfrank.llm.compact_windows import (
    INTERVAL_SCHEMA,
    SignatureSettings,
    signature_intervals,
)
from shelfrank.llm.frames import (
    ROW_KEY,
    join_results,
    remove_spans,
    to_keyed_bytes,
    map_chunks,
    materialize,
    merge_spans,
    collect_spans,
)
from shelfrank.llm.passage_join import find_similar_passages
from shelfrank.operators.combining import union_all

_SOURCE_KEY = ["source_id", "source_version"]
_VERIFY_BATCH_SIZE = 2048

# ``data`` is null for verified repeats and populated for segments passed on to the exact join.
_RESULT_SCHEMA = (
    "row_id long, version int, start int, end int, source_id long, data binary"
)


def find_near_repeats(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 3,
) -> DataFrame:
    """Return ``row_id, version, start, end, source_id`` for byte spans that nearly repeat an earlier passage."""
    if not 1 <= shingle_words <= min_words or not 0 < min_percent <= 100 or bands < 1:
        raise ValueError(
            "A passage needs a shingle and a band, and min_percent must be from 1 to 100"
        )
    match_options = {
        "min_words": min_words,
        "shingle_words": shingle_words,
        "min_percent": min_percent,
    }
    texts = to_keyed_bytes(docs)
    shared_intervals = _find_shared_intervals(
        texts, min_words, SignatureSettings(shingle_words, bands, 2)
    )
    pairs = _add_candidate_texts(
        _generate_candidates(shared_intervals.filter("occurrences > 0")), texts
    )
    results = materialize(
        map_chunks(
            pairs,
            "data",
            functools.partial(_verify_candidates, **match_options),
            _RESULT_SCHEMA,
        )
    )
    self_repeats = shared_intervals.filter("occurrences = 0").selectExpr(
        *ROW_KEY, "start", "end", "row_id AS source_id"
    )
    repeats = union_all([self_repeats, results.filter("data IS NULL").drop("data")])
    return union_all(
        [
            repeats,
            find_similar_passages(
                _get_unmatched_segments(results, repeats), **match_options
            ),
        ]
    )


def remove_near_repeats(docs: DataFrame, **options) -> DataFrame:
    """Remove passages of ``min_words`` words that are near-duplicates of an earlier passage.

    A passage is earlier if it has a smaller document id, or a smaller offset in the same document. The
    shingle sets must have a Jaccard similarity of at least ``min_percent``, and overlapping passages must
    match exactly. Text is split on ASCII whitespace and A-Z is lowercased. Every removal is verified, and
    exact duplicates are always removed. An isolated passage at exactly 80% similarity becomes a candidate
    with probability 1 - 0.36 ** ``bands``. Recall is higher for longer or more similar passages, regardless
    of how many unrelated passages share their signatures. Adds the removed ``spans``, their ``source_ids``
    and ``n_bytes, n_removed, n_spans, kept_bytes, kept_text``.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Rows without an id
    are excluded from matching. Rows with the same id and text are treated as one document and get the same
    result; rows with the same id but different texts are ordered by text hash. Existing output columns are
    overwritten, and empty input produces empty output.
    """
    spans = merge_spans(
        find_near_repeats(docs, **options),
        ROW_KEY,
        F.collect_set("source_id").alias("sources"),
    )
    source_ids = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("sources")))
    ).alias("source_ids")
    docs_with_spans = join_results(
        docs, materialize(spans.groupBy(*ROW_KEY).agg(collect_spans(), source_ids))
    )
    return remove_spans(
        docs_with_spans.withColumn("source_ids", F.coalesce("source_ids", F.array()))
    )


def _find_shared_intervals(
    texts: DataFrame, min_words: int, plan: SignatureSettings
) -> DataFrame:
    """Return intervals whose signature occurs more than once, plus runs repeated within their own text."""
    compute_intervals = functools.partial(
        signature_intervals, min_words=min_words, plan=plan
    )
    intervals = map_chunks(texts, "data", compute_intervals, INTERVAL_SCHEMA)
    totals = intervals.groupBy("signature").agg(F.sum("occurrences").alias("total"))
    with_totals = intervals.join(
        materialize(totals.filter("total > 1")), "signature", "left"
    )
    return materialize(
        with_totals.filter("total IS NOT NULL OR occurrences = 0").drop("total")
    )


def _generate_candidates(shared_intervals: DataFrame) -> DataFrame:
    """Pair each span with the earliest span of the same signature, aligned on their shared ``anchor`` token.

    The earliest span is also paired with itself, so it fails verification and goes on to the exact join.
    This is needed because a single anchor cannot align every passage that is similar to it.
    """
    location_columns = [*ROW_KEY, "start", "end", "anchor"]
    earliest = materialize(
        shared_intervals.groupBy("signature").agg(
            F.min(F.struct(*location_columns)).alias("source")
        )
    )
    aligned = shared_intervals.join(earliest, "signature").selectExpr(
        *location_columns,
        "source.row_id AS source_id",
        *(f"source.{name} AS source_{name}" for name in ("version", "start", "end")),
        "source.anchor - anchor AS shift",
    )
    alignment_key = [*ROW_KEY, *_SOURCE_KEY, "shift"]
    min_aggs = (F.min(name).alias(name) for name in ("anchor", "source_start"))
    return materialize(
        merge_spans(
            aligned, alignment_key, *min_aggs, F.max("source_end").alias("source_end")
        )
    )


def _add_candidate_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the text slices for both sides of each candidate, making anchors relative to the slice start.

    ``lead`` is the number of bytes by which the source starts earlier. A source in another document is
    treated as lying entirely before the candidate.
    """
    with_text = candidates.join(texts, ROW_KEY).withColumn(
        "data", F.expr("substring(data, start + 1, end - start)")
    )
    source_texts = texts.select(*ROW_KEY, "data").toDF(*_SOURCE_KEY, "source_data")
    return with_text.join(source_texts, _SOURCE_KEY).selectExpr(
        *ROW_KEY,
        "start",
        "source_id",
        "data",
        "substring(source_data, source_start + 1, source_end - source_start) AS source_data",
        "anchor - start AS anchor",
        "anchor + shift - source_start AS source_anchor",
        "if(row_id = source_id AND version = source_version, start - source_start, source_end) AS lead",
    )


def _verify_candidates(
    pairs: pa.RecordBatch, min_words: int, shingle_words: int, min_percent: int
) -> list:
    """Return spans similar to their aligned source, then spans that are not exact repeats, with their bytes."""
    query = arrays.tokenize_on_whitespace(pairs["data"])
    source = arrays.tokenize_on_whitespace(pairs["source_data"])
    is_exact, edited_starts, source_starts = _align(pairs, query, source, min_words)
    shingle_hashes = [
        arrays.window_hashes(side.hashes, shingle_words) for side in (query, source)
    ]
    is_similar = is_exact.copy()
    for start in range(0, len(edited_starts), _VERIFY_BATCH_SIZE):
        batch = slice(start, start + _VERIFY_BATCH_SIZE)
        left, right = (
            sliding_window_view(side, min_words - shingle_words + 1)
            for side in shingle_hashes
        )
        left = left[edited_starts[batch]]
        right = right[source_starts[batch]]
        union_size = _count_distinct_per_row(np.hstack([left, right]))
        intersection_size = (
            _count_distinct_per_row(left) + _count_distinct_per_row(right) - union_size
        )
        is_similar[edited_starts[batch]] = (
            100 * intersection_size >= min_percent * union_size
        )

    repeat_runs = arrays.find_true_runs(is_similar, query.bounds)
    inexact_runs = arrays.find_true_runs(
        arrays.valid_window_mask(query.bounds, min_words) & ~is_exact, query.bounds
    )
    run_starts, run_ends = np.hstack([repeat_runs, inexact_runs])
    row_indices = arrays.owners(query.bounds, run_starts)
    starts = query.starts[run_starts]
    ends = query.ends[run_ends + min_words - 2]
    data = arrays.flatten_bytes(pairs["data"])[0]
    n_repeats = len(repeat_runs[0])
    span_data = [None] * n_repeats + [
        data[a:b].tobytes() for a, b in zip(starts[n_repeats:], ends[n_repeats:])
    ]
    shift = (pairs["start"].to_numpy() - query.byte_bounds[:-1])[row_indices]
    keys = pairs.select(ROW_KEY).take(row_indices).columns
    return [
        *keys,
        starts + shift,
        ends + shift,
        pairs["source_id"].take(row_indices),
        span_data,
    ]


def _align(
    pairs: pa.RecordBatch,
    query: arrays.TokenizedTexts,
    source: arrays.TokenizedTexts,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Align the query and source side of each pair on their anchors.

    Returns a mask of the words that start an exact repeat, the starting word indices of edited passages
    that lie entirely after their source passages, and the starting word indices of those source passages.
    """
    query_anchor = np.searchsorted(
        query.starts, query.byte_bounds[:-1] + pairs["anchor"].to_numpy()
    )
    source_anchor = np.searchsorted(
        source.starts, source.byte_bounds[:-1] + pairs["source_anchor"].to_numpy()
    )
    shifts = source_anchor - query_anchor
    overlap_starts = np.maximum(query.bounds[:-1], source.bounds[:-1] - shifts)
    overlap_sizes = np.maximum(
        np.minimum(query.bounds[1:], source.bounds[1:] - shifts) - overlap_starts, 0
    )
    query_indices = arrays.concat_ranges(overlap_starts, overlap_sizes)
    source_indices = query_indices + np.repeat(shifts, overlap_sizes)
    mismatch_cumsum = arrays.sizes_to_bounds(
        query.hashes[query_indices] != source.hashes[source_indices]
    )
    byte_shifts = np.repeat(
        query.byte_bounds[:-1] - source.byte_bounds[:-1] - pairs["lead"].to_numpy(),
        overlap_sizes,
    )

    passage_starts = np.flatnonzero(
        arrays.valid_window_mask(arrays.sizes_to_bounds(overlap_sizes), min_words)
    )
    is_edited = (
        mismatch_cumsum[passage_starts + min_words] > mismatch_cumsum[passage_starts]
    )
    query_indices = query_indices[passage_starts]
    source_indices = source_indices[passage_starts]
    start_in_source = query.starts[query_indices] - byte_shifts[passage_starts]
    is_exact = np.zeros(len(query.hashes), bool)
    is_exact[query_indices] = ~is_edited & (
        source.starts[source_indices] < start_in_source
    )
    to_compare = is_edited & (
        source.ends[source_indices + min_words - 1] <= start_in_source
    )
    return is_exact, query_indices[to_compare], source_indices[to_compare]


def _count_distinct_per_row(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, axis=1)
    return 1 + np.count_nonzero(values[:, 1:] != values[:, :-1], axis=1)


def _get_unmatched_segments(
    verification_results: DataFrame, repeats: DataFrame
) -> DataFrame:
    """Merge overlapping segments that differ from their sources, adding the ``spans`` already marked for removal."""
    parts = F.sort_array(F.collect_set(F.struct("start", "data"))).alias("parts")
    segments = merge_spans(
        verification_results.filter("data IS NOT NULL"), ROW_KEY, parts
    )
    new_bytes_expr = "substring(part.data, start + length(head) - part.start + 1)"
    data_expr = (
        f"aggregate(parts, X'', (head, part) -> concat(head, {new_bytes_expr})) AS data"
    )
    removed_spans = merge_spans(repeats, ROW_KEY).groupBy(*ROW_KEY).agg(collect_spans())
    spans_expr = "filter(coalesce(spans, array()), cut -> cut.start < end AND cut.end > start) AS spans"
    return materialize(
        segments.join(removed_spans, ROW_KEY, "left").selectExpr(
            *ROW_KEY, data_expr, "start AS offset", spans_expr
        )
    )
