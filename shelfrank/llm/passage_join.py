"""Exact Jaccard similarity self-join over all passages in a set of text segments.

As in ``set_join``, prefix filtering relies on similar passages sharing one of their rarest shingles.
Consecutive passages with the same rare shingle are grouped into a *run*. Each shingle's distinct source
runs are split into blocks, earliest first. Its unmatched (query) runs are compared with the first block,
then with exponentially larger waves of blocks, in tiles of bounded size. A query run is dropped once all
its passages are marked for removal. Templated text therefore costs one tile per run, and only a passage
with no match is compared with every earlier text variant containing its rare shingles.
"""

import functools

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays
from shelfrank.llm.frames import (
    ROW_KEY,
    arrow_schema,
    map_chunks,
    materialize,
    merge_spans,
)
from shelfrank.operators.combining import union_all
from shelfrank.operators.ranking import running_totals
from shelfrank.session import tasks_for

# ``size`` is the size of a run's smallest shingle set; ``room`` is the maximum size of a set it can match.
_RUN_SCHEMA = (
    "shingle long, row_id long, version int, offset int, start int, end int, size int, room int, "
    "open boolean, wording long"
)
_REPEAT_SCHEMA = "row_id long, version int, start int, end int, source_id long"
_LOCATION_COLUMNS = [*ROW_KEY, "start", "end", "offset"]
_TILE_KEY = ["shingle", "row", "column"]

_BLOCK_RUNS = 1024
_RUNS_PER_TASK = 4096
# Each wave multiplies the total number of blocks a run has been compared with by this factor.
_WAVE_GROWTH = 4
_PASSAGE_BATCH_SIZE = 512


def find_similar_passages(
    stretches: DataFrame, min_words: int, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return materialized ``row_id, version, start, end, source_id`` for passages similar to an earlier one.

    Each row of ``stretches`` is a text segment: a row key, the ``data`` at an ``offset`` in that document,
    and the document's sorted ``spans`` already marked for removal. Passages inside those spans are used
    only as sources.
    """
    match_options = {
        "min_words": min_words,
        "shingle_words": shingle_words,
        "min_percent": min_percent,
    }
    with_counts = _add_shingle_counts(stretches, shingle_words)
    runs = materialize(
        map_chunks(
            with_counts,
            "data",
            functools.partial(_find_rare_shingle_runs, **match_options),
            _RUN_SCHEMA,
        )
    )
    schema = arrow_schema(_REPEAT_SCHEMA)

    def match_tile(tile: pa.Table) -> pa.Table:
        return pa.table(_match_tile(tile, **match_options), schema=schema)

    blocks = _assign_blocks(_find_candidate_runs(runs))
    query_runs = blocks.filter("is_row")
    source_runs = blocks.filter("NOT is_row")
    wave = range(1)
    matches = []
    while True:
        tiles = _tiles(query_runs, source_runs, stretches, wave).groupBy(*_TILE_KEY)
        matches.append(materialize(tiles.applyInArrow(match_tile, _REPEAT_SCHEMA)))
        wave = range(wave.stop, wave.stop * _WAVE_GROWTH)
        query_runs = _filter_uncovered_runs(
            query_runs.filter(F.col("block") >= wave.start), union_all(matches)
        )
        if query_runs.isEmpty():
            return union_all(matches)


def _add_shingle_counts(stretches: DataFrame, shingle_words: int) -> DataFrame:
    """Add ``shared``: the ``position`` and global ``count`` of each segment's non-unique shingles."""

    def extract_shingles(rows: pa.RecordBatch) -> list:
        words = arrays.tokenize_on_whitespace(rows["data"])
        starts = np.flatnonzero(arrays.valid_window_mask(words.bounds, shingle_words))
        row_indices = arrays.owners(words.bounds, starts)
        hashes = arrays.window_hashes(words.hashes, shingle_words)
        return [
            hashes[starts].view(np.int64),
            rows["stretch"].take(row_indices),
            starts - words.bounds[row_indices],
        ]

    segments_with_id = materialize(
        stretches.withColumn("stretch", F.monotonically_increasing_id())
    )
    schema = "shingle long, stretch long, position int"
    shingles = map_chunks(
        segments_with_id.select("stretch", "data"), "data", extract_shingles, schema
    )
    counts = materialize(shingles.groupBy("shingle").count().filter("count > 1"))
    shared_agg = F.collect_list(F.struct("position", "count")).alias("shared")
    shared_by_segment = materialize(
        shingles.join(counts, "shingle").groupBy("stretch").agg(shared_agg)
    )
    return segments_with_id.join(shared_by_segment, "stretch")


def _find_rare_shingle_runs(
    rows: pa.RecordBatch, min_words: int, shingle_words: int, min_percent: int
) -> list:
    """Return ``_RUN_SCHEMA`` columns for each shingle that could be the rarest one shared with a similar passage."""
    words = arrays.tokenize_on_whitespace(rows["data"])
    width = min_words - shingle_words + 1
    hashes = arrays.window_hashes(words.hashes, shingle_words)
    shared = rows["shared"].flatten()
    lengths = rows["shared"].value_lengths()
    positions = (
        np.repeat(words.bounds[:-1], lengths) + shared.field("position").to_numpy()
    )
    positions = positions[
        np.lexsort([hashes[positions], shared.field("count").to_numpy()])
    ]
    is_new = _flag_changes(hashes[positions])
    # Singleton shingles are the rarest, so each gets a unique negative rank.
    shingles = hashes[positions[is_new]]
    ranks = np.arange(-len(hashes), 0, dtype=np.int32)
    ranks[positions] = np.cumsum(is_new) - 1

    passage_starts = np.flatnonzero(arrays.valid_window_mask(words.bounds, min_words))
    singleton_cumsum = arrays.sizes_to_bounds(ranks < 0)
    passage_starts = passage_starts[
        100
        * (singleton_cumsum[passage_starts + width] - singleton_cumsum[passage_starts])
        <= (100 - min_percent) * width
    ]
    windows, prefix_entries = sliding_window_view(ranks, width), []
    for batch in np.array_split(
        passage_starts, len(passage_starts) // _PASSAGE_BATCH_SIZE + 1
    ):
        sorted_ranks = np.sort(windows[batch])
        is_distinct = _flag_changes(sorted_ranks)
        suffix_sizes = np.cumsum(is_distinct[:, ::-1], axis=1, dtype=np.int32)[:, ::-1]
        batch_row, prefix_pos = np.nonzero(
            is_distinct
            & (sorted_ranks >= 0)
            & (100 * suffix_sizes >= min_percent * suffix_sizes[:, :1])
        )
        set_size = suffix_sizes[batch_row, 0]
        max_match_size = (100 + min_percent) * suffix_sizes[
            batch_row, prefix_pos
        ] // min_percent - set_size
        prefix_entries.append(
            (
                sorted_ranks[batch_row, prefix_pos],
                batch[batch_row],
                set_size,
                max_match_size,
            )
        )
    prefix_entries = [np.concatenate(column) for column in zip(*prefix_entries)]
    order = np.argsort(prefix_entries[0], kind="stable")
    rank, passage, set_size, max_match_size = (
        column[order] for column in prefix_entries
    )

    is_uncovered = _flag_uncovered_passages(rows, words, passage_starts, min_words)[
        passage
    ]
    entry_indices = np.arange(len(rank))
    is_boundary = (
        _flag_changes(rank)
        | _flag_changes(passage - entry_indices)
        | _flag_changes(arrays.owners(words.bounds, passage))
    )
    # Split runs every ``width`` passages to bound their size and so that no run contains a source of its own passages.
    run_starts = np.flatnonzero(
        (
            entry_indices
            - np.maximum.accumulate(
                entry_indices * (is_boundary | _flag_changes(is_uncovered))
            )
        )
        % width
        == 0
    )
    first_word = passage[run_starts]
    run_lengths = np.diff(run_starts, append=len(rank))
    row_indices = arrays.owners(words.bounds, first_word)
    shift = (rows["offset"].to_numpy() - words.byte_bounds[:-1])[row_indices]
    passage_hashes = arrays.mix64(
        arrays.window_hashes(words.hashes, min_words)[passage]
    )
    return [
        shingles[rank[run_starts]].view(np.int64),
        *rows.select([*ROW_KEY, "offset"]).take(row_indices).columns,
        words.starts[first_word] + shift,
        words.ends[first_word + run_lengths + min_words - 2] + shift,
        np.minimum.reduceat(set_size, run_starts),
        np.maximum.reduceat(max_match_size, run_starts),
        is_uncovered[run_starts],
        np.add.reduceat(passage_hashes, run_starts).view(np.int64),
    ]


def _flag_changes(values: np.ndarray) -> np.ndarray:
    """Flag values that differ from their predecessor along the last axis. The first is always flagged."""
    flags = np.ones(values.shape, bool)
    flags[..., 1:] = values[..., 1:] != values[..., :-1]
    return flags


def _flag_uncovered_passages(
    rows: pa.RecordBatch,
    words: arrays.TokenizedTexts,
    passage_starts: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Flag the words in ``passage_starts`` whose passage is not fully contained in any removed span."""
    row_indices = np.repeat(np.arange(len(rows)), rows["spans"].value_lengths())
    segment_starts = words.byte_bounds[row_indices]
    segment_ends = words.byte_bounds[row_indices + 1]
    span_starts, span_ends = (
        np.clip(
            endpoints.to_numpy()
            - rows["offset"].to_numpy()[row_indices]
            + segment_starts,
            segment_starts,
            segment_ends,
        )
        for endpoints in rows["spans"].flatten().flatten()
    )
    covered_until = np.append(span_ends, 0)[
        arrays.owners(span_starts, words.starts[passage_starts])
    ]
    flags = np.zeros(len(words.hashes), bool)
    flags[passage_starts] = covered_until < words.ends[passage_starts + min_words - 1]
    return flags


def _find_candidate_runs(runs: DataFrame) -> DataFrame:
    """Return uncovered runs that may have an earlier match (marked ``is_row``), plus their candidate sources."""
    location = F.struct(*ROW_KEY, "start")
    size_bounds = F.min("size").alias("least"), F.max("room").alias("most")
    size_filter = F.expr("least <= room AND size <= most")
    shingle_stats = runs.groupBy("shingle").agg(
        *size_bounds, F.min(location).alias("earliest"), F.count("*").alias("holders")
    )
    query_runs = runs.filter("open").join(
        materialize(shingle_stats.filter("least <= most")), "shingle"
    )
    query_runs = materialize(
        query_runs.filter(size_filter & (location > F.col("earliest"))).select(
            *runs.columns, "holders"
        )
    )
    query_stats = query_runs.groupBy("shingle", "holders").agg(
        *size_bounds, F.max(location).alias("latest")
    )
    tagged_runs = query_runs.drop("holders").withColumn("is_row", F.lit(True))
    tagged_runs = tagged_runs.unionByName(runs.withColumn("is_row", F.lit(False))).join(
        materialize(query_stats), "shingle"
    )
    candidates = tagged_runs.filter(
        F.col("is_row") | (size_filter & (location < F.col("latest")))
    )
    return materialize(
        candidates.select("shingle", *_LOCATION_COLUMNS, "is_row", "wording", "holders")
    )


def _assign_blocks(runs: DataFrame) -> DataFrame:
    """Add ``block``: a source run's own block, or for a query run the last block with an earlier source.

    For skewed shingles whose runs span several blocks, sources are deduplicated by text, keeping the
    earliest. They are numbered with a range-partitioned sort, which spreads even a single shingle over
    many tasks.
    """
    columns = ["shingle", *_LOCATION_COLUMNS, "is_row"]
    is_skewed = F.col("holders") > _BLOCK_RUNS
    single_block_runs = runs.filter(~is_skewed).selectExpr(*columns, "0L AS block")
    skewed_runs = runs.filter(is_skewed)
    if skewed_runs.isEmpty():
        return single_block_runs
    sources_by_text = skewed_runs.filter("NOT is_row").groupBy(
        "shingle", "wording", "is_row"
    )
    earliest_sources = sources_by_text.agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("run")
    ).select("shingle", "run.*", "is_row")
    tagged_runs = union_all(
        [skewed_runs.filter("is_row").select(columns), earliest_sources]
    )
    tagged_runs = materialize(
        tagged_runs.withColumn("sources", F.expr("int(NOT is_row)"))
    )
    with_totals = materialize(
        running_totals(
            tagged_runs, ["shingle", *_LOCATION_COLUMNS, "sources"], "sources"
        )[0]
    )
    shingle_offsets = materialize(
        with_totals.groupBy("shingle").agg(F.min("before").alias("others"))
    )
    block_expr = f"floor((before - others - int(is_row)) / {_BLOCK_RUNS}) AS block"
    with_blocks = (
        with_totals.join(shingle_offsets, "shingle")
        .selectExpr(*columns, block_expr)
        .filter("block >= 0")
    )
    return union_all([single_block_runs, materialize(with_blocks)])


def _tiles(
    seekers: DataFrame, sources: DataFrame, stretches: DataFrame, wave: range
) -> DataFrame:
    """Replicate runs, with their ``data``, to each tile pairing query runs (``seekers``) with a block in ``wave``."""
    last_block = F.least("block", F.lit(wave[-1]))
    grid_sizes = seekers.groupBy("shingle").agg(
        F.ceil(F.count("*") / _BLOCK_RUNS).alias("rows"),
        F.max(last_block).alias("last"),
    )
    wave_runs = union_all(
        [seekers, sources.filter(F.col("block").between(wave[0], wave[-1]))]
    )
    wave_runs = wave_runs.join(materialize(grid_sizes), "shingle").filter(
        "is_row OR block <= last"
    )
    tile_columns = F.sequence(F.lit(wave[0]), last_block)
    tile_rows = F.expr("sequence(0, rows - 1)")
    wave_runs = wave_runs.withColumn(
        "own_row", F.pmod(F.xxhash64(*ROW_KEY, "start"), "rows")
    )
    wave_runs = wave_runs.withColumn(
        "other", F.explode(F.when(F.col("is_row"), tile_columns).otherwise(tile_rows))
    )
    tile_exprs = (
        "if(is_row, own_row, other) AS row",
        "if(is_row, other, block) AS column",
    )
    assignments = materialize(
        wave_runs.selectExpr("shingle", *tile_exprs, "is_row", *_LOCATION_COLUMNS)
    )
    with_text = assignments.join(
        stretches.drop("spans"), [*ROW_KEY, "offset"]
    ).selectExpr(
        *_TILE_KEY,
        "is_row",
        *ROW_KEY,
        "start",
        "substring(data, start - offset + 1, end - start) AS data",
    )
    n_partitions = tasks_for(
        assignments.sparkSession, assignments.count(), _RUNS_PER_TASK
    )
    return with_text.repartition(n_partitions, *_TILE_KEY)


def _filter_uncovered_runs(seekers: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return the query runs (``seekers``) that are not fully covered by ``repeats``."""
    if seekers.isEmpty():
        return seekers
    removed_spans = merge_spans(repeats, ROW_KEY).toDF(
        "cut_id", "cut_version", "cut_start", "cut_end"
    )
    is_covered = F.expr(
        "row_id = cut_id AND version = cut_version AND cut_start <= start AND end <= cut_end"
    )
    return materialize(seekers.join(removed_spans, is_covered, "left_anti"))


def _match_tile(
    tile: pa.Table, min_words: int, shingle_words: int, min_percent: int
) -> list:
    """Match each query passage in a tile to its first similar source, returning ``_REPEAT_SCHEMA`` columns."""
    tile = tile.sort_by([(name, "ascending") for name in (*ROW_KEY, "start")])
    words = arrays.tokenize_on_whitespace(tile["data"].combine_chunks())
    width = min_words - shingle_words + 1
    hashes = arrays.window_hashes(words.hashes, shingle_words)
    passage_starts = np.flatnonzero(arrays.valid_window_mask(words.bounds, min_words))
    run_indices = arrays.owners(words.bounds, passage_starts)
    ids, versions, is_query = (
        tile[name].to_numpy()[run_indices] for name in (*ROW_KEY, "is_row")
    )
    shift = (tile["start"].to_numpy() - words.byte_bounds[:-1])[run_indices]
    starts = words.starts[passage_starts] + shift
    ends = words.ends[passage_starts + min_words - 1] + shift
    doc_offsets = np.cumsum(_flag_changes(ids) | _flag_changes(versions)) << 32

    sources = np.flatnonzero(~is_query)
    passage_hashes = arrays.window_hashes(words.hashes, min_words)[
        passage_starts[sources]
    ]
    sources = sources[np.sort(np.unique(passage_hashes, return_index=True)[1])]
    n_earlier = is_query * np.searchsorted(
        (doc_offsets + ends)[sources], doc_offsets + starts
    )
    shingle_sets = np.sort(
        np.unique(hashes, return_inverse=True)[1][
            passage_starts[:, None] + np.arange(width)
        ]
    )
    first_match = _find_first_similar(
        shingle_sets, sources, n_earlier, run_indices, min_percent
    )

    matched = np.flatnonzero(first_match >= 0)
    source_ids = ids[first_match[matched]]
    n_skipped = matched - np.arange(len(matched))
    group_starts = np.flatnonzero(
        _flag_changes(n_skipped)
        | _flag_changes(run_indices[matched])
        | _flag_changes(source_ids)
    )
    first_passages = matched[group_starts]
    return [
        ids[first_passages],
        versions[first_passages],
        starts[first_passages],
        np.maximum.reduceat(ends[matched], group_starts),
        source_ids[group_starts],
    ]


def _find_first_similar(
    shingle_sets: np.ndarray,
    sources: np.ndarray,
    n_earlier: np.ndarray,
    run_indices: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """For each sorted row of ``shingle_sets``, return its first match among the first ``n_earlier`` sources, or -1."""
    is_distinct = _flag_changes(shingle_sets)
    first_match = np.full(len(shingle_sets), -1)
    set_sizes = is_distinct.sum(axis=1)
    first_source = np.full(shingle_sets.max() + 1, len(sources))
    np.minimum.at(
        first_source,
        shingle_sets[sources].ravel(),
        np.arange(len(sources)).repeat(shingle_sets.shape[1]),
    )
    # A passage's overlap is bounded by the number of its shingles that appear in any earlier source.
    max_overlap = (is_distinct & (first_source[shingle_sets] < n_earlier[:, None])).sum(
        axis=1
    )
    min_source_size = np.maximum(
        max_overlap, set_sizes[sources].min(initial=shingle_sets.shape[1])
    )
    candidates = np.flatnonzero(
        (100 + min_percent) * max_overlap >= min_percent * (set_sizes + min_source_size)
    )
    shingle_to_column = np.zeros(len(first_source), np.intp)

    def encode_multi_hot(rows: np.ndarray, n_columns: int) -> np.ndarray:
        matrix = np.zeros((len(rows), n_columns + 1), np.float32)
        matrix[np.arange(len(rows))[:, None], shingle_to_column[shingle_sets[rows]]] = 1
        return matrix[:, 1:]

    for pending in np.split(
        candidates, np.flatnonzero(_flag_changes(run_indices[candidates]))
    )[1:]:
        vocab = np.unique(shingle_sets[pending])
        n_scanned = 0
        shingle_to_column[vocab] = 1 + np.arange(len(vocab))
        while len(pending):
            source_batch = sources[n_scanned : n_scanned + _PASSAGE_BATCH_SIZE]
            overlap = (
                encode_multi_hot(pending, len(vocab))
                @ encode_multi_hot(source_batch, len(vocab)).T
            ).astype(np.int64)
            is_similar = (100 + min_percent) * overlap >= min_percent * (
                set_sizes[pending, None] + set_sizes[source_batch]
            )
            is_similar &= (
                n_scanned + np.arange(len(source_batch)) < n_earlier[pending, None]
            )
            has_match = is_similar.any(axis=1)
            n_scanned = n_scanned + len(source_batch)
            first_match[pending[has_match]] = source_batch[
                is_similar[has_match].argmax(axis=1)
            ]
            pending = pending[~has_match & (n_earlier[pending] > n_scanned)]
        shingle_to_column[vocab] = 0
    return first_match
