"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Identical windows are routed to the same shard as follows:

1. A window's *anchor* is its minimizer: the minimum hash of its short substrings. Identical windows
   share an anchor, so a window whose anchor occurs only once is unique and is never sorted.
2. An anchor's *home* is its partition key, derived from one of the chunks that contain it. All windows
   of a duplicated passage therefore share a home and are shuffled as one contiguous segment.
3. Homes are batched into shards, with one suffix array per shard. Adjacent suffixes with a long enough
   common prefix are identical windows, and all but the first occurrence are duplicates.
4. A home that exceeds the shard size is split into partitions. The first occurrences from each partition
   are compared in another pass, using the whole window as the anchor. Each such pass shrinks the remainder.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays
from shelfrank.llm.frames import (
    ROW_KEY,
    arrow_schema,
    join_results,
    remove_spans,
    to_keyed_bytes,
    map_chunks,
    materialize,
    merge_spans,
    collect_spans,
)
from shelfrank.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from shelfrank.operators.combining import union_all

# `data` is null for duplicate spans and non-null for segments that need another pass.
_RESULT_SCHEMA = "row_id long, version int, start int, end int, data binary"

# Byte values are offset to reserve 0 as the shard terminator and 1 as the segment separator.
_FIRST_BYTE = 2


def remove_exact_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document id, then by start offset. Substrings may overlap, never cross
    document boundaries, and are matched against the original input. Adds the removed ``spans`` and
    ``n_bytes, n_removed, n_spans, kept_bytes, kept_text``. ``shard_bytes`` is the approximate amount of
    text a task sorts at once; it does not affect the result.

    Null texts are treated as empty, and long texts are processed in chunks. Rows with a null id are
    excluded from matching and keep their full text. Rows with the same id and text are treated as one
    document and get the same result; rows with the same id and different texts are ordered by text hash.
    Existing output columns are overwritten, and empty input produces empty output.
    """
    if min_bytes < 1 or shard_bytes < 4 * min_bytes:
        raise ValueError(
            "min_bytes must be positive, and shard_bytes at least four times as large"
        )
    pieces = _split_into_chunks(
        to_keyed_bytes(docs), min_bytes, shard_bytes // (2 * min_bytes)
    )
    anchor_bytes = max(1, min(32, min_bytes // 3))
    repeat_dfs = []
    while True:
        result_df = _search(
            _find_candidate_segments(pieces, min_bytes, anchor_bytes),
            min_bytes,
            shard_bytes,
        )
        repeat_dfs.append(result_df.filter("data IS NULL").drop("data"))
        pieces = result_df.filter("data IS NOT NULL").drop("end")
        anchor_bytes = min_bytes
        if pieces.isEmpty():
            break
    spans = (
        merge_spans(union_all(repeat_dfs), ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(collect_spans())
    )
    return remove_spans(join_results(docs, materialize(spans)))


def _split_into_chunks(texts: DataFrame, min_bytes: int, stride: int) -> DataFrame:
    """Split texts into overlapping chunks of up to ``stride`` windows.

    A chunk fills at most half a shard, even when expanded into individual windows.
    """
    starts = F.explode(
        F.sequence(F.lit(0), F.length("data") - min_bytes, F.lit(stride))
    )
    exploded = texts.filter(F.length("data") >= min_bytes).withColumn("start", starts)
    return exploded.withColumn(
        "data", F.substring("data", F.col("start") + 1, stride + min_bytes - 1)
    )


def _find_candidate_segments(
    pieces: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose windows have a non-unique anchor, with their ``home`` partition key."""
    pieces = pieces.withColumn("piece", F.xxhash64(*ROW_KEY, "start"))
    anchors = map_chunks(
        pieces.select("piece", "data"),
        "data",
        functools.partial(
            _find_anchor_runs, min_bytes=min_bytes, anchor_bytes=anchor_bytes
        ),
        "anchor long, piece long, start int, end int, occurrences int",
        chunk_bytes=1 << 16,
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.min(F.hash("piece")).alias("home"), F.sum("occurrences").alias("occurrences")
    )
    repeated_anchors = materialize(
        anchor_counts.filter("occurrences > 1").select("anchor", "home")
    )
    runs = merge_spans(anchors.join(repeated_anchors, "anchor"), ["piece", "home"])
    runs = materialize(
        runs.selectExpr("piece", "home", "start AS skipped", "end - start AS windows")
    )
    segments = pieces.join(runs, "piece").select(
        "home",
        *ROW_KEY,
        F.expr("start + skipped AS start"),
        F.substring(
            "data", F.col("skipped") + 1, F.col("windows") + min_bytes - 1
        ).alias("data"),
    )
    return materialize(segments.distinct())


def _find_anchor_runs(
    pieces: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> list:
    """Find runs of consecutive windows sharing an anchor. A run in which the anchor recurs counts twice."""
    data, bounds = arrays.flatten_bytes(pieces["data"])
    hashes = arrays.window_hashes(
        arrays.pack_limbs(data, anchor_bytes), anchor_bytes, covered=8
    )
    minimizers = arrays.window_minima(hashes, min_bytes - anchor_bytes + 1)
    is_same = minimizers[1:] == minimizers[:-1]
    start_limits = bounds[1:] - min_bytes + 1
    run_bounds = np.concatenate([[True], ~is_same, [True]])
    run_bounds[bounds[:-1]] = run_bounds[start_limits] = True
    run_bounds = np.flatnonzero(run_bounds)
    occurrences = np.ones(len(run_bounds) - 1, np.int32)
    occurrences[
        arrays.owners(
            run_bounds,
            np.flatnonzero(is_same & (hashes[: len(is_same)] == minimizers[1:])),
        )
    ] = 2
    chunk_idx = arrays.owners(bounds, run_bounds[:-1])
    valid_runs = np.flatnonzero(run_bounds[:-1] < start_limits[chunk_idx])
    chunk_idx = chunk_idx[valid_runs]
    starts = run_bounds[valid_runs]
    ends = run_bounds[valid_runs + 1]
    anchors = minimizers[starts].view(np.int64)
    chunk_ids = pieces["piece"].take(chunk_idx)
    return [
        anchors,
        chunk_ids,
        starts - bounds[chunk_idx],
        ends - bounds[chunk_idx],
        occurrences[valid_runs],
    ]


def _search(stretches: DataFrame, min_bytes: int, shard_bytes: int) -> DataFrame:
    """Partition segments by ``home``, salting oversized keys, and search each shard for duplicates."""
    sizes = stretches.groupBy("home").agg(
        F.ceil(F.sum(F.length("data")) / shard_bytes).alias("parts")
    )
    salt = F.pmod(F.xxhash64(*ROW_KEY, "start"), F.col("parts"))
    salted = stretches.join(
        materialize(sizes.filter("parts > 1")), "home", "left"
    ).select(
        F.xxhash64("home", salt).alias("part"),
        F.expr("parts IS NOT NULL AS split"),
        *ROW_KEY,
        "start",
        "data",
    )
    schema = arrow_schema(_RESULT_SCHEMA)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _batch_into_shards(batches, shard_bytes // 2):
            for columns in _find_shard_repeats(shard, min_bytes):
                yield pa.record_batch(columns, schema=schema)

    return materialize(
        salted.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(search, _RESULT_SCHEMA)
    )


def _batch_into_shards(
    batches: Iterator[pa.RecordBatch], min_shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer rows sorted by ``part`` until a shard reaches ``min_shard_bytes``, never splitting a ``part``."""
    buffer, buffered_bytes, current_part = [], 0, None
    for batch in batches:
        offset = 0
        row_sizes = np.diff(arrays.flatten_bytes(batch["data"])[1]).tolist()
        for row_idx, part in enumerate(batch["part"].to_numpy().tolist()):
            if part != current_part and buffered_bytes >= min_shard_bytes:
                yield pa.concat_batches([*buffer, batch[offset:row_idx]])
                buffer, buffered_bytes, offset = [], 0, row_idx
            buffered_bytes = buffered_bytes + row_sizes[row_idx]
            current_part = part
        buffer.append(batch[offset:])
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def _find_shard_repeats(shard: pa.RecordBatch, min_bytes: int) -> Iterator[list]:
    """Yield columns for a shard's duplicate spans, then for the unresolved segments of its salted keys."""
    data, bounds = arrays.flatten_bytes(shard["data"])
    text = np.append(
        np.insert(data.astype(np.int16) + _FIRST_BYTE, bounds[1:], 1), np.int16(0)
    )
    bounds = bounds + np.arange(len(bounds))
    suffix_array = build_suffix_array(text)
    is_group_start = compute_permuted_lcp(text, suffix_array) < min_bytes

    keys = np.column_stack([shard[name].to_numpy() for name in ROW_KEY])
    doc_ranks = np.unique(keys, axis=0, return_inverse=True)[1].ravel()
    offsets = shard["start"].to_numpy() - bounds[:-1]
    is_valid = arrays.valid_window_mask(bounds, min_bytes + 1)
    windows = suffix_array[1:][is_valid[suffix_array[1:]]]
    positions = (
        np.repeat((doc_ranks << 32) + offsets, np.diff(bounds))[windows] + windows
    )
    group_starts = np.flatnonzero(is_group_start[windows])
    earliest = np.repeat(
        np.minimum.reduceat(positions, group_starts),
        np.diff(group_starts, append=len(windows)),
    )
    is_duplicate = np.zeros_like(is_valid)
    is_duplicate[windows] = positions > earliest
    is_unresolved = (
        is_valid
        & ~is_duplicate
        & np.repeat(shard["split"].to_numpy(zero_copy_only=False), np.diff(bounds))
    )

    for mask in (is_duplicate, is_unresolved):
        starts, ends = arrays.find_true_runs(mask, bounds)
        row_idx, ends = arrays.owners(bounds, starts), ends + min_bytes - 1
        content = [None] * len(row_idx)
        if mask is is_unresolved:
            content = [
                data[start:end].tobytes()
                for start, end in zip(starts - row_idx, ends - row_idx)
            ]
        yield [
            *(shard[name].take(row_idx) for name in ROW_KEY),
            starts + offsets[row_idx],
            ends + offsets[row_idx],
            content,
        ]
