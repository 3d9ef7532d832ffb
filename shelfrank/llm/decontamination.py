"""Detect benchmark contamination in training text using spaced seeds, tolerating word substitutions.

Seed hashes shared by documents and benchmark items select candidate windows. Two windows match if they
are equal after masking some allowed combination of positions, so verification is a join on the masked
hashes (the ``blinded`` column) and needs no pairwise comparison. Items that share text with many others,
such as a common instruction, are grouped to avoid joining a document to each of them individually.
"""

import functools
import itertools
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays
from shelfrank.llm.frames import (
    ROW_KEY,
    join_results,
    key_columns,
    map_chunks,
    materialize,
    merge_spans,
    valid_utf8_text,
)

# ``width`` is the width of the windows that can contain the seed.
_SEED_SCHEMA = "seed long, position int, context array<long>, width int"

# The Bloom filter prunes most training hashes before the join. It is capped at 2^22 64-bit words (32 MB).
_MAX_FILTER_BITS = 22
_BLOOM_PROBE_SHIFTS = (0, 6, 12, 18)

# A masked hash shared by more items than this maps to item groups instead of individual items.
_MAX_UNGROUPED_ITEMS = 8


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced-seed settings. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    A mask hashes the words at its 1s and ignores those at its 0s. For every placement of substitutions, some
    mask must fit in the window without reading any of them; mask sets that could miss a match are rejected.

    An item shorter than the window but with at least ``min_words`` words is treated as a single window. Its
    substitution limit is scaled proportionally and rounded down, and it uses limit + 1 interleaved masks.
    """

    masks: tuple[str, ...] = ("11110111", "111101011", "11001001111")
    window: int = 13
    substitutions: int = 2
    min_words: int = 3

    def __post_init__(self):
        if self.min_words < 1:
            raise ValueError("min_words must be at least 1")
        placements = [
            {shift + pos for pos, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in self.tolerated(self.window):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}"
                )

    @property
    def margin(self) -> int:
        """Maximum number of words between the start of a window and a seed hit inside it."""
        return self.window - min(map(len, self.masks))

    def tolerated(self, width: int) -> list[tuple[int, ...]]:
        """Return every combination of positions at which two windows of this width may differ."""
        return list(
            itertools.combinations(
                range(width), self.substitutions * width // self.window
            )
        )

    def masks_for(self, width: int) -> Sequence[str]:
        if width == self.window:
            return self.masks
        num_masks = len(self.tolerated(width)[0]) + 1
        return [
            "".join("01"[pos % num_masks == idx] for pos in range(width))
            for idx in range(num_masks)
        ]


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` (matched items), ``longest_overlap`` (in words) and its ``item_id``.

    ``benchmark`` has columns ``item_id, text`` and may be of any size. Matching ignores case and
    punctuation. Every overlap as defined by ``seeds`` is found, regardless of position or text length.

    A warning reports how many items are too short to check (see ``find_unchecked_items``). Null and empty
    texts are never flagged. Rows with a null id are still checked; items with a null id count as one item.
    Duplicate rows get the same result, and ties for the longest overlap go to the smaller item id. Result
    columns overwrite input columns of the same name. An empty benchmark flags nothing, and empty input
    produces empty output.
    """
    doc_windows, item_windows = _find_candidate_windows(docs, benchmark, seeds)
    doc_hashes = materialize(
        _hash_masked_windows(
            doc_windows.select("wording", "words").dropDuplicates(["wording"]), seeds
        )
    )
    item_hashes = materialize(
        _hash_masked_windows(item_windows, seeds)
        .join(doc_hashes, "blinded", "left_semi")
        .distinct()
    )
    hash_lookup, members = _group_items_by_hash(item_hashes)
    matches = materialize(
        doc_hashes.join(hash_lookup, "blinded").drop("blinded").distinct()
    )
    summary = _summarize_matches(
        materialize(doc_windows.drop("words").join(matches, "wording")), members
    )
    counts = {
        name: F.coalesce(name, F.lit(0)) for name in ("n_items", "longest_overlap")
    }
    return join_results(docs, materialize(summary)).withColumns(
        counts | {"contaminated": counts["n_items"] > 0}
    )


def find_unchecked_items(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``item_id, n_words`` for items below ``seeds.min_words``, including null and empty texts."""
    return _count_item_words(benchmark).filter(F.col("n_words") < seeds.min_words)


def _count_item_words(benchmark: DataFrame) -> DataFrame:
    def count_words(rows: pa.RecordBatch) -> list:
        return [
            rows["item_id"],
            np.diff(arrays.tokenize_without_punctuation(rows["text"]).bounds),
        ]

    items = benchmark.select("item_id", valid_utf8_text().alias("text"))
    return map_chunks(
        items, "text", count_words, f"item_id {items.dtypes[0][1]}, n_words long"
    )


def _get_window_widths(benchmark: DataFrame, seeds: SpacedSeeds) -> list[int]:
    """Return the window widths the benchmark needs, warning about items that are too short to check."""
    counts = dict(
        _count_item_words(benchmark)
        .groupBy(F.least("n_words", F.lit(seeds.window)))
        .count()
        .collect()
    )
    if num_unchecked := sum(
        count for size, count in counts.items() if size < seeds.min_words
    ):
        warnings.warn(
            f"Benchmark items under {seeds.min_words} words left unchecked: {num_unchecked}"
        )
    return sorted({seeds.window, *(size for size in counts if size >= seeds.min_words)})


def _find_candidate_windows(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return document (``start, end, words, wording``) and item (``item, words``) windows sharing a seed."""
    items = benchmark.select("item_id", valid_utf8_text().alias("text"))
    hash_items = functools.partial(
        _find_seed_hits, seeds=seeds, widths=_get_window_widths(benchmark, seeds)
    )
    item_seeds = materialize(
        map_chunks(
            items, "text", hash_items, f"item_id {items.dtypes[0][1]}, {_SEED_SCHEMA}"
        )
    )
    hash_docs = functools.partial(hash_items, known=_build_bloom_filter(item_seeds))
    texts = docs.select(*key_columns(), valid_utf8_text().alias("text"))
    doc_seeds = materialize(
        map_chunks(
            texts, "text", hash_docs, f"row_id long, version int, {_SEED_SCHEMA}"
        )
    )
    shared_seeds = materialize(
        doc_seeds.select("seed")
        .distinct()
        .join(item_seeds.select("seed").distinct(), "seed")
    )

    def expand_to_windows(seed_hits: DataFrame, *keys: str) -> DataFrame:
        min_shift = F.when(F.col("width") == seeds.window, 0).otherwise(seeds.margin)
        shifts = F.explode(F.sequence(min_shift, F.lit(seeds.margin)))
        candidates = seed_hits.join(shared_seeds, "seed", "left_semi").withColumn(
            "shift", shifts
        )
        candidates = candidates.selectExpr(
            *keys,
            f"position - {seeds.margin} + shift AS start",
            "slice(context, shift + 1, width) AS words",
        )
        return candidates.filter(
            "words[0] IS NOT NULL AND element_at(words, -1) IS NOT NULL"
        ).distinct()

    doc_windows = expand_to_windows(doc_seeds, *ROW_KEY).selectExpr(
        "*", "start + size(words) AS end", "xxhash64(words) AS wording"
    )
    return materialize(doc_windows), expand_to_windows(
        item_seeds, "struct(item_id) AS item"
    ).drop("start")


def _hash_masked_windows(windows: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Replace ``words`` with a hash, emitting one row per allowed combination of masked positions."""
    widths = range(seeds.window + 1)
    bitmasks = (
        [sum(1 << pos for pos in positions) for positions in seeds.tolerated(width)]
        for width in widths
    )
    masks_sql = ", ".join(
        f"array({', '.join(f'{bits}L' for bits in width_masks)})"
        for width_masks in bitmasks
    )
    word_exprs = (
        f"if(getbit(ignored, {pos}) = 1, 0, get(words, {pos}))"
        for pos in range(seeds.window)
    )
    exploded_df = windows.selectExpr(
        "*", f"explode(array({masks_sql})[size(words)]) AS ignored"
    )
    return exploded_df.withColumn(
        "blinded", F.expr(f"xxhash64({', '.join(word_exprs)})")
    ).drop("words", "ignored")


def _group_items_by_hash(item_hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a lookup from masked hash to items or groups, and the ``item, group`` membership table.

    A group consists of all items with exactly the same set of frequent hashes. A frequent hash maps to its
    groups, with a null ``item``; any other hash maps to its individual items, each with its group, if any.
    """
    frequent_hashes = materialize(
        item_hashes.groupBy("blinded")
        .count()
        .filter(F.col("count") > _MAX_UNGROUPED_ITEMS)
    )
    frequent_df, rare_df = (
        item_hashes.join(frequent_hashes, "blinded", how)
        for how in ("left_semi", "left_anti")
    )
    members = materialize(
        frequent_df.groupBy("item").agg(F.bit_xor("blinded").alias("group"))
    )
    groups = frequent_df.join(members, "item").drop("item").distinct()
    hash_lookup = rare_df.join(members, "item", "left").unionByName(
        groups, allowMissingColumns=True
    )
    return materialize(hash_lookup), members


def _summarize_matches(spans: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate matching windows per document. A group match counts as a match for each of its items."""
    max_size = F.max(F.col("end") - F.col("start")).cast("long").alias("size")
    group_spans = materialize(
        merge_spans(spans.filter("item IS NULL"), [*ROW_KEY, "group"])
    )
    item_spans = (
        spans.filter("item IS NOT NULL").drop("wording").withColumn("count", F.lit(1))
    )
    inherited_spans = (
        item_spans.select(*ROW_KEY, "item", "group")
        .distinct()
        .join(group_spans, [*ROW_KEY, "group"])
    )
    all_spans = item_spans.unionByName(inherited_spans.withColumn("count", F.lit(0)))
    min_count = F.min("count").alias("count")
    item_matches = (
        merge_spans(all_spans, [*ROW_KEY, "item"], min_count)
        .groupBy(*ROW_KEY, "item")
        .agg(max_size, min_count)
    )
    group_stats = members.groupBy("group").agg(
        F.min("item").alias("item"), F.count("*").alias("count")
    )
    group_matches = (
        group_spans.groupBy(*ROW_KEY, "group")
        .agg(max_size)
        .join(materialize(group_stats), "group")
        .drop("group")
    )
    by_document = item_matches.unionByName(group_matches).groupBy(*ROW_KEY)
    return by_document.agg(
        F.sum("count").alias("n_items"),
        F.max("size").alias("longest_overlap"),
        F.min(F.struct(-F.col("size"), "item.item_id")).item_id.alias("item_id"),
    )


def _build_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter of the benchmark's seed hashes.

    The size is capped, so a large benchmark only lets more false positives through to the join.
    """
    index_bits = min(_MAX_FILTER_BITS, item_seeds.count().bit_length() + 1)
    probes = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_PROBE_SHIFTS
    )
    nonzero_words = (
        item_seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
        .agg(F.bit_or(F.expr(probes)))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << index_bits, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bloom_filter.view(np.uint64))


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that pass the Bloom filter."""
    filter_words = bloom_filter[
        (hashes >> (65 - len(bloom_filter).bit_length())).view(np.int64)
    ]
    candidates = np.flatnonzero(filter_words)
    for shift in _BLOOM_PROBE_SHIFTS:
        candidates = candidates[
            (filter_words[candidates] >> (hashes[candidates] >> shift & 63) & 1).astype(
                bool
            )
        ]
    return candidates


def _find_seed_hits(
    rows: pa.RecordBatch,
    seeds: SpacedSeeds,
    widths: Sequence[int],
    known: Broadcast | None = None,
) -> list:
    """Return each mask placement with its hash and context words, null-padded at text boundaries.

    ``known`` is the Bloom filter applied to documents. Benchmark items are hashed without it, and for them
    a mask for a window narrower than ``seeds.window`` must span the whole text.
    """
    words = arrays.tokenize_without_punctuation(rows["text"])
    padded = np.concatenate(
        [words.hashes, np.zeros(max(seeds.window, *map(len, seeds.masks)), np.uint64)]
    )
    masks = [(mask, width) for width in widths for mask in seeds.masks_for(width)]
    hits = []
    for mask_idx, (mask, width) in enumerate(masks):
        hashes = np.full(len(words.hashes), mask_idx, np.uint64)
        for pos in (pos for pos, bit in enumerate(mask) if bit == "1"):
            hashes += padded[pos : pos + len(hashes)]
            hashes *= arrays.GOLDEN_RATIO_64
        starts = (
            np.arange(len(hashes))
            if known is None
            else _probe_bloom_filter(hashes, known.value)
        )
        row_idx = arrays.owners(words.bounds, starts)
        is_valid = starts + len(mask) <= words.bounds[row_idx + 1]
        if width < seeds.window and known is None:
            is_valid &= np.diff(words.bounds)[row_idx] == width
        hits.append(
            (
                hashes[starts[is_valid]],
                starts[is_valid],
                row_idx[is_valid],
                np.full(is_valid.sum(), width),
            )
        )
    hashes, starts, row_idx, hit_widths = map(np.concatenate, zip(*hits))
    context_idx = starts[:, None] + np.arange(-seeds.margin, seeds.window)
    out_of_bounds = (context_idx < words.bounds[row_idx, None]) | (
        context_idx >= words.bounds[row_idx + 1, None]
    )
    flat_context = pa.array(
        padded.take(context_idx.ravel(), mode="clip").view(np.int64),
        mask=out_of_bounds.ravel(),
    )
    contexts = pa.ListArray.from_arrays(
        np.arange(len(row_idx) + 1) * context_idx.shape[1], flat_context
    )
    keys = rows.drop_columns("text").take(row_idx).columns
    return [
        *keys,
        hashes.view(np.int64),
        starts - words.bounds[row_idx],
        contexts,
        hit_widths,
    ]
