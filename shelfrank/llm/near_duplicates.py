"""Near-duplicate document detection with min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Each permutation yields two signature values, the minimum and the maximum of a shingle set. Each matches
between two sets with probability equal to their Jaccard similarity, so only half as many permutations are
needed as for MinHash. Documents that match on a whole band share an LSH bucket. Buckets are never expanded
into all pairs:

1. Identical sets are deduplicated to one representative.
2. Each document's full set is compared with those of the bucket leaders (lowest ids) it collides with most
   often. This connects a near-duplicate cluster of any size in linear time.
3. Buckets that still span several connected components go through the exact join in ``set_join``.
"""

import functools
import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import arrays
from shelfrank.llm.frames import (
    ROW_KEY,
    join_results,
    to_keyed_bytes,
    map_chunks,
    materialize,
)
from shelfrank.llm.set_join import find_cross_component_edges
from shelfrank.operators.combining import union_all
from shelfrank.operators.graph import component_roots, replace_with_roots
from shelfrank.operators.ranking import top_k

_MAX_LEADER_ATTEMPTS = 3


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hasher with ``bands * rows`` signature values. Defaults miss 1 in 2 million pairs at similarity 0.8."""

    bands: int = 48
    rows: int = 6
    seed: int = 0

    def __post_init__(self):
        if self.rows < 1 or self.bands < 2 or self.bands % 2:
            raise ValueError(
                "Minima and maxima need the same number of bands, with at least one row"
            )

    def miss_probability(self, similarity: float) -> float:
        return (1 - similarity**self.rows) ** self.bands

    def signatures(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a signature per non-empty set of 64-bit hashes: the per-permutation minima, then the maxima."""
        n_permutations = self.bands * self.rows // 2
        permutations = np.random.default_rng(self.seed).integers(
            1 << 32, size=(n_permutations, 2), dtype=np.uint32
        )
        hashes32 = (values >> 32).astype(np.uint32)
        extrema = np.empty((2 * n_permutations, len(bounds) - 1), np.uint32)
        permuted = np.empty_like(hashes32)
        for i, (multiplier, increment) in enumerate(permutations):
            np.multiply(hashes32, multiplier | 1, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, bounds[:-1], out=extrema[i])
            np.maximum.reduceat(permuted, bounds[:-1], out=extrema[n_permutations + i])
        return extrema.T

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures.reshape(len(signatures), self.bands, self.rows)
        keys = np.arange(self.bands, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        for row in range(self.rows):
            keys = arrays.mix64(keys + banded[:, :, row])
        return keys.view(np.int64)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    hashing: MinMaxHash = MinMaxHash(),
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the lowest id in the connected component, and ``kept`` marks the document with that
    id. Each document is represented by the set of 64-bit hashes of its ``shingle_words``-word shingles.
    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer words forms a single shingle.
    Two documents are connected if their full sets have a Jaccard similarity of at least ``min_percent``.

    Null texts and texts with no words have no shingles or edges. Rows without an id are excluded from
    matching and kept, with 0 shingles and a null component. Rows sharing an id are treated as one document
    with the edges of all its texts. Existing output columns are overwritten, and empty input produces
    empty output.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs a word, and min_percent must be from 1 to 100"
        )
    texts = to_keyed_bytes(docs)
    compute_signatures = functools.partial(
        _compute_signatures, shingle_words=shingle_words, hashing=hashing
    )
    signature_schema = (
        "row_id long, version int, n_shingles long, digest binary, buckets array<long>"
    )
    signatures = materialize(
        map_chunks(texts, "data", compute_signatures, signature_schema)
    )

    digest_groups = signatures.groupBy("digest").agg(
        F.min("row_id").alias("low"), F.max("row_id").alias("last")
    )
    with_representative = signatures.join(
        materialize(digest_groups.filter("low < last").drop("last")), "digest", "left"
    )
    duplicate_edges = with_representative.filter("low < row_id").selectExpr(
        "row_id AS high", "low"
    )
    bucket_members = _find_shared_buckets(
        with_representative.filter("low IS NULL OR low = row_id")
    )

    candidates = texts.join(
        materialize(bucket_members.select("row_id").distinct()), "row_id", "left_semi"
    )
    build_sets = functools.partial(_shingle_set_columns, shingle_words=shingle_words)
    shingle_sets = map_chunks(
        candidates.distinct(),
        "data",
        build_sets,
        "row_id long, version int, items array<long>",
    )
    shingle_sets = materialize(shingle_sets)
    roots = component_roots(
        materialize(
            union_all(
                [
                    duplicate_edges,
                    _link_to_leaders(bucket_members, shingle_sets, min_percent),
                ]
            )
        )
    )

    labeled_members = replace_with_roots(
        bucket_members.withColumn("component", F.col("row_id")), "component", roots
    )
    bucket_status = labeled_members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("is_open")
    )
    unresolved = labeled_members.join(
        materialize(bucket_status.filter("is_open")), "bucket"
    ).select("row_id", "component")
    cross_edges = find_cross_component_edges(
        shingle_sets.join(materialize(unresolved.distinct()), "row_id"), min_percent
    )

    results = signatures.selectExpr(
        *ROW_KEY, "n_shingles", "row_id AS component_id"
    ).distinct()
    results = replace_with_roots(
        replace_with_roots(results, "component_id", roots),
        "component_id",
        component_roots(cross_edges),
    )
    return join_results(
        docs, materialize(results.select(*ROW_KEY, "n_shingles", "component_id"))
    ).withColumns(
        {
            "n_shingles": F.coalesce("n_shingles", F.lit(0)),
            "component_id": F.coalesce("component_id", F.col("doc_id").cast("long")),
            "kept": F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)),
        }
    )


def _find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return ``bucket, row_id, leader`` for buckets with multiple documents; ``leader`` is the lowest id."""
    entries = signatures.select("row_id", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("row_id").alias("leader"), F.max("row_id").alias("last")
    )
    return materialize(
        entries.join(
            materialize(buckets.filter("leader < last").drop("last")), "bucket"
        )
    )


def _link_to_leaders(
    bucket_members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    collision_counts = (
        bucket_members.filter("leader < row_id").groupBy("row_id", "leader").count()
    )
    top_leaders = top_k(
        collision_counts, ["row_id"], [-F.col("count"), "leader"], _MAX_LEADER_ATTEMPTS
    )
    pairs = top_leaders.join(shingle_sets, "row_id").join(
        shingle_sets.selectExpr("row_id AS leader", "items AS others"), "leader"
    )
    intersection_size = F.size(F.array_intersect("items", "others")).cast("long")
    total_size = F.size("items").cast("long") + F.size("others")
    similar_pairs = pairs.filter(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    )
    return similar_pairs.selectExpr("row_id AS high", "leader AS low")


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of rows with words, their concatenated sorted shingle sets, and the set bounds."""
    words = arrays.tokenize_on_whitespace(texts)
    row_indices = np.flatnonzero(np.diff(words.bounds))
    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    padded = np.insert(
        words.hashes, np.repeat(words.bounds[row_indices + 1], shingle_words - 1), 0
    )
    hashes = arrays.window_hashes(padded, shingle_words)
    starts = words.bounds[row_indices] + np.arange(len(row_indices)) * (
        shingle_words - 1
    )
    counts = np.maximum(np.diff(words.bounds)[row_indices] - shingle_words + 1, 1)
    values = np.concatenate(
        [
            hashes[:0],
            *(np.sort(hashes[start : start + n]) for start, n in zip(starts, counts)),
        ]
    )
    bounds = arrays.sizes_to_bounds(counts)
    is_distinct = values != np.roll(values, 1)
    is_distinct[bounds[:-1]] = True
    return row_indices, values[is_distinct], arrays.sizes_to_bounds(is_distinct)[bounds]


def _compute_signatures(
    texts: pa.RecordBatch, shingle_words: int, hashing: MinMaxHash
) -> list:
    row_indices, values, bounds = _build_shingle_sets(texts["data"], shingle_words)
    digests = [
        hashlib.sha256(values[start:end]).digest()[:16]
        for start, end in zip(bounds, bounds[1:])
    ]
    buckets = hashing.buckets(hashing.signatures(values, bounds))
    bucket_lists = pa.ListArray.from_arrays(
        np.arange(len(bounds)) * hashing.bands, buckets.ravel()
    )
    return [
        *texts.select(ROW_KEY).take(row_indices).columns,
        np.diff(bounds),
        digests,
        bucket_lists,
    ]


def _shingle_set_columns(texts: pa.RecordBatch, shingle_words: int) -> list:
    row_indices, values, bounds = _build_shingle_sets(texts["data"], shingle_words)
    return [
        *texts.select(ROW_KEY).take(row_indices).columns,
        pa.ListArray.from_arrays(bounds, values.view(np.int64)),
    ]
