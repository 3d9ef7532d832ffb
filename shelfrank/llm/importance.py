"""Select documents similar to a target corpus by importance resampling over hashed n-grams.

Both corpora are represented as bags of hashed n-grams. A document's log importance weight is the mean
target-to-source log probability ratio of its n-grams. Adding Gumbel noise and taking the top scores gives
a weighted sample without replacement (Xie et al., NeurIPS 2023). Log values are stored in fixed point
(thousandths), so sums are exact regardless of order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.frames import (
    ROW_KEY,
    join_results,
    chunks,
    key_columns,
    map_chunks,
    materialize,
)
from shelfrank.llm.ngram_table import Grams, GramTable, xxhash64
from shelfrank.operators.ranking import add_row_numbers

# Only per-bucket values are collected to the driver or broadcast: at most 32 MB.
MAX_BUCKETS = 1 << 22

_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Word n-grams of length ``shortest`` to ``longest``, hashed into buckets with CRC-32."""

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if (
            not 1 <= self.shortest <= self.longest
            or not 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Need 1 <= shortest <= longest and 1 to {MAX_BUCKETS} buckets, not {self}"
            )

    def intern(self, texts: pa.Array) -> tuple[Grams, GramTable]:
        ngrams = Grams.of(texts, self.shortest, self.longest)
        return ngrams, GramTable.intern(ngrams, xxhash64(ngrams), self.buckets)

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count n-grams per bucket across all texts, pre-aggregating so each task emits a bucket once."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for chunk in chunks(batches, "data"):
                _, table = self.intern(chunk["data"])
                np.add.at(counts, table.bucket, table.count)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        partial_counts = docs.select(_text_bytes()).mapInArrow(
            count_partition, "bucket long, count long"
        )
        totals = partial_counts.groupBy("bucket").sum("count").toArrow()
        counts = np.zeros(self.buckets, np.int64)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket target-to-source log probability ratios (``gains``), in thousandths of a nat."""

    features: HashedNgrams
    gains: np.ndarray


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit per-bucket log ratios on the ``text`` of all rows in both DataFrames, with add-one smoothing.

    Null and empty texts are ignored, and duplicate rows all count. Empty input gives a uniform distribution.
    """
    source_counts, target_counts = (features.count(df) + 1.0 for df in (docs, target))
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(
        features, np.floor(_UNITS_PER_NAT * np.log(ratios)).astype(np.int64)
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Add ``n_words``, ``n_features``, ``weight``, ``score`` and, for sampled documents, ``rank``.

    The weight is the floor of the mean log ratio. The score adds Gumbel noise that depends only on the seed
    and the id. Among documents with at least ``min_words`` words, the top ``percent`` by score are sampled,
    rounding the sample size down and breaking ties by smaller id. Ranks come from a range-partitioned sort
    of ids and scores.

    Texts are never truncated. Null and empty texts have no features and a weight of 0. Rows with a null id
    use a text hash instead. Duplicate rows count as one candidate and share its rank. Existing output
    columns are overwritten, and empty input produces empty output.
    """
    if not 0 <= percent <= 100:
        raise ValueError(
            f"The share to draw must be from 0 to 100 percent, not {percent}"
        )
    features = model.features
    gains_bc = docs.sparkSession.sparkContext.broadcast(model.gains)

    def compute_weights(batch: pa.RecordBatch) -> list:
        ngrams, table = features.intern(batch["data"])
        totals = np.zeros(len(batch), np.int64)
        n_features = np.bincount(ngrams.owners, minlength=len(batch))
        np.add.at(totals, ngrams.owners, gains_bc.value[table.bucket][table.slot])
        return [
            *batch.select(ROW_KEY).columns,
            ngrams.word_counts,
            n_features,
            totals // np.maximum(n_features, 1),
        ]

    ddl = "row_id long, version int, n_words long, n_features long, weight long"
    weighted = map_chunks(
        docs.select(*key_columns(), _text_bytes()), "data", compute_weights, ddl
    )
    scored = materialize(
        weighted.distinct().withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    is_candidate = F.col("n_words") >= min_words
    ranked, n_candidates = add_row_numbers(
        scored.filter(is_candidate), [-F.col("score"), *ROW_KEY]
    )
    rank = F.when(F.col("position") <= percent * n_candidates // 100, F.col("position"))
    ranked = ranked.withColumn("rank", rank).drop("position")
    return join_results(
        docs, ranked.unionByName(scored.filter(~is_candidate), allowMissingColumns=True)
    )


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary").alias("data")


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("row_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    return F.floor(-_UNITS_PER_NAT * F.log(-F.log(uniform)))
