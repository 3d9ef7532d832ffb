"""Inverted index with score upper bounds, used to prune similarity joins on feature.

All vectors use the same feature order, rarest first, and a cell's *tail* is the vector suffix after it.
From a shared feature onward, a dot product can increase by at most the product of the two weights plus a
bound derived from the tail norms (Anastasiu and Karypis, ICDE 2014). The most frequent features, whose
posting lists dominate the cost, have the shortest tails and are pruned first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.scores import bucket
from shelfrank.operators.ranking import top_k
from shelfrank.search.tiles import explode_range
from shelfrank.sources.scratch import stage

BLOCK = ["feature", "block"]

# Bucket each posting list by weight and tail norm into blocks of about this size, up to a maximum grid size.
_BLOCK_POSTINGS = 64
_MAX_STEPS = 64

# Salt skewed blocks so that each join key has at most roughly this many postings.
_PIECE_POSTINGS = 512

_TAIL_STATS = ("norm", "peak", "total")


@dataclass(frozen=True)
class Postings:
    """An inverted index with one posting per target cell.

    ``lists`` holds each feature's posting list ``length``. ``cells`` holds ``feature, block, match_id,
    their_weight`` and tail statistics. ``blocks`` holds each block's ``size`` and min/max statistics. Cells
    also store their tail weights on the ``commonest`` features, so only the remaining tail needs a bound.
    """

    lists: DataFrame
    cells: DataFrame
    blocks: DataFrame
    commonest: list

    @classmethod
    def build(cls, targets: DataFrame, num_top_features: int = 0) -> "Postings":
        """Build the index from ``id, feature, weight`` rows. The input is scanned twice."""
        lengths = stage(targets.groupBy("feature").agg(F.count("*").alias("length")))
        top_features = [
            row.feature
            for row in lengths.orderBy(F.desc("length"), "feature").take(
                num_top_features
            )
        ]
        steps = (
            F.least(
                F.ceil(F.sqrt(F.col("length") / _BLOCK_POSTINGS)), F.lit(_MAX_STEPS)
            )
            - 1e-6
        )
        block = F.floor(F.col("weight") * steps) * _MAX_STEPS + F.floor(
            F.col("norm") * steps
        )
        cells = _with_tail_stats(
            targets.select("id", "feature", "weight"), lengths, top_features
        )
        value_cols = cells.drop("id", "feature", "length").columns
        prefixed_cols = (F.col(name).alias(f"their_{name}") for name in value_cols)
        cells = stage(
            cells.select(
                "feature",
                block.alias("block"),
                F.col("id").alias("match_id"),
                *prefixed_cols,
            )
        )
        blocks = cells.groupBy(*BLOCK).agg(
            F.count("*").alias("size"),
            F.ceil(F.count("*") / _PIECE_POSTINGS).alias("pieces"),
            F.min("their_weight").alias("lowest"),
            F.max("their_weight").alias("highest"),
            *(
                F.max(f"their_{name}").alias(f"their_{name}")
                for name in ("left", *_TAIL_STATS)
            ),
        )
        return cls(lengths, cells, stage(blocks), top_features)

    def terms(self, queries: DataFrame) -> DataFrame:
        """Return query cells on indexed features, with tail statistics; ``left`` is the tail's cell count."""
        return _with_tail_stats(queries, self.lists, self.commonest)

    def reads(self, terms: DataFrame, min_shared: int = 0) -> DataFrame:
        """Join each term to the blocks whose score upper bound reaches the term's ``cutoff``.

        Terms with no such block are dropped, as are pairs that cannot share ``min_shared`` features.
        """
        upper_bound = (
            F.expr("greatest(weight * lowest, weight * highest)") + _tail_bound()
        )
        joined = terms.join(self.blocks, "feature").filter(
            f"least(left, their_left) >= {min_shared - 1}"
        )
        return joined.filter(upper_bound >= F.col("cutoff")).select(
            *terms.columns, "block", "size", "pieces"
        )

    def fetch(self, reads: DataFrame) -> DataFrame:
        """Join each row to its block's postings, salting the join key into ``pieces`` buckets."""
        skewed_blocks = self.blocks.filter("pieces > 1").select(*BLOCK, "pieces")
        salt = F.coalesce(bucket(F.col("pieces"), "match_id"), F.lit(0))
        cells = (
            self.cells.join(skewed_blocks, BLOCK, "left")
            .withColumn("piece", salt)
            .drop("pieces")
        )
        return reads.withColumn("piece", explode_range(F.col("pieces"))).join(
            cells, [*BLOCK, "piece"]
        )

    def products(self, pairs: DataFrame) -> DataFrame:
        """Keep the term-posting pairs whose weight ``product`` plus tail bound ``rest`` reaches the cutoff.

        Every vector pair whose score reaches the cutoff keeps at least the row for its first shared feature.
        """
        tail_bound = _tail_bound()
        if self.commonest:
            weight_cols = [f"carried_{i}" for i in range(len(self.commonest))]
            tail_bound = F.least(
                tail_bound,
                F.expr(
                    " + ".join(f"{c} * their_{c}" for c in [*weight_cols, "others"])
                ),
            )
        scored = pairs.withColumns(
            {"product": F.expr("weight * their_weight"), "rest": tail_bound}
        )
        return scored.filter("product + rest >= cutoff")


def _with_tail_stats(
    cells: DataFrame, lengths: DataFrame, top_features: list
) -> DataFrame:
    frequency_window = Window.partitionBy("id").orderBy(F.desc("length"), "feature")
    tail = frequency_window.rowsBetween(Window.unboundedPreceding, -1)
    stats = {
        "norm": F.sqrt(F.sum(F.expr("weight * weight")).over(tail)),
        "peak": F.max(F.abs("weight")).over(tail),
        "total": F.sum(F.abs("weight")).over(tail),
        "left": F.count("*").over(tail),
    }
    if top_features:
        feature = F.col("feature")
        weight = F.col("weight")
        stats["others"] = F.sqrt(
            F.sum(F.when(~feature.isin(top_features), weight * weight)).over(tail)
        )
        for i, top_feature in enumerate(top_features):
            stats[f"carried_{i}"] = F.sum(F.when(feature == top_feature, weight)).over(
                tail
            )
    return cells.join(lengths, "feature").withColumns(stats).fillna(0, list(stats))


def _tail_bound() -> Column:
    """Bound the tail dot product by Hölder's inequality. The L1/max forms help when vector sizes differ widely."""
    return F.expr("least(norm * their_norm, peak * their_total, total * their_peak)")


def with_sign_and_magnitude(cells: DataFrame) -> DataFrame:
    """Add each weight's ``sign`` and magnitude (``level``), rounded to remove floating-point noise."""
    return cells.selectExpr(
        "*", "weight > 0 AS sign", "rint(abs(weight) * 1e12) / 1e12 AS level"
    )


def deduplicate_vectors(cells: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids among identical vectors, since the rest always lose the tie-break."""
    fingerprints = (
        with_sign_and_magnitude(cells)
        .groupBy("id")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("feature", "sign", "level")).alias("print"),
        )
    )
    return stage(
        cells.join(
            top_k(fingerprints, ["print", "size"], ["id"], max_copies),
            "id",
            "left_semi",
        )
    )
