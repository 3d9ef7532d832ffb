"""Ranking operators that avoid shuffling a whole table or group into a single task.

Every ``order_by`` is a list of ascending sort keys, the last of which must be a unique tiebreaker.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.sources.scratch import stage

Order = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit on the map side too, so a large group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {int(k)}")


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows of a DataFrame, with a 1-based ``rank``."""
    entry = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*df.columns).alias("row")
    )
    top_rows = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("best"))
    )
    return top_rows.select(F.posexplode("best.row")).selectExpr(
        "pos + 1 AS rank", "col.*"
    )


def add_row_numbers(df: DataFrame, order_by: Order) -> tuple[DataFrame, int]:
    """Return all rows with a 1-based global ``position``, and the total row count.

    The data is range-partitioned; a row's position is its row number within its partition plus the
    sizes of the preceding partitions. Only one summary row per partition is collected to the driver.
    """
    partitioned = _range_partition(df, order_by)
    summary = (
        partitioned.groupBy("_range").agg(F.count("*"), F.max("_serial")).collect()
    )
    stats_by_id = {
        partition_id: (size, max_serial) for partition_id, size, max_serial in summary
    }
    partition_stats = [
        stats_by_id.get(partition_id, (0, 0))
        for partition_id in range(max(stats_by_id, default=0) + 1)
    ]
    end_positions = list(itertools.accumulate(size for size, _ in partition_stats))
    offsets = F.lit(
        [
            end - max_serial
            for end, (_, max_serial) in zip(end_positions, partition_stats)
        ]
    )
    position = F.col("_serial") + F.get(offsets, F.col("_range"))
    return (
        partitioned.withColumn("position", position).drop("_range", "_serial"),
        end_positions[-1],
    )


def running_totals(
    df: DataFrame, order_by: Order, size_col: str
) -> tuple[DataFrame, int]:
    """Return all rows with ``before``, the exclusive running sum of the integer ``size_col``, and the total."""
    partitioned = _range_partition(df, order_by)
    sums = dict(partitioned.groupBy("_range").sum(size_col).collect())
    offsets = [
        0,
        *itertools.accumulate(
            sums.get(partition_id, 0)
            for partition_id in range(max(sums, default=0) + 1)
        ),
    ]
    local_prefix_sum = F.sum(size_col).over(
        Window.partitionBy("_range").orderBy("_serial")
    ) - F.col(size_col)
    prefix_sum = local_prefix_sum + F.get(F.lit(offsets), F.col("_range"))
    return (
        partitioned.withColumn("before", prefix_sum).drop("_range", "_serial"),
        offsets[-1],
    )


def _range_partition(df: DataFrame, order_by: Order) -> DataFrame:
    id_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    return stage(df.orderBy(*order_by).selectExpr("*", *id_exprs))
