"""Parquet tables hash-partitioned by key, so that lookups benefit from partition pruning.

They are ordinary partitioned tables. The partition column name encodes the bucket count, as in
``bucket_of_64=17``, and rows with a null key go to bucket -1.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfrank.functions.scores import bucket
from shelfrank.sources import files
from shelfrank.sources.tables import empty_table

_PREFIX = "bucket_of_"
_UNKEYED = -1

# Above the maximum, listing buckets would cost more than it saves; lookups then rely on row group skipping.
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 4096
_BUCKET_ROWS = 300_000


def bucket_count_for_rows(num_rows: int) -> int:
    return min(max(math.ceil(num_rows / _BUCKET_ROWS), _FEWEST_BUCKETS), _MOST_BUCKETS)


class BucketedTable:
    """An append-only table at ``path``, bucketed for lookups by ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._count = None

    def append(self, df: DataFrame, buckets: int | None = None) -> None:
        """Append rows. The first write fixes the bucket count at ``buckets`` or the shuffle partition count."""
        num_buckets = (
            self._bucket_count()
            or buckets
            or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._write(
            df, num_buckets, lambda bucketed, column: bucketed.hint("rebalance", column)
        )

    def fill(self, df: DataFrame, num_rows: int) -> None:
        """Write a new table of about ``num_rows`` rows, assuming no key skew.

        Buckets are evenly sized, so each gets one task. Spark is left to split them only when they are
        too large for a single task.
        """
        num_buckets = bucket_count_for_rows(num_rows)
        if num_buckets == _MOST_BUCKETS:
            self.append(df, num_buckets)
        else:
            self._write(
                df,
                num_buckets,
                lambda bucketed, column: bucketed.repartitionById(num_buckets, column),
            )

    def start_with(self, make_rows: Callable[[], DataFrame]) -> None:
        """Write the initial rows unless already initialized. Retrying an interrupted run may add duplicates."""
        if not files.exists(self.spark, f"{self.path}/_started"):
            self.append(make_rows())
            files.create(self.spark, f"{self.path}/_started")

    def read(self) -> DataFrame:
        return self._scan(self._bucket_count())

    def unkeyed(self) -> DataFrame:
        """Return the rows with a null in any key column."""
        return self._scan(self._bucket_count(), [_UNKEYED])

    def around(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the keys in ``lookup_df``, for a subsequent join.

        The keys' buckets become a partition filter, and their range a filter on the sorted row groups.
        """
        num_buckets = self._bucket_count()
        leading_key = F.col(self.keys[0])
        if not num_buckets:
            return self._scan(num_buckets)
        keys = lookup_df.select(
            *(F.col(key).try_cast(self.schema[key].dataType) for key in self.keys)
        ).dropna()
        key_stats = keys.agg(
            F.collect_set(self._bucket(num_buckets)),
            F.min(leading_key),
            F.max(leading_key),
        )
        bucket_ids, min_key, max_key = key_stats.first()
        return self._scan(num_buckets, sorted(bucket_ids)).filter(
            leading_key.between(min_key, max_key)
        )

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return only the rows matching the keys in ``lookup_df``."""
        matched = self.around(lookup_df).join(
            lookup_df.select(self.keys), self.keys, "left_semi"
        )
        return matched.select(self.schema.names)

    def _write(
        self,
        df: DataFrame,
        num_buckets: int,
        repartition: Callable[[DataFrame, str], DataFrame],
    ) -> None:
        column = f"{_PREFIX}{num_buckets}"
        partitioned = repartition(
            df.to(self.schema).withColumn(column, self._bucket(num_buckets)), column
        )
        partitioned.sortWithinPartitions(column, *self.keys).write.parquet(
            self.path, "append", column
        )

    def _bucket(self, num_buckets: int) -> Column:
        has_key = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in self.keys))
        return F.when(has_key, bucket(num_buckets, *self.keys)).otherwise(_UNKEYED)

    def _bucket_count(self) -> int | None:
        if self._count is None:
            names = (
                name
                for name in files.child_names(self.spark, self.path)
                if name.startswith(_PREFIX)
            )
            self._count = next(
                (int(name.removeprefix(_PREFIX).partition("=")[0]) for name in names),
                None,
            )
        return self._count

    def _scan(
        self, num_buckets: int | None, bucket_ids: list[int] | None = None
    ) -> DataFrame:
        if not num_buckets:
            return empty_table(self.spark, self.schema.toDDL())
        column = StructField(f"{_PREFIX}{num_buckets}", IntegerType())
        df = self.spark.read.schema(StructType([*self.schema, column])).parquet(
            self.path
        )
        return (
            df if bucket_ids is None else df.filter(F.col(column.name).isin(bucket_ids))
        ).drop(column.name)
