"""Helpers for combining DataFrames without a join operator."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_all(summaries)
    return combined.selectExpr(*(f"max({name}) AS {name}" for name in combined.columns))


def broadcast_cross_join(df: DataFrame, small_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with a small DataFrame, such as a ``top_n`` result, using a scalar subquery."""
    rows = small_df.agg(F.collect_list(F.struct(*small_df.columns))).scalar()
    return df.withColumn("_list", rows).select(*df.columns, F.inline("_list"))
