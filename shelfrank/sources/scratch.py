"""Intermediate tables in the cluster's shared checkpoint directory."""

import contextvars
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.files import ManagedFolder

_scope: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scratch", default=None
)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="shelfrank-")
    sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage."""
    return f"{_scope.get() or _shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate tables created within the context when it exits.

    DataFrames built in the context read from those tables, so consume or write them before exiting.
    """
    scratch_dir = ManagedFolder(spark, scratch_path(spark, "run"))
    token = _scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and return a scan of the result.

    Staging survives executor loss and truncates the lineage. It also provides accurate size statistics,
    so Spark broadcasts the result only when it is small. For larger results, Spark can split skewed
    partitions in a join against a plain scan, but not in a join against an unmaterialized aggregate.
    The scan is bound to ``spark``, which defaults to the DataFrame's session.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)
