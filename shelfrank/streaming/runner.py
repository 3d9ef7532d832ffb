"""Utilities for reading tables as streams and running a job's streaming queries.

All state is kept in Spark's state store and checkpoints. Where Spark does not support another stateful
operator in the same query, a job chains two queries through an intermediate Parquet directory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.operators.upserts import latest
from shelfrank.sources import files
from shelfrank.sources.buckets import BucketedTable
from shelfrank.sources.schemas import LAYOUTS
from shelfrank.sources.scratch import scratch_path, scratch_scope, stage


class StreamRun:
    """Context manager for one run of a streaming job, with checkpoints and tables under ``work_dir``.

    A run resumes from the checkpoints of the previous run with the same ``work_dir``. By default, each
    query processes all available input before the next starts. With ``poll_seconds``, the queries run
    concurrently and the ``with`` block does not exit until one fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        files_per_batch: int | None = None,
        poll_seconds: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir or scratch_path(spark, "stream")
        self._limits = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        self._poll_seconds = poll_seconds
        self._queries = []

    def __enter__(self) -> "StreamRun":
        return self

    def __exit__(self, exc_type, *_) -> None:
        try:
            # Poll each query in turn so that a failure in any of them is raised while the others still run.
            while exc_type is None and not all(
                [query.awaitTermination(1) for query in self._queries]
            ):
                pass
        finally:
            for query in self._queries:
                query.stop()

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def feed(self, table: str) -> DataFrame:
        """Read a Parquet table as a stream with its declared schema, picking up new files in its directory."""
        reader = self.spark.readStream.schema(LAYOUTS[table].ddl).options(
            **self._limits
        )
        path = f"{self.data_dir}/{table}.parquet"
        if files.is_folder(self.spark, path):
            return reader.parquet(path)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"No {table} table in {self.data_dir}")
        # The file source requires a directory or a glob, so match a single file with a glob.
        return reader.parquet(f"{self.data_dir}/{{{table}}}.parquet")

    def append_to_table(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Append a stream to the named Parquet table exactly once, and return that table as a stream."""
        self._start(
            name,
            stream_df.writeStream.format("parquet").option("path", self.path(name)),
        )
        return self.spark.readStream.schema(stream_df.schema).parquet(self.path(name))

    def table(self, name: str, stream_df: DataFrame) -> DataFrame:
        """Return the rows written so far by ``append_to_table`` as a static DataFrame."""
        return self.spark.read.schema(stream_df.schema).parquet(self.path(name))

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "update",
    ) -> None:
        """Call ``handler`` with each micro-batch's new or updated rows and its batch ID.

        On restart the last batch is replayed with the same rows, so ``handler`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(stage(batch_df, self.spark), batch_id)

        self._start(
            name, stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def relay(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        ddl: str,
    ) -> DataFrame:
        """Transform each micro-batch and stream the output with its batch ID. Restarts may duplicate rows."""
        # The glob matches only committed files, and works even if the directory does not exist yet.
        output_df = self.spark.readStream.schema(f"{ddl}, batch bigint").parquet(
            f"{self.path(name)}/*.parquet"
        )

        def write_batch(df: DataFrame, batch_id: int) -> None:
            with_batch_id(transform(df), batch_id).to(output_df.schema).write.parquet(
                self.path(name), "append"
            )

        self.each_batch(name, stream_df, write_batch)
        return output_df

    def change_log(self, name: str, ddl: str, keys: Sequence[str]) -> BucketedTable:
        """Return the change log table, which holds changed rows with their batch ID; see ``current_rows``."""
        return BucketedTable(self.spark, self.path(name), f"{ddl}, batch bigint", keys)

    def log_changes(
        self, name: str, stream_df: DataFrame, keys: Sequence[str]
    ) -> BucketedTable:
        """Append the updated rows of a streaming aggregation to the named change log."""
        log = self.change_log(name, stream_df.schema.toNullable().toDDL(), keys)
        self.each_batch(
            name,
            stream_df,
            lambda df, batch_id: log.append(with_batch_id(df, batch_id)),
        )
        return log

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        seconds = self._poll_seconds
        trigger = (
            {"processingTime": f"{seconds} seconds"}
            if seconds
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=self.path(f"checkpoints/{name}")
        )
        self._queries.append(query)
        if not seconds:
            query.awaitTermination()


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(batch_id).cast("long"))


def current_rows(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key by batch ID. Duplicates from a replayed batch do not affect the result."""
    return latest(changes_df, keys, ["batch"]).drop("batch")
