"""Session settings and helpers for sizing Spark jobs and running them concurrently."""

import contextvars
import copy
import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK = 2_000_000

# Performance settings, applied only to sessions that the library starts.
_RUNTIME_SETTINGS = {
    # Split skewed partitions (e.g. a bestseller or a bot) even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Many small stages feed a fan-out join, so preserve their parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Ids and ratings compress well, so their on-disk size underestimates the broadcast size.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Use the JVM's case mappings: loading ICU's stalls each new executor for seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The Spark UI is disabled, so detailed query plan descriptions would go unused.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults for sessions that the library starts.
_OWN_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The feeds accept redeliveries of any age, so their state must be able to outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("shelfrank")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in (_RUNTIME_SETTINGS | _OWN_SESSION_SETTINGS).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to any unset session config keys for the duration of the block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings``. The original session remains unchanged and active."""
    clone = copy.copy(spark)
    clone._jsparkSession = spark._jsparkSession.cloneSession()
    vars(clone).pop("conf", None)
    for key, value in settings.items():
        clone.conf.set(key, value)
    return clone


def tasks_for(
    spark: SparkSession, num_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the task count for ``num_rows``: one per core, or more if tasks would exceed ``rows_per_task``.

    Adaptive query execution sizes tasks by their input, which underestimates the work in a fan-out join.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / rows_per_task)
    )


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently, so short stages can use cores that other steps leave idle."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]
