"""Helpers for measuring search cost: shuffle bytes written and number of products computed."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfrank.operators.similarity import exact_scores
from shelfrank.search import projections, strong_pairs, terms
from shelfrank.search.postings import Postings


def measure_shuffle_write_bytes(spark, log_dir, job):
    """Run a job and return its total shuffle write bytes, using an event log written to ``log_dir``."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_uri, conf
    )
    sc.listenerBus().waitUntilEmpty(600_000)
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty(600_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with open(Path(log_dir) / log_name) as log_file:
        task_events = [
            json.loads(line)
            for line in log_file
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        ]
    return sum(
        event["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for event in task_events
        if "Task Metrics" in event
    )


@contextmanager
def counted_products():
    """Count the products computed by the joins in each search phase: 'seeds', 'bounds' and 'exact'."""
    counts = Counter()

    def instrument(phase, func, count_expr="1"):
        def wrapper(*args):
            df = func(*args)
            counts.update({phase: df.agg(F.sum(F.expr(count_expr))).first()[0] or 0})
            return df

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            terms, "_seed_products", instrument("seeds", terms._seed_products)
        )
        patch.setattr(Postings, "products", instrument("bounds", Postings.products))
        for module in (terms, projections, strong_pairs):
            patch.setattr(
                module, "exact_scores", instrument("exact", exact_scores, "shared")
            )
        yield counts
