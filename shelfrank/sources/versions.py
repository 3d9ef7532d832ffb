"""Versioned output directories with atomic publishing."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfrank.sources import files
from shelfrank.sources.scratch import scratch_path


class VersionedFolder:
    """An output directory with numbered versions, where the highest published version is current.

    A writer populates a new subdirectory, then commits it with a marker in ``_published``. Readers
    therefore never see partial output, an interrupted job leaves the previous version intact, and a
    rerun supersedes it without deleting anything. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        """Use scratch storage if no ``path`` is given."""
        self.spark = spark
        self.path = str(path).rstrip("/") if path else scratch_path(spark, "output")

    def versions(self) -> dict[int, str]:
        """Map published version numbers to their directories, in ascending order."""
        markers = files.child_names(self.spark, f"{self.path}/_published")
        matches = (re.fullmatch(r"v(\d+)-\w+", marker) for marker in markers)
        return {int(match[1]): f"{self.path}/{match[0]}" for match in matches if match}

    def current(self) -> str:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return versions[max(versions)]

    @contextmanager
    def publish(self, version: int | None = None) -> Iterator[str]:
        """Yield a new directory path and publish it as a version if the context exits without an error."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        name = f"v{version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        files.create(self.spark, f"{self.path}/_published/{name}")
