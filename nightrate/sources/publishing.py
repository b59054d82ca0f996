"""Atomic, versioned publishing of job outputs.

A job writes its tables to a new version directory, then commits it by creating an empty marker file of the same name:

    output/v000001-3f9c02ab/...
    output/v000002-77d1e5c4/...
    output/_published/v000001-3f9c02ab

Readers use the latest committed version. A rerun therefore replaces the entire previous output, a job that
fails midway (version 2 above) leaves the previous output readable, and nothing has to be deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from nightrate.sources import files

MARKER_FOLDER = "_published"


def published_versions(spark: SparkSession, output_dir: str) -> dict[int, str]:
    """Return the directory of each committed version, keyed by version number."""
    markers = files.list_names(spark, f"{output_dir}/{MARKER_FOLDER}")
    return {int(name[1:].partition("-")[0]): f"{output_dir}/{name}" for name in markers}


def current_version(spark: SparkSession, output_dir: str) -> str | None:
    """Return the directory of the latest committed version, or None if nothing has been published."""
    versions = published_versions(spark, output_dir)
    return versions[max(versions)] if versions else None


@contextmanager
def publish(
    spark: SparkSession, output_dir: str, number: int | None = None
) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block exits without an exception."""
    if number is None:
        number = max(published_versions(spark, output_dir), default=0) + 1
    name = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
    yield f"{output_dir}/{name}"
    files.create_file(spark, f"{output_dir}/{MARKER_FOLDER}/{name}")
