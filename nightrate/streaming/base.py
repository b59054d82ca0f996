"""Shared streaming infrastructure: file ingestion, deduplication and checkpoint recovery."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nightrate.errors import InputError
from nightrate.sources import files, schemas
from nightrate.sources.publishing import current_version, publish
from nightrate.streaming.tables import BatchTable

MAX_FILES_PER_BATCH = 1000
RESULT_FOLDER = "result"

# Late records are always accepted, so there is no watermark to evict state. Store it on disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, assuming rows with the same key are identical. Only keys are stored in state.

    `dropDuplicates` alone would shuffle all duplicates of a row to one task, so each task deduplicates locally first.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_keys = np.empty(0, np.int64)
        for batch in batches:
            keys, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(
                first_indices[~np.isin(keys, previous_keys, assume_unique=True)]
            )
            previous_keys = keys

    return stream.mapInArrow(deduplicate_partition, stream.schema).dropDuplicates([key])


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from a source directory into tables under `work_dir`.

    On restart, Spark replays any uncommitted micro-batch from the checkpoint in `work_dir`, and `BatchTable` makes
    the replay idempotent. Restarting with the same `work_dir` therefore preserves exactly-once semantics.
    """

    source_columns: ClassVar[Mapping[str, str]]

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        self.spark = spark
        self.work_dir = work_dir

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_no: int) -> None:
        """Write a prepared micro-batch to the job's tables. `batch_no` starts at 1."""

    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed micro-batch."""
        version_dir = current_version(self.spark, f"{self.work_dir}/{RESULT_FOLDER}")
        if version_dir is None:
            raise InputError(f"no result has been published in {self.work_dir} yet")
        return self.spark.read.parquet(version_dir)

    def start(
        self,
        source: str,
        interval: str | None = None,
        max_files: int = MAX_FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. `1 minute`). If omitted, process available files and stop."""
        if files.is_file(self.spark, source):
            # The file stream source requires a directory or glob, so express a single file as a glob.
            parent_dir, separator, name = source.rpartition("/")
            source = f"{parent_dir}{separator}{{{name}}}"
        reader = self.spark.readStream.schema(
            schemas.to_ddl(self.source_columns)
        ).option("maxFilesPerTrigger", max_files)
        writer = (
            self.prepare(reader.parquet(source))
            .writeStream.option("checkpointLocation", f"{self.work_dir}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        with _STREAM_START_LOCK, _session_defaults(self.spark, STATE_DEFAULTS):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def table(self, name: str, **options) -> BatchTable:
        return BatchTable(self.spark, f"{self.work_dir}/{name}", **options)

    def publish_result(self, result: DataFrame, batch_no: int) -> None:
        with publish(
            self.spark, f"{self.work_dir}/{RESULT_FOLDER}", batch_no
        ) as version_dir:
            result.write.parquet(version_dir)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # State is only committed when the batch is consumed, so materialize it even if a replay writes nothing.
            batch.count()
            self.process(batch, batch_id + 1)
        finally:
            batch.unpersist()


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query retains the config it starts with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
