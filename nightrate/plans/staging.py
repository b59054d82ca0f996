"""Checkpointing and staging of intermediate results in shared storage, so they survive executor loss."""

import tempfile
import threading
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from nightrate.functions.columns import column
from nightrate.plans.limits import rows_per_task

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FIELD_BYTES = 8
_SMALL_TABLE_ROWS = 50_000
_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="nightrate-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame like `checkpoint`, but as Parquet so that later reads benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class MeasuredFrame(NamedTuple):
    """A checkpointed DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_one_task(self) -> bool:
        return self.n_rows <= rows_per_task(self.frame.sparkSession)

    @property
    def gathered(self) -> DataFrame:
        """The DataFrame, coalesced to one partition if it is small enough that a shuffle would cost more than a sort."""
        return (
            self.frame.coalesce(1) if self.n_rows <= _SMALL_TABLE_ROWS else self.frame
        )


class SmallGroups(NamedTuple):
    """A DataFrame of any size whose groups are each known to fit in one task, so it needs no checkpoint or size check."""

    frame: DataFrame

    @property
    def fits_one_task(self) -> bool:
        return True

    @property
    def gathered(self) -> DataFrame:
        return self.frame


def checkpoint_and_measure(df: DataFrame | MeasuredFrame) -> MeasuredFrame:
    """Checkpoint and measure a DataFrame, unless already measured, so that callers can choose an execution strategy."""
    if isinstance(df, MeasuredFrame):
        return df
    metrics = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            metrics,
            count("*").alias("rows"),
            F.sum(_estimate_row_bytes(df.schema)).alias("bytes"),
        )
    )
    return MeasuredFrame(
        checkpointed_df, metrics.get["rows"], metrics.get["bytes"] or 0
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    variable_field_sizes = [
        coalesce(octet_length(column(field.name).cast("string")), lit(0))
        for field in schema
        if isinstance(field.dataType, StringType | ArrayType | MapType | StructType)
    ]
    return sum(
        variable_field_sizes, lit(_FIELD_BYTES * (len(schema) + 1)).cast("bigint")
    )
