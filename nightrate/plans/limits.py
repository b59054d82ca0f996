"""Size thresholds for choosing an execution strategy, and helpers for collecting and creating small DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightrate.errors import TooLargeError

ROWS_PER_TASK_SETTING = "spark.nightrate.rowsPerTask"
BROADCAST_BYTES_SETTING = "spark.nightrate.broadcastBytes"
# Every column adds to the query plan, so tables with data-dependent columns are rejected above this limit.
MAX_COLUMNS = 10_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a single task may sort or hold in memory."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "1000000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(32 * 2**20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `TooLargeError` instead of truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"there are more than {limit:,} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids the Python workers that a plain list requires."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
