"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def get_latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, preserving nulls in its other columns.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of duplicates.
    """
    value_cols = [name for name in df.columns if name != key]
    latest_row = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(key).agg(latest_row.alias("newest")).select(key, "newest.*")
