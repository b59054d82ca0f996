"""Feature selection and column profiling."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct, when
from pyspark.sql.types import BooleanType, NumericType, StructField

from nightrate.functions.columns import column
from nightrate.preparation.cleaning import DISCARDED_COLUMNS, is_leak
from nightrate.preparation.encoding import get_indicators

IDENTIFIERS = ("id", "host_id")


def feature_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric and boolean feature columns, excluding the label, target leakage and all-null columns."""
    candidates = [
        field.name
        for field in df.schema
        if _infer_role(field) == "feature" and field.name not in exclude
    ]
    # Indicators are never null, so only the other columns need a non-null count.
    nullable_cols = sorted(set(candidates) - get_indicators(df).keys())
    [(n_rows, counts)] = df.agg(
        count("*"), array([count(column(name)) for name in nullable_cols])
    ).collect()
    non_null_counts = dict(zip(nullable_cols, counts, strict=True))
    return [name for name in candidates if non_null_counts.get(name, n_rows)]


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's `role` and non-null count (`n_values`), plus label and feature ranges, in one pass."""
    profiles = array([_profile_column(field) for field in df.schema])
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def _infer_role(field: StructField) -> str:
    """Infer a column's role from its name and data type alone."""
    if field.name == "price":
        return "label"
    if field.name in DISCARDED_COLUMNS:
        return "discarded"
    if is_leak(field.name):
        return "leak"
    return (
        "feature"
        if isinstance(field.dataType, NumericType | BooleanType)
        else "not_numeric"
    )


def _profile_column(field: StructField) -> Column:
    role = _infer_role(field)
    values = column(field.name)
    n_values = count(values)
    lo, hi = (
        (F.min(values), F.max(values))
        if role in ("label", "feature")
        else (lit(None), lit(None))
    )
    return struct(
        lit(field.name).alias("column_name"),
        (
            when(n_values == 0, "empty").otherwise(role)
            if role == "feature"
            else lit(role)
        ).alias("role"),
        n_values.alias("n_values"),
        lo.cast("double").alias("min_value"),
        hi.cast("double").alias("max_value"),
    )
