"""Shared helpers for handling null text, duplicate IDs and column name collisions in corpus operators."""

import json
import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from nightrate.functions.columns import column
from nightrate.plans.joins import lookup_join
from nightrate.plans.staging import checkpoint_and_measure


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with temporary columns."""
    return struct(*map(column, df.columns)).alias("row")


def unpack_row(packed: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse `pack_row` and append `result_columns`, replacing columns with the same names (case-insensitive)."""
    passthrough_columns = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed.select(
        *[col("row")[name].alias(name) for name in passthrough_columns], *result_columns
    )


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Evaluate a struct once per row and append its fields, replacing columns with the same names."""
    temp_name = temp_column_name()
    with_struct = df.withColumn(temp_name, struct_column)
    return (
        with_struct.drop(*with_struct.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def make_text_udf(func: Callable[[str], Any], ddl: str) -> Callable[[Column], Column]:
    """Wrap `func` in an Arrow UDF that receives texts in batches and decodes them one at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(ddl))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(process_batch, ddl)


def collection_literal(value: Any, ddl: str) -> Column:
    """Encode a list or mapping as a single literal, since `lit` would build one expression per element."""
    return from_json(lit(json.dumps(value)), ddl)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass `value` to `func` as a lambda variable so Spark does not re-evaluate it for each array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with null IDs and deduplicate the rest, keeping the row with the smallest hash for each ID.

    Only the ID column and rows with duplicate IDs are shuffled.
    """
    valid_df = df.where(column(key).isNotNull())
    duplicate_ids = checkpoint_and_measure(
        valid_df.groupBy(column(key).alias("id")).count().where("count > 1")
    )
    if not duplicate_ids.n_rows:
        return valid_df
    flagged = lookup_join(
        valid_df.select(column(key).alias("id"), pack_row(valid_df)),
        duplicate_ids,
        ["id"],
        "left",
    )
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    deduplicated = (
        flagged.where(col("count").isNotNull()).groupBy("id").agg(canonical_row)
    )
    return (
        flagged.where(col("count").isNull())
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
