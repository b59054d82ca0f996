"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from nightrate.functions.columns import column
from nightrate.plans.limits import broadcast_bytes, collect_at_most, shuffle_partitions
from nightrate.plans.staging import MeasuredFrame, checkpoint_and_measure

HOT_KEY_SHARE = 0.001
MIN_SALTS = 256

_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MeasuredFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `lookup` to `df` on `keys` using null-safe equality.

    The lookup table is broadcast if its measured size is within the threshold. Otherwise both sides are shuffled
    and the hot keys of `df` are salted. With no keys, `lookup` must have at most one row, which is added as literals.
    `how` must be `inner` or `left`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if not keys:
        return _join_as_literals(
            df, lookup.frame if isinstance(lookup, MeasuredFrame) else lookup, how
        )
    measured = checkpoint_and_measure(lookup)
    if measured.n_bytes <= broadcast_bytes(df.sparkSession):
        return join_null_safe(df, broadcast(measured.frame), keys, how)
    return _salted_join(df, measured.frame, keys, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from the left side."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _join_as_literals(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    lookup_rows = collect_at_most(lookup, 1, "rows in a lookup table without keys")
    literals = {
        field.name: lit(lookup_rows[0][field.name] if lookup_rows else None).cast(
            field.dataType
        )
        for field in lookup.schema
    }
    return (df if lookup_rows or how == "left" else df.limit(0)).withColumns(literals)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted across all tasks. The frequent-items sketch returns at most 1 / HOT_KEY_SHARE keys.

    The salt is derived from a row's integer columns and its partition ID, which also spreads out exact duplicates.
    Unlike floating-point sums or collected lists, both are stable across task retries.
    """
    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in keys])
    [(hot_key_hashes,)] = (
        df.select(key_hash.alias("key_hash"))
        .freqItems(["key_hash"], HOT_KEY_SHARE)
        .collect()
    )
    salts_per_hot_key = max(shuffle_partitions(df.sparkSession), MIN_SALTS)
    n_salts = (
        when(key_hash.isin(hot_key_hashes), salts_per_hot_key)
        .otherwise(1)
        .cast("bigint")
    )
    integer_cols = [
        column(field.name)
        for field in df.schema
        if isinstance(field.dataType, IntegralType)
    ]
    salted_df = df.withColumn(
        _SALT, pmod(xxhash64(spark_partition_id(), *integer_cols), n_salts)
    )
    salted_lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    return join_null_safe(
        salted_df, salted_lookup.hint("merge"), [*keys, _SALT], how
    ).drop(_SALT)
