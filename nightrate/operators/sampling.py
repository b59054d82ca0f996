"""Deterministic, seeded sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, row_number

from nightrate.functions.hashing import SEED, seeded_hash
from nightrate.plans.joins import lookup_join

MAGNITUDE = "_magnitude"


def sample_rows(df: DataFrame, key: str, n: int, seed: int = SEED) -> DataFrame:
    """Return the `n` rows with the smallest seeded hashes of a unique key, or all rows if there are fewer."""
    return df.orderBy(seeded_hash(col(key), seed), key).limit(n)


def with_magnitude(df: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add the `MAGNITUDE` column: the log2 bucket of the key's seeded hash."""
    return df.withColumn(MAGNITUDE, floor(log2(seeded_hash(col(key), seed) + 1.0)))


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    n: int,
    seed: int = SEED,
    counts: DataFrame | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Sample up to `n` rows per group, equivalent to applying `sample_rows` to each group.

    A first pass counts each group's hashes by log2 bucket, which gives a guaranteed upper bound on the smallest
    `n` hashes. Only rows within that bound, at most about 2n per group, are shuffled.
    If `df` is expensive to compute, supply `counts` (group columns, `MAGNITUDE` and a partial `count`) to skip that pass.
    Set `small_groups` when every group is known to fit in one task; each group is then sorted in full.
    """
    candidates = (
        df if small_groups else _filter_candidates(df, group_cols, key, n, seed, counts)
    )
    hash_window = Window.partitionBy(*group_cols).orderBy(
        seeded_hash(col(key), seed), key
    )
    return (
        candidates.withColumn("_place", row_number().over(hash_window))
        .filter(col("_place") <= n)
        .drop("_place")
    )


def _filter_candidates(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    n: int,
    seed: int,
    counts: DataFrame | None,
) -> DataFrame:
    bucketed_df = with_magnitude(df, key, seed)
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(MAGNITUDE)
    )
    cutoffs = (
        (bucketed_df.withColumn("count", lit(1)) if counts is None else counts)
        .groupBy(*group_cols, MAGNITUDE)
        .agg(F.sum("count").alias("count"))
        .withColumn("n_smaller", cumulative_count - col("count"))
        .filter(col("n_smaller") < n)
        .groupBy(*group_cols)
        .agg(F.max(MAGNITUDE).alias("_cutoff"))
    )
    return (
        lookup_join(bucketed_df, cutoffs, group_cols)
        .filter(col(MAGNITUDE) <= col("_cutoff"))
        .drop(MAGNITUDE, "_cutoff")
    )
