"""Range partitioning with explicit boundaries, so that a row can also be sent to adjacent partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, lit, when

from nightrate.llm.rows import collection_literal
from nightrate.operators.sampling import sample_rows

MAX_RANGES = 2**15
KEYS_PER_RANGE = 32


def sample_range_boundaries(df: DataFrame, key: str, n_ranges: int) -> list:
    """Return ascending values of `key` that split the rows into at most `n_ranges` ranges of roughly equal size.

    The boundaries come from a seeded sample of bounded size. The sample only affects load balancing, never results.
    """
    sample = sample_rows(
        df.select(key), key, KEYS_PER_RANGE * min(n_ranges, MAX_RANGES)
    )
    return sorted({value for (value,) in sample.collect()})[
        KEYS_PER_RANGE::KEYS_PER_RANGE
    ]


def range_partition_id(key: Column, boundaries: Sequence, key_type: str) -> Column:
    """Return the partition ID: the number of boundaries less than or equal to `key`, found by binary search."""
    boundary_array = collection_literal(list(boundaries), f"array<{key_type}>")
    steps = collection_literal(
        [2**bit for bit in reversed(range(len(boundaries).bit_length()))], "array<int>"
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(boundary_array, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )
