"""Seeded hashes of row keys for deterministic sampling and splitting.

Unlike `rand` and `randomSplit`, the results are stable across repartitioning and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

SEED = 42
TEST_SHARE = 0.2
FOLDS = 5
HASH_BITS = 63

_HEX_DIGITS = 4


def _digest(key: Column, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), key.cast("string")))


def is_test_row(
    key: Column, test_share: float = TEST_SHARE, seed: int = SEED
) -> Column:
    """Return true for approximately `test_share` of all keys. Uses MD5 so other tools can reproduce the test set."""
    if not 0 <= test_share < 1:
        raise ValueError(f"test_share must be at least 0 and below 1, not {test_share}")
    return _digest(key, seed) < format(
        int(test_share * 16**_HEX_DIGITS), f"0{_HEX_DIGITS}x"
    )


def split_name(key: Column, test_share: float = TEST_SHARE, seed: int = SEED) -> Column:
    """Assign a key to the `test` or `train` split."""
    return when(is_test_row(key, test_share, seed), "test").otherwise("train")


def fold_number(key: Column, n_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Assign a 1-based fold number. Uses the end of the digest so that folds are independent of the test split."""
    return (
        conv(substring(_digest(key, seed), -_HEX_DIGITS, _HEX_DIGITS), 16, 10).cast(
            "int"
        )
        % n_folds
        + 1
    )


def seeded_hash(key: Column, seed: int = SEED) -> Column:
    """Hash a key uniformly to an integer in [0, 2^HASH_BITS). Sorting by it gives a pseudorandom key order."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 64 - HASH_BITS)
