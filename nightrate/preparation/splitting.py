"""Exact-size train/test splits, and feature standardisation fitted on the training set only."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    lit,
    shiftright,
    stddev_pop,
    when,
)

from nightrate.functions.columns import get_present_columns
from nightrate.functions.hashing import HASH_BITS, FOLDS, SEED, seeded_hash
from nightrate.operators.correlation import has_multiple_values
from nightrate.operators.ranking import with_running_totals_by_block
from nightrate.plans.limits import shuffle_partitions
from nightrate.sources import files

# The features that are standardised.
SCALED_COLUMNS = ("accommodates", "bathrooms", "days_since_review")

_BLOCKS_PER_PARTITION = 16


def with_exact_holdout(
    df: DataFrame,
    key: str,
    test_interval: int = 5,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add `split` and `fold`, with exactly ceil(n / test_interval) test rows and fold sizes that differ by at most one.

    Rows are ordered by a seeded hash of their unique key and assigned round-robin. The hash is uniform, so its leading
    bits range-partition the rows into balanced blocks without sampling. The block count does not affect the result.
    """
    block_bits = (
        shuffle_partitions(df.sparkSession) * _BLOCKS_PER_PARTITION
    ).bit_length()
    hashed_df = df.withColumn("_draw", seeded_hash(col(key), seed))
    hashed_df = hashed_df.withColumn(
        "_block", shiftright("_draw", HASH_BITS - block_bits)
    )
    ranked_df = with_running_totals_by_block(
        hashed_df, "_block", {"_place": lit(1)}, ["_draw", key]
    )
    row_index = col("_place") - 1
    is_test = row_index % test_interval == 0
    train_index = row_index - ceil(row_index / test_interval)
    return ranked_df.withColumns(
        {
            "split": when(is_test, "test").otherwise("train"),
            "fold": when(~is_test, train_index % folds + 1).cast("int"),
        }
    ).drop("_draw", "_block", "_place")


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that stores each feature's mean and population standard deviation.

    A constant feature uses a standard deviation of 1. An all-null feature has a mean of None.
    """

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str] = SCALED_COLUMNS
    ) -> "Scaler":
        columns = get_present_columns(train_df, columns)
        [(means, deviations)] = train_df.agg(
            array([avg(name) for name in columns]),
            array(
                [
                    when(has_multiple_values(name), stddev_pop(name)).otherwise(1.0)
                    for name in columns
                ]
            ),
        ).collect()
        return cls(
            dict(zip(columns, means, strict=True)),
            dict(zip(columns, deviations, strict=True)),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted feature with its z-score."""
        return df.withColumns(
            {
                name: (col(name) - lit(self.means[name])) / self.deviations[name]
                for name in get_present_columns(df, self.means)
            }
        )

    def inverse(self, df: DataFrame) -> DataFrame:
        """Convert any fitted features in `df` from z-scores back to their original scale."""
        return df.withColumns(
            {
                name: col(name) * self.deviations[name] + lit(self.means[name])
                for name in get_present_columns(df, self.means)
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls(**files.read_json(spark, path))
