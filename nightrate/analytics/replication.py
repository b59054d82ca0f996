"""Replicate listings into a larger corpus to benchmark how aggregation scales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, explode, lit, sequence

from nightrate.operators.distribution import Distribution
from nightrate.plans.joins import join_null_safe
from nightrate.preparation.cleaning import BOROUGH

COPIES = 4


def replicate(listings: DataFrame, copies: int = COPIES) -> DataFrame:
    """Replicate each listing `copies` times. The composite key (`id`, `copy_no`) avoids overflow and collisions."""
    if copies < 1:
        raise ValueError(f"copies must be at least 1, not {copies}")
    return listings.withColumn("copy_no", explode(sequence(lit(1), lit(copies))))


def summarise_corpus(corpus: DataFrame) -> DataFrame:
    """Compute the row count, distinct key count, and mean and median price per borough and room type."""
    group_keys = ["borough", "room_type"]
    df = corpus.withColumnRenamed(BOROUGH, "borough")
    key_counts = df.groupBy(*group_keys).agg(
        count_distinct("id", "copy_no").alias("n_keys")
    )
    price_stats = Distribution.of(df, "price", group_keys).summary(median_price=0.5)
    return join_null_safe(price_stats, key_counts, group_keys).select(
        *group_keys, "n_rows", "n_keys", col("mean").alias("mean_price"), "median_price"
    )
