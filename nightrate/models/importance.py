"""Feature importance for tree models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    try_divide,
)

TOP_FEATURES = 15


def feature_importance(
    trees_df: DataFrame,
    inputs_df: DataFrame,
    n: int = TOP_FEATURES,
    ties: str = "input_no",
) -> DataFrame:
    """Return the top `n` features by total gain (reduction in squared error), from a model's trees and inputs tables.

    Each row has the feature's share of total gain, its split count and its rank by each metric. Ties are broken by
    the `ties` column (`input_no` or `feature`), ascending. The unpartitioned windows process only one row per feature.
    """
    splits_df = (
        trees_df.select(inline("nodes"))
        .filter(col("feature").isNotNull())
        .select("feature", "gain")
    )
    feature_stats_df = (
        splits_df.unionByName(inputs_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.max("input_no").alias("input_no"),
            coalesce(F.sum("gain"), lit(0.0)).alias("total_gain"),
            count("gain").alias("n_splits"),
        )
    )
    return feature_stats_df.select(
        row_number().over(Window.orderBy(desc("total_gain"), ties)).alias("rank_no"),
        "feature",
        "total_gain",
        try_divide("total_gain", F.sum("total_gain").over(Window.partitionBy())).alias(
            "gain_share"
        ),
        "n_splits",
        row_number()
        .over(Window.orderBy(desc("n_splits"), ties))
        .alias("split_rank_no"),
    ).filter(col("rank_no") <= n)
