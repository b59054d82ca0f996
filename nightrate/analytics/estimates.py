"""Sketch-based estimates with fixed error bounds. Shuffle size does not grow with the number of listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from nightrate.functions.numeric import percent
from nightrate.preparation.cleaning import BOROUGH
from nightrate.preparation.features import CLIPPED_COLUMNS

BOUND_PERCENTS = (1, 50, 99)
# Quantile sketches have a relative rank error of at most 1 / accuracy.
BOUND_ACCURACY = 10_000
MEDIAN_ACCURACY = 1_000
# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
FREQUENT_HOST_MIN_SHARE = 0.002


def estimate_clip_bounds(
    cleaned_listings: DataFrame, percentiles: Sequence[int] = BOUND_PERCENTS
) -> DataFrame:
    """Compute approximate percentiles of the clipped columns in a single pass."""
    probabilities = [value / 100 for value in percentiles]
    sketches = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            percentile_approx(
                col(name).cast("double"), probabilities, BOUND_ACCURACY
            ).alias("estimates"),
        )
        for name in CLIPPED_COLUMNS
    ]
    return (
        cleaned_listings.agg(array(sketches).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(lit(list(percentiles))).alias("position", "percent"))
        .select(
            "column_name",
            "percent",
            "n_values",
            get("estimates", "position").alias("estimate"),
        )
    )


def estimate_borough_kpis(listings: DataFrame) -> DataFrame:
    """Estimate the median price and distinct host count per borough, plus a citywide row flagged `is_total`."""
    is_total = col("is_total")
    rollup_input = listings.select(
        BOROUGH,
        "price",
        "host_id",
        lit(1).alias("listing"),
        explode(lit([False, True])).alias("is_total"),
    )
    total_placeholder = listings.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("is_total")
    )
    return (
        rollup_input.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(is_total, when(~is_total, col(BOROUGH)).alias("borough"))
        .agg(
            count("listing").alias("n_listings"),
            count("price").alias("n_prices"),
            percentile_approx("price", 0.5, MEDIAN_ACCURACY).alias("median_price"),
            hll_sketch_estimate(hll_sketch_agg("host_id", DISTINCT_SKETCH_BITS)).alias(
                "n_hosts"
            ),
        )
    )


def find_frequent_hosts(
    listings: DataFrame, min_share: float = FREQUENT_HOST_MIN_SHARE
) -> DataFrame:
    """Find hosts with at least `min_share` of the listings, without computing a count for every host.

    A frequent-items sketch with 2 / min_share counters generates candidates with no false negatives.
    A second pass computes exact counts for those candidates only.
    """
    listings_with_host = listings.filter(col("host_id").isNotNull())
    [(candidates,)] = listings_with_host.freqItems(["host_id"], min_share / 2).collect()
    counts = listings_with_host.groupBy(
        when(col("host_id").isin(candidates), col("host_id")).alias("host_id")
    ).count()
    return (
        counts.withColumn("n_total", F.sum("count").over(Window.partitionBy()))
        .filter(
            col("host_id").isNotNull() & (col("count") / col("n_total") >= min_share)
        )
        .select(
            "host_id",
            "n_total",
            col("count").alias("n_estimate"),
            percent(col("count"), col("n_total")).alias("share_pct"),
        )
    )
