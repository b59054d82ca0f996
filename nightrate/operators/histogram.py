"""Equal-width histograms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from nightrate.operators.distribution import Distribution


def histogram(distribution: Distribution, bins: int) -> DataFrame:
    """Count each group's values in `bins` equal-width bins spanning that group's range.

    Returns the keys, a 1-based `bin_no`, the edges `lo` and `hi`, and the count `n`, including empty bins. Only the
    last bin includes its upper edge. A zero-width range is padded by 0.5 on each side. Groups with no non-null
    values are omitted.
    """
    counts = distribution.counts.gathered.filter(col("value").isNotNull())
    keys = distribution.keys
    min_value = col("lowest")
    max_value = col("highest")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    start = col("start")
    range_width = col("stop") - col("start")
    bin_no = least(
        floor(bins * (col("value") - start) / range_width) + 1, lit(bins)
    ).cast("int")
    bin_counts = (
        distribution.with_aggregates(
            counts, lowest=F.min("value"), highest=F.max("value")
        )
        .withColumns({"start": min_value - padding, "stop": max_value + padding})
        .groupBy(*keys, "start", "stop", bin_no.alias("bin_no"))
        .agg(F.sum("weight").alias("n"))
        .groupBy(*keys, "start", "stop")
        .agg(map_from_entries(collect_list(struct("bin_no", "n"))).alias("n_by_bin"))
    )

    def bin_edge(index: Column) -> Column:
        return start + index * range_width / bins

    return bin_counts.withColumn("bin_no", explode(sequence(lit(1), lit(bins)))).select(
        *keys,
        "bin_no",
        bin_edge(col("bin_no") - 1).alias("lo"),
        bin_edge(col("bin_no")).alias("hi"),
        coalesce(try_element_at("n_by_bin", "bin_no"), lit(0)).alias("n"),
    )
