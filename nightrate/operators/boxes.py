"""Box plot statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from nightrate.operators.distribution import Distribution

WHISKER_IQR_FACTOR = 1.5
BOX_COLUMNS = ("q1", "median", "q3", "whisker_lo", "whisker_hi")


def box_statistics(distribution: Distribution) -> DataFrame:
    """Compute `n_rows`, exact quartiles and whiskers for each group.

    Whiskers extend to the furthest value within 1.5 interquartile ranges of the box, and never end inside the box.
    """
    keys = distribution.keys
    stat_columns = ["n_rows", "q1", "median", "q3"]
    q1 = col("q1")
    q3 = col("q3")
    value = col("value")
    max_whisker_length = WHISKER_IQR_FACTOR * (q3 - q1)
    return (
        distribution.with_quantiles(q1=0.25, median=0.5, q3=0.75)
        .groupBy(*keys, *stat_columns)
        .agg(
            least(F.min(when(value >= q1 - max_whisker_length, value)), q1).alias(
                "whisker_lo"
            ),
            greatest(F.max(when(value <= q3 + max_whisker_length, value)), q3).alias(
                "whisker_hi"
            ),
        )
    )
