"""Tables for the seasonality figures. Data is aggregated across years, and months without listings still get a row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    month,
    struct,
    try_element_at,
    when,
)

from nightrate.functions.dates import WEEKDAY_NAMES, explode_months, month_name
from nightrate.functions.parsing import parse_date
from nightrate.operators.distribution import Distribution

MIN_REVIEW_DATES = 100


def monthly_availability(listings: DataFrame) -> DataFrame:
    """Compute the median `availability_365` by calendar month of the scrape date."""
    counts = listings.withColumns(
        {"month_no": month(parse_date(col("last_scraped"))), "n_listings": lit(1)}
    )
    return compute_monthly_availability(
        counts, listings.sparkSession.range(1, numPartitions=1).select()
    )


def compute_monthly_availability(
    counts: DataFrame, groups: DataFrame, small_groups: bool = False
) -> DataFrame:
    """Compute the median availability in all twelve months for each row of `groups`.

    `counts` must contain the columns of `groups`, plus `month_no`, `availability_365` and the weight `n_listings`.
    """
    keys = [*groups.columns, "month_no"]
    month_spine = groups.select("*", explode_months().alias("month_no"))
    padded = counts.select(*keys, "availability_365", "n_listings").unionByName(
        month_spine, allowMissingColumns=True
    )
    return (
        Distribution.of(padded, "availability_365", keys, "n_listings", small_groups)
        .summary(median_availability=0.5)
        .filter(col("month_no").isNotNull())
        .select(
            *keys,
            month_name(col("month_no")).alias("month_name"),
            "n_values",
            "median_availability",
        )
    )


def review_calendar(
    listings: DataFrame, min_dates: int = MIN_REVIEW_DATES
) -> DataFrame:
    """Count latest reviews per month, pivoted by weekday. Counts are null for months with no reviews.

    Returns an empty DataFrame if fewer than `min_dates` listings have a valid review date.
    """
    day = col("day")
    n_days = len(WEEKDAY_NAMES)
    cell_counts = (
        listings.groupBy("last_review")
        .count()
        .select(parse_date(col("last_review")).alias("day"), "count")
        .groupBy((month(day) * n_days + F.weekday(day)).alias("cell"))
        .agg(F.sum("count").alias("n"))
    )
    has_date = col("cell").isNotNull()
    calendar = cell_counts.agg(
        map_from_entries(collect_list(when(has_date, struct("cell", "n")))).alias(
            "n_by_cell"
        ),
        F.sum(when(has_date, col("n"))).alias("n_dates"),
    )
    counts = [
        try_element_at("n_by_cell", col("month_no") * n_days + weekday)
        for weekday in range(n_days)
    ]
    zero_in_active_month = coalesce(*counts) * 0
    return (
        calendar.filter(col("n_dates") >= min_dates)
        .withColumn("month_no", explode_months())
        .select(
            "month_no",
            month_name(col("month_no")).alias("month_name"),
            *[
                coalesce(n, zero_in_active_month).alias(name)
                for name, n in zip(WEEKDAY_NAMES, counts, strict=True)
            ],
        )
    )
