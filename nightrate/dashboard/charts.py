"""Chart tables computed for all saved selections at once from the output of `build_dashboard_view`."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from nightrate.analytics.prices import compute_room_type_box_stats
from nightrate.analytics.seasons import compute_monthly_availability
from nightrate.dashboard.selections import count_selected, match_selections
from nightrate.functions.columns import (
    get_missing_columns,
    get_present_columns,
    require_columns,
)
from nightrate.functions.dates import month_number
from nightrate.operators.density import density_curve
from nightrate.operators.distribution import Distribution
from nightrate.operators.histogram import histogram
from nightrate.operators.sampling import MAGNITUDE, sample_per_group, with_magnitude
from nightrate.plans.parallel import run_concurrently

PRICE_BINS = 50
SCATTER_POINTS = 2000
SCATTER_COLUMNS = ("id", "accommodates", "price", "room_type")

# Required columns for each chart.
CHART_COLUMNS = {
    "box": ("price", "room_type"),
    "availability": ("last_scraped", "availability_365"),
    "scatter": ("price", "accommodates"),
}


def compute_price_densities(view: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the smoothed price density for each selection."""
    prices = Distribution.of(
        count_selected(view, selections, "price"), "price", ["filter_id"], "n_listings"
    )
    return density_curve(prices, "price").drop("bandwidth")


def compute_price_box_stats(view: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute price box plot statistics by room type for each selection."""
    require_columns(view, CHART_COLUMNS["box"], "the box plot")
    with_room_type = view.filter(col("room_type").isNotNull())
    counts = count_selected(with_room_type, selections, "room_type", "price")
    return compute_room_type_box_stats(
        Distribution.of(counts, "price", ["filter_id", "room_type"], "n_listings")
    )


def sample_scatter_points(
    view: DataFrame, selections: DataFrame, n: int = SCATTER_POINTS
) -> DataFrame:
    """Return a seeded sample of up to `n` listings per selection for the capacity vs. price scatter plot."""
    require_columns(view, CHART_COLUMNS["scatter"], "the scatter plot")
    columns = get_present_columns(view, SCATTER_COLUMNS)
    counts = count_selected(
        with_magnitude(view, "id"), selections, MAGNITUDE
    ).withColumnRenamed("n_listings", "count")
    sample = sample_per_group(
        match_selections(view, selections, *columns),
        ["filter_id"],
        "id",
        n,
        counts=counts,
    )
    return sample.select("filter_id", *columns)


def build_selection_reports(view: DataFrame, selections: DataFrame) -> DataFrame:
    """Build the report charts for each selection, skipping the availability chart if its columns are missing."""
    get_prices = partial(count_selected, view, selections, "price")
    get_availability = partial(
        count_selected, view, selections, "month_name", "availability_365"
    )
    has_availability = not get_missing_columns(view, CHART_COLUMNS["availability"])
    return build_report_charts(
        selections.select("filter_id"),
        get_prices,
        get_availability if has_availability else None,
    )


def build_report_charts(
    groups: DataFrame,
    get_prices: Callable[[], DataFrame],
    get_availability: Callable[[], DataFrame] | None,
) -> DataFrame:
    """Build each group's report charts in long format, as rows of `chart`, `slot` and `amount`.

    The `price` chart counts listings per bin from `lo` to `hi`. The `availability` chart holds the monthly median
    for every group in `groups`. `get_prices` and `get_availability` return the input rows for the two charts,
    including the group keys and `n_listings`.
    """
    keys = groups.columns

    def build_price_chart() -> DataFrame:
        bins = histogram(
            Distribution.of(get_prices(), "price", keys, "n_listings"), PRICE_BINS
        )
        slot = col("bin_no").alias("slot")
        amount = col("n").cast("double").alias("amount")
        return bins.select(*keys, lit("price").alias("chart"), slot, "lo", "hi", amount)

    def build_availability_chart() -> DataFrame:
        df = get_availability().withColumn("month_no", month_number(col("month_name")))
        slot = col("month_no").alias("slot")
        amount = col("median_availability").alias("amount")
        return compute_monthly_availability(df, groups).select(
            *keys, lit("availability").alias("chart"), slot, amount
        )

    if get_availability is None:
        return build_price_chart()
    prices, availability = run_concurrently(
        groups.sparkSession, [build_price_chart, build_availability_chart]
    )
    return prices.unionByName(availability, allowMissingColumns=True)
