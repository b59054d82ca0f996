"""Tables for the price figures. Inputs are priced listings or their price distribution, usually clipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, lit, log10, when

from nightrate.functions.columns import get_present_columns
from nightrate.operators.boxes import BOX_COLUMNS, box_statistics
from nightrate.operators.correlation import correlations
from nightrate.operators.density import density_curve
from nightrate.operators.distribution import Distribution
from nightrate.operators.histogram import histogram
from nightrate.operators.ranking import with_row_number
from nightrate.plans.joins import lookup_join
from nightrate.plans.staging import SmallGroups
from nightrate.preparation.features import OTHER

PRICE_BINS = 60
MIN_ROOM_TYPE_LISTINGS = 50
BANDS_PER_DECADE = 20

# Columns of the correlation matrix, in axis order.
CORRELATED_COLUMNS = (
    "price",
    "accommodates",
    "bathrooms",
    "review_scores_rating",
    "availability_365",
    "number_of_reviews",
)


def price_bins(prices: Distribution, bins: int = PRICE_BINS) -> DataFrame:
    """Count listings per equal-width price bin, with the log10 of each midpoint for plotting on a log axis."""
    midpoint = (col("lo") + col("hi")) / 2
    return histogram(prices, bins).select(
        "bin_no",
        "lo",
        "hi",
        col("n").alias("n_listings"),
        log10(midpoint).alias("log10_mid"),
    )


def price_curve(prices: Distribution) -> DataFrame:
    """Estimate the density curve overlaid on the price histogram."""
    return density_curve(prices, "price")


def pool_rare_room_types(
    df: DataFrame, min_listings: int = MIN_ROOM_TYPE_LISTINGS, weight: str | None = None
) -> DataFrame:
    """Relabel null room types and those with fewer than `min_listings` as `Other`. Rows are weighted by `weight`."""
    counts = (
        df.dropna(subset="room_type")
        .groupBy("room_type")
        .agg(F.sum(weight or lit(1)).alias("n_of_type"))
    )
    return (
        lookup_join(
            df, counts.filter(col("n_of_type") >= min_listings), ["room_type"], "left"
        )
        .withColumn(
            "room_type",
            when(col("n_of_type").isNotNull(), col("room_type")).otherwise(OTHER),
        )
        .drop("n_of_type")
    )


def compute_room_type_box_stats(prices: Distribution) -> DataFrame:
    """Compute box plot statistics per `room_type`, ranked by descending count within each group of the other keys."""
    partition_keys = [key for key in prices.keys if key != "room_type"]
    box_stats = box_statistics(prices).withColumnRenamed("n_rows", "n_listings")
    box_stats = SmallGroups(box_stats) if prices.has_small_groups else box_stats
    ranked = with_row_number(
        box_stats, "order_no", [desc("n_listings"), "room_type"], partition_keys
    )
    return ranked.select(
        *partition_keys, "room_type", "order_no", "n_listings", *BOX_COLUMNS
    )


def pooled_room_type_boxes(prices: Distribution) -> DataFrame:
    """Run `compute_room_type_box_stats` with rare room types pooled into one category."""
    return compute_room_type_box_stats(
        prices.map_counts(lambda counts: pool_rare_room_types(counts, weight="weight"))
    )


def capacity_price_grid(listings: DataFrame) -> DataFrame:
    """Count listings per room type, capacity and logarithmic price band for the capacity vs. price plot.

    Unlike a raw scatter plot, binning covers every listing while keeping the output small.
    """
    return (
        pool_rare_room_types(listings.select("room_type", "accommodates", "price"))
        .filter(col("accommodates").isNotNull())
        .groupBy(
            "room_type",
            floor("accommodates").cast("int").alias("guests"),
            floor(BANDS_PER_DECADE * log10("price")).cast("int").alias("price_band"),
        )
        .agg(count("*").alias("n_listings"), avg("price").alias("mean_price"))
    )


def price_correlations(listings: DataFrame) -> DataFrame:
    """Compute pairwise correlations for the `CORRELATED_COLUMNS` present in `listings`."""
    return correlations(listings, get_present_columns(listings, CORRELATED_COLUMNS))
