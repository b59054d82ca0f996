"""Analytics queries over a data directory. Each query fits statistics only for the columns it reads."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.analytics import (
    amenities,
    estimates,
    hosts,
    jobs,
    maps,
    market,
    prices,
    seasons,
)
from nightrate.plans.staging import new_scratch_path
from nightrate.preparation.cleaning import clean, with_numeric_price
from nightrate.preparation.features import (
    clipped_price_distribution,
    engineer_features,
    with_clipped_price,
)
from nightrate.sources.data_folder import DataFolder


def _load_cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(DataFolder(spark, data_dir).listings())


def _load_clipped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_clipped_price(DataFolder(spark, data_dir).listings())


def export_figure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables for all ten figures and return each figure's usable listing count."""
    index = jobs.export_figures(
        spark,
        DataFolder(spark, data_dir).listings_path,
        new_scratch_path(spark, "figures"),
    )
    return index.select("figure_no", "n_listings", "skipped")


def replicated_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a corpus of the listings replicated four times and summarise its prices by borough and room type."""
    return jobs.benchmark_aggregation(
        spark,
        DataFolder(spark, data_dir).listings_path,
        new_scratch_path(spark, "corpus"),
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings in 60 equal-width bins of the clipped price."""
    return prices.price_bins(
        clipped_price_distribution(DataFolder(spark, data_dir).listings())
    )


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of the clipped price at 200 points."""
    return prices.price_curve(
        clipped_price_distribution(DataFolder(spark, data_dir).listings())
    )


def price_box_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the clipped price per room type, with rare types pooled."""
    return prices.pooled_room_type_boxes(
        clipped_price_distribution(DataFolder(spark, data_dir).listings(), "room_type")
    )


def capacity_price_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per room type, clipped capacity and logarithmic band of the clipped price."""
    listings = engineer_features(
        DataFolder(spark, data_dir).listings(), "price", "accommodates", "room_type"
    )
    return prices.capacity_price_grid(listings)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of price, capacity, bathrooms, rating, availability and review count."""
    return prices.price_correlations(
        engineer_features(
            DataFolder(spark, data_dir).listings(), *prices.CORRELATED_COLUMNS
        )
    )


def availability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median annual availability by calendar month of the scrape date."""
    return seasons.monthly_availability(_load_cleaned_listings(spark, data_dir))


def review_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count latest reviews by calendar month and day of the week."""
    return seasons.review_calendar(_load_cleaned_listings(spark, data_dir))


def amenity_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent amenity words, weighted for a word cloud."""
    return amenities.word_weights(_load_cleaned_listings(spark, data_dir))


def top_host_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hosts by listing count with their cumulative market share."""
    return hosts.top_hosts(_load_cleaned_listings(spark, data_dir))


def host_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all hosts to produce the full market concentration curve."""
    return hosts.compute_concentration_curve(_load_cleaned_listings(spark, data_dir))


def project_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project listing coordinates to Web Mercator metres and flag those inside the city's bounding box."""
    return maps.project_to_mercator(_load_cleaned_listings(spark, data_dir)).select(
        "id", "x_m", "y_m", "in_box"
    )


def hexbin_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean clipped price per cell on a hex grid 80 cells wide."""
    return maps.hexagon_prices(_load_clipped_listings(spark, data_dir))


def hexbin_median_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median price per room type and cell on a shared hex grid."""
    return maps.compute_hexbin_medians(
        _load_cleaned_listings(spark, data_dir), layers=["room_type"]
    )


def listing_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listing density across the city on a 200 x 200 grid."""
    return maps.listing_density(_load_cleaned_listings(spark, data_dir))


def density_contour_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 60 density thresholds whose contours enclose given shares of the listings."""
    return maps.compute_contour_levels(listing_density_surface(spark, data_dir))


def room_type_price_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each room type's price relative to entire homes, overall and against matched peers."""
    return market.compute_room_type_ratios(_load_cleaned_listings(spark, data_dir))


def borough_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by price, with their premium over comparable listings citywide."""
    return market.compute_borough_premiums(_load_cleaned_listings(spark, data_dir))


def price_by_demand_and_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clipped price by near-term availability and by age of the latest review."""
    return market.aggregate_by_demand_and_recency(
        _load_clipped_listings(spark, data_dir)
    )


def guest_premium_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the marginal price per additional guest for each borough and room type."""
    return market.fit_guest_premiums(_load_clipped_listings(spark, data_dir))


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clip bounds and medians of the clipped columns."""
    return estimates.estimate_clip_bounds(_load_cleaned_listings(spark, data_dir))


def approx_borough_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median prices and distinct host counts over all listings, per borough and citywide."""
    return estimates.estimate_borough_kpis(
        with_numeric_price(DataFolder(spark, data_dir).listings())
    )


def approx_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with at least 0.2% of the priced listings."""
    return estimates.find_frequent_hosts(_load_cleaned_listings(spark, data_dir))
