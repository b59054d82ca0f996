"""Queries that run each streaming job to completion on an input table and return its result."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.plans.staging import new_scratch_path
from nightrate.sources.data_folder import DataFolder
from nightrate.streaming.jobs import run_stream


def _run_to_completion(name: str, data: DataFolder, source: str) -> DataFrame:
    return run_stream(
        data.spark,
        name,
        source,
        new_scratch_path(data.spark, name),
        data.path,
        data.listings_path,
    )


def _run_on_scrape_feed(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return _run_to_completion(name, data, data.feed_path)


def stream_clean_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated scrape records that have a price."""
    records = _run_on_scrape_feed("clean-scrapes", spark, data_dir)
    return records.select(
        "record_id",
        "id",
        "scrape_day",
        "price",
        "bathrooms",
        "no_review_flag",
        "days_since_review",
    )


def stream_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scraped values for each listing."""
    listings = _run_on_scrape_feed("latest-listings", spark, data_dir)
    return listings.select(
        "id",
        "record_id",
        "scrape_day",
        "host_id",
        "room_type",
        "price",
        "availability_365",
    )


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price and availability KPIs by scrape month and borough."""
    return _run_on_scrape_feed("monthly-figures", spark, data_dir)


def stream_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest hosts after applying new listings and host changes."""
    return _run_on_scrape_feed("top-hosts", spark, data_dir)


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's monthly error metrics on scrape records, with prices clipped as in the listings file."""
    return _run_on_scrape_feed("model-error", spark, data_dir)


def stream_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates of the responses to price requests."""
    data = DataFolder(spark, data_dir)
    return _run_to_completion("price-requests", data, data.requests_path)


def stream_upload_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates of the uploaded files and their records."""
    data = DataFolder(spark, data_dir)
    return _run_to_completion("uploads", data, data.uploads_path)
