"""Dashboard queries over a data directory. Listings without a valid price are included, and prices are not clipped."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.dashboard import charts, headlines, jobs, uploads
from nightrate.dashboard.selections import (
    build_dashboard_view,
    get_filter_options,
    match_selections,
)
from nightrate.plans.staging import new_scratch_path
from nightrate.sources.data_folder import DataFolder


def _load_view_and_selections(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    return build_dashboard_view(data.listings()), data.filters()


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boroughs, months and room types available as dashboard filters."""
    return get_filter_options(
        build_dashboard_view(DataFolder(spark, data_dir).listings())
    )


def filtered_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that match each saved selection."""
    return match_selections(
        *_load_view_and_selections(spark, data_dir), "id", "price"
    ).select("filter_id", "id", "price")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved selection."""
    return headlines.compute_selection_kpis(*_load_view_and_selections(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPI cube over borough, month and room type, with each facet set to one value or rolled up."""
    return headlines.compute_kpi_cube(
        build_dashboard_view(DataFolder(spark, data_dir).listings())
    )


def dashboard_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed price density for each saved selection."""
    return charts.compute_price_densities(*_load_view_and_selections(spark, data_dir))


def dashboard_room_type_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics by room type for each saved selection."""
    return charts.compute_price_box_stats(*_load_view_and_selections(spark, data_dir))


def dashboard_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of up to 2,000 listings for each saved selection."""
    return charts.sample_scatter_points(*_load_view_and_selections(spark, data_dir))


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price histogram and monthly median availability for each saved selection."""
    data = DataFolder(spark, data_dir)
    return jobs.export_reports(
        spark, data.listings_path, data.filters_path, new_scratch_path(spark, "reports")
    )


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the well-formed records from all uploaded files into a single typed listings table."""
    listings = jobs.ingest(
        spark,
        DataFolder(spark, data_dir).uploads_path,
        new_scratch_path(spark, "uploads"),
    )
    return listings.select(*uploads.LISTING_COLUMNS)


def upload_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each uploaded file: its shape, price format and supported charts."""
    return uploads.inspect_uploads(DataFolder(spark, data_dir).uploads())


def upload_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each uploaded file."""
    return uploads.compute_upload_kpis(DataFolder(spark, data_dir).uploads())


def upload_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boroughs, months and room types available as dashboard filters for each uploaded file."""
    return uploads.get_upload_filter_options(DataFolder(spark, data_dir).uploads())


def upload_room_type_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plot statistics by room type for each uploaded file."""
    return uploads.compute_upload_box_stats(DataFolder(spark, data_dir).uploads())


def upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price histogram and monthly median availability for each uploaded file."""
    return uploads.build_upload_reports(DataFolder(spark, data_dir).uploads())


def upload_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs and a chart summary for every combination of uploaded file and saved selection."""
    data = DataFolder(spark, data_dir)
    return jobs.export_upload_pages(
        spark, data.uploads_path, data.filters_path, new_scratch_path(spark, "pages")
    )


def rebuild_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the room type for cleaned uploads that store it only as one-hot indicator columns."""
    return uploads.decode_room_types(DataFolder(spark, data_dir).uploads())
