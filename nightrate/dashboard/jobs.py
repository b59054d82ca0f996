"""Jobs that publish dashboard tables and reports and ingest uploaded files."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from nightrate.analytics.prices import (
    price_bins,
    price_curve,
    compute_room_type_box_stats,
)
from nightrate.analytics.seasons import monthly_availability
from nightrate.dashboard.charts import (
    CHART_COLUMNS,
    PRICE_BINS,
    SCATTER_COLUMNS,
    SCATTER_POINTS,
    build_selection_reports,
)
from nightrate.dashboard.headlines import compute_kpis
from nightrate.dashboard.selections import (
    build_dashboard_view,
    get_filter_options,
    filter_listings,
)
from nightrate.dashboard.upload_pages import UploadPages
from nightrate.dashboard.uploads import (
    get_malformed_records,
    parse_uploads,
    get_valid_listings,
)
from nightrate.functions.columns import get_missing_columns, get_present_columns
from nightrate.operators.distribution import Distribution
from nightrate.operators.sampling import sample_rows
from nightrate.plans.parallel import ensure_parallelism
from nightrate.plans.staging import checkpoint
from nightrate.preparation.jobs import load_listings
from nightrate.sources import schemas
from nightrate.sources.publishing import publish
from nightrate.sources.tables import (
    LISTINGS_TABLE,
    QUARANTINE_TABLE,
    read_with_schema,
    write_table,
    write_tables,
)

logger = logging.getLogger(__name__)


def export_page(
    spark: SparkSession,
    listings_path: str,
    output_dir: str,
    boroughs: Sequence[str] = (),
    months: Sequence[str] = (),
    room_types: Sequence[str] = (),
) -> DataFrame:
    """Publish all dashboard tables for one selection of a raw or cleaned listings file.

    Writes the KPIs (`headlines`), the filter options (`choices`) and one table per chart, and returns the KPIs.
    Charts whose required columns are missing are skipped.
    """
    view = build_dashboard_view(load_listings(spark, listings_path))
    filtered = filter_listings(view, boroughs, months, room_types)
    prices = Distribution.of(filtered, "price")
    table_builders = {
        "headlines": lambda: compute_kpis(filtered),
        "choices": lambda: get_filter_options(view),
        "histogram": lambda: price_bins(prices, PRICE_BINS),
        "density": lambda: price_curve(prices),
        "box": lambda: compute_room_type_box_stats(
            Distribution.of(filtered.dropna(subset="room_type"), "price", ["room_type"])
        ),
        "availability": lambda: monthly_availability(filtered),
        "scatter": lambda: sample_rows(
            filtered.select(get_present_columns(filtered, SCATTER_COLUMNS)),
            "id",
            SCATTER_POINTS,
        ),
    }
    for chart, required_columns in CHART_COLUMNS.items():
        if missing := get_missing_columns(view, required_columns):
            logger.warning(
                "the %s chart is left out: absent columns %s", chart, missing
            )
            del table_builders[chart]
    with publish(spark, output_dir) as version_dir:
        return write_tables(spark, version_dir, table_builders)["headlines"]


def export_reports(
    spark: SparkSession,
    listings_path: str,
    filters_path: str,
    output_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Publish the report charts for every saved selection to `report_<run time>/filter_id=<id>` and return them.

    Reports from previous runs are retained in their own versions.
    """
    view = build_dashboard_view(load_listings(spark, listings_path))
    charts = build_selection_reports(
        view, read_with_schema(spark, filters_path, schemas.SAVED_FILTERS_SCHEMA)
    )
    charts = checkpoint(
        charts.repartition(spark.sparkContext.defaultParallelism, "filter_id")
    )
    with publish(spark, output_dir) as version_dir:
        charts.write.partitionBy("filter_id").parquet(
            f"{version_dir}/report_{run_time or datetime.now(UTC):%Y%m%d_%H%M%S}"
        )
    return charts


def export_upload_pages(
    spark: SparkSession, uploads_path: str, filters_path: str, output_dir: str
) -> DataFrame:
    """Publish all dashboard tables for every combination of uploaded file (raw or cleaned) and saved selection.

    Writes one table per chart and the KPIs (`headlines`), and returns the KPIs. If a file is missing a column,
    filters on that column are ignored and charts that require it skip the file. Unreadable files yield empty results.
    """
    uploads = read_with_schema(spark, uploads_path, schemas.CSV_UPLOADS_SCHEMA)
    pages = UploadPages(
        uploads, read_with_schema(spark, filters_path, schemas.SAVED_FILTERS_SCHEMA)
    )
    with publish(spark, output_dir) as version_dir:
        return write_table(
            pages.headlines(write_tables(spark, version_dir, pages.charts())),
            f"{version_dir}/headlines",
        )


def ingest(spark: SparkSession, uploads_path: str, output_dir: str) -> DataFrame:
    """Publish valid records from all uploads to a single `listings` table and malformed records to `quarantine`."""
    parsed = checkpoint(
        parse_uploads(
            ensure_parallelism(
                read_with_schema(spark, uploads_path, schemas.CSV_UPLOADS_SCHEMA),
                "upload_id",
            )
        )
    )
    table_builders = {
        LISTINGS_TABLE: lambda: get_valid_listings(parsed),
        QUARANTINE_TABLE: lambda: get_malformed_records(parsed),
    }
    with publish(spark, output_dir) as version_dir:
        return write_tables(spark, version_dir, table_builders)[LISTINGS_TABLE]
