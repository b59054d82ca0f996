"""Build the dashboard for every uploaded file and saved selection. A *page* is one (upload, selection) pair."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when

from nightrate.analytics.prices import compute_room_type_box_stats
from nightrate.analytics.seasons import compute_monthly_availability
from nightrate.dashboard.charts import PRICE_BINS, SCATTER_POINTS
from nightrate.dashboard.headlines import KPI_COLUMNS, compute_kpis
from nightrate.dashboard.selections import (
    AVAILABLE_FACETS_COLUMN,
    cross_join_selections,
    match_selections,
    has_facet,
)
from nightrate.dashboard.uploads import get_box_plot_prices, build_upload_view
from nightrate.functions.dates import month_number
from nightrate.operators.density import density_curve
from nightrate.operators.distribution import Distribution
from nightrate.operators.histogram import histogram
from nightrate.operators.sampling import sample_per_group
from nightrate.plans.limits import rows_per_task
from nightrate.plans.parallel import ensure_parallelism
from nightrate.plans.staging import checkpoint_and_measure

PAGE_KEYS = ["upload_id", "filter_id"]


class UploadPages:
    """Parses the uploads once and shares the result across all charts.

    Pages have many times more rows than the source files, so only the file records are checkpointed and shuffled. Each
    file arrives as a single value, so it fits in one task, which builds all of that file's pages.
    """

    def __init__(self, uploads: DataFrame, selections: DataFrame) -> None:
        spark = uploads.sparkSession
        records = checkpoint_and_measure(
            build_upload_view(ensure_parallelism(uploads, "upload_id"))
        )
        n_partitions = min(
            records.n_rows * selections.count() // rows_per_task(spark), uploads.count()
        )
        view = records.frame.repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism), "upload_id"
        )
        file_totals = view.groupBy(
            "upload_id", AVAILABLE_FACETS_COLUMN, "can_availability"
        ).agg(F.sum("n_listings").alias("n_total"))
        self.pages = cross_join_selections(file_totals, selections)
        self.shown = match_selections(
            view.filter(col("n_listings") > 0), selections, *view.columns
        )

    def charts(
        self, scatter_points: int = SCATTER_POINTS
    ) -> dict[str, Callable[[], DataFrame]]:
        """Return a DataFrame builder per chart. Each chart omits pages whose file lacks the required columns."""
        prices = Distribution.of(self.shown, "price", PAGE_KEYS, small_groups=True)
        availability_df = self.shown.filter("can_availability").withColumn(
            "month_no", month_number(col("month_name"))
        )
        availability_pages = self.pages.filter("can_availability").select(PAGE_KEYS)
        points = self.shown.filter("can_scatter").select(
            *PAGE_KEYS, "record_no", "accommodates", "price", "room_type"
        )
        return {
            "histogram": lambda: histogram(prices, PRICE_BINS),
            "density": lambda: density_curve(prices, "price").drop("bandwidth"),
            "box": lambda: compute_room_type_box_stats(
                get_box_plot_prices(self.shown, *PAGE_KEYS, small_groups=True)
            ),
            "availability": lambda: compute_monthly_availability(
                availability_df, availability_pages, small_groups=True
            ),
            "scatter": lambda: sample_per_group(
                points, PAGE_KEYS, "record_no", scatter_points, small_groups=True
            ),
        }

    def headlines(self, charts: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per page, including empty pages, with its KPIs and a summary of its `charts`."""
        placeholder_rows = self.pages.select(*PAGE_KEYS, lit(0).alias("n_listings"))
        listings = self.shown.unionByName(placeholder_rows, allowMissingColumns=True)
        kpis = compute_kpis(listings, PAGE_KEYS, "n_listings", small_groups=True)
        row_count = count("*").cast("int")
        aggs_by_chart = {
            "box": [
                row_count.alias("n_boxes"),
                min_by("room_type", "order_no").alias("top_room_type"),
            ],
            "scatter": [row_count.alias("n_points")],
            "density": [F.max("density").alias("peak_density")],
        }
        result = (
            self.pages.join(kpis, PAGE_KEYS)
            .withColumn("n_boroughs", when(has_facet("borough"), col("n_boroughs")))
            .select(*PAGE_KEYS, "n_total", *KPI_COLUMNS)
        )
        for chart, aggs in aggs_by_chart.items():
            result = result.join(
                charts[chart].groupBy(PAGE_KEYS).agg(*aggs), PAGE_KEYS, "left"
            )
        return result.fillna({"n_boxes": 0, "n_points": 0})
