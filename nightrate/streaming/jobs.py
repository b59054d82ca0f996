"""Look up and run streaming jobs by name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightrate.errors import InputError
from nightrate.functions.dates import DEFAULT_AS_OF
from nightrate.models.base import PriceModel
from nightrate.models.store import load_model
from nightrate.preparation.cleaning import filter_valid_prices
from nightrate.preparation.features import FeatureStatistics
from nightrate.sources.tables import read_listings
from nightrate.streaming.dashboard import PriceRequestsJob, UploadsJob
from nightrate.streaming.scrapes import (
    CleanScrapesJob,
    LatestListingsJob,
    ModelErrorJob,
    MonthlyKpisJob,
    TopHostsJob,
)

STREAM_JOBS = {
    "clean-scrapes": CleanScrapesJob,
    "latest-listings": LatestListingsJob,
    "monthly-figures": MonthlyKpisJob,
    "top-hosts": TopHostsJob,
    "model-error": ModelErrorJob,
    "price-requests": PriceRequestsJob,
    "uploads": UploadsJob,
}


def run_stream(
    spark: SparkSession,
    name: str,
    source: str,
    work_dir: str,
    model_path: str | None = None,
    listings_path: str | None = None,
    interval: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Process the Parquet files added to `source` since the last run, and return the job's result table.

    If `interval` is set, the job runs until it is stopped. `price-requests` requires a model, `top-hosts` requires
    the raw listings file, and `model-error` requires both.
    """

    def get_model() -> PriceModel:
        if model_path is None:
            raise InputError(f"the {name} job needs a model")
        return load_model(spark, model_path)

    def get_listings() -> DataFrame:
        if listings_path is None:
            raise InputError(f"the {name} job needs the listing file")
        return read_listings(spark, listings_path)

    job_class = STREAM_JOBS[name]
    if job_class is CleanScrapesJob:
        job = CleanScrapesJob(spark, work_dir, as_of)
    elif job_class is TopHostsJob:
        job = TopHostsJob(spark, work_dir, get_listings())
    elif job_class is PriceRequestsJob:
        job = PriceRequestsJob(spark, work_dir, get_model())
    elif job_class is ModelErrorJob:
        job = ModelErrorJob(
            spark,
            work_dir,
            get_model(),
            FeatureStatistics.fit(filter_valid_prices(get_listings()).select("price")),
        )
    else:
        job = job_class(spark, work_dir)
    job.start(source, interval).awaitTermination()
    return job.result()
