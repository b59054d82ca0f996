"""Streaming jobs for dashboard user input: price requests and uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, try_divide, when

from nightrate.dashboard.uploads import (
    get_malformed_records,
    parse_uploads,
    get_valid_listings,
)
from nightrate.models.base import PriceModel
from nightrate.scoring.pricing import FORM_FIELDS, with_request_predictions
from nightrate.sources import schemas
from nightrate.sources.tables import LISTINGS_TABLE, QUARANTINE_TABLE
from nightrate.sources.uploads import is_malformed, is_well_formed
from nightrate.streaming.base import StreamJob, deduplicate_stream
from nightrate.streaming.tables import sum_by


class PriceRequestsJob(StreamJob):
    """Append exactly one response per price request to `answers`, and maintain daily aggregates of the responses."""

    source_columns = schemas.PRICE_REQUESTS_SCHEMA

    def __init__(self, spark: SparkSession, work_dir: str, model: PriceModel) -> None:
        super().__init__(spark, work_dir)
        self.model = model
        self.answers = self.table("answers")
        self.totals = self.table("totals", merge=self._add_up)

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = deduplicate_stream(
            stream.select("request_id", "requested_at", *FORM_FIELDS), "request_id"
        )
        return with_request_predictions(requests, self.model).select(
            "request_id", "requested_at", "accepted", "predicted_price"
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        self.answers.add(batch, batch_no)
        request_metrics = batch.select(
            to_date("requested_at").alias("request_day"),
            lit(1).alias("n_requests"),
            (~col("accepted")).cast("int").alias("n_rejected"),
            col("predicted_price").alias("total_price"),
            col("predicted_price").alias("max_price"),
        )
        self.totals.add(self.totals.merge(request_metrics), batch_no)
        mean_price = try_divide(
            "total_price", col("n_requests") - col("n_rejected")
        ).alias("mean_price")
        daily_totals = self.totals.read().select(
            "request_day", "n_requests", "n_rejected", mean_price, "max_price"
        )
        self.publish_result(daily_totals, batch_no)

    @staticmethod
    def _add_up(totals: DataFrame) -> DataFrame:
        return totals.groupBy("request_day").agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_requests", "n_rejected", "total_price")
            ],
            F.max("max_price").alias("max_price"),
        )


class UploadsJob(StreamJob):
    """Append valid upload records to `listings` and malformed ones to `quarantine`, and maintain daily aggregates."""

    source_columns = schemas.CSV_UPLOADS_SCHEMA

    def __init__(self, spark: SparkSession, work_dir: str) -> None:
        super().__init__(spark, work_dir)
        self.listings = self.table(LISTINGS_TABLE)
        self.quarantine = self.table(QUARANTINE_TABLE)
        self.totals = self.table("totals", merge=sum_by("upload_day"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_uploads(stream)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        self.listings.add(get_valid_listings(batch), batch_no)
        self.quarantine.add(get_malformed_records(batch), batch_no)
        price = when(is_well_formed() & (col("price") > 0), col("price"))
        count_conditions = {
            "n_uploads": col("record_no") == 0,
            "n_records": is_well_formed(),
            "n_malformed": is_malformed(),
            "n_priced": price.isNotNull(),
        }
        record_metrics = batch.select(
            to_date("uploaded_at").alias("upload_day"),
            *[
                condition.cast("int").alias(name)
                for name, condition in count_conditions.items()
            ],
            price.alias("total_price"),
        )
        self.totals.add(self.totals.merge(record_metrics), batch_no)
        mean_price = try_divide("total_price", "n_priced").alias("mean_price")
        self.publish_result(
            self.totals.read().select("upload_day", *count_conditions, mean_price),
            batch_no,
        )
