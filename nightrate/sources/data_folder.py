"""Standard input layout: a directory with one Parquet file or subdirectory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nightrate.sources import schemas
from nightrate.sources.tables import read_with_schema, read_listings


@dataclass(frozen=True)
class DataFolder:
    """Paths and readers for the tables in `path`."""

    spark: SparkSession
    path: str

    @property
    def listings_path(self) -> str:
        return f"{self.path}/raw_listings.parquet"

    @property
    def feed_path(self) -> str:
        return f"{self.path}/scrape_feed.parquet"

    @property
    def uploads_path(self) -> str:
        return f"{self.path}/csv_uploads.parquet"

    @property
    def requests_path(self) -> str:
        return f"{self.path}/price_requests.parquet"

    @property
    def filters_path(self) -> str:
        return f"{self.path}/saved_filters.parquet"

    def listings(self) -> DataFrame:
        return read_listings(self.spark, self.listings_path, "parquet")

    def feed(self) -> DataFrame:
        return read_with_schema(self.spark, self.feed_path, schemas.SCRAPE_FEED_SCHEMA)

    def uploads(self) -> DataFrame:
        return read_with_schema(
            self.spark, self.uploads_path, schemas.CSV_UPLOADS_SCHEMA
        )

    def filters(self) -> DataFrame:
        return read_with_schema(
            self.spark, self.filters_path, schemas.SAVED_FILTERS_SCHEMA
        )

    def model_inputs(self) -> DataFrame:
        return read_with_schema(
            self.spark, f"{self.path}/model_inputs.parquet", schemas.MODEL_INPUTS_SCHEMA
        )

    def model_trees(self) -> DataFrame:
        return read_with_schema(
            self.spark, f"{self.path}/model_trees.parquet", schemas.MODEL_TREES_SCHEMA
        )
