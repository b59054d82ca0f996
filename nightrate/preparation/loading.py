"""Ingest multiple CSV listing files into one cleaned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, count, when

from nightrate.functions.parsing import parse_price
from nightrate.preparation.cleaning import clean, price_rejection_reason
from nightrate.sources import schemas
from nightrate.sources.csv_files import read_file_records
from nightrate.sources.listing_files import ListingFiles, raise_on_malformed_records
from nightrate.sources.publishing import publish
from nightrate.sources.tables import (
    LISTINGS_TABLE,
    QUARANTINE_TABLE,
    read_with_schema,
    cast_string_columns,
    write_tables,
)
from nightrate.sources.uploads import parse_upload_records

FILES_TABLE = "files"


def load_folder(
    spark: SparkSession, input_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load a folder of CSV listing files, each parsed with its own header, into one cleaned table for preprocessing.

    An entire file is rejected if it lacks a header or a price column, or has an unclosed quote or a record with too
    many fields. Publishes `listings`, the records with an unparseable id or price as `quarantine`, and the per-file
    report `files`, which is returned. With `strict`, a rejected file or a quarantined record fails the job instead.
    """
    return _load_and_publish(
        ListingFiles.of(read_file_records(spark, input_path), "file", ["price"]),
        output_dir,
        strict,
    )


def load_uploads(
    spark: SparkSession, uploads_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load CSV files like `load_folder`, reading their contents from an uploads table."""
    uploads = read_with_schema(spark, uploads_path, schemas.CSV_UPLOADS_SCHEMA).select(
        "upload_id", "content"
    )
    return _load_and_publish(
        ListingFiles.of(parse_upload_records(uploads), "upload_id", ["price"]),
        output_dir,
        strict,
    )


def _load_and_publish(files: ListingFiles, output_dir: str, strict: bool) -> DataFrame:
    spark = files.rows.sparkSession
    price = files.text("price")
    reason = when(~files.has_readable_id(), "unreadable_id")
    reason = reason.when(
        price_rejection_reason(price, parse_price(price)) == "unreadable",
        "unreadable_price",
    )
    raw_cols = [files.text("id").alias("id_text"), price.alias("price_text")]
    quarantine = files.rows.select(
        "origin.*", reason.alias("reason"), *raw_cols, "listing"
    ).dropna(subset="reason")
    if strict:
        raise_on_malformed_records(
            files.refused().unionByName(quarantine, allowMissingColumns=True)
        )

    valid_df = files.rows.filter(files.has_readable_id() & (parse_price(price) > 0))
    columns = {name: files.text(name) for name in ["id", *files.columns]}
    if "bathrooms_text" in columns:
        # Already cleaned files only have the numeric `bathrooms` column, which parses to the same value.
        columns["bathrooms_text"] = coalesce(
            columns["bathrooms_text"], files.text("bathrooms")
        )
    listings = valid_df.select([expr.alias(name) for name, expr in columns.items()])
    file_stats = valid_df.groupBy(f"origin.{files.key}").agg(
        count("*").alias("n_listings"), avg(parse_price(price)).alias("mean_price")
    )
    tables = {
        LISTINGS_TABLE: lambda: clean(cast_string_columns(listings)),
        QUARANTINE_TABLE: lambda: quarantine,
        FILES_TABLE: lambda: files.statuses.join(file_stats, files.key, "left").fillna(
            {"n_listings": 0}
        ),
    }
    with publish(spark, output_dir) as folder:
        return write_tables(spark, folder, tables)[FILES_TABLE]
