"""Read and write Parquet and CSV tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from nightrate.functions.columns import column
from nightrate.functions.numeric import to_double
from nightrate.plans.parallel import run_concurrently
from nightrate.plans.staging import stage_table
from nightrate.sources import files, schemas
from nightrate.sources.csv_files import read_file_records
from nightrate.sources.listing_files import (
    ListingFiles,
    raise_on_malformed_records,
    with_inferred_types,
)
from nightrate.sources.publishing import current_version

FORMATS = ("parquet", "csv")
LISTINGS_TABLE = "listings"
QUARANTINE_TABLE = "quarantine"
# CSV is untyped, so jobs store the schema in a sidecar file next to their CSV output.
SCHEMA_FILE = "_schema.json"

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so file size determines the size of a read task.
CSV_ROWS_PER_FILE = 250_000

# Parquet predicate pushdown requires reading these columns unmodified. Downstream code treats their NaNs as null.
_FILTERED_COLUMNS = ("price", "latitude", "longitude")


def write_table(frame: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a new table and return a DataFrame backed by the written files."""
    spark = frame.sparkSession
    if _validate_format(file_format) == "parquet":
        frame.write.parquet(path)
        return spark.read.schema(frame.schema).parquet(path)
    frame.write.options(**CSV_DIALECT, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)
    files.write_json(spark, f"{path}/{SCHEMA_FILE}", frame.schema.jsonValue())
    return read_csv(spark, path, frame.schema)


def write_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to `<folder>/<name>`."""

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(build_and_write, name) for name in builders]
            ),
            strict=True,
        )
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by `write_table`. The read fails if a header or record does not match the schema."""
    return spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path, schema)


def locate_listings(
    spark: SparkSession, path: str, file_format: str | None = None
) -> tuple[str, str]:
    """Resolve the path and format of a listings table. `path` is the table itself or a job's output directory."""
    if version_dir := current_version(spark, path):
        path = f"{version_dir}/{LISTINGS_TABLE}"
    if file_format:
        return path, _validate_format(file_format)
    has_csv_extension = (
        "csv" in path.rstrip("/").rpartition("/")[2].lower().split(".")[1:]
    )
    return path, (
        "csv"
        if has_csv_extension or files.exists(spark, f"{path}/{SCHEMA_FILE}")
        else "parquet"
    )


def read_listings(
    spark: SparkSession, path: str, file_format: str | None = None
) -> DataFrame:
    """Read a raw or engineered listings table.

    Columns are resolved by name, so they may be missing or in any order. Numeric columns stored as strings are cast
    to their declared type, with unparseable values set to null, and NaN is treated as null. A malformed CSV file, or
    a CSV record with an unparseable id, raises an error.
    """
    listings, errors = read_listings_with_errors(spark, path, file_format)
    if errors is not None:
        raise_on_malformed_records(errors)
    return listings


def read_listings_with_errors(
    spark: SparkSession, path: str, file_format: str | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return valid listings and parse errors (`file`, `record_no`, `reason`); errors are None unless external CSV."""
    path, file_format = locate_listings(spark, path, file_format)
    if file_format == "parquet":
        return _with_declared_types(spark.read.parquet(path)), None
    if files.exists(spark, f"{path}/{SCHEMA_FILE}"):
        schema = StructType.fromJson(files.read_json(spark, f"{path}/{SCHEMA_FILE}"))
        return (
            _with_declared_types(
                stage_table(read_csv(spark, path, schema), "parsed-csv")
            ),
            None,
        )
    parsed = ListingFiles.of(read_file_records(spark, path), "file")
    is_valid = parsed.has_readable_id() if "id" in parsed.columns else lit(True)
    id_errors = parsed.rows.filter(~is_valid).select(
        "origin.*", lit("unreadable_id").alias("reason")
    )
    return cast_string_columns(
        parsed.rows.filter(is_valid).select("listing.*")
    ), parsed.refused().union(id_errors)


def cast_string_columns(listings: DataFrame) -> DataFrame:
    """Cast an all-string listings table to its declared types, inferring types for undeclared columns."""
    return _with_declared_types(
        with_inferred_types(listings, _declared_types(listings))
    )


def is_engineered(listings: DataFrame) -> bool:
    """Return whether a listings table has been preprocessed, meaning its prices are already clipped."""
    return (
        "days_since_review" in listings.columns or "property_major" in listings.columns
    )


def read_with_schema(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read Parquet with an explicit schema."""
    return spark.read.schema(schemas.to_ddl(columns)).parquet(path)


def _declared_types(listings: DataFrame) -> dict[str, str]:
    return schemas.LISTINGS_SCHEMA | (
        schemas.ENGINEERED_SCHEMA if is_engineered(listings) else {}
    )


def _with_declared_types(df: DataFrame) -> DataFrame:
    types = _declared_types(df)
    casts = {
        field.name: _cast_to_declared_type(field, types.get(field.name, "string"))
        for field in df.schema
    }
    return df.withColumns(
        {name: expr for name, expr in casts.items() if expr is not None}
    )


def _cast_to_declared_type(field: StructField, declared_type: str) -> Column | None:
    if isinstance(field.dataType, DoubleType | FloatType):
        return (
            None if field.name in _FILTERED_COLUMNS else to_double(column(field.name))
        )
    if isinstance(field.dataType, StringType) and declared_type == "double":
        return to_double(column(field.name).try_cast("double"))
    if isinstance(field.dataType, StringType) and declared_type != "string":
        # Tools without nullable integers export 2 as 2.0.
        return regexp_replace(column(field.name), r"\.0*\z", "").try_cast(declared_type)
    return None


def _validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    return file_format
