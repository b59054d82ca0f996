"""Row-level cleaning. The transformations need no aggregate statistics, so they also work on streaming DataFrames."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64
from pyspark.sql.types import NumericType

from nightrate.errors import UnreadablePriceError
from nightrate.functions.columns import require_columns
from nightrate.functions.dates import DEFAULT_AS_OF, days_since
from nightrate.functions.numeric import to_double
from nightrate.functions.parsing import (
    POSITIVE_DECIMAL,
    strip_price_formatting,
    extract_first_number,
    parse_date,
    parse_price,
)

BOROUGH = "neighbourhood_cleansed"

# Free text, URLs and scrape metadata that no model or chart uses, in alphabetical order.
DISCARDED_COLUMNS = (
    "calendar_updated",
    "description",
    "host_picture_url",
    "host_thumbnail_url",
    "host_url",
    "license",
    "listing_url",
    "name",
    "neighborhood_overview",
    "neighbourhood_group_cleansed",
    "picture_url",
    "scrape_id",
    "source",
    "thumbnail_url",
)


def clean(listings: DataFrame) -> DataFrame:
    """Drop unused columns, keep listings with a valid price, and parse prices and bathrooms as numbers."""
    return with_bathrooms(filter_valid_prices(listings.drop(*DISCARDED_COLUMNS)))


def with_id(listings: DataFrame) -> DataFrame:
    """Add a row hash as a surrogate `id` if the column is missing, so that the data can be split and sampled."""
    return (
        listings
        if "id" in listings.columns
        else listings.withColumn("id", xxhash64("*"))
    )


def parse_price_column(listings: DataFrame) -> Column:
    """Return `price` as a numeric column, whether it is stored as a string or a number."""
    require_columns(listings, ["price"], "reading prices")
    return (
        to_double(col("price"))
        if _has_numeric_price(listings)
        else parse_price(col("price"))
    )


def with_numeric_price(listings: DataFrame) -> DataFrame:
    """Parse `price` without dropping rows. Unparseable prices become null; zero and negative prices are kept."""
    return listings.withColumn("price", parse_price_column(listings))


def filter_valid_prices(listings: DataFrame) -> DataFrame:
    """Keep rows whose price is a positive number, replacing `price` with the parsed value."""
    parsed_price = parse_price_column(listings)
    if _has_numeric_price(listings):
        return listings.filter(
            (col("price") > 0) & parsed_price.isNotNull()
        ).withColumn("price", parsed_price)
    stripped_price = strip_price_formatting(col("price"))
    # The null check is the part of this predicate that can be pushed down to a Parquet scan.
    has_valid_price = col("price").isNotNull() & stripped_price.rlike(POSITIVE_DECIMAL)
    return listings.filter(has_valid_price).withColumn(
        "price", stripped_price.try_cast("double")
    )


def with_bathrooms(listings: DataFrame) -> DataFrame:
    """Replace `bathrooms_text`, if present, with a numeric `bathrooms` column."""
    if "bathrooms_text" not in listings.columns:
        return listings
    return listings.withColumn(
        "bathrooms", extract_first_number(col("bathrooms_text"))
    ).drop("bathrooms_text")


def with_review_recency(listings: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Add `no_review_flag` and `days_since_review` if the `last_review` column is present.

    The flag is based on the raw value, so a listing with an unparseable date counts as reviewed, with null recency.
    """
    if "last_review" not in listings.columns:
        return listings
    last_review = col("last_review")
    return listings.withColumns(
        {
            "no_review_flag": last_review.isNull().cast("int"),
            "days_since_review": days_since(parse_date(last_review), as_of),
        }
    )


def is_leak(name: str) -> bool:
    """Return whether a column's name indicates that it is derived from the price and would cause target leakage."""
    return name != "price" and "price" in name.lower()


def drop_leakage_columns(listings: DataFrame) -> DataFrame:
    return listings.drop(*filter(is_leak, listings.columns))


def price_rejection_reason(price_text: Column, parsed_price: Column) -> Column:
    """Return the rejection reason (`missing`, `unreadable` or `not_positive`), or null for a valid price."""
    is_missing = price_text.isNull() | (strip_price_formatting(price_text) == "nan")
    return (
        when(is_missing, "missing")
        .when(parsed_price.isNull(), "unreadable")
        .when(parsed_price <= 0, "not_positive")
    )


def get_rejected_prices(
    listings: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the rows dropped by `filter_valid_prices`, with their keys, `price_text`, `reason` and `amount` if parseable."""
    parsed_price = parse_price_column(listings)
    price_text = col("price").cast("string")
    reason = price_rejection_reason(
        parsed_price.cast("string") if _has_numeric_price(listings) else price_text,
        parsed_price,
    )
    return listings.filter(~coalesce(parsed_price > 0, lit(False))).select(
        *keys,
        price_text.alias("price_text"),
        reason.alias("reason"),
        parsed_price.alias("amount"),
    )


def raise_on_unparseable_prices(rejected_df: DataFrame) -> None:
    """Raise `UnreadablePriceError` if any row from `get_rejected_prices` has a price that is present but unparseable."""
    unparseable_df = rejected_df.filter(col("reason") == "unreadable")
    [(n_unparseable, example)] = unparseable_df.agg(
        count("*"), F.min(struct("id", "price_text"))
    ).collect()
    if n_unparseable:
        raise UnreadablePriceError(
            f"{n_unparseable:,} prices are unreadable, such as {example.price_text!r} in listing {example.id}"
        )


def _has_numeric_price(listings: DataFrame) -> bool:
    return isinstance(listings.schema["price"].dataType, NumericType)
