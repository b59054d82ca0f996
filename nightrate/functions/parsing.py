"""Parse the string columns of listing files into typed values. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, replace, trim, when

# Accepted number and date formats. Anchored with \z because $ would allow a trailing newline.
PLAIN_DECIMAL = r"^-?[0-9]+(?:\.[0-9]+)?\z"
POSITIVE_DECIMAL = r"^(?=[0.]*+[1-9])[0-9]+(?:\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FIRST_NUMBER = r"[0-9]+\.?[0-9]*"


def strip_price_formatting(price: Column) -> Column:
    """Remove dollar signs, thousands separators and surrounding spaces from a price string."""
    return trim(replace(replace(price, lit("$")), lit(",")))


def parse_price(price: Column) -> Column:
    """Parse `$1,234.00` as 1234.0. Other currencies, ranges and words return null; zero and negatives are kept."""
    stripped = strip_price_formatting(price)
    return when(stripped.rlike(PLAIN_DECIMAL), stripped.cast("double"))


def parse_date(text: Column) -> Column:
    """Parse a date in strict `YYYY-MM-DD` format, returning null if it is not a valid calendar date."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse digits with an optional minus sign as an integer of `data_type`, returning null on overflow."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def extract_first_number(text: Column) -> Column:
    """The first number in a text: 1.5 for `1.5 shared baths`, null for `Half-bath`."""
    return regexp_substr(text, lit(FIRST_NUMBER)).cast("double")
