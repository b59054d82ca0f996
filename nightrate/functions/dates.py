"""Date helpers for calendar names and review recency."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    datediff,
    explode,
    get,
    lit,
    nullif,
    sequence,
)

# English names of the months and weekdays, in calendar order.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Compute recency against a fixed date rather than the current date so that reruns are reproducible.
DEFAULT_AS_OF = date(2025, 7, 1)
NEVER_REVIEWED_DAYS = 9999


def month_name(month_no: Column) -> Column:
    """Return the English name for a month number (1-12), regardless of the session locale."""
    return get(lit(list(MONTH_NAMES)), month_no - 1)


def month_number(name: Column) -> Column:
    """Return the month number for an exact English month name, or null for any other string."""
    return nullif(array_position(lit(list(MONTH_NAMES)), name), lit(0)).cast("int")


def explode_months() -> Column:
    """Generate one row per month number (1-12)."""
    return explode(sequence(lit(1), lit(len(MONTH_NAMES))))


def days_since(start_date: Column, as_of: date) -> Column:
    """Return the number of days from `start_date` to `as_of`, or `NEVER_REVIEWED_DAYS` if `start_date` is null."""
    return coalesce(datediff(lit(as_of), start_date), lit(NEVER_REVIEWED_DAYS))
