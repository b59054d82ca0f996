"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, try_divide, when


def to_double(value: Column) -> Column:
    """Cast a numeric or boolean value to double, replacing NaN with null so that aggregations skip it."""
    return nanvl(value.cast("double"), lit(None).cast("double"))


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip a value to the given bounds. Unlike `greatest` and `least`, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def indicator(value: Column, level: str) -> Column:
    """Return 1 if the value equals `level` and 0 otherwise, including for nulls."""
    return value.eqNullSafe(level).cast("int")


def per_person(amount: Column, guests: Column) -> Column:
    """Divide an amount by the guest count, treating zero guests as one."""
    return amount / when(guests == 0, 1).otherwise(guests)


def percent(part: Column, total: Column | int) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(100.0 * part, lit(total))
