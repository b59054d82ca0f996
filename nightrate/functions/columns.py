"""Helpers for referencing and validating columns with data-derived names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from nightrate.errors import MissingColumnsError


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote and escape a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_names(
    base_names: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Append `#2`, `#3`, etc. to colliding names. Ignores case, as Spark and Parquet do for column names."""
    used, names = {name.lower() for name in taken}, []
    for base_name in base_names:
        name, suffix = base_name, 1
        while name.lower() in used:
            suffix += 1
            name = f"{base_name}#{suffix}"
        used.add(name.lower())
        names.append(name)
    return names


def get_present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are present in the DataFrame, preserving input order."""
    available = set(df.columns)
    return [name for name in names if name in available]


def get_missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are missing from the DataFrame, preserving input order."""
    available = set(df.columns)
    return [name for name in names if name not in available]


def require_columns(df: DataFrame, names: Iterable[str], purpose: str) -> None:
    """Raise `MissingColumnsError` before any Spark job starts if a required column is missing."""
    if missing := get_missing_columns(df, names):
        raise MissingColumnsError(
            f"{purpose} needs columns that the table lacks: {', '.join(missing)}"
        )
