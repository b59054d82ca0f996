"""Merge listing files with different schemas into one table, rejecting malformed files."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from nightrate.errors import MalformedFileError
from nightrate.functions.columns import column, make_unique_names
from nightrate.functions.parsing import parse_integer
from nightrate.plans.joins import lookup_join
from nightrate.plans.limits import MAX_COLUMNS, collect_at_most
from nightrate.plans.staging import checkpoint, stage_table
from nightrate.sources import schemas
from nightrate.sources.uploads import field_at, has_columns, is_unclosed, position_of

STATUS_LOADED = "loaded"

# Parsers used to infer the type of an undeclared column, in priority order.
_TYPE_PARSERS = (
    lambda text: parse_integer(text, "bigint"),
    lambda text: text.try_cast("double"),
    lambda text: when(lower(text).isin("true", "false"), text.try_cast("boolean")),
)


@dataclass(frozen=True)
class ListingFiles:
    """Parsed listing files and their load statuses.

    `statuses` has one row per file: the `key` column, `status`, `bad_record_no` and `n_records`.

    `rows` holds the records of the loaded files as two structs: `origin` (the key and `record_no`) and `listing`
    (the union of those files' columns, as strings). Missing fields are null.
    """

    key: str
    statuses: DataFrame
    rows: DataFrame

    @classmethod
    def of(
        cls, records: DataFrame, key: str, required: Sequence[str] = ()
    ) -> "ListingFiles":
        """Build from `parse_upload_records` or `read_file_records` output. Rejected files add no rows or columns."""
        records = stage_table(
            records.withColumn("record", when(col("record_no") == 0, col("record"))),
            "records",
        )
        statuses = checkpoint(_file_statuses(records, key, required))
        loaded_files = statuses.filter(col("status") == STATUS_LOADED)
        names = _column_names(loaded_files)
        positions = transform(lit(names).cast("array<string>"), position_of).alias(
            "positions"
        )
        fields = [
            get("texts", index).alias(name)
            for index, name in enumerate(make_unique_names(names))
        ]
        rows = (
            lookup_join(
                records.filter(col("record_no") > 0),
                loaded_files.select(key, positions),
                [key],
            )
            .select(
                struct(key, "record_no").alias("origin"),
                transform("positions", field_at).alias("texts"),
            )
            .select("origin", struct(*fields).alias("listing"))
        )
        return cls(key, statuses.drop("header"), stage_table(rows, "parsed-csv"))

    @property
    def columns(self) -> list[str]:
        return self.rows.schema["listing"].dataType.names

    def text(self, name: str) -> Column:
        """Return a listing field of `rows` as a string column, or null if no loaded file has it."""
        return (
            col("listing")[name] if name in self.columns else lit(None).cast("string")
        )

    def has_readable_id(self) -> Column:
        return parse_integer(self.text("id"), "bigint").isNotNull()

    def refused(self) -> DataFrame:
        """Return each rejected file's key, the `record_no` of its first error, and the `reason`."""
        rejected = self.statuses.filter(col("status") != STATUS_LOADED)
        return rejected.select(
            self.key,
            col("bad_record_no").alias("record_no"),
            col("status").alias("reason"),
        )


def raise_on_malformed_records(errors: DataFrame) -> None:
    """Raise `MalformedFileError` citing the first row of `errors` (file key, `record_no`, `reason`), if any."""
    key = errors.columns[0]
    [(n_errors, first)] = errors.agg(
        count("*"), F.min(struct(key, "record_no", "reason"))
    ).collect()
    if n_errors:
        location = f"{key} {first[key]}" + (
            f", record {first.record_no}" if first.record_no else ""
        )
        raise MalformedFileError(
            f"{n_errors:,} files or records cannot be read, such as {location}: {first.reason}"
        )


def with_inferred_types(
    listings: DataFrame, declared_cols: Collection[str]
) -> DataFrame:
    """Cast each undeclared string column to the first type that parses all its values, inferred in a single pass."""
    names = [name for name in listings.columns if name not in declared_cols]
    if not names:
        return listings
    failures = [
        [count(column(name)) - count(parse(column(name))) for parse in _TYPE_PARSERS]
        for name in names
    ]
    [totals] = listings.agg(*[array(counts) for counts in failures]).collect()
    parsers = {
        name: _TYPE_PARSERS[counts.index(0)]
        for name, counts in zip(names, totals, strict=True)
        if 0 in counts
    }
    return listings.withColumns(
        {name: parse(column(name)) for name, parse in parsers.items()}
    )


def _file_statuses(records: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    is_header = col("record_no") == 0
    record_no = col("record_no")
    has_header = col("record").isNotNull() & ~is_unclosed(col("record"))
    checks = {
        "unclosed_quote": col("problem") == "unclosed_quote",
        "too_many_fields": size("fields") > size("header"),
    }
    status = when(~col("has_header"), "no_header")
    for name in required:
        status = status.when(~has_columns(name), f"no_{name}_column")
    for error in checks:
        status = status.when(col(error).isNotNull(), error)
    first_errors = [
        F.min(when(condition, record_no)).alias(error)
        for error, condition in checks.items()
    ]
    return (
        records.filter(is_header)
        .select(key, "header", has_header.alias("has_header"))
        .join(
            records.groupBy(key).agg(
                F.max(record_no).alias("n_records"), *first_errors
            ),
            key,
        )
        .withColumn("status", status.otherwise(STATUS_LOADED))
        .select(
            key,
            "header",
            "status",
            coalesce(
                *[when(col("status") == error, col(error)) for error in checks]
            ).alias("bad_record_no"),
            when(col("status") == STATUS_LOADED, col("n_records"))
            .otherwise(0)
            .cast("bigint")
            .alias("n_records"),
        )
    )


def _column_names(loaded_files: DataFrame) -> list[str]:
    """Return the distinct header names, declared columns first so they take priority in case-insensitive collisions."""
    positions = (
        loaded_files.select(posexplode("header")).groupBy("col").agg(F.min("pos"))
    )
    schema_order = {
        name: index
        for index, name in enumerate(
            schemas.LISTINGS_SCHEMA | schemas.ENGINEERED_SCHEMA
        )
    }
    rows = collect_at_most(positions, MAX_COLUMNS, "column names in the listing files")
    ordered = sorted(
        (schema_order.get(name, len(schema_order)), position, name)
        for name, position in rows
        if name
    )
    return [name for _, _, name in ordered] or ["id", "price"]
