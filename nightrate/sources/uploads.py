"""Parse uploaded CSV files whose full contents are stored in a string column, each with its own header.

Spark's CSV reader requires one schema for all files and cannot number the records within a file, so this module
parses the text with regular expressions instead. This requires no shuffle and no Python UDFs.

Dialect: optional byte order mark, comma-delimited fields, and LF or CRLF record terminators. Empty lines are skipped.
A field that starts with a quote extends to its closing quote, with `""` as an escaped quote. Other quotes are literal.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers avoid backtracking: matching takes linear time and constant stack, regardless of field length.
_IN_QUOTES = r'(?:[^"]++|"")*+'
_RECORD_FIELD = rf'(?:"{_IN_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_RECORD_FIELD}(?:,{_RECORD_FIELD})*+)"
_CLOSED_FIELD = rf'(?:"{_IN_QUOTES}"|(?!"))[^,]*+'
_NEXT_FIELD = rf'(?s)\G({_CLOSED_FIELD}|".*),'
_CLOSED_RECORD = rf"^{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_QUOTED_FIELD = rf'(?s)^"({_IN_QUOTES})"?(.*)'


def parse_upload_records(
    uploads: DataFrame, per_file: Mapping[str, Column] | None = None
) -> DataFrame:
    """Explode each upload into one row per CSV record, including a header row so that no upload is dropped.

    The result has all upload columns except `content`, plus:

    * `header`: the file's column names;
    * `record_no`: 0 for the header or an empty file, and from 1 for data records, including malformed ones;
    * `record`, `fields`: the raw record text and its split fields, which are accessed with `field_at`;
    * `problem`: the reason a data record is malformed, or null.

    `per_file` maps extra column names to expressions over `header`, evaluated once per file rather than per record.
    """
    passthrough_cols = [name for name in uploads.columns if name != "content"]
    content = col("content")
    text = when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )
    per_file = per_file or {}
    return with_record_fields(
        uploads.select(
            *passthrough_cols, regexp_extract_all(text, lit(_RECORD), 1).alias("lines")
        )
        .withColumn("header", header_names(get("lines", 0)))
        .select("*", *[expr.alias(name) for name, expr in per_file.items()])
        .select(
            *passthrough_cols,
            "header",
            *per_file,
            posexplode_outer("lines").alias("record_no", "record"),
        )
        .withColumn("record_no", coalesce("record_no", lit(0)))
    )


def with_record_fields(records: DataFrame) -> DataFrame:
    """Add `fields` and `problem` columns to a DataFrame with `header`, `record_no` and `record`."""
    error_reason = (
        when(col("record_no") == 0, None)
        .when(is_unclosed(col("record")), "unclosed_quote")
        .when(size("fields") != size("header"), "wrong_field_count")
    )
    # Use a generator so the split runs once per record. A projection would be inlined into every downstream filter.
    fields = explode_outer(array(_split_fields(col("record"))))
    return records.withColumn("fields", fields).withColumn("problem", error_reason)


def header_names(record: Column) -> Column:
    """Parse the column names from a header record, returning an empty array if it is null."""
    names = when(record.isNotNull(), transform(_split_fields(record), _unquote))
    return coalesce(names, array().cast("array<string>"))


def is_unclosed(record: Column) -> Column:
    """Check whether a record ends inside a quoted field."""
    return record.contains('"') & ~record.rlike(_CLOSED_RECORD)


def is_well_formed() -> Column:
    """Check whether a row from `parse_upload_records` is a well-formed data record."""
    return (col("record_no") > 0) & col("problem").isNull()


def is_malformed() -> Column:
    """Check whether a row from `parse_upload_records` is a malformed data record."""
    return col("problem").isNotNull()


def position_of(name: Column | str) -> Column:
    """Return the zero-based index of a column's first occurrence in the header, or -1 if it is missing."""
    return (array_position("header", name) - 1).cast("int")


def has_columns(*names: str) -> Column:
    """Check whether the header contains all the given columns."""
    return size(array_except(lit(list(names)), "header")) == 0


def field_at(position: Column) -> Column:
    """Return the unquoted value of the field at `position`, or null if it is empty or missing."""
    return nullif(_unquote(get("fields", position)), lit(""))


def _split_fields(record: Column) -> Column:
    quote_aware_split = regexp_extract_all(
        concat(record, lit(",")), lit(_NEXT_FIELD), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    suffix = regexp_extract(field, _QUOTED_FIELD, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)
