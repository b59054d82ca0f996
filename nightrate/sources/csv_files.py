"""Parse external CSV files, each with its own header, using the dialect defined in `uploads`.

Spark's CSV reader matches columns across files by position, reads a multiline file in a single task, and cannot detect
an unclosed quote. This module reads files once as plain text, which keeps them splittable. Whether a line ends inside
quotes depends only on the line and on whether it starts inside quotes. These state transitions are composed within each
input split, and then across splits, to assign every line to its record.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)

from nightrate.operators.ranking import with_running_totals_by_block
from nightrate.plans.joins import lookup_join
from nightrate.plans.limits import create_small_dataframe
from nightrate.plans.staging import checkpoint, stage_table
from nightrate.sources.uploads import header_names, is_unclosed, with_record_fields


def read_file_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory into the row format of `parse_upload_records`, keyed by `file`.

    A record with an unclosed quote is truncated to its first line, since it would otherwise span the rest of the file.
    """
    text_df = spark.read.text(path, lineSep="\n")
    lines = _with_record_no(
        _with_quote_state(stage_table(_lines_with_quote_state(text_df), "csv-lines"))
    )
    is_complete = ~col("starts_open") & ~col("ends_open")
    fragments = lines.filter(~is_complete)
    unclosed = (
        fragments.groupBy("file", "record_no")
        .agg(bool_and("ends_open").alias("unclosed"))
        .filter("unclosed")
    )
    reassembled = (
        lookup_join(fragments, unclosed, ["file", "record_no"], "left")
        .filter(col("unclosed").isNull() | ~col("starts_open"))
        .groupBy("file", "record_no")
        .agg(
            array_join(
                sort_array(collect_list(struct("split", "line_no", "line")))["line"],
                "\n",
            )
        )
    )
    records = (
        lines.filter(is_complete)
        .select("file", "record_no", col("line").alias("record"))
        .union(reassembled)
    )
    records = records.withColumn("record", regexp_replace("record", r"\r\z", ""))
    # Empty files produce no lines, so recover them from the input file listing.
    input_files = create_small_dataframe(
        spark, [(unquote(uri),) for uri in text_df.inputFiles()], "file string"
    )
    headers = checkpoint(
        input_files.withColumn("file", _normalize_hadoop_path(col("file")))
        .join(records.filter(col("record_no") == 0), "file", "full")
        .select(
            "file",
            lit(0).alias("record_no"),
            "record",
            header_names(col("record")).alias("header"),
        )
    )
    data_records = lookup_join(
        records.filter(col("record_no") > 0), headers.select("file", "header"), ["file"]
    )
    return with_record_fields(data_records.unionByName(headers))


def _normalize_hadoop_path(path: Column) -> Column:
    """Strip an empty URI authority to match Hadoop's path format."""
    return regexp_replace(path, "^([a-z0-9]+):///", "$1:/")


def _lines_with_quote_state(text_df: DataFrame) -> DataFrame:
    """Return each line with its position and quote state transition.

    `opens` and `stays_open` say whether the line ends inside quotes if it starts outside or inside them, respectively.
    """
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return text_df.select(
        _normalize_hadoop_path(path).alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
        is_unclosed(col("value")).alias("opens"),
        is_unclosed(concat(lit('"'), "value")).alias("stays_open"),
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace `opens` and `stays_open` with the composition of all transitions up to and including the current row.

    A transition either resets the state to a constant, flips it, or leaves it unchanged. The cumulative state is
    therefore the value of the last reset, inverted once for every subsequent flip.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens = col("opens")
    stays_open = col("stays_open")
    flipped = col("flipped")
    last_reset = last(
        when(opens == stays_open, opens != flipped), ignorenulls=True
    ).over(running_window)
    base_states = {
        "opens": coalesce(last_reset, lit(False)),
        "stays_open": coalesce(last_reset, lit(True)),
    }
    return (
        transitions.withColumn(
            "flipped", count_if(opens & ~stays_open).over(running_window) % 2 == 1
        )
        .withColumns({name: state != flipped for name, state in base_states.items()})
        .drop("flipped")
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add `starts_open` and `ends_open`, which flag lines that start or end inside a quoted field."""
    split_window = Window.partitionBy("file", "split").orderBy("line_no")
    file_window = Window.partitionBy("file").orderBy("split")
    lines = _accumulate_quote_state(lines, split_window)
    end_states = [
        max_by(name, "line_no").alias(name) for name in ("opens", "stays_open")
    ]
    splits = _accumulate_quote_state(
        lines.groupBy("file", "split").agg(*end_states), file_window
    )
    start_states = splits.select(
        "file",
        "split",
        lag("opens", default=False).over(file_window).alias("entered_open"),
    )
    return (
        lookup_join(lines, start_states, ["file", "split"])
        .withColumn(
            "ends_open",
            when(col("entered_open"), col("stays_open")).otherwise(col("opens")),
        )
        .withColumn(
            "starts_open", coalesce(lag("ends_open").over(split_window), "entered_open")
        )
    )


def _with_record_no(lines: DataFrame) -> DataFrame:
    """Add a zero-based `record_no` per file, dropping empty lines between records."""
    record_lines = lines.filter(col("starts_open") | ~col("line").isin("", "\r"))
    record_starts = {"n_started": (~col("starts_open")).cast("int")}
    numbered_lines = with_running_totals_by_block(
        record_lines, "split", record_starts, ["line_no"], ["file"]
    )
    record_no = (col("n_started") - 1).alias("record_no")
    passthrough_cols = ("file", "split", "line_no", "line", "starts_open", "ends_open")
    return stage_table(
        numbered_lines.select(*passthrough_cols, record_no), "csv-records"
    )
