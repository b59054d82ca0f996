"""Ranks and running totals that scale to tables of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, rank, spark_partition_id

from nightrate.plans.joins import lookup_join
from nightrate.plans.limits import rows_per_task
from nightrate.plans.staging import (
    MeasuredFrame,
    SmallGroups,
    checkpoint,
    checkpoint_and_measure,
)

Order = Sequence[Column | str]

_BLOCK = "_block"


def with_row_number(
    df: DataFrame | SmallGroups,
    output_col: str,
    order_by: Order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` must have no ties within a group."""
    return with_running_totals(df, {output_col: lit(1)}, order_by, within).withColumn(
        output_col, col(output_col).cast("int")
    )


def with_rank(df: DataFrame, output_col: str, score: Column) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a higher score, so ties share a rank."""
    scored = checkpoint_and_measure(df.withColumn("_score", score))
    if scored.fits_one_task:
        return scored.gathered.withColumn(
            output_col, rank().over(Window.orderBy(desc("_score")))
        ).drop("_score")
    score_counts = scored.frame.groupBy("_score").count()
    ranks = with_running_totals(
        score_counts, {"n_so_far": col("count")}, [desc("_score")]
    ).select(
        "_score", (col("n_so_far") - col("count") + 1).cast("int").alias(output_col)
    )
    return lookup_join(scored.frame, ranks, ["_score"]).drop("_score")


def with_running_totals(
    df: DataFrame | MeasuredFrame | SmallGroups,
    totals: Mapping[str, Column],
    order_by: Order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum of each expression in `totals`, including the current row. `order_by` must have no ties.

    A plain window sorts an entire group in one task, so it is used only when the groups or the table are small.
    Larger tables are range-partitioned on the sort order, and the partitions are summed in parallel.
    """
    measured = df if isinstance(df, SmallGroups) else checkpoint_and_measure(df)
    if measured.fits_one_task:
        return _with_cumulative_sums(measured.gathered, totals, order_by, within)
    spark = measured.frame.sparkSession
    n_blocks = max(
        2 * measured.n_rows // rows_per_task(spark),
        spark.sparkContext.defaultParallelism,
    )
    partitioned_df = measured.frame.repartitionByRange(
        n_blocks, *within, *order_by
    ).withColumn(_BLOCK, spark_partition_id())
    # Range boundaries are sampled, so checkpoint to ensure every later pass sees the same blocks.
    return with_running_totals_by_block(
        checkpoint(partitioned_df), _BLOCK, totals, order_by, within
    ).drop(_BLOCK)


def with_running_totals_by_block(
    df: DataFrame,
    block_col: str,
    totals: Mapping[str, Column],
    order_by: Order,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running sums, given that `block_col` splits the sort order into ascending ranges that each fit in one task."""
    keys = [*within, block_col]
    offset_cols = {name: f"_before_{name}" for name in totals}
    preceding_blocks = (
        Window.partitionBy(*within)
        .orderBy(block_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*keys)
        .agg(*[F.sum(expr).alias(name) for name, expr in totals.items()])
        .select(
            *keys,
            *[
                coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(
                    offset_cols[name]
                )
                for name in totals
            ],
        )
    )
    return (
        lookup_join(_with_cumulative_sums(df, totals, order_by, keys), offsets, keys)
        .withColumns({name: col(name) + col(offset_cols[name]) for name in totals})
        .drop(*offset_cols.values())
    )


def top_rows(
    df: DataFrame, n: int, order_by: Order, totals: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the top `n` rows with their `rank_no` and running `totals`. Each task emits only its local top `n`."""
    top_df = df.orderBy(*order_by).limit(n)
    ranked_df = _with_cumulative_sums(
        top_df, {"rank_no": lit(1), **(totals or {})}, order_by, ()
    )
    return ranked_df.withColumn("rank_no", col("rank_no").cast("int"))


def _with_cumulative_sums(
    df: DataFrame, totals: Mapping[str, Column], order_by: Order, within: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns(
        {name: F.sum(expr).over(window) for name, expr in totals.items()}
    )
