"""Pearson correlation and simple linear regression. Constant inputs give null rather than floating-point noise."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from nightrate.plans.limits import create_small_dataframe


def has_multiple_values(col_name: str) -> Column:
    """Return an aggregate that checks a column is not constant. Uses min and max, as variance has rounding error."""
    return F.min(col_name) < F.max(col_name)


def pearson(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation of two columns, which must be null in the same rows."""
    r = when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))),
    )
    return when(F.abs(r) > 1, signum(r)).otherwise(r)


def slope(x: str, y: str) -> Column:
    """Return an aggregate for the least-squares slope of `y` on `x`, which must be null in the same rows."""
    return when(has_multiple_values(x), try_divide(covar_pop(x, y), var_pop(x)))


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `n_pairs` and `r` for every ordered pair of `columns` in a single pass.

    Nulls are dropped pairwise: each pair uses all rows where both values are non-null, regardless of other columns.
    """
    pairs = list(enumerate(combinations_with_replacement(columns, 2)))
    pair_structs = [struct(lit(pair_no), a, b) for pair_no, (a, b) in pairs]
    stats_df = (
        df.select([col(name).cast("double") for name in columns])
        .select(
            inline(
                array(
                    [
                        pair.cast("struct<pair_no:int,x:double,y:double>")
                        for pair in pair_structs
                    ]
                )
            )
        )
        .filter(col("x").isNotNull() & col("y").isNotNull())
        .groupBy("pair_no")
        .agg(count("*").alias("n_pairs"), pearson("x", "y").alias("r"))
    )
    ordered_pairs = [
        (pair_no, *pair)
        for pair_no, (a, b) in pairs
        for pair in sorted({(a, b), (b, a)})
    ]
    pairs_df = create_small_dataframe(
        df.sparkSession,
        ordered_pairs,
        "pair_no int, variable_a string, variable_b string",
    )
    return (
        pairs_df.join(stats_df, "pair_no", "left").drop("pair_no").fillna(0, "n_pairs")
    )
