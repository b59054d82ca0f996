"""Exact per-group quantiles that never load a large group into a single task.

Spark's `percentile` and `median` buffer all distinct values of a group in one task's memory. This module first
aggregates rows to a count per distinct value, which benefits from map-side aggregation and is usually tiny. If a
group still has too many values, it is split into slices at approximate quantiles, and every slice that contains no
target rank is merged into a single weighted row. Each pass shrinks the group by a factor of a few hundred and
preserves the target order statistics, so the result is exact at any size.

Set `small_groups` when every group is known to fit in one task. This skips checkpointing, size measurement and
joins, so input that is already partitioned by a subset of the keys is processed without a shuffle.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    floor,
    greatest,
    lead,
    lit,
    percentile_approx,
    sort_array,
    try_divide,
    when,
)

from nightrate.plans.joins import lookup_join
from nightrate.plans.limits import rows_per_task
from nightrate.plans.staging import (
    MeasuredFrame,
    SmallGroups,
    checkpoint,
    checkpoint_and_measure,
)

MAX_SLICES = 1024


@dataclass(frozen=True)
class Distribution:
    """Per-group frequency table with the key columns, `value` and `weight`. Null values are counted too."""

    counts: MeasuredFrame | SmallGroups
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value_col: str,
        keys: Sequence[str] = (),
        weight_col: str | None = None,
        small_groups: bool = False,
    ) -> "Distribution":
        """Count the values of one column in a single pass, optionally weighting each row by `weight_col`."""
        frequency = F.sum(weight_col) if weight_col else count("*")
        counts = df.groupBy(*keys, col(value_col).cast("double").alias("value")).agg(
            frequency.alias("weight")
        )
        return cls(
            SmallGroups(counts) if small_groups else checkpoint_and_measure(counts),
            tuple(keys),
        )

    @classmethod
    def of_distinct(cls, df: DataFrame, value: Column) -> "Distribution":
        """Build a distribution of mostly unique values, skipping aggregation to avoid an unnecessary shuffle."""
        return cls(
            checkpoint_and_measure(
                df.select(value.alias("value"), lit(1).cast("bigint").alias("weight"))
            ),
            (),
        )

    @classmethod
    def of_columns(cls, df: DataFrame, columns: Sequence[str]) -> "Distribution":
        """Count the values of several columns in a single pass, with `column_name` as the key."""
        return cls.of(unpivot_numeric(df, columns), "value", ["column_name"])

    @property
    def has_small_groups(self) -> bool:
        return isinstance(self.counts, SmallGroups)

    def regroup(self, keys: Sequence[str]) -> "Distribution":
        """Regroup by a subset of the keys. Checkpointed counts are reused without rescanning the input."""
        return Distribution(
            (
                checkpoint_and_measure(self.counts.frame)
                if self.has_small_groups
                else self.counts
            ),
            tuple(keys),
        )

    def within(self, key: str, value: object) -> "Distribution":
        """Filter to rows where `key` equals `value` and regroup by the remaining keys."""
        remaining_keys = [name for name in self.keys if name != key]
        return self.map_counts(lambda counts: counts.filter(col(key) == value)).regroup(
            remaining_keys
        )

    def map_values(self, transform: Callable[[Column], Column]) -> "Distribution":
        """Apply `transform` to the values without rescanning the input."""
        return self.map_counts(
            lambda counts: counts.withColumn("value", transform(col("value")))
        )

    def map_counts(self, transform: Callable[[DataFrame], DataFrame]) -> "Distribution":
        """Apply `transform` to the frequency table. The transform must not add rows."""
        return Distribution(
            self.counts._replace(frame=transform(self.counts.frame)), self.keys
        )

    def summary(self, interpolate: bool = True, **quantiles: float) -> DataFrame:
        """Return one row per group with `n_rows`, `n_values`, `mean`, `min`, `max` and each named quantile.

        Quantile p lies at position p * (n_values - 1) of the sorted non-null values. A position between two values
        is interpolated linearly, or takes the lower value if `interpolate` is False.
        """
        n_values = coalesce(F.max("n_values"), lit(0))
        return (
            self._ranked_runs(quantiles.values())
            .groupBy(*self.keys)
            .agg(
                coalesce(F.sum("weight"), lit(0)).alias("n_rows"),
                n_values.alias("n_values"),
                try_divide(F.sum("total"), n_values).alias("mean"),
                F.min("value").alias("min"),
                F.max("top").alias("max"),
                *[
                    _quantile(probability, interpolate).alias(name)
                    for name, probability in quantiles.items()
                ],
            )
        )

    def with_aggregates(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-group aggregate columns to a DataFrame derived from the counts."""
        if self.has_small_groups:
            group_window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {
                    name: aggregate.over(group_window)
                    for name, aggregate in aggregates.items()
                }
            )
        group_stats = df.groupBy(*self.keys).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        return lookup_join(df, group_stats, self.keys)

    def with_quantiles(self, **quantiles: float) -> DataFrame:
        """Return the counts with each group's `n_rows` and named quantiles, as defined by `summary`."""
        if not self.has_small_groups:
            group_stats = self.summary(**quantiles).select(
                *self.keys, "n_rows", *quantiles
            )
            return lookup_join(self.counts.gathered, group_stats, self.keys)
        group_window = Window.partitionBy(*self.keys)
        return self._ranked_runs(quantiles.values()).select(
            *self.keys,
            "value",
            "weight",
            coalesce(F.sum("weight").over(group_window), lit(0)).alias("n_rows"),
            *[
                _quantile(probability, True, group_window).alias(name)
                for name, probability in quantiles.items()
            ],
        )

    def cut_points(self, bins: int) -> DataFrame:
        """Return one row per group with the ascending `cuts` that split it into at most `bins` bins.

        Low-cardinality groups are split between all adjacent values, and other groups after each quantile k / bins.
        Groups with fewer than two distinct values are omitted.
        """
        group_window = Window.partitionBy(*self.keys)

        def next_quantile_index(rank: Column) -> Column:
            return greatest(ceil(try_divide(rank * bins, col("n_values") - 1)), lit(1))

        has_quantile = next_quantile_index(
            col("end_rank") - col("weight")
        ) < next_quantile_index(col("end_rank"))
        midpoint = (col("top") + lead("value").over(group_window.orderBy("value"))) / 2
        return (
            self._ranked_runs([k / bins for k in range(1, bins)])
            .withColumn(
                "cut",
                when(
                    has_quantile | (count("value").over(group_window) <= bins), midpoint
                ),
            )
            .filter(col("cut").isNotNull())
            .groupBy(*self.keys)
            .agg(sort_array(collect_list("cut")).alias("cuts"))
        )

    def _ranked_runs(self, probabilities: Collection[float]) -> DataFrame:
        """Return ranked runs spanning `value` to `top`, with their `total`. Runs containing a quantile have one value."""
        runs = self.counts.gathered.select(
            *self.keys,
            "value",
            "weight",
            col("value").alias("top"),
            (col("value") * col("weight")).alias("total"),
        )
        return _with_ranks(
            (
                runs
                if self.counts.fits_one_task
                else _compact_runs(runs, self.keys, probabilities)
            ),
            self.keys,
        )


def unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into rows of `column_name` and `value`."""
    numeric_df = df.select([col(name).cast("double") for name in columns])
    return numeric_df.unpivot([], list(columns), "column_name", "value")


def _with_ranks(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `n_values`, the group's non-null count, and `end_rank`, the cumulative count through the current run."""
    group_window = Window.partitionBy(*keys).orderBy("value")
    non_null_count = F.sum(when(col("value").isNotNull(), col("weight")))
    return runs.withColumns(
        {
            "end_rank": non_null_count.over(
                group_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "n_values": non_null_count.over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )


def _quantile_position(probability: float) -> Column:
    """Return the quantile's zero-based position. Dividing last keeps integer positions exact, unlike 0.07 * 100."""
    fraction = Fraction(probability).limit_denominator()
    return fraction.numerator * (col("n_values") - 1) / fraction.denominator


def _quantile(
    probability: float, interpolate: bool, window: WindowSpec | None = None
) -> Column:
    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    position = _quantile_position(probability)
    lower = apply_window(F.min(when(col("end_rank") > floor(position), col("value"))))
    if not interpolate:
        return lower
    upper = apply_window(F.min(when(col("end_rank") > ceil(position), col("value"))))
    return lower + (upper - lower) * apply_window(F.max(position - floor(position)))


def _compact_runs(
    runs: DataFrame, keys: Sequence[str], probabilities: Collection[float]
) -> DataFrame:
    """Merge values far from the target ranks until every group fits in one task."""
    max_runs = rows_per_task(runs.sparkSession)
    # Each quantile leaves at most two slices unmerged, so eight slices per quantile guarantee progress on every pass.
    slice_bits = (
        max(8 * len(probabilities), 8, min(MAX_SLICES, max_runs // 4)) - 1
    ).bit_length()
    max_runs = max(max_runs, 4 << slice_bits)
    while True:
        group_sizes = runs.groupBy(*keys).agg(count("*").alias("n_runs"))
        oversized_groups = checkpoint_and_measure(
            group_sizes.filter(col("n_runs") > max_runs)
        )
        if oversized_groups.n_rows == 0:
            return runs
        flagged_runs = lookup_join(runs, oversized_groups, keys, "left")
        should_merge = col("n_runs").isNotNull() & col("value").isNotNull()
        merged_runs = _merge_slices(
            flagged_runs.filter(should_merge).drop("n_runs"),
            keys,
            probabilities,
            slice_bits,
        )
        runs = checkpoint(
            flagged_runs.filter(~should_merge).drop("n_runs").unionByName(merged_runs)
        )


def _merge_slices(
    runs: DataFrame,
    keys: Sequence[str],
    probabilities: Collection[float],
    slice_bits: int,
) -> DataFrame:
    sliced_runs = _with_slice(runs, keys, slice_bits)
    slices = _merge_runs(sliced_runs, [*keys, "slice"])
    start_rank = col("end_rank") - col("weight")
    rank_conditions = [
        (start_rank <= ceil(position)) & (col("end_rank") > floor(position))
        for position in map(_quantile_position, probabilities)
    ]
    slices = checkpoint(
        _with_ranks(slices, keys).withColumn(
            "wanted", reduce(or_, rank_conditions, lit(False))
        )
    )
    target_runs = lookup_join(
        sliced_runs, slices.filter("wanted").select(*keys, "slice"), [*keys, "slice"]
    )
    # Runs with the same value always fall in the same slice, so that slice can only shrink if they are merged.
    runs_by_value = _merge_runs(
        target_runs.withColumn("slice", col("value")), [*keys, "slice"]
    )
    return runs_by_value.select(runs.columns).union(
        slices.filter(~col("wanted")).select(runs.columns)
    )


def _merge_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return runs.groupBy(*keys).agg(
        F.min("value").alias("value"),
        F.sum("weight").alias("weight"),
        F.max("top").alias("top"),
        F.sum("total").alias("total"),
    )


def _with_slice(runs: DataFrame, keys: Sequence[str], slice_bits: int) -> DataFrame:
    """Add a `slice` index: the number of the group's cut points at or below the value, found by binary search."""
    n_slices = 1 << slice_bits
    cut_points = percentile_approx(
        "value", [i / n_slices for i in range(1, n_slices)], 10 * n_slices
    )
    sliced_runs = lookup_join(
        runs, runs.groupBy(*keys).agg(cut_points.alias("cuts")), keys
    ).withColumn("slice", lit(0))
    for bit in reversed(range(slice_bits)):
        candidate_slice = col("slice") + (1 << bit)
        at_or_above_cut = element_at("cuts", candidate_slice) <= col("value")
        sliced_runs = sliced_runs.withColumn(
            "slice", when(at_or_above_cut, candidate_slice).otherwise(col("slice"))
        )
    return sliced_runs.drop("cuts")
