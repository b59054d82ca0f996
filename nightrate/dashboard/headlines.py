"""Dashboard KPIs: listing count, median and mean price, and borough count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from nightrate.dashboard.selections import (
    count_selected,
    explode_facet_subsets,
    in_subset,
    get_available_facets,
)
from nightrate.operators.distribution import Distribution
from nightrate.plans.joins import join_null_safe
from nightrate.plans.staging import SmallGroups, checkpoint_and_measure

KPI_COLUMNS = ("n_listings", "median_price", "mean_price", "n_boroughs")


def compute_kpis(
    view: DataFrame,
    keys: Sequence[str] = (),
    weight_col: str | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Compute the KPIs per group in a single pass. `n_boroughs` is null if the view has no `borough` column.

    If given, `weight_col` holds the number of listings each row represents. Set `small_groups` when every group is
    known to fit in a single task.
    """
    has_boroughs = "borough" in view.columns
    price_counts = view.groupBy(
        *keys,
        (col("borough") if has_boroughs else lit("")).alias("_borough"),
        col("price").alias("value"),
    ).agg((F.sum(weight_col) if weight_col else count("*")).alias("weight"))
    staged_counts = (
        SmallGroups(price_counts)
        if small_groups
        else checkpoint_and_measure(price_counts)
    )
    kpis = Distribution(staged_counts, tuple(keys)).summary(median_price=0.5)
    borough_counts = staged_counts.frame.groupBy(*keys).agg(
        count_distinct("_borough").alias("n_boroughs")
    )
    if not has_boroughs:
        kpis = kpis.withColumn("n_boroughs", lit(None).cast("bigint"))
    elif keys:
        kpis = join_null_safe(kpis, borough_counts, keys)
    else:
        kpis = kpis.withColumn("n_boroughs", borough_counts.scalar())
    return kpis.withColumnsRenamed(
        {"n_rows": "n_listings", "mean": "mean_price"}
    ).select(*keys, *KPI_COLUMNS)


def compute_selection_kpis(view: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the KPIs for every saved selection, including those with no matches, plus the total listing count."""
    placeholder_rows = selections.select("filter_id", lit(0).alias("n_listings"))
    counts = count_selected(view, selections, "price", "borough").unionByName(
        placeholder_rows, allowMissingColumns=True
    )
    kpis = compute_kpis(counts, ["filter_id"], "n_listings")
    return kpis.select(
        "filter_id", view.agg(count("*")).scalar().alias("n_total"), *KPI_COLUMNS
    )


def compute_kpi_cube(view: DataFrame) -> DataFrame:
    """Compute the KPIs for every subset of the facets and each observed combination of their values.

    The `by_<facet>` flags distinguish a rolled-up facet from one whose value is null. Listings are pre-aggregated
    by facet values and price before being exploded into the eight grouping sets.
    """
    facets = get_available_facets(view)
    flags = {f"by_{facet.name}": in_subset(i) for i, facet in enumerate(facets)}
    facet_keys = {
        f"_chosen_{facet.name}": when(in_subset(i), col(facet.column))
        for i, facet in enumerate(facets)
    }
    cube_counts = (
        view.groupBy(*[facet.column for facet in facets], "price")
        .count()
        .withColumn("_subset", explode_facet_subsets(facets))
        .withColumns(flags | facet_keys)
    )
    kpis = compute_kpis(cube_counts, [*flags, *facet_keys], "count")
    return kpis.select(
        *flags,
        *[
            col(name).alias(facet.column)
            for name, facet in zip(facet_keys, facets, strict=True)
        ],
        "n_listings",
        "n_boroughs",
        "median_price",
        "mean_price",
    )
