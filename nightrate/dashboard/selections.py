"""Dashboard filters: listing the available options and matching listings to selections."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    count,
    explode,
    explode_outer,
    getbit,
    lit,
    month,
    sequence,
    when,
)

from nightrate.functions.columns import column, get_present_columns
from nightrate.functions.dates import month_name, month_number
from nightrate.functions.parsing import parse_date
from nightrate.operators.ranking import with_row_number
from nightrate.plans.joins import lookup_join
from nightrate.preparation.cleaning import (
    BOROUGH,
    drop_leakage_columns,
    with_numeric_price,
)


class Facet(NamedTuple):
    """A filter dimension: its name, source column, dashboard view column and array column in a saved selection."""

    name: str
    source: str
    column: str
    choices: str


FACETS = (
    Facet("borough", BOROUGH, "borough", "boroughs"),
    Facet("month", "last_scraped", "month_name", "months"),
    Facet("room_type", "room_type", "room_type", "room_types"),
)

# In a multi-file view, this column holds a bitmask of the facets available in the row's source file.
AVAILABLE_FACETS_COLUMN = "offered_facets"


def build_dashboard_view(listings: DataFrame) -> DataFrame:
    """Return all listings of a raw or cleaned file, priced or not, with a numeric price, `borough` and `month_name`."""
    view = with_numeric_price(drop_leakage_columns(listings)).withColumnRenamed(
        BOROUGH, "borough"
    )
    if "last_scraped" not in view.columns:
        return view
    return view.withColumn(
        "month_name", month_name(month(parse_date(col("last_scraped"))))
    )


def get_available_facets(view: DataFrame) -> list[Facet]:
    """Return the facets whose column exists in the view. Filters on other facets are neither listed nor applied."""
    return [facet for facet in FACETS if facet.column in view.columns]


def get_filter_options(view: DataFrame, *group_keys: str) -> DataFrame:
    """Return each facet's distinct values, ranked in code point order, with listing counts and month numbers."""
    available_facets = get_available_facets(view)
    values = [
        (col(facet.column) if facet in available_facets else lit(None)).cast("string")
        for facet in FACETS
    ]
    names = [facet.name for facet in FACETS]
    options = (
        view.select(*group_keys, *values)
        .toDF(*group_keys, *names)
        .unpivot(list(group_keys), names, "facet", "choice")
        .filter(col("choice").isNotNull())
        .groupBy(*group_keys, "facet", "choice")
        .agg(count("*").alias("n_listings"))
    )
    month_no = when(col("facet") == "month", month_number(col("choice"))).alias(
        "month_no"
    )
    ranked = with_row_number(
        options, "order_no", ["choice"], within=[*group_keys, "facet"]
    )
    return ranked.select(
        *group_keys, "facet", "choice", "order_no", month_no, "n_listings"
    )


def filter_listings(
    view: DataFrame,
    boroughs: Sequence[str] = (),
    months: Sequence[str] = (),
    room_types: Sequence[str] = (),
) -> DataFrame:
    """Filter the listings by a single selection. An empty list leaves that facet unfiltered."""
    selected_values = {"boroughs": boroughs, "months": months, "room_types": room_types}
    for facet in get_available_facets(view):
        if selected_values[facet.choices]:
            view = view.filter(col(facet.column).isin(*selected_values[facet.choices]))
    return view


def match_selections(
    view: DataFrame, selections: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per saved selection and matching listing, with `filter_id` and any `columns` present in the view.

    Uses an equi-join to avoid testing each listing against every selection. Each selection is exploded into join
    keys that encode which facets it filters and on which values, and each listing gets one key per facet subset.
    If the view has `AVAILABLE_FACETS_COLUMN`, selections are also exploded for each possible set of available
    facets, ignoring filters on the unavailable ones.
    """
    facets = get_available_facets(view)
    mask_columns = get_present_columns(view, [AVAILABLE_FACETS_COLUMN])
    key_names = [f"_{facet.name}" for facet in facets]
    listing_keys = view.withColumn("_subset", explode_facet_subsets(facets)).select(
        *map(
            column, dict.fromkeys([*get_present_columns(view, columns), *mask_columns])
        ),
        "_subset",
        *[
            when(in_subset(i), col(facet.column)).alias(key_names[i])
            for i, facet in enumerate(facets)
        ],
    )
    filter_bits = [
        when(array_size(facet.choices) > 0, 1 << i).otherwise(0)
        for i, facet in enumerate(facets)
    ]
    selection_keys = selections.withColumn("_subset", sum(filter_bits, lit(0)))
    if mask_columns:
        effective_mask = col("_subset").bitwiseAND(col(AVAILABLE_FACETS_COLUMN))
        selection_keys = selection_keys.withColumn(
            AVAILABLE_FACETS_COLUMN, explode_facet_subsets(facets)
        ).withColumn("_subset", effective_mask)
    for i, facet in enumerate(facets):
        selected_values = when(in_subset(i), array_distinct(facet.choices))
        selection_keys = selection_keys.withColumn(
            key_names[i], explode_outer(selected_values)
        )
        selection_keys = selection_keys.filter(
            col(key_names[i]).isNotNull() | ~in_subset(i)
        )
    join_keys = ["_subset", *key_names, *mask_columns]
    return lookup_join(
        listing_keys, selection_keys.select("filter_id", *join_keys), join_keys
    ).drop(*join_keys)


def cross_join_selections(files: DataFrame, selections: DataFrame) -> DataFrame:
    """Pair each row of `files`, which must have `AVAILABLE_FACETS_COLUMN`, with every saved selection's `filter_id`."""
    return lookup_join(
        files,
        selections.select(
            "filter_id", explode_facet_subsets(FACETS).alias(AVAILABLE_FACETS_COLUMN)
        ),
        [AVAILABLE_FACETS_COLUMN],
    )


def has_facet(facet_name: str) -> Column:
    """Return whether the named facet's bit is set in `AVAILABLE_FACETS_COLUMN`."""
    return (
        getbit(
            AVAILABLE_FACETS_COLUMN,
            lit([facet.name for facet in FACETS].index(facet_name)),
        )
        == 1
    )


def count_selected(view: DataFrame, selections: DataFrame, *columns: str) -> DataFrame:
    """Pre-aggregate listings into `n_listings` counts by the facets and `columns`, then apply `match_selections`."""
    group_keys = dict.fromkeys(
        [
            *(facet.column for facet in get_available_facets(view)),
            *get_present_columns(view, columns),
        ]
    )
    counts = view.groupBy(*group_keys).agg(count("*").alias("n_listings"))
    return match_selections(counts, selections, *columns, "n_listings")


def explode_facet_subsets(facets: Sequence[Facet]) -> Column:
    """Return a generator expression that emits one bitmask per facet subset, for use as the `_subset` column."""
    return explode(sequence(lit(0), lit(2 ** len(facets) - 1)))


def in_subset(facet_index: int) -> Column:
    return getbit("_subset", lit(facet_index)) == 1
