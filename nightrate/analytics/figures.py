"""Definitions of the ten analytics figures: required columns, usable-listing predicates and output tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from nightrate.analytics import amenities, hosts, maps, prices, seasons
from nightrate.functions.geo import CITY_BBOX, is_projectable
from nightrate.functions.parsing import parse_date
from nightrate.operators.distribution import Distribution


@dataclass(frozen=True)
class FigureSource:
    """Inputs shared by all figures: the listings and their price distribution, grouped by room type if available."""

    listings: DataFrame
    prices: Distribution


@dataclass(frozen=True)
class Figure:
    number: int
    tables: Mapping[str, Callable[[FigureSource], DataFrame]]
    columns: tuple[str, ...] = ()
    usable: Callable[[], Column] = lambda: lit(True)
    min_listings: int = 1


def _from_prices(
    build_table: Callable[[Distribution], DataFrame], *keys: str
) -> Callable[[FigureSource], DataFrame]:
    return lambda source: build_table(source.prices.regroup(keys))


def _from_listings(
    build_table: Callable[[DataFrame], DataFrame],
) -> Callable[[FigureSource], DataFrame]:
    return lambda source: build_table(source.listings)


FIGURES = (
    Figure(
        1,
        {
            "price_histogram": _from_prices(prices.price_bins),
            "price_density": _from_prices(prices.price_curve),
        },
    ),
    Figure(
        2,
        {
            "price_box_by_room_type": _from_prices(
                prices.pooled_room_type_boxes, "room_type"
            )
        },
        ("room_type",),
    ),
    Figure(
        3,
        {"availability_by_month": _from_listings(seasons.monthly_availability)},
        ("last_scraped", "availability_365"),
        lambda: parse_date(col("last_scraped")).isNotNull()
        & col("availability_365").isNotNull(),
    ),
    Figure(
        4,
        {"hexbin_mean_price": _from_listings(maps.hexagon_prices)},
        ("longitude", "latitude"),
        lambda: is_projectable(col("longitude"), col("latitude")),
    ),
    Figure(
        5,
        {"listing_density_surface": _from_listings(maps.listing_density)},
        ("longitude", "latitude"),
        lambda: CITY_BBOX.contains(col("longitude"), col("latitude")),
    ),
    Figure(
        6,
        {"capacity_price_counts": _from_listings(prices.capacity_price_grid)},
        ("room_type", "accommodates"),
        lambda: col("accommodates").isNotNull(),
    ),
    Figure(
        7,
        {"top_host_share": _from_listings(hosts.top_hosts)},
        ("host_id",),
        lambda: col("host_id").isNotNull(),
    ),
    Figure(8, {"correlation_matrix": _from_listings(prices.price_correlations)}),
    Figure(
        9,
        {"review_heatmap": _from_listings(seasons.review_calendar)},
        ("last_review",),
        lambda: parse_date(col("last_review")).isNotNull(),
        seasons.MIN_REVIEW_DATES,
    ),
    Figure(
        10,
        {"amenity_word_weights": _from_listings(amenities.word_weights)},
        ("amenities",),
        lambda: col("amenities").rlike('[^{}"]'),
    ),
)
