"""Geospatial tables: projected coordinates, hexbin aggregates and listing density."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, rint, try_divide

from nightrate.functions.geo import (
    CITY_BBOX,
    BoundingBox,
    hex_cell,
    is_projectable,
    mercator_x,
    mercator_y,
)
from nightrate.operators.density import density_surface, mass_thresholds
from nightrate.operators.distribution import Distribution
from nightrate.plans.joins import lookup_join

HEX_GRID_SIZE = 80
MIN_LISTINGS_PER_CELL = 4

DENSITY_BANDWIDTH_FACTOR = 0.4
CONTOUR_LEVELS = 60
MASS_OUTSIDE_CONTOURS = 0.05


def project_to_mercator(listings: DataFrame, box: BoundingBox = CITY_BBOX) -> DataFrame:
    """Filter to listings with projectable coordinates and add `x_m` and `y_m` (Web Mercator metres) and `in_box`."""
    longitude = col("longitude")
    latitude = col("latitude")
    return listings.filter(is_projectable(longitude, latitude)).withColumns(
        {
            "x_m": mercator_x(longitude),
            "y_m": mercator_y(latitude),
            "in_box": box.contains(longitude, latitude),
        }
    )


def with_hex_cell(listings: DataFrame, across: int = HEX_GRID_SIZE) -> DataFrame:
    """Add the hex cell index (`hx`, `hy`) and cell centre (`x_m`, `y_m`) on a grid spanning all listings."""
    n_cells = {"x_m": across, "y_m": int(across / math.sqrt(3))}
    points = project_to_mercator(listings)
    extent = points.agg(
        *[F.min(axis).alias(f"{axis}_start") for axis in n_cells],
        *[(F.max(axis) - F.min(axis)).alias(f"{axis}_span") for axis in n_cells],
    )

    def to_grid_units(axis: str) -> Column:
        normalised = coalesce(
            try_divide(col(axis) - col(f"{axis}_start"), f"{axis}_span"), lit(0.0)
        )
        # Round to nine decimals so floating-point error does not affect cell assignment at boundaries.
        return rint(normalised * n_cells[axis] * 1e9) / 1e9

    def to_metres(axis: str, doubled_index_col: str) -> Column:
        return col(f"{axis}_start") + col(doubled_index_col) / 2 / n_cells[axis] * col(
            f"{axis}_span"
        )

    hx, hy = hex_cell(col("u"), col("v"))
    return (
        lookup_join(points, extent, keys=())
        .withColumns({"u": to_grid_units("x_m"), "v": to_grid_units("y_m")})
        .withColumns({"hx": hx, "hy": hy})
        .withColumns({"x_m": to_metres("x_m", "hx"), "y_m": to_metres("y_m", "hy")})
        .drop("u", "v", "in_box", *extent.columns)
    )


def hexagon_prices(
    listings: DataFrame,
    reducer: Callable[[str], Column] = avg,
    name: str = "mean_price",
    across: int = HEX_GRID_SIZE,
    min_listings: int = MIN_LISTINGS_PER_CELL,
) -> DataFrame:
    """Aggregate price per hex cell with at least `min_listings` listings. For medians, use `compute_hexbin_medians`."""
    return (
        with_hex_cell(listings, across)
        .groupBy("hx", "hy", "x_m", "y_m")
        .agg(count("*").alias("n_listings"), reducer("price").alias(name))
        .filter(col("n_listings") >= min_listings)
    )


def compute_hexbin_medians(
    listings: DataFrame,
    layers: Sequence[str] = (),
    across: int = HEX_GRID_SIZE,
    min_listings: int = MIN_LISTINGS_PER_CELL,
) -> DataFrame:
    """Compute the exact median price per hex cell for each non-null combination of `layers`, on a shared grid."""
    keys = [*layers, "hx", "hy"]
    return (
        Distribution.of(
            with_hex_cell(listings, across).dropna(subset=list(layers)), "price", keys
        )
        .summary(median_price=0.5)
        .filter(col("n_rows") >= min_listings)
        .select(*keys, col("n_rows").alias("n_listings"), "median_price")
    )


def listing_density(listings: DataFrame, box: BoundingBox = CITY_BBOX) -> DataFrame:
    """Estimate the density per square degree of the listings in the bounding box, on a 200 x 200 grid."""
    listings_in_box = listings.filter(box.contains(col("longitude"), col("latitude")))
    return density_surface(
        listings_in_box, "longitude", "latitude", DENSITY_BANDWIDTH_FACTOR
    )


def compute_contour_levels(surface: DataFrame) -> DataFrame:
    """Compute the density thresholds for the contours of a `listing_density` surface."""
    return mass_thresholds(surface, CONTOUR_LEVELS, MASS_OUTSIDE_CONTOURS)
