"""Map projection, bounding boxes and hexagonal binning."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import floor, isnan, log, radians, tan, when

EARTH_RADIUS_M = 6378137.0


class BoundingBox(NamedTuple):
    """Longitude and latitude bounds, in degrees."""

    west: float
    east: float
    south: float
    north: float

    def contains(self, longitude: Column, latitude: Column) -> Column:
        """Check whether a point is within the bounds (inclusive)."""
        return longitude.between(self.west, self.east) & latitude.between(
            self.south, self.north
        )


# The bounding box of the city.
CITY_BBOX = BoundingBox(west=-0.55, east=0.30, south=51.25, north=51.70)


def is_projectable(longitude: Column, latitude: Column) -> Column:
    """Check whether a point can be projected to Web Mercator, which is undefined at the poles."""
    return (
        longitude.isNotNull() & ~isnan(longitude) & (latitude > -90) & (latitude < 90)
    )


def mercator_x(longitude: Column) -> Column:
    """Project a longitude to spherical Web Mercator metres east of the prime meridian."""
    return EARTH_RADIUS_M * radians(longitude)


def mercator_y(latitude: Column) -> Column:
    """Project a latitude to spherical Web Mercator metres north of the equator."""
    return EARTH_RADIUS_M * log(tan(radians(45 + latitude / 2)))


def hex_cell(u: Column, v: Column) -> tuple[Column, Column]:
    """Return the centre of the hexagon containing (u, v), doubled so that both coordinates are integers.

    Hexagons are centred on the corners and midpoints of unit squares. Ties resolve to the midpoint.
    """
    corner_u = floor(u + 0.5)
    corner_v = floor(v + 0.5)
    midpoint_u = floor(u) + 0.5
    midpoint_v = floor(v) + 0.5

    def squared_distance(centre_u: Column, centre_v: Column) -> Column:
        du, dv = u - centre_u, v - centre_v
        return du * du + 3 * (dv * dv)

    is_corner_closer = squared_distance(corner_u, corner_v) < squared_distance(
        midpoint_u, midpoint_v
    )
    return (
        (2 * when(is_corner_closer, corner_u).otherwise(midpoint_u)).cast("int"),
        (2 * when(is_corner_closer, corner_v).otherwise(midpoint_v)).cast("int"),
    )
