"""Geometry on a spherical Earth. Angles are in degrees."""

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    hypot,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    when,
)

from wakeline.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


@dataclass(frozen=True)
class Box:
    """An area defined by its south, west, north and east bounds. It filters only if all four are set."""

    lamin: float | None = None
    lomin: float | None = None
    lamax: float | None = None
    lomax: float | None = None

    @property
    def is_set(self) -> bool:
        """Whether all four bounds are set. Zero is a valid bound."""
        return None not in astuple(self)

    def holds(
        self, lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
    ) -> Column:
        """Check whether the box contains a position. Bounds are inclusive and do not wrap at the antimeridian."""
        if not self.is_set:
            return lit(True)
        return as_column(lat).between(self.lamin, self.lamax) & as_column(lon).between(
            self.lomin, self.lomax
        )


UNBOUNDED_BOX = Box()
# Default bounding box for the regional producer.
DEFAULT_REGION = Box(lamin=36.0, lomin=126.0, lamax=38.0, lomax=128.5)


def distance_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    half_chord = sqrt(lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term)
    # For antipodal points, rounding can push the half chord just above 1, where asin is undefined.
    return nanvl(asin(half_chord), lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def wrap_degrees(angle: Column) -> Column:
    """Wrap an angle into [-180, 180) by at most one full turn. Angles already in range are unchanged."""
    return angle + when(angle >= 180, -360).when(angle < -180, 360).otherwise(0)


def to_cartesian_km(
    lat: ColumnOrName, lon: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates, which are continuous at the antimeridian and the poles."""
    lat, lon = radians(lat), radians(lon)
    parallel_radius = cos(lat) * EARTH_RADIUS_KM
    return (
        parallel_radius * cos(lon),
        parallel_radius * sin(lon),
        sin(lat) * EARTH_RADIUS_KM,
    )


def cartesian_heading(
    lat: ColumnOrName, lon: ColumnOrName, course: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Return the Earth-centred unit vector pointing along a course at a position."""
    lat, lon = radians(lat), radians(lon)
    north = cos(radians(course))
    east = sin(radians(course))
    inward = north * sin(lat)
    return (
        -inward * cos(lon) - east * sin(lon),
        -inward * sin(lon) + east * cos(lon),
        north * cos(lat),
    )


def from_cartesian(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert Earth-centred Cartesian coordinates to latitude and longitude."""
    return degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x))


def initial_bearing(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the initial great-circle bearing from the first position to the second, clockwise from north."""
    lat1 = radians(lat1)
    lat2 = radians(lat2)
    delta_lon = radians(lon2) - radians(lon1)
    north = cos(lat1) * sin(lat2) - sin(lat1) * cos(lat2) * cos(delta_lon)
    return degrees(atan2(sin(delta_lon) * cos(lat2), north))


def destination_point(
    lat: ColumnOrName, lon: ColumnOrName, course: ColumnOrName, km: Column
) -> tuple[Column, Column]:
    """Return the position ``km`` along a great circle from a start position and initial course."""
    start_lat = radians(lat)
    course = radians(course)
    arc = km / EARTH_RADIUS_KM
    northward = sin(arc) * cos(course)
    end_lat, delta_lon = from_cartesian(
        cos(start_lat) * cos(arc) - sin(start_lat) * northward,
        sin(arc) * sin(course),
        sin(start_lat) * cos(arc) + cos(start_lat) * northward,
    )
    return end_lat, wrap_degrees(as_column(lon) + delta_lon)
