"""Inverse Lambert conformal conic projection. See Snyder, "Map Projections" (1987), chapter 15."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.numbers import is_finite

# The GRS 80 ellipsoid.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101

_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))

# Each iteration adds more than two digits of latitude precision.
_LATITUDE_ITERATIONS = 7


@dataclass(frozen=True)
class LambertConic:
    """A northern-hemisphere projection. Angles are in degrees; false easting and northing are in metres."""

    parallels: tuple[float, float]
    origin_lat: float
    origin_lon: float
    false_easting: float
    false_northing: float
    metres_per_unit: float

    def to_degrees(self, vertex: Column) -> Column:
        """Convert a vertex to longitude ``x`` and latitude ``y``. Both are null if either input is not finite."""
        lat1, lat2 = self.parallels
        cone_constant = math.log(_parallel_radius(lat1) / _parallel_radius(lat2)) / (
            _isometric_latitude(lat2) - _isometric_latitude(lat1)
        )
        rho_equator = (
            _parallel_radius(lat1)
            / cone_constant
            * math.exp(cone_constant * _isometric_latitude(lat1))
        )
        apex_y = self.false_northing + rho_equator * math.exp(
            -cone_constant * _isometric_latitude(self.origin_lat)
        )

        dx = vertex.x * self.metres_per_unit - self.false_easting
        dy = apex_y - vertex.y * self.metres_per_unit
        isometric_lat = -F.log(F.hypot(dx, dy) / rho_equator) / cone_constant
        sin_lat = F.tanh(isometric_lat)
        for _ in range(_LATITUDE_ITERATIONS):
            sin_lat = F.tanh(
                isometric_lat + _ECCENTRICITY * F.atanh(_ECCENTRICITY * sin_lat)
            )

        is_valid = is_finite(vertex.x) & is_finite(vertex.y)
        lon = self.origin_lon + F.degrees(F.atan2(dx, dy)) / cone_constant
        lat = F.degrees(F.asin(sin_lat))
        return F.struct(
            F.when(is_valid, lon).alias("x"), F.when(is_valid, lat).alias("y")
        )


# EPSG:2263, in US survey feet.
LONG_ISLAND = LambertConic(
    parallels=(41 + 2 / 60, 40 + 40 / 60),
    origin_lat=40 + 10 / 60,
    origin_lon=-74.0,
    false_easting=300_000.0,
    false_northing=0.0,
    metres_per_unit=1200 / 3937,
)


def _parallel_radius(latitude: float) -> float:
    lat_rad = math.radians(latitude)
    return (
        SEMI_MAJOR_AXIS
        * math.cos(lat_rad)
        / math.sqrt(1 - (_ECCENTRICITY * math.sin(lat_rad)) ** 2)
    )


def _isometric_latitude(latitude: float) -> float:
    sin_lat = math.sin(math.radians(latitude))
    return math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(_ECCENTRICITY * sin_lat)
