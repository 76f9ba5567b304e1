"""Project degrees to feet in EPSG:2263, a Lambert conformal conic with two standard parallels.

The formulas are from Snyder, "Map Projections: A Working Manual" (1987), chapter 15, written in
terms of the isometric latitude.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

from permitscape.functions.sql_text import double, quoted

# EPSG:2263 parameters: GRS 80 ellipsoid, standard parallels, origin and linear unit.
SEMI_MAJOR_AXIS_M = 6_378_137.0
FLATTENING = 1 / 298.257222101
STANDARD_PARALLELS = (41 + 2 / 60, 40 + 40 / 60)
ORIGIN_LATITUDE = 40 + 10 / 60
ORIGIN_LONGITUDE = -74.0
FALSE_EASTING_M = 300_000.0
PLANE_UNIT_M = 1200 / 3937

# Reported distances use the international foot, 2 ppm shorter than the projection's US survey foot.
METRES_PER_FOOT = 0.3048

_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))


def _isometric_latitude(latitude: float) -> float:
    sin_lat = math.sin(math.radians(latitude))
    return math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(_ECCENTRICITY * sin_lat)


def _parallel_radius_ft(latitude: float) -> float:
    lat_rad = math.radians(latitude)
    ellipsoid_factor = math.sqrt(1 - (_ECCENTRICITY * math.sin(lat_rad)) ** 2)
    return SEMI_MAJOR_AXIS_M / PLANE_UNIT_M * math.cos(lat_rad) / ellipsoid_factor


_NORTH, _SOUTH = STANDARD_PARALLELS
_CONE_CONSTANT = math.log(_parallel_radius_ft(_SOUTH) / _parallel_radius_ft(_NORTH)) / (
    _isometric_latitude(_NORTH) - _isometric_latitude(_SOUTH)
)
_EQUATOR_RADIUS_FT = (
    _parallel_radius_ft(_NORTH)
    / _CONE_CONSTANT
    * math.exp(_CONE_CONSTANT * _isometric_latitude(_NORTH))
)
_APEX_X = FALSE_EASTING_M / PLANE_UNIT_M
_APEX_Y = _EQUATOR_RADIUS_FT * math.exp(
    -_CONE_CONSTANT * _isometric_latitude(ORIGIN_LATITUDE)
)


def project_point(latitude: float, longitude: float) -> tuple[float, float]:
    """Return the easting and northing in feet of a single point, such as a bounding box corner."""
    rho = _EQUATOR_RADIUS_FT * math.exp(-_CONE_CONSTANT * _isometric_latitude(latitude))
    theta = _CONE_CONSTANT * math.radians(longitude - ORIGIN_LONGITUDE)
    return _APEX_X + rho * math.sin(theta), _APEX_Y - rho * math.cos(theta)


def plane_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Return ``x`` (easting) and ``y`` (northing) columns in feet, for use with ``withColumns``."""
    lat_rad = f"radians({quoted(latitude)})"
    eccentricity = double(_ECCENTRICITY)
    t_factor = f"tan(pi() / 4 - {lat_rad} / 2) * exp({eccentricity} * atanh({eccentricity} * sin({lat_rad})))"
    rho = f"({double(_EQUATOR_RADIUS_FT)} * pow({t_factor}, {double(_CONE_CONSTANT)}))"
    theta = f"{double(_CONE_CONSTANT)} * radians({quoted(longitude)} - {double(ORIGIN_LONGITUDE)})"
    return {
        "x": expr(f"{double(_APEX_X)} + {rho} * sin({theta})"),
        "y": expr(f"{double(_APEX_Y)} - {rho} * cos({theta})"),
    }
