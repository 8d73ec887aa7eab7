"""Transverse Mercator projections as column expressions.

The formulas are Krueger's series in the ellipsoid's third flattening n, as given by C. F. F. Karney,
"Transverse Mercator with an accuracy of a few nanometers", Journal of Geodesy 85 (2011).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    atan2,
    atanh,
    col,
    cos,
    cosh,
    degrees,
    floor,
    radians,
    sin,
    sinh,
)

from leafcast.functions.aggregates import row_sum
from leafcast.operators.frames import compute_once

EQUATOR_RADIUS = 6_378_137.0
GRS80_FLATTENING = 1 / 298.257222101
WGS84_FLATTENING = 1 / 298.257223563

# Shared by UTM and the national grid, EPSG:3006, whose central meridian is 15 degrees east.
SCALE_FACTOR = 0.9996
FALSE_EASTING = 500_000.0
GRID_CENTRAL_MERIDIAN = 15.0

# Row j holds the factors of n^j, n^(j+1), ... in the series' j-th coefficient.
_FORWARD_SERIES_COEFFS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
    (34729 / 80640, -3418889 / 1995840),
    (212378941 / 319334400,),
)
_INVERSE_SERIES_COEFFS = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360),
    (1 / 48, 1 / 15, -437 / 1440),
    (17 / 480, -37 / 840),
    (4397 / 161280,),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (7 / 3, -8 / 5, -227 / 45),
    (56 / 15, -136 / 35),
    (4279 / 630,),
)


def _series_terms(
    series: Sequence[Sequence[float]], flattening: float
) -> list[tuple[int, float]]:
    """Return a series' (frequency, coefficient) pairs for the given ellipsoid flattening."""
    n = flattening / (2 - flattening)
    return [
        (2 * j, sum(factor * n**power for power, factor in enumerate(factors, start=j)))
        for j, factors in enumerate(series, start=1)
    ]


def _metres_per_radian(flattening: float) -> float:
    n = flattening / (2 - flattening)
    return (
        SCALE_FACTOR
        * EQUATOR_RADIUS
        / (1 + n)
        * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    )


def _series_corrections(
    xi: Column, eta: Column, terms: list[tuple[int, float]]
) -> tuple[Column, Column]:
    return (
        row_sum(coeff * sin(k * xi) * cosh(k * eta) for k, coeff in terms),
        row_sum(coeff * cos(k * xi) * sinh(k * eta) for k, coeff in terms),
    )


def project_to_grid(
    df: DataFrame,
    lon: Column,
    lat: Column,
    central_meridian: Column | float = GRID_CENTRAL_MERIDIAN,
    flattening: float = GRS80_FLATTENING,
) -> DataFrame:
    """Add projected ``northing`` and ``easting`` columns, using the national grid by default."""
    eccentricity = math.sqrt(flattening * (2 - flattening))
    sin_lat = sin(radians(lat))
    delta_lon = radians(lon - central_meridian)
    isometric_lat = atanh(sin_lat) - eccentricity * atanh(eccentricity * sin_lat)
    spherical_df = compute_once(
        df,
        _xi=atan2(sinh(isometric_lat), cos(delta_lon)),
        _eta=atanh(sin(delta_lon) / cosh(isometric_lat)),
    )
    xi, eta = col("_xi"), col("_eta")
    delta_xi, delta_eta = _series_corrections(
        xi, eta, _series_terms(_FORWARD_SERIES_COEFFS, flattening)
    )
    radius = _metres_per_radian(flattening)
    return compute_once(
        spherical_df,
        northing=radius * (xi + delta_xi),
        easting=FALSE_EASTING + radius * (eta + delta_eta),
    ).drop("_xi", "_eta")


def grid_to_lat_lon(df: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` columns from the national grid ``northing`` and ``easting``."""
    radius = _metres_per_radian(GRS80_FLATTENING)
    xi = col("northing") / radius
    eta = (col("easting") - FALSE_EASTING) / radius
    delta_xi, delta_eta = _series_corrections(
        xi, eta, _series_terms(_INVERSE_SERIES_COEFFS, GRS80_FLATTENING)
    )
    spherical_df = compute_once(df, _xi=xi - delta_xi, _eta=eta - delta_eta)
    conformal_lat = asin(sin("_xi") / cosh("_eta"))
    terms = _series_terms(_CONFORMAL_TO_GEODETIC, GRS80_FLATTENING)
    return compute_once(
        spherical_df,
        lat=degrees(
            conformal_lat
            + row_sum(coeff * sin(k * conformal_lat) for k, coeff in terms)
        ),
        lon=GRID_CENTRAL_MERIDIAN + degrees(atan2(sinh("_eta"), cos("_xi"))),
    ).drop("_xi", "_eta")


def utm_zone(lon: Column) -> Column:
    """Return the UTM zone (1 to 60) for a longitude."""
    return (floor((lon + 180) / 6) + 1).cast("int")


def to_utm(df: DataFrame, lon: Column, lat: Column, zone: Column) -> DataFrame:
    """Add ``northing`` and ``easting`` columns projected to a northern WGS84 UTM zone."""
    return project_to_grid(df, lon, lat, 6.0 * zone - 183.0, WGS84_FLATTENING)
