"""Parse a series' coordinate strings into national grid coordinates and latitude/longitude."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from leafcast.domain import LATITUDES, LONGITUDES, SITE_KEY
from leafcast.functions.parsing import parse_wkt_point, parse_number
from leafcast.operators.frames import compute_once
from leafcast.operators.geodesy import grid_to_lat_lon

# Bounds in metres. Outside them the projection wraps around or diverges, giving arbitrary results.
_NORTHING_BOUNDS = (0, 10_000_000)
_EASTING_BOUNDS = (0, 1_500_000)


def with_grid_coordinates(df: DataFrame) -> DataFrame:
    """Add ``northing`` and ``easting``, each null unless its source string is a plain number."""
    return df.withColumns(
        {
            "northing": parse_number(col("latitud")),
            "easting": parse_number(col("longitud")),
        }
    )


def filter_numeric_coordinates(df: DataFrame) -> DataFrame:
    """Add grid coordinates and drop the rows where either one fails to parse."""
    return with_grid_coordinates(df).dropna(subset=SITE_KEY)


def with_location(df: DataFrame) -> DataFrame:
    """Add grid coordinates, ``lat``, ``lon`` and ``located`` (true within the country's bounds)."""
    in_bounds = (
        col("northing").between(*_NORTHING_BOUNDS)
        & col("easting").between(*_EASTING_BOUNDS)
        & col("lat").between(*LATITUDES)
        & col("lon").between(*LONGITUDES)
    )
    return grid_to_lat_lon(with_grid_coordinates(df)).withColumn(
        "located", coalesce(in_bounds, lit(False))
    )


def filter_in_country(df: DataFrame) -> DataFrame:
    """Keep the rows within the country's bounds, adding grid coordinates, ``lat`` and ``lon``."""
    return with_location(df).filter("located").drop("located")


def get_sites_in_country(seasons: DataFrame) -> DataFrame:
    """Return the distinct sites within the country's bounds."""
    return filter_in_country(seasons).select(*SITE_KEY).distinct()


def with_lon_lat(panel: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` from the panel's WKT point, null if it cannot be parsed."""
    return compute_once(panel, **parse_wkt_point(col("geometry_wkt")))
