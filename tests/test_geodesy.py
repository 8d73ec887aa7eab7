"""Tests for map projections, using geometric checks independent of their series expansions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from leafcast.operators import geodesy
from tests.support import to_pandas

SQUARED_ECCENTRICITY = geodesy.GRS80_FLATTENING * (2 - geodesy.GRS80_FLATTENING)


def _project(spark, lons, lats):
    points_df = spark.createDataFrame(
        pd.DataFrame({"x": lons, "y": lats}).reset_index()
    )
    return geodesy.project_to_grid(points_df, col("x"), col("y")).orderBy("index")


def _meridian_radius(lat):
    curvature_term = 1 - SQUARED_ECCENTRICITY * np.sin(lat) ** 2
    return geodesy.EQUATOR_RADIUS * (1 - SQUARED_ECCENTRICITY) / curvature_term**1.5


def test_central_meridian_northing_matches_scaled_arc_length(spark):
    lats = np.array([0.0, 30.0, 55.0, 62.5, 70.0, 84.0])
    nodes, weights = np.polynomial.legendre.leggauss(40)
    arc_lengths = [
        phi / 2 * weights @ _meridian_radius(phi / 2 * (nodes + 1))
        for phi in np.radians(lats)
    ]
    result = to_pandas(_project(spark, 15.0, lats))
    np.testing.assert_allclose(
        result["northing"], 0.9996 * np.array(arc_lengths), rtol=0, atol=1e-5
    )
    np.testing.assert_allclose(result["easting"], 500_000, rtol=0, atol=1e-5)


@pytest.mark.parametrize(("lon", "lat"), [(10.0, 55.0), (25.0, 70.0), (50.0, 20.0)])
def test_projection_is_conformal(spark, lon, lat):
    step = 1e-4
    lons = [lon, lon, lon - step, lon + step]
    lats = [lat - step, lat + step, lat, lat]
    result = to_pandas(_project(spark, lons, lats))
    south, north, west, east = result["easting"] + 1j * result["northing"]
    phi = np.radians(lat)
    prime_vertical_radius = geodesy.EQUATOR_RADIUS / np.sqrt(
        1 - SQUARED_ECCENTRICITY * np.sin(phi) ** 2
    )
    rotated_east_step = 1j * (east - west) / (prime_vertical_radius * np.cos(phi))
    assert (north - south) / _meridian_radius(phi) == pytest.approx(
        rotated_east_step, rel=1e-8, abs=0
    )


def test_round_trip_preserves_lat_lon(spark):
    lons, lats = np.meshgrid(np.linspace(10, 25, 7), np.linspace(55, 70, 7))
    result = to_pandas(
        geodesy.grid_to_lat_lon(_project(spark, lons.ravel(), lats.ravel()))
    )
    np.testing.assert_allclose(
        result[["lon", "lat"]], result[["x", "y"]], rtol=0, atol=1e-9
    )
