"""Test that approximate quantiles and distinct counts stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from leafcast.plans import sites, sites_sql, weather
from tests.support import run_sql, write_tables

DATA_DIR_FIXTURES = ["delivered_dir", "awkward_dir"]


def _assert_rank_close(values, estimate, quantile):
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def _assert_site_counts_close(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in run_sql(sites_sql.EXACT_DISTINCT_SITES, data_dir)[1]
    }
    estimates = {
        row[:2]: row[2:]
        for row in sites.approx_distinct_sites(spark, data_dir).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, (n_gradings, *counts) in exact.items():
        assert estimates[key][0] == n_gradings
        for estimate, count in zip(estimates[key][1:], counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_reading_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    readings_pdf = pd.read_parquet(f"{data_dir}/station_readings.parquet").dropna(
        subset="reading"
    )
    groups = readings_pdf.groupby(["param_key", readings_pdf["observed_at"].dt.month])[
        "reading"
    ]
    result = weather.approx_reading_quantiles(spark, data_dir).collect()
    assert len(result) == groups.ngroups
    for row in result:
        values = groups.get_group(row[:2]).to_numpy()
        assert row[2:5] == (len(values), values.min(), values.max())
        for name, quantile in weather.READING_QUANTILES.items():
            _assert_rank_close(values, row[name], quantile)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_distinct_sites(spark, request, tables):
    _assert_site_counts_close(spark, request.getfixturevalue(tables))


def test_approx_distinct_sites_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    def make_season(series_id, northing):
        gradings = [{"skadegorare": "Gulrost", "varde": float(series_id % 3)}]
        visits = [{"graderingsdatum": "2021-06-01", "graderinglist": gradings}]
        site = {"latitud": str(northing), "longitud": "400000"}
        return {"series_id": series_id, **site, "graderingstillfallelist": visits}

    northings = np.random.default_rng(2).integers(6_200_000, 6_260_000, 60_000)
    seasons = [
        make_season(series_id, northing) for series_id, northing in enumerate(northings)
    ]
    _assert_site_counts_close(spark, write_tables(tmp_path, field_seasons=seasons))
