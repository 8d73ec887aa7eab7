"""Tests for interpolation and resampling, with a dense solve as the quadratic spline reference."""

import numpy as np
import pandas as pd
import pytest

from leafcast.plans.series import (
    series_daily_linear,
    series_daily_quadratic,
    series_weekly_align,
)
from tests.support import assert_same_rows, read_rows, to_pandas


def _evaluate_reference_spline(days, values, query_days):
    knots = ((days[:-1] + days[1:]) / 2)[1:-1]

    def build_basis(x):
        x = x[:, None] / days[-1]
        return np.hstack([x**0, x, x**2, np.maximum(x - knots / days[-1], 0) ** 2])

    return build_basis(query_days) @ np.linalg.solve(build_basis(days), values)


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_quadratic_interpolation_matches_reference_spline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    panel = pd.DataFrame(read_rows(data_dir, "crop_panel")).sort_values(
        "graderingsdatum"
    )
    observations = panel[panel["groda"] == "Höstvete"].dropna(subset="svartpricksjuka")
    result = to_pandas(series_daily_quadratic(spark, data_dir)).sort_values(
        "graderingsdatum"
    )

    assert set(result["series_id"]) == set(observations["series_id"])
    for series_id, visits in observations.groupby("series_id"):
        start_date = visits["graderingsdatum"].iloc[0]
        days = np.array([(day - start_date).days for day in visits["graderingsdatum"]])
        values, daily = (
            visits["svartpricksjuka"],
            result[result["series_id"] == series_id],
        )
        all_days = np.arange(days[-1] + 1)
        assert [
            (day - start_date).days for day in daily["graderingsdatum"]
        ] == all_days.tolist()
        assert all_days[daily["measured"]].tolist() == days.tolist()
        assert daily["severity"][daily["measured"]].tolist() == values.tolist()
        if len(days) < 3:
            assert daily["severity"][~daily["measured"]].isna().all()
        else:
            expected = _evaluate_reference_spline(days, values, all_days)
            np.testing.assert_allclose(daily["severity"], expected, atol=1e-6)


def test_hourly_interpolation_is_consistent_with_daily(spark, awkward_dir):
    hourly_df = series_daily_linear(spark, awkward_dir, per_day=24)
    assert_same_rows(
        hourly_df.where("hour = 0").drop("hour"),
        series_daily_linear(spark, awkward_dir),
    )
    twice_daily_df = hourly_df.where("hour in (0, 12)").orderBy(
        "series_id", "graderingsdatum", "hour"
    )
    values = to_pandas(twice_daily_df).set_index("hour")["varde"]
    midpoints = (values.shift() + values.shift(-1)) / 2
    np.testing.assert_allclose(values[12.0], midpoints[12.0], atol=1e-9)


def test_alignment_supports_custom_period_and_aggregates(spark, awkward_dir):
    weekly = to_pandas(series_weekly_align(spark, awkward_dir))
    aggregates = {"worst": ("varde", "max")}
    aligned_df = series_weekly_align(
        spark, awkward_dir, period="month", aggregates=aggregates
    )
    monthly = to_pandas(aligned_df)
    assert {day.day for day in monthly["month_start"]} == {1}
    assert monthly["n_gradings"].sum() == weekly["n_gradings"].sum()
    assert monthly["worst"].max() == weekly["varde_max"].max()
    with pytest.raises(ValueError, match="unknown aggregate"):
        series_weekly_align(
            spark, awkward_dir, aggregates={"typical": ("varde", "mode")}
        )
