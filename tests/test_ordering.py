"""Tests for distributed ordering operators against a local sort, including skewed groups."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, floor, greatest, lit

from leafcast.operators.ordering import with_row_numbers, with_running_totals
from leafcast.operators.timeseries import with_moving_averages
from tests.support import to_pandas


@pytest.fixture(scope="module")
def lopsided():
    """Build skewed data with most rows in one group, plus a null group and single-row groups."""
    rng = np.random.default_rng(1)
    groups = ["crowded"] * 600 + [None] * 250 + [f"small {n % 40}" for n in range(60)]
    values = rng.normal(size=len(groups)).round(1)
    return pd.DataFrame(
        {"group": groups, "id": rng.permutation(len(groups)), "value": values}
    )


def _sort_and_group(pdf):
    return pdf.sort_values("id", ignore_index=True).groupby("group", dropna=False)


def test_running_totals_cross_partition_boundaries(spark, lopsided):
    df = spark.createDataFrame(lopsided)
    totals_df = with_running_totals(df, ["group"], ["id"], {"sum": col("value")})
    result = to_pandas(totals_df).sort_values("id")
    np.testing.assert_allclose(
        result["sum"], _sort_and_group(lopsided)["value"].cumsum(), atol=1e-9
    )
    group_totals = _sort_and_group(lopsided)["value"].transform("sum")
    np.testing.assert_allclose(result["sum_total"], group_totals, atol=1e-9)


@pytest.mark.parametrize("by", [[], ["group"]])
def test_row_numbers_are_consecutive_in_sort_order(spark, lopsided, by):
    result = to_pandas(
        with_row_numbers(spark.createDataFrame(lopsided), by, [desc("id")])
    )
    groups = (
        [group for _, group in result.groupby(by, dropna=False)] if by else [result]
    )
    assert len(result) == len(lopsided)
    for group in groups:
        assert group.sort_values("id", ascending=False)["row_no"].tolist() == list(
            range(len(group))
        )
        assert set(group["group_size"]) == {len(group)}


def test_moving_averages_with_windows_spanning_partitions(spark, lopsided):
    input_pdf = lopsided.dropna().assign(
        value=lambda pdf: pdf["value"].mask(pdf["id"] % 7 == 0)
    )
    average_specs = {
        "half": ("value", lambda group_size: greatest(lit(1), floor(group_size / 2)))
    }
    input_df = spark.createDataFrame(
        pa.Table.from_pandas(input_pdf, preserve_index=False)
    )
    smoothed_df = with_moving_averages(input_df, ["group"], ["id"], average_specs)
    expected = _sort_and_group(input_pdf)["value"].transform(
        lambda values: values.rolling(max(1, len(values) // 2), 1)
        .mean()
        .where(values.notna())
    )
    np.testing.assert_allclose(
        to_pandas(smoothed_df).sort_values("id")["half"], expected, atol=1e-9
    )
