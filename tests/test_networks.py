"""Tests for neural network ensembles and repeated training runs."""

import tracemalloc
from copy import copy

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, to_date, xxhash64
from leafcast.models.examples import Examples
from leafcast.plans import experiments
from tests.support import r_squared, read_report, to_pandas


@pytest.fixture(scope="module")
def curved(spark):
    """Build examples with a nonlinear two-feature target, a constant feature and a 25% holdout."""
    a, b = (pmod(xxhash64("id", lit(seed)), lit(1000)) / 100 for seed in (1, 2))
    df = spark.range(8000).select(
        col("id").alias("series_id"),
        to_date(lit("2021-06-01")).alias("graderingsdatum"),
        a.alias("a"),
        b.alias("b"),
        lit(3.0).alias("constant"),
        (50 + (a - 5) * (b - 5)).alias("target"),
        (col("id") % 4 == 0).alias("is_test"),
    )
    return Examples.held_out(df, ["a", "b", "constant"])


def test_ensemble_predicts_clipped_mean_of_members(spark, delivered_dir, tmp_path):
    result = to_pandas(
        experiments.neural_ensemble_forecast(spark, delivered_dir, tmp_path)
    )
    member_preds = np.stack(result["members"])
    y_train = result.query("not is_test")["actual"]
    assert member_preds.shape[1] == len(set(member_preds[0])) == 5
    np.testing.assert_allclose(
        result["predicted"], member_preds.mean(1).clip(y_train.min(), y_train.max())
    )
    test_set = result.query("is_test")
    score = r_squared(test_set["actual"], test_set["predicted"])
    assert score > 0.8 and read_report(tmp_path, "ensemble_scores")[
        "r2"
    ] == pytest.approx(score)


def test_repeated_runs_produce_distinct_scores(spark, delivered_dir, tmp_path):
    runs_df = experiments.repeated_network_runs(spark, delivered_dir, tmp_path)
    result = to_pandas(runs_df)
    log = read_report(tmp_path, "experiment_log")
    assert (
        result["run_no"].tolist() == list(range(1, 11)) and result["r2"].nunique() == 10
    )
    assert result["mean_r2"].tolist() == pytest.approx([result["r2"].mean()] * 10)
    assert result["r2"].min() > 0.8 and result["mae"].max() < 0.1
    assert all(4 <= len(run["epochs"]) <= 12 for run in log["runs"])
    assert log["settings"]["widths"] == [32, 32, 32]
