"""Tests that samples and splits have exact sizes, keep series intact and ignore row order."""

import pandas as pd
import pytest
from leafcast.plans import preparation
from tests.support import (
    assert_same_rows,
    read_rows,
    to_pandas,
    write_tables,
)

SAMPLING_JOBS = [
    preparation.training_set_prepare,
    preparation.grouped_kfold,
    preparation.random_row_split,
    preparation.series_sample,
    preparation.matched_random_sample,
]


@pytest.fixture(params=["delivered_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def panel(data_dir):
    return pd.read_parquet(f"{data_dir}/crop_panel.parquet")


@pytest.mark.parametrize("job", SAMPLING_JOBS)
def test_sampling_is_independent_of_row_order(spark, delivered_dir, tmp_path, job):
    reversed_dir = write_tables(
        tmp_path, crop_panel=read_rows(delivered_dir, "crop_panel")[::-1]
    )
    assert_same_rows(job(spark, reversed_dir), job(spark, delivered_dir))


def test_folds_have_equal_size_and_do_not_split_series(spark, data_dir, panel):
    result = to_pandas(preparation.grouped_kfold(spark, data_dir))
    assert len(result) == len(panel)
    assert (result.groupby("series_id")["fold_no"].nunique(dropna=False) == 1).all()
    for _, series in result.drop_duplicates("series_id").groupby("groda"):
        fold_size = len(series) // 10
        assert set(series["fold_size"]) == {fold_size}
        assert [(series["fold_no"] == fold).sum() for fold in range(10)] == [
            fold_size
        ] * 10
        assert series["fold_no"].isna().sum() == len(series) % 10


def test_row_split_is_independent_of_id_date_and_other_seeds(spark, delivered_dir):
    split = to_pandas(preparation.random_row_split(spark, delivered_dir))
    for column in ("series_id", "graderingsdatum"):
        assert (
            abs(split[column].rank().corr(split["is_validation"].astype(float))) < 0.05
        )
    reseeded_split = to_pandas(
        preparation.random_row_split(spark, delivered_dir, seed=1)
    )
    joined = split.merge(reseeded_split, on=["series_id", "graderingsdatum"])
    in_both_validation_sets = joined["is_validation_x"] & joined["is_validation_y"]
    assert in_both_validation_sets.mean() == pytest.approx(0.04, abs=0.01)


def test_row_split_holds_out_one_fifth_for_validation(spark, data_dir, panel):
    result = to_pandas(preparation.random_row_split(spark, data_dir))
    assert len(result) == len(panel)
    for _, rows in result.groupby("groda"):
        assert (
            {rows["is_validation"].sum()}
            == set(rows["n_validation"])
            == {-(-len(rows) // 5)}
        )


def test_series_sample_writes_complete_series(spark, data_dir, panel, tmp_path):
    result = to_pandas(preparation.series_sample(spark, data_dir, tmp_path, size=20))
    row_counts = dict(zip(result["series_id"], result["n_rows"]))
    assert row_counts == dict(panel["series_id"].value_counts())
    for _, series in result.groupby("groda"):
        assert series["sampled"].sum() == min(20, len(series))
    sampled = result[result["sampled"]]
    saved = pd.read_parquet(tmp_path / "sampled_panel")
    assert set(saved["series_id"]) == set(sampled["series_id"])
    assert len(saved) == sampled["n_rows"].sum()


def test_control_sample_matches_group_size(spark, data_dir, panel):
    result = to_pandas(preparation.matched_random_sample(spark, data_dir))
    n_organic = (panel["groda"].eq("Höstvete") & panel["ekologisk"].eq(True)).sum()
    assert result["in_group"].sum() == result["in_control"].sum() == n_organic
    assert set(result["group_size"]) == {n_organic}


def test_rejects_invalid_pest_for_crop(spark, tiny_dir):
    with pytest.raises(ValueError, match="not a pest of"):
        preparation.training_set_prepare(
            spark, tiny_dir, crop="Vårkorn", pest="Svartpricksjuka"
        )


def test_history_features_support_extra_lags_and_columns(spark, awkward_dir):
    history_df = preparation.panel_history_features(
        spark, awkward_dir, lags=2, also_lag=["rain_sum"]
    )
    result = to_pandas(history_df).sort_values(["series_id", "graderingsdatum"])
    expected_lag2 = result.groupby("series_id")["lag_rain_sum"].shift()
    pd.testing.assert_series_equal(
        result["lag2_rain_sum"], expected_lag2, check_names=False
    )


def test_indicator_names_are_saved_in_order(spark, awkward_dir, tmp_path):
    rows = preparation.panel_one_hot(spark, awkward_dir, tmp_path).collect()
    names = pd.read_parquet(tmp_path / "indicator_names")["name"]
    for row in rows:
        assert names[row["indicators"]].tolist() == row["active_names"]
