"""Test that dataset job outputs can be read back and that reruns overwrite only their own output."""

import pytest
from pyspark.sql.functions import lit, raise_error

from leafcast.domain import BLOTCH, VISIT_KEY, Period
from leafcast.operators.gradings import filter_nested_seasons
from leafcast.plans import datasets, datasets_sql, gradings, preparation
from leafcast.sources.csv_files import read_csv, write_csv
from leafcast.sources.feature_files import read_feature_files, write_feature_files
from leafcast.sources.output import Output
from leafcast.sources.responses import read_season_json
from leafcast.sources.tables import SchemaMismatchError, load_table
from tests.support import (
    assert_same_rows,
    read_csv_folder,
    read_report,
    run_sql,
    settings,
    to_pandas,
)

WKT_POINT_PATTERN = r"POINT \(\d+\.\d+ \d+\.\d+\)"


def test_crop_build_overwrites_only_its_crop_and_feeds_training(
    spark, delivered_dir, tmp_path
):
    def count_rows_by_crop():
        return dict(
            load_table(spark, tmp_path, "crop_panel").groupBy("groda").count().collect()
        )

    n_wheat = datasets.crop_dataset_build(
        spark, delivered_dir, tmp_path, crop="HÖSTVETE"
    ).count()
    n_triticale = datasets.crop_dataset_build(spark, delivered_dir, tmp_path).count()
    assert count_rows_by_crop() == {"Höstvete": n_wheat, "Rågvete": n_triticale}

    subset_options = {
        "pests": ["Gulrost"],
        "start": "2021-01-01",
        "weather": ["wind_max"],
        "n_stations": 1,
    }
    rebuilt_df = datasets.crop_dataset_build(
        spark, delivered_dir, tmp_path, **subset_options
    )
    assert rebuilt_df.columns[-2:] == ["gulrost", "wind_max"]
    assert 0 < rebuilt_df.count() < n_triticale
    assert count_rows_by_crop() == {"Höstvete": n_wheat, "Rågvete": rebuilt_df.count()}

    csv_pdf = read_csv_folder(tmp_path / "crop_panel_csv" / "hostvete")
    assert (
        len(csv_pdf) == n_wheat
        and csv_pdf["geometry_wkt"].str.fullmatch(WKT_POINT_PATTERN).all()
    )
    assert csv_pdf[["lan", "jordart", "forfrukt", "sadatum"]].notna().any().all()
    counts = list(read_report(tmp_path, "row_counts_hostvete").values())
    assert counts == sorted(counts, reverse=True) and counts[-1] == n_wheat
    assert not preparation.training_set_prepare(spark, str(tmp_path)).isEmpty()


def test_download_panel_matches_sql_and_feeds_training(spark, delivered_dir, tmp_path):
    panel_df = datasets.download_panel_build(spark, delivered_dir, tmp_path)
    expected = run_sql(datasets_sql.PANEL_FROM_DOWNLOADS, delivered_dir)
    assert_same_rows(panel_df.drop("series_id"), expected)
    assert not preparation.training_set_prepare(spark, str(tmp_path)).isEmpty()


def test_crop_build_respects_weather_window_and_station_radius(spark, tiny_dir):
    def build_rain_features(**options):
        rain_cols = ["rain_sum", "rain_max"]
        dataset_df = datasets.crop_dataset_build(
            spark, tiny_dir, weather=rain_cols, **options
        )
        return to_pandas(dataset_df).set_index(list(VISIT_KEY)).sort_index()[rain_cols]

    weekly_pdf = build_rain_features().dropna()
    daily_pdf = build_rain_features(weather_days=1).dropna()
    assert (daily_pdf.loc[weekly_pdf.index] <= weekly_pdf).all(axis=None)
    assert daily_pdf["rain_sum"].mean() < weekly_pdf["rain_sum"].mean() / 3
    assert build_rain_features(within_m=1).isna().all(axis=None)


def test_crop_build_raises_on_schema_mismatch(spark, tiny_dir, tmp_path):
    seasons_df = load_table(spark, tiny_dir, "field_seasons").drop("lan")
    seasons_df.withColumn("latitud", lit(1.5)).write.parquet(
        f"{tmp_path}/field_seasons.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="latitud is double, not string; lan is missing"
    ):
        datasets.crop_dataset_build(spark, str(tmp_path))


def test_rerun_overwrites_weekly_export(spark, awkward_dir, tmp_path):
    first_count = datasets.pest_weekly_export(spark, awkward_dir, tmp_path).count()
    second_count = datasets.pest_weekly_export(
        spark, awkward_dir, tmp_path, end="2021-05-31"
    ).count()
    export_pdf = read_csv_folder(tmp_path / "weekly_export")
    assert first_count > second_count == len(export_pdf)
    assert export_pdf["geometry_wkt"].str.fullmatch(WKT_POINT_PATTERN).all()
    counts = list(read_report(tmp_path, "weekly_export_row_counts").values())
    assert counts == sorted(counts, reverse=True) and counts[-1] == second_count


def test_output_is_replaced_only_on_success_and_old_version_is_archived(
    spark, tmp_path
):
    output = Output(spark, tmp_path)
    with pytest.raises(Exception, match="stopped by the test"):
        output.table(
            "numbers", spark.range(3).where(raise_error("stopped by the test").isNull())
        )
    assert not (tmp_path / "numbers").exists()
    original_df = output.table("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped by the test"):
        output.table(
            "numbers", original_df.where(raise_error("stopped by the test").isNull())
        )
    assert spark.read.parquet(output.path("numbers")).count() == 3

    assert output.table("numbers", original_df.where("id > 0")).count() == 2
    (superseded_path,) = tmp_path.glob("_superseded/*/numbers")
    assert spark.read.parquet(str(superseded_path)).count() == 3


@pytest.mark.parametrize(
    "wanted", [{"crop": "höstvete", "pest": BLOTCH}, {"crop": None, "pest": None}]
)
def test_gradings_extract_round_trip(spark, awkward_dir, tmp_path, wanted):
    period = {"start": "2021-01-03", "end": "2021-06-07"}
    gradings.gradings_extract(spark, awkward_dir, tmp_path, **period, **wanted)
    seasons_df = load_table(spark, awkward_dir, "field_seasons")
    filtered_df = filter_nested_seasons(seasons_df, Period.between(**period), **wanted)
    expected = filtered_df.orderBy("series_id").collect()
    saved_df = read_season_json(spark, f"{tmp_path}/extract")
    assert expected and saved_df.orderBy("series_id").collect() == expected


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [None, "", " ", '"', '""', "\\", '\\"', "a,b"]
    texts += ["a\nb", "a\r\nb", "a\rb", "\r", "\n", "\t"]
    texts += [
        "#note",
        "null",
        "NaN",
        "\\N",
        " å ",
        "\ufeffx",
        "a\x00b",
        '"a" "b"',
        "x" * 70_000,
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, 1.7976931348623157e308, -5.0]
    rows = [(text, n, numbers[n % len(numbers)], text) for n, text in enumerate(texts)]
    schema = "first string, id int, number double, last string"
    write_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/texts")
    assert read_csv(spark, f"{tmp_path}/texts", schema).orderBy("id").collect() == rows


def _write_part_files(directory, header, parts):
    directory.mkdir()
    for name, lines in parts.items():
        (directory / name).write_text("\n".join([header, *lines]) + "\n")


def test_feature_files_join_by_position_regardless_of_partitioning(spark, tmp_path):
    features = [f"{n},{'' if n % 7 == 0 else n / 2}" for n in range(3000)]
    targets = [str(-n) for n in range(3000)]
    feature_parts = {
        "part-2.csv": features[:5],
        "part-9.csv": [],
        "part-10.csv": features[5:],
    }
    _write_part_files(tmp_path / "features", "a,b", feature_parts)
    _write_part_files(
        tmp_path / "targets", "y", {"a.csv": targets[:2000], "b.csv": targets[2000:]}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        joined_rows = read_feature_files(
            spark, str(tmp_path), "a int, b double", "y int"
        ).collect()
    assert sorted(joined_rows) == [(n, n, n / 2, -n) for n in range(3000) if n % 7]


def test_read_feature_files_raises_on_row_count_mismatch(spark, tmp_path):
    _write_part_files(tmp_path / "features", "a", {"all.csv": ["1", "2", "3"]})
    _write_part_files(tmp_path / "targets", "y", {"all.csv": ["1", "2"]})
    with pytest.raises(
        ValueError, match="3 feature lines cannot be paired with 2 targets"
    ):
        read_feature_files(spark, str(tmp_path), "a int", "y int")


def test_feature_files_round_trip(spark, awkward_dir, tmp_path):
    panel_df = load_table(spark, awkward_dir, "crop_panel")
    write_feature_files(
        panel_df,
        VISIT_KEY,
        ["iso_week", "rain_sum"],
        "gulrost",
        Output(spark, tmp_path),
    )
    joined_df = read_feature_files(
        spark, tmp_path, "iso_week int, rain_sum double", "gulrost double"
    )
    sorted_pdf = (
        to_pandas(panel_df)
        .sort_values(list(VISIT_KEY), ignore_index=True)
        .fillna({"gulrost": 0})
    )
    expected = sorted_pdf[["iso_week", "rain_sum", "gulrost"]].dropna()
    assert sorted(joined_df.collect()) == list(expected.itertuples(name=None))
