"""Test jobs end to end on small synthetic inputs against hand-calculated results."""

import json
from datetime import date, datetime, timedelta

import pytest

from leafcast.plans import datasets, ingest
from leafcast.sources.responses import QUARANTINE
from leafcast.sources.store import TableStore
from leafcast.sources.tables import load_table
from tests.awkward_tables import service_record
from tests.support import assert_same_rows, read_report, write_tables

LEAF_MEASUREMENT_METHOD = "% ang blad 1–3"
# Mondays in ISO weeks 18 and 27.
SPRING = date(2021, 5, 3)
SUMMER = date(2021, 7, 5)


def _make_visit(visit_date, stage, **severities):
    gradings = [
        {"skadegorare": pest, "matmetod": LEAF_MEASUREMENT_METHOD, "varde": v}
        for pest, v in severities.items()
    ]
    return {
        "graderingsdatum": str(visit_date),
        "utvecklingsstadium": stage,
        "graderinglist": gradings,
    }


def _make_season(series_id, *visits, **attributes):
    """Build a field season, by default for triticale on the central meridian (15 degrees east)."""
    defaults = {
        "groda": "Rågvete",
        "sortnamn": "Alfa",
        "latitud": "6200000",
        "longitud": "500000",
    }
    return (
        defaults
        | attributes
        | {"series_id": series_id, "graderingstillfallelist": list(visits)}
    )


def _make_response(response_id, fetch_day, *seasons):
    body = json.dumps(list(map(service_record, seasons)))
    fetched_at = datetime(2024, 1, fetch_day)
    return {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body_text": body,
    }


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write inputs with five stations, south to north; station n gets n mm/day until ``SPRING``."""
    station_defaults = {
        "param_key": "5",
        "measuring_stations": "CORE",
        "from_ms": 0,
        "to_ms": 2 * 10**12,
    }
    noon = datetime(2021, 5, 3, 12)
    reading_defaults = {"param_key": "5", "loaded_at": datetime(2022, 1, 1)}
    archive_defaults = {"param_key": "5", "fetched_at": noon}
    header = "Datum;Tid (UTC);Regn;Kvalitet;;"
    forecast_rows = [
        ("a", 1, 0, 10, 35),
        ("a", 1, 7, 40, 38),
        ("a", 2, 0, 50, 20),
        ("a", 3, 0, 20, 31),
    ]
    forecast_rows += [("b", 1, 0, 10, 11), ("b", 1, 7, 40, 43), ("b", 2, 0, 50, None)]
    older_attributes = {"lan": "old", "jordart": "clay"}
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        stations=[
            station_defaults
            | {"station_id": n, "latitude": 56.0 + n, "longitude": 15.0}
            for n in range(1, 6)
        ],
        station_readings=[
            reading_defaults
            | {
                "station_id": n,
                "observed_at": noon - timedelta(days_ago),
                "reading": float(n),
            }
            for n in range(1, 6)
            for days_ago in range(7)
        ],
        station_archives=[
            archive_defaults
            | {"station_id": 1, "csv_text": f"{header}\n2021-05-03;12:00:00;31;G"},
            archive_defaults | {"station_id": 2, "csv_text": "<html>"},
        ],
        variety_ratings=[{"variety": "Alfa", "gulrost": 6}],
        field_seasons=[
            _make_season(
                1,
                _make_visit(SPRING, 30.0, Gulrost=None),
                _make_visit(SPRING, 34.0, Gulrost=2.0, Brunrost=1.0),
                _make_visit(SPRING + timedelta(2), None, Gulrost=99.0),
                _make_visit(SUMMER, 70.0, Gulrost=8.0),
            ),
            _make_season(
                2,
                _make_visit(SPRING, 34.0, Gulrost=2.0),
                _make_visit(SPRING + timedelta(6), 40.0, Gulrost=5.0),
            ),
        ],
        grading_responses=[
            _make_response(
                1,
                9,
                _make_season(
                    1,
                    _make_visit(SPRING, 40.0, Gulrost=3.0),
                    groda="RÅGVETE",
                    lan="new",
                ),
            ),
            _make_response(
                2,
                5,
                _make_season(
                    1,
                    _make_visit(SPRING, 30.0, Gulrost=2.0, Brunrost=1.0),
                    **older_attributes,
                ),
                _make_season(1, _make_visit(SUMMER, 70.0, Gulrost=8.0, Kornrost=4.0)),
                _make_season(2, _make_visit(SUMMER, 71.0, Gulrost=9.0), sortnamn=None),
            ),
            _make_response(
                3, 20, _make_season(1, _make_visit(SPRING, 1.0, Gulrost=77.0))
            )
            | {"http_status": 500},
        ],
        forecast_log=[
            {
                "model_name": model,
                "series_id": series_id,
                "graderingsdatum": SPRING + timedelta(day_offset),
            }
            | {
                "groda": "g",
                "skadegorare": "p",
                "actual": actual,
                "predicted": predicted,
            }
            for model, series_id, day_offset, actual, predicted in forecast_rows
        ],
    )


def test_crop_dataset_matches_expected_rows(spark, data_dir):
    dataset_df = datasets.crop_dataset_build(
        spark, data_dir, weather=["rain_sum", "rain_max"]
    )
    assert sorted(dataset_df.drop("lat", "sortnamn").collect()) == [
        (1, SPRING, 18, 15, (32 + 34) / 2, 1, 2, 0, 0, 0, 7 * 2, 2),
        (1, SUMMER, 27, 15, 70, 0, 8, 0, 0, 0, None, None),
    ]


def test_weekly_export_deduplicates_gradings(spark, data_dir):
    export_df = datasets.pest_weekly_export(
        spark, data_dir, crop="Rågvete", pest="Gulrost"
    )
    columns = ["week_start", "varde", "stage", "sensitivity", "rain_sum"]
    assert sorted(export_df.select(columns).collect()) == [
        (SPRING, (2 + 5) / 2, (30 + 34 + 40) / 3, 6, 7 * 2.5),
        (SUMMER, 8, 70, 6, None),
    ]


def test_download_panel_uses_latest_response_per_pest(spark, data_dir, tmp_path):
    panel_df = datasets.download_panel_build(spark, data_dir, tmp_path)
    columns = "stage gulrost brunrost kornrost lan jordart full_season rain_sum".split()
    assert sorted(panel_df.select(columns).collect()) == [
        ((40 + 30) / 2, 3, 1, None, "new", "clay", True, 6 * 2 + (31 + 2 + 3) / 3),
        (70, 8, 0, None, "new", "clay", True, None),
        (71, 9, 0, None, None, None, False, None),
    ]
    assert_same_rows(datasets.download_panel_build(spark, data_dir, tmp_path), panel_df)
    saved_df = load_table(spark, tmp_path, "crop_panel")
    assert sorted(saved_df.select("gulrost").collect()) == [(3,), (8,)]
    assert list(read_report(tmp_path, "download_row_counts").values()) == [
        35,
        6,
        5,
        3,
        3,
        2,
    ]
    assert TableStore(spark, f"{tmp_path}/grading_store").read(QUARANTINE).count() == 1
    assert (
        TableStore(spark, f"{tmp_path}/reading_store")
        .read(ingest.QUARANTINED_TEXT)
        .count()
        == 1
    )
