"""Test that jobs minimize shuffles, especially of station readings, the largest table."""

import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from leafcast.operators.downloads import get_latest_visits, select_modelled_gradings
from leafcast.plans import ingest
from leafcast.plans.ingest import archive_readings_upsert
from leafcast.streaming.weather import stream_daily_weather
from tests.support import write_tables

N_READINGS = 3000


@pytest.fixture(scope="module")
def readings_dir(spark, tmp_path_factory):
    rows = [
        {
            "station_id": i % 50,
            "param_key": "2",
            "observed_at": datetime(2020, 1, 1) + timedelta(days=i // 50),
            "reading": float(i),
            "loaded_at": datetime(2021, 1, 1),
        }
        for i in range(N_READINGS)
    ]
    return write_tables(tmp_path_factory.mktemp("readings"), station_readings=rows)


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of the first Parquet write to each table."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        with redirect_stdout(StringIO()) as buffer:
            writer._df.explain()
        plans.setdefault(path.split("/")[-2], buffer.getvalue())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def _count_shuffles(plan):
    """Count the shuffles in a physical plan that are keyed on station or storage partition."""
    return len(re.findall(r"\bExchange .*\b(?:station_id|part)#", plan))


def test_readings_write_shuffles_once(spark, readings_dir, write_plans):
    summary_rows = archive_readings_upsert(spark, readings_dir).collect()
    assert sum(row["n_kept"] for row in summary_rows) == N_READINGS
    assert _count_shuffles(write_plans["current_readings"]) == 1


def test_daily_weather_write_shuffles_once(spark, readings_dir, write_plans):
    assert stream_daily_weather(spark, readings_dir).count() == N_READINGS
    assert _count_shuffles(write_plans["daily_weather"]) == 1


def test_sort_task_count_scales_with_reading_count(
    spark, readings_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "READINGS_PER_TASK", 200, raising=False)
    archive_readings_upsert(spark, readings_dir, tmp_path)
    files = (tmp_path / "reading_store" / "current_readings").rglob("*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == N_READINGS and max(row_counts) < 300


def test_get_latest_visits_shuffles_gradings_once(spark, capsys):
    gradings_df = select_modelled_gradings(
        spark.createDataFrame([], ingest.LOADED_GRADINGS.schema)
    )
    get_latest_visits(gradings_df).explain()
    assert (
        len(re.findall(r"\bExchange .*\bgraderingsdatum#", capsys.readouterr().out))
        == 1
    )
