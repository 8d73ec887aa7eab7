"""Streams reach the same table whatever the arrival order, the batch cuts and the stops."""

from random import Random

import pyarrow.parquet as pq
import pytest

from leafcast.sources.responses import QUARANTINE
from leafcast.sources.store import TableStore
from leafcast.streaming import final_tables_sql as sql
from leafcast.streaming import forecasts, gradings, weather
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    read_rows,
    run_sql,
    stopped_at_commit,
)

STREAM_CASES = [
    (gradings.stream_grading_upsert, "grading_responses", sql.CURRENT_GRADINGS),
    (gradings.stream_weekly_severity, "field_seasons", sql.WEEKLY_SEVERITY),
    (weather.stream_daily_weather, "station_readings", sql.CORRECTED_DAILY_WEATHER),
    (forecasts.stream_season_features, "crop_panel", sql.LATEST_SEASON_FEATURES),
    (forecasts.stream_forecast_metrics, "forecast_log", sql.WEEKLY_ERRORS),
]


def _remove_last_checkpoint_commit(output_dir):
    """Leave the stream as if it had stopped just after its last batch reached the table."""
    (commits,) = output_dir.glob("*/progress/commits")
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    STREAM_CASES,
    ids=[job.__name__ for job, _, _ in STREAM_CASES],
)
def test_shuffled_batches_and_stops(
    spark, awkward_dir, tmp_path, job, table, statement
):
    rows = read_rows(awkward_dir, table)
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    Random(5).shuffle(rows)

    def run():
        return job(spark, str(data_dir), output_dir, files_per_batch=1)

    append_parquet_file(data_dir, table, rows[0::4])
    append_parquet_file(data_dir, table, rows[1::4])
    with stopped_at_commit(after=1):
        run()
    assert_same_rows(run(), run_sql(statement, data_dir))

    _remove_last_checkpoint_commit(output_dir)
    append_parquet_file(data_dir, table, rows[2::4])
    append_parquet_file(data_dir, table, rows[3::4])
    assert_same_rows(run(), run_sql(statement, awkward_dir))
    assert_same_rows(run(), run_sql(statement, awkward_dir))


def test_a_replayed_batch_is_quarantined_once(spark, awkward_dir, tmp_path):
    gradings.stream_grading_upsert(spark, awkward_dir, tmp_path)
    _remove_last_checkpoint_commit(tmp_path)
    gradings.stream_grading_upsert(spark, awkward_dir, tmp_path)
    quarantined = TableStore(spark, f"{tmp_path}/grading_stream").read(QUARANTINE)
    assert dict(quarantined.groupBy("reason").count().collect()) == {
        "refused": 2,
        "malformed": 15,
    }


@pytest.mark.parametrize(
    ("job", "table", "statement"), STREAM_CASES[2:4], ids=["weather", "features"]
)
def test_a_batch_of_one_row_writes_one_row_per_table(
    spark, awkward_dir, tmp_path, job, table, statement
):
    rows = read_rows(awkward_dir, table)
    data_dir = tmp_path / "in"
    crops = [row.get("groda", "Höstvete") for row in rows]
    late = rows.pop(crops.index("Höstvete"))
    append_parquet_file(data_dir, table, rows)
    job(spark, str(data_dir), tmp_path / "out")
    before = set(tmp_path.glob("out/**/*.parquet"))
    append_parquet_file(data_dir, table, [late])
    assert_same_rows(
        job(spark, str(data_dir), tmp_path / "out"), run_sql(statement, awkward_dir)
    )
    written = set(tmp_path.glob("out/**/*.parquet")) - before
    assert [pq.read_metadata(path).num_rows for path in written] in ([1], [1, 1])
