"""Streaming job that aggregates station readings into daily weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from leafcast.functions.dates import month_number
from leafcast.operators.weather import (
    STATION_KEY,
    get_latest_readings,
    aggregate_daily_readings,
)
from leafcast.sources.output import Output
from leafcast.sources.schemas import TABLE_SCHEMAS
from leafcast.sources.store import StoredTable, TableStore
from leafcast.sources.tables import stream_table
from leafcast.streaming.runner import run_stream

STATION_DAY_KEY = (*STATION_KEY, "obs_date")
RECEIVED_READINGS = StoredTable(
    "received_readings",
    f"{TABLE_SCHEMAS['station_readings']}, obs_date date",
    lambda: month_number(col("obs_date")),
    order=("obs_date", *STATION_KEY),
)
DAILY_WEATHER = StoredTable(
    "daily_weather",
    """station_id bigint, param_key string, obs_date date, n_times bigint, n_values bigint,
    day_min double, day_max double, day_mean double, day_sum double""",
    lambda: month_number(col("obs_date")),
    key=STATION_DAY_KEY,
    dealt=True,
)


def _read_affected_station_days(store: TableStore, incoming_df: DataFrame) -> DataFrame:
    """Return the stored readings for the station-day keys in ``incoming_df``."""
    if not store.folders(RECEIVED_READINGS):
        return store.read(RECEIVED_READINGS)
    affected_days = [
        day for (day,) in incoming_df.select("obs_date").distinct().collect()
    ]
    existing_df = store.read(
        RECEIVED_READINGS, {str(100 * day.year + day.month) for day in affected_days}
    )
    keys_df = incoming_df.select(*STATION_DAY_KEY).distinct()
    return existing_df.filter(col("obs_date").isin(affected_days)).join(
        keys_df, list(STATION_DAY_KEY)
    )


def stream_daily_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily weather aggregates per station, handling duplicate and corrected readings.

    An arbitrarily late correction can invalidate a day's minimum, so the readings are kept in a
    stored table rather than in streaming state. Each micro-batch is appended to that table, and
    only the affected days are read and recomputed.
    """
    store = TableStore(spark, Output(spark, output_dir).path("weather_stream"))

    def process_batch(readings: DataFrame) -> None:
        incoming_df = readings.withColumn("obs_date", to_date("observed_at"))
        combined_df = incoming_df.unionByName(
            _read_affected_station_days(store, incoming_df)
        )
        # One shuffle covers deduplication, daily aggregation and the month-partitioned write.
        combined_df = combined_df.repartitionByRange("obs_date", *STATION_KEY)
        daily_df = aggregate_daily_readings(
            get_latest_readings(combined_df, "obs_date"), "obs_date"
        )
        store.append(DAILY_WEATHER, daily_df.withColumnRenamed("n_rows", "n_times"))
        store.append(RECEIVED_READINGS, incoming_df)

    readings = stream_table(spark, data_dir, "station_readings", files_per_batch)
    run_stream(readings, store, process_batch, every)
    return store.read(DAILY_WEATHER)
