"""Derive field-level weather from station readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    floor,
    get,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    to_date,
    unix_date,
    when,
)

from leafcast.domain import VISIT_DATE, SITE_KEY, WEATHER_AGGREGATES, Measure, Period
from leafcast.functions.aggregates import aggregate_by_name
from leafcast.functions.dates import epoch_millis, is_strictly_in_period
from leafcast.operators.frames import (
    broadcast_if_small,
    top_n_per_group,
    skew_safe_join,
)
from leafcast.operators.geodesy import project_to_grid
from leafcast.operators.nearest import find_nearest_points
from leafcast.operators.sites import with_lon_lat
from leafcast.operators.timeseries import full_window_aggregate, trailing_days_window
from leafcast.runtime import repartition_for_fan_out, materialize

STATION_KEY = ("station_id", "param_key")
READING_KEY = (*STATION_KEY, "observed_at")
POINT_WEATHER_COLUMNS = ("avg_temp", "min_temp", "max_temp", "precipitation")
DAYS_PER_WEEK = 7

# Daily station values are packed into blocks of this many days for the join to sites.
_BLOCK_DAYS = 8


def filter_eligible_stations(stations: DataFrame, period: Period) -> DataFrame:
    """Keep the core stations that opened strictly before the period and closed strictly after it."""
    return stations.filter(
        (col("measuring_stations") == "CORE")
        & (col("from_ms") < epoch_millis(period.start))
        & (col("to_ms") > epoch_millis(period.end))
    )


def find_nearest_stations(
    sites: DataFrame,
    stations: DataFrame,
    k: int,
    param_keys: Sequence[str] | None = None,
    within: float | None = None,
) -> DataFrame:
    """Return one row for each of the ``k`` nearest stations per distinct site and parameter.

    Rows include the station's 1-based rank (``place``) and ``distance_m`` on the national grid.
    Ties go to the lower station id. ``param_keys`` defaults to every parameter in ``stations``.
    """
    if param_keys is None:
        parameters = stations.agg(collect_set("param_key")).scalar()
    else:
        parameters = lit(sorted(set(param_keys)))
        stations = stations.filter(col("param_key").isin(*param_keys))
    site_params = materialize(sites.withColumn("param_key", parameters))
    queries = site_params.withColumn("param_key", explode("param_key"))
    points = project_to_grid(stations, col("longitude"), col("latitude")).select(
        *STATION_KEY, *SITE_KEY
    )
    matches = find_nearest_points(queries, points, ["param_key"], k, within)
    return matches.select("*", posexplode("nearest").alias("rank", "hit")).select(
        *queries.columns,
        (col("rank") + 1).alias("place"),
        "hit.station_id",
        col("hit.distance").alias("distance_m"),
    )


def filter_readings(
    readings: DataFrame, period: Period, param_keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep the readings strictly inside the period, optionally restricted to ``param_keys``."""
    if param_keys is not None:
        readings = readings.filter(col("param_key").isin(*param_keys))
    return readings.filter(is_strictly_in_period(col("observed_at"), period))


def get_latest_readings(readings: DataFrame, date_col: str | None = None) -> DataFrame:
    """Deduplicate by station, parameter and time, keeping the latest load, then the highest reading.

    If ``date_col`` holds the UTC date, readings already partitioned by it are not shuffled again.
    """
    dedup_key = (date_col, *READING_KEY) if date_col else READING_KEY
    return top_n_per_group(
        readings, dedup_key, [*map(desc, ["loaded_at", "reading", "quality"])], 1
    )


def aggregate_daily_readings(
    readings: DataFrame, date_col: str | None = None
) -> DataFrame:
    """Compute counts, ``day_min``, ``day_max``, ``day_mean`` and ``day_sum`` per station and UTC day.

    A day with only null readings sums to 0. See ``get_latest_readings`` for ``date_col``.
    """
    reading = col("reading")
    obs_date = col(date_col) if date_col else to_date("observed_at")
    return readings.groupBy(*STATION_KEY, obs_date.alias("obs_date")).agg(
        count("*").alias("n_rows"),
        count(reading).alias("n_values"),
        *[
            aggregate_by_name(agg_name, reading).alias(f"day_{agg_name}")
            for agg_name in WEATHER_AGGREGATES
        ],
    )


def _block_index(date_col: Column | str) -> Column:
    return floor(unix_date(date_col) / _BLOCK_DAYS).cast("int")


def _aggregate_station_blocks(
    readings: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate each measure into an array of daily values per station, parameter and block."""

    def daily_array_expr(agg_name: str) -> Column:
        reading = coalesce("reading", lit(0.0)) if agg_name == "sum" else col("reading")
        uses_aggregate = col("param_key").isin(
            [m.param_key for m in measures if m.aggregate == agg_name]
        )
        by_day = [
            when((col("at") == offset) & uses_aggregate, reading)
            for offset in range(_BLOCK_DAYS)
        ]
        return array(*[call_function(agg_name, value) for value in by_day]).alias(
            agg_name
        )

    def measure_expr(measure: Measure) -> Column:
        matches_param = col("param_key") == measure.param_key
        return when(matches_param, col(measure.aggregate)).alias(measure.name)

    obs_date = to_date("observed_at")
    return (
        readings.withColumn("at", pmod(unix_date(obs_date), lit(_BLOCK_DAYS)))
        .groupBy(*STATION_KEY, _block_index(obs_date).alias("block"))
        .agg(
            *map(daily_array_expr, sorted({measure.aggregate for measure in measures}))
        )
        .select(*STATION_KEY, "block", *map(measure_expr, measures))
    )


def compute_site_weather(
    date_ranges: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    period: Period,
    measures: Sequence[Measure],
    k: int,
    within: float | None = None,
) -> DataFrame:
    """Compute each measure per site and ``obs_date``, averaged over the site's nearest stations.

    ``date_ranges`` lists sites with a ``first_day`` and ``last_day``; ranges are padded to whole
    blocks. ``n_MEASURE`` counts the stations with a value; a station with no data is not replaced.
    Blocks without readings are omitted. Readings of other stations or days are dropped at the scan.
    """
    param_keys = [measure.param_key for measure in measures]
    blocks = explode(
        sequence(_block_index("first_day"), _block_index("last_day"))
    ).alias("block")
    sites = (
        date_ranges.select(*SITE_KEY, blocks)
        .groupBy(*SITE_KEY)
        .agg(collect_set("block").alias("blocks"))
    )
    site_stations = find_nearest_stations(
        sites, filter_eligible_stations(stations, period), k, param_keys, within
    )
    site_stations = materialize(site_stations)
    station_keys = broadcast_if_small(site_stations.select(*STATION_KEY).distinct())
    filtered_readings = filter_readings(readings, period, param_keys).join(
        station_keys, list(STATION_KEY), "left_semi"
    )
    site_blocks = repartition_for_fan_out(site_stations, SITE_KEY).select(
        *SITE_KEY, *STATION_KEY, explode("blocks").alias("block")
    )
    # Safe to collect: the number of distinct blocks is bounded by the date range.
    block_ids = [
        block
        for (block,) in site_stations.select(explode("blocks")).distinct().collect()
    ]
    station_blocks = _aggregate_station_blocks(
        filtered_readings.filter(_block_index(to_date("observed_at")).isin(block_ids)),
        measures,
    )
    joined = repartition_for_fan_out(
        skew_safe_join(site_blocks, station_blocks, [*STATION_KEY, "block"], "inner"),
        SITE_KEY,
    )
    agg_exprs = []
    for measure in measures:
        value = get(measure.name, "at")
        agg_exprs += [
            avg(value).alias(measure.name),
            count(value).alias(f"n_{measure.name}"),
        ]
    obs_date = date_from_unix_date(col("block") * _BLOCK_DAYS + col("at"))
    exploded = joined.withColumn("at", explode(lit(list(range(_BLOCK_DAYS)))))
    return exploded.groupBy(*SITE_KEY, obs_date.alias("obs_date")).agg(*agg_exprs)


def with_trailing_weather(
    df: DataFrame,
    stations: DataFrame,
    readings: DataFrame,
    period: Period,
    measures: Sequence[Measure],
    k: int,
    date_col: str = VISIT_DATE,
    days: int = DAYS_PER_WEEK,
    within: float | None = None,
) -> DataFrame:
    """Add each measure at the row's site, aggregated over the ``days`` days ending on its date.

    Stations are first averaged per day; a measure is null unless every day has a value. Weather
    is computed once per site, regardless of how many rows share it.
    """
    if not measures:
        return df
    date_ranges = df.withColumns(
        {"first_day": date_sub(date_col, days - 1), "last_day": col(date_col)}
    )
    daily_weather = compute_site_weather(
        date_ranges, stations, readings, period, measures, k, within
    )
    window = trailing_days_window(SITE_KEY, "obs_date", days)
    trailing_weather = daily_weather.select(
        *SITE_KEY,
        col("obs_date").alias(date_col),
        *[
            full_window_aggregate(
                measure.aggregate, col(measure.name), window, days
            ).alias(measure.name)
            for measure in measures
        ],
    )
    return df.join(trailing_weather, [*SITE_KEY, date_col], "left")


def with_point_weather(panel: DataFrame, point_weather: DataFrame) -> DataFrame:
    """Add ``lon``, ``lat`` and the latest successful weather response for that exact point and date."""
    latest_responses = (
        point_weather.dropna(how="all", subset=POINT_WEATHER_COLUMNS)
        .withColumnsRenamed(
            {"longitude": "lon", "latitude": "lat", "weather_date": VISIT_DATE}
        )
        .groupBy("lon", "lat", VISIT_DATE)
        .agg(
            F.max("request_id").alias("request_id"),
            *[max_by(name, "request_id").alias(name) for name in POINT_WEATHER_COLUMNS],
        )
    )
    return skew_safe_join(
        with_lon_lat(panel), latest_responses, ["lon", "lat", VISIT_DATE]
    )
