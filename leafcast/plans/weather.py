"""Jobs for weather stations and their readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    get,
    lead,
    lit,
    month,
    row_number,
    sequence,
    to_date,
    unix_date,
    when,
)

from leafcast.domain import (
    VISIT_DATE,
    SERIES_ID,
    SITE_KEY,
    STUDY_END,
    STUDY_START,
    VISIT_KEY,
    WEATHER_COLUMNS,
    WEATHER_PARAMETERS,
    Measure,
    Period,
)
from leafcast.functions.aggregates import row_sum, approx_quantiles
from leafcast.functions.dates import from_epoch_millis
from leafcast.operators.geodesy import project_to_grid
from leafcast.operators.sites import get_sites_in_country, with_lon_lat
from leafcast.operators.weather import (
    POINT_WEATHER_COLUMNS,
    STATION_KEY,
    DAYS_PER_WEEK,
    filter_eligible_stations,
    find_nearest_stations,
    filter_readings,
    compute_site_weather,
    aggregate_daily_readings,
    with_point_weather,
)
from leafcast.runtime import repartition_for_fan_out, materialize
from leafcast.sources.archives import archive_file_name, has_header
from leafcast.sources.tables import load_table

RAIN = WEATHER_PARAMETERS["rain"]
HUMIDITY = WEATHER_PARAMETERS["humidity"]
READING_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _coalesce_zero(count: str) -> Column:
    return coalesce(count, lit(0))


def parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather parameter with its station counts and time coverage.

    Shows which parameters have enough spatial and temporal coverage to be used as features.
    """
    counts = {
        "n_stations": F.count("*"),
        "n_core": count_if(col("measuring_stations") == "CORE"),
        "n_active": count_if("active"),
    }
    station_stats = (
        load_table(spark, data_dir, "stations")
        .groupBy("param_key")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            from_epoch_millis(F.min("from_ms")).alias("earliest_from"),
            from_epoch_millis(F.max("to_ms")).alias("latest_to"),
        )
    )
    parameters = load_table(spark, data_dir, "weather_parameters")
    return parameters.join(station_stats, "param_key", "left").select(
        "param_key",
        "title",
        "unit_name",
        *[_coalesce_zero(name).alias(name) for name in counts],
        "earliest_from",
        "latest_to",
    )


def eligible_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = STUDY_START,
    end: str = STUDY_END,
) -> DataFrame:
    """Return the core stations that cover the whole study period, with their coverage timestamps.

    Only these supply weather data, so that a field keeps the same stations from year to year.
    """
    stations = load_table(spark, data_dir, "stations")
    return filter_eligible_stations(stations, Period.between(start, end)).select(
        *STATION_KEY,
        from_epoch_millis(col("from_ms")).alias("covered_from"),
        from_epoch_millis(col("to_ms")).alias("covered_to"),
        "latitude",
        "longitude",
    )


def nearest_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    n_stations: int = 4,
    within_m: float | None = 50_000,
    start: str = STUDY_START,
    end: str = STUDY_END,
) -> DataFrame:
    """Find the nearest eligible stations within ``within_m`` metres, per site and weather parameter.

    A site with fewer rows than ``n_stations`` is poorly covered for that parameter.
    """
    sites = get_sites_in_country(load_table(spark, data_dir, "field_seasons"))
    stations = eligible_stations(spark, data_dir, start=start, end=end)
    return find_nearest_stations(sites, stations, n_stations, within=within_m)


def archive_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    weather: Sequence[str] = WEATHER_COLUMNS,
    n_stations: int = 3,
    start: str = STUDY_START,
    end: str = STUDY_END,
) -> DataFrame:
    """List the distinct station files that a build requires, with their download cache state.

    The state is 'cached', 'missing', or 'broken' if the download has no station file header.
    """
    sites = get_sites_in_country(load_table(spark, data_dir, "field_seasons"))
    stations = eligible_stations(spark, data_dir, start=start, end=end)
    param_keys = [Measure.named(name).param_key for name in weather]
    required_files = (
        find_nearest_stations(sites, stations, n_stations, param_keys)
        .groupBy(*STATION_KEY)
        .count()
    )
    state = when(has_header(col("csv_text")), "cached").otherwise("broken")
    cache = load_table(spark, data_dir, "station_archives").select(
        *STATION_KEY, state.alias("state")
    )
    return required_files.join(cache, list(STATION_KEY), "left").select(
        "param_key",
        "station_id",
        col("count").alias("n_sites"),
        archive_file_name(col("param_key"), col("station_id")).alias("file_name"),
        coalesce("state", lit("missing")).alias("cache_state"),
    )


def station_daily_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = STUDY_START,
    end: str = STUDY_END,
) -> DataFrame:
    """Aggregate raw readings to a minimum, maximum, mean and sum per station, parameter and day.

    A daily grain makes stations with different reporting rates comparable. Corrections count as
    additional rows here, whereas ``stream_daily_weather`` uses them to replace the original readings.
    """
    readings = load_table(spark, data_dir, "station_readings")
    return aggregate_daily_readings(
        filter_readings(readings, Period.between(start, end))
    )


def station_calendar_trailing_week(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = STUDY_START,
    end: str = STUDY_END,
) -> DataFrame:
    """Compute trailing 7-day rainfall per station and calendar day; null if any day is missing.

    The window runs over reported days only. Each row is then exploded to fill the date gap up to
    the next report, so the full calendar is never shuffled or sorted.
    """
    period = Period.between(start, end)
    rain = filter_readings(
        load_table(spark, data_dir, "station_readings"), period, [RAIN]
    )
    daily_rain = repartition_for_fan_out(aggregate_daily_readings(rain), ["station_id"])
    day = col("obs_date")
    window = Window.partitionBy("station_id").orderBy("obs_date")
    fill_start = when(row_number().over(window) == 1, period.start).otherwise(day)
    fill_end = coalesce(lead(day).over(window) - 1, lit(period.end))
    rolling_rain = daily_rain.select(
        "station_id",
        "day_sum",
        array(*[F.lag(day, lag).over(window) for lag in range(DAYS_PER_WEEK)]).alias(
            "latest_reports"
        ),
        F.sum("day_sum")
        .over(window.rowsBetween(1 - DAYS_PER_WEEK, 0))
        .alias("their_sum"),
        sequence(unix_date(fill_start), unix_date(fill_end)).alias("days"),
    )
    calendar = rolling_rain.withColumn("obs_date", explode("days"))
    report_ages = [
        datediff(day, get("latest_reports", lag)) for lag in range(DAYS_PER_WEEK)
    ]
    n_reported_days = row_sum(
        when(age.between(0, DAYS_PER_WEEK - 1), 1).otherwise(0) for age in report_ages
    )
    return calendar.withColumn("obs_date", date_from_unix_date(day)).select(
        "station_id",
        day,
        when(report_ages[0] == 0, col("day_sum")).alias("rain_day"),
        n_reported_days.alias("days_known"),
        when(n_reported_days == DAYS_PER_WEEK, col("their_sum")).alias("rain_week"),
    )


def season_daily_weather(
    spark: SparkSession,
    data_dir: str,
    *,
    n_stations: int = 4,
    start: str = STUDY_START,
    end: str = STUDY_END,
) -> DataFrame:
    """Compute each field's daily temperature and rainfall over its season from its nearest stations.

    ``n_temp`` and ``n_rain`` count the contributing stations; a station with no data has no fallback.
    """
    season_ranges = (
        load_table(spark, data_dir, "crop_panel")
        .groupBy(SERIES_ID, "geometry_wkt")
        .agg(F.min(VISIT_DATE).alias("first_day"), F.max(VISIT_DATE).alias("last_day"))
    )
    projected = project_to_grid(with_lon_lat(season_ranges), col("lon"), col("lat"))
    fields = materialize(
        projected.select(SERIES_ID, *SITE_KEY, "first_day", "last_day")
    )
    weather = compute_site_weather(
        fields,
        load_table(spark, data_dir, "stations"),
        load_table(spark, data_dir, "station_readings"),
        Period.between(start, end),
        [Measure.named("temp_mean"), Measure.named("rain_sum")],
        n_stations,
    )
    season_dates = explode(sequence("first_day", "last_day"))
    date_spine = repartition_for_fan_out(fields, [SERIES_ID]).withColumn(
        "obs_date", season_dates
    )
    return date_spine.join(weather, [*SITE_KEY, "obs_date"], "left").select(
        SERIES_ID,
        "obs_date",
        "temp_mean",
        "rain_sum",
        _coalesce_zero("n_temp_mean").cast("int").alias("n_temp"),
        _coalesce_zero("n_rain_sum").cast("int").alias("n_rain"),
    )


def humidity_rain_stations(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = STUDY_START,
    end: str = STUDY_END,
) -> DataFrame:
    """Return the stations that report both humidity and rain, with the number of overlapping days.

    These are the stations where the two moisture measures can be compared.
    """
    readings = load_table(spark, data_dir, "station_readings")
    is_rain = col("param_key") == RAIN
    has_value = col("reading").isNotNull()
    daily_flags = (
        filter_readings(readings, Period.between(start, end), [HUMIDITY, RAIN])
        .groupBy("station_id", to_date("observed_at").alias("obs_date"))
        .agg(
            bool_or(~is_rain).alias("humidity_row"),
            bool_or(is_rain).alias("rain_row"),
            bool_or(~is_rain & has_value).alias("humidity"),
            bool_or(is_rain & has_value).alias("rain"),
        )
    )
    overlap_date = when(col("humidity") & col("rain"), col("obs_date"))
    stations = daily_flags.groupBy("station_id").agg(
        (bool_or("humidity_row") & bool_or("rain_row")).alias("reports_both"),
        count_if("humidity").alias("n_humidity_days"),
        count_if("rain").alias("n_rain_days"),
        F.count(overlap_date).alias("n_shared_days"),
        F.min(overlap_date).alias("first_shared"),
        F.max(overlap_date).alias("last_shared"),
    )
    return stations.filter("reports_both").drop("reports_both")


def point_weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each panel row to the latest point weather response for its position and date.

    Failed requests are ignored, and there is no fallback to a nearby position or date.
    """
    panel = load_table(spark, data_dir, "crop_panel")
    enriched = with_point_weather(panel, load_table(spark, data_dir, "point_weather"))
    return enriched.select(
        *VISIT_KEY, "lon", "lat", "request_id", *POINT_WEATHER_COLUMNS
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per weather parameter and month of year with mergeable sketches.

    Provides bounds for detecting faulty readings without sorting the largest table.
    """
    return (
        load_table(spark, data_dir, "station_readings")
        .filter(col("reading").isNotNull())
        .groupBy("param_key", month("observed_at").alias("month_no"))
        .agg(
            F.count("*").alias("n_values"),
            F.min("reading").alias("lowest"),
            F.max("reading").alias("highest"),
            *approx_quantiles("reading", READING_QUANTILES),
        )
    )
