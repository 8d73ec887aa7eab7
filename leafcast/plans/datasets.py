"""Jobs that build the base datasets for modelling and analysis."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    weekofyear,
    when,
)

from leafcast.domain import (
    BLOTCH,
    CROP_PESTS,
    VISIT_DATE,
    EXPORT_START,
    GRADING_SORT_KEY,
    PEST_COLUMNS,
    SERIES_ID,
    SITE_KEY,
    STUDY_END,
    STUDY_START,
    TRITICALE,
    VISIT_KEY,
    WEATHER_COLUMNS,
    WINTER_WHEAT,
    Measure,
    Period,
    normalize_crop_name,
    crop_pests,
    plain_name,
)
from leafcast.functions.aggregates import sum_or_zero
from leafcast.functions.dates import period_start
from leafcast.functions.parsing import format_wkt_point
from leafcast.operators.downloads import (
    FIELD_SEASON_KEY,
    get_latest_visits,
    select_modelled_gradings,
)
from leafcast.operators.frames import count_stages
from leafcast.operators.gradings import (
    get_dated_gradings,
    explode_gradings,
    in_normal_season,
    filter_by_crop,
    pivot_pests,
)
from leafcast.operators.sensitivity import with_sensitivity
from leafcast.operators.sites import with_location, with_lon_lat
from leafcast.operators.timeseries import (
    MAX_GAP_DAYS,
    nullify_after_gaps,
    with_moving_averages,
    resample,
    window_length,
)
from leafcast.operators.weather import DAYS_PER_WEEK, with_trailing_weather
from leafcast.plans import ingest
from leafcast.runtime import materialize, run_concurrently
from leafcast.sources.csv_files import read_csv
from leafcast.sources.output import Output
from leafcast.sources.schemas import VISITS_FIELD
from leafcast.sources.store import TableStore
from leafcast.sources.tables import validate_table_schema, declared_schema, load_table

EXPORT_WEATHER = ("temp_mean", "rain_sum")

_POSITION_COLUMNS = (*SITE_KEY, "lat", "lon")

# Gradings that match on these columns are duplicates, even across series.
_DEDUP_KEY = (
    "groda",
    "skadegorare",
    "sortnamn",
    "latitud",
    "longitud",
    VISIT_DATE,
    "stage",
    "varde",
)


def _deduplicate_gradings(gradings: DataFrame) -> DataFrame:
    """Deduplicate gradings, keeping each group's row count and earliest list position."""
    return gradings.groupBy(*_DEDUP_KEY, *_POSITION_COLUMNS, "located").agg(
        count("*").alias("copies"), F.min(struct(*GRADING_SORT_KEY)).alias("position")
    )


def _cleaning_stages() -> dict[str, Column]:
    """Map each cleaning stage to the number of gradings a deduplicated row counts for after it."""
    is_complete = col(VISIT_DATE).isNotNull() & col("stage").isNotNull()
    is_complete &= col("latitud").isNotNull() & col("longitud").isNotNull()
    has_numeric_coords = col("northing").isNotNull() & col("easting").isNotNull()
    return {
        "n_raw": col("copies"),
        "n_complete": is_complete.cast("long") * col("copies"),
        "n_distinct": is_complete.cast("long"),
        "n_numeric": (is_complete & has_numeric_coords).cast("long"),
        "n_located": (is_complete & col("located")).cast("long"),
    }


def _with_weather(
    df: DataFrame, data_dir: str, period: Period, weather: Sequence[str], **options: Any
) -> DataFrame:
    """Add the given weather measures from the station tables; see ``with_trailing_weather``."""
    stations = load_table(df.sparkSession, data_dir, "stations")
    readings = load_table(df.sparkSession, data_dir, "station_readings")
    measures = [Measure.named(name) for name in weather]
    return with_trailing_weather(df, stations, readings, period, measures, **options)


def _build_modelling_visits(
    seasons: DataFrame, pests: Sequence[str], period: Period
) -> tuple[DataFrame, dict[str, int]]:
    """Return the visits eligible for modelling and the row count at each pipeline stage.

    Visits need a growth stage, and their series must have a valid location and a normal season.
    """
    gradings = get_dated_gradings(with_location(seasons), period=period)
    pivoted = pivot_pests(gradings, pests, carry=[*_POSITION_COLUMNS, "located"])
    has_stage = col("stage").isNotNull()
    is_eligible = col("in_season") & col("located")
    visits = materialize(pivoted.withColumn("in_season", in_normal_season(has_stage)))
    stages = {
        "gradings": col("n_gradings"),
        "visits": lit(True),
        "with_stage": has_stage,
        "in_normal_season": col("in_season"),
        "located": is_eligible,
    }
    counts = count_stages(visits, stages)
    return visits.filter(is_eligible).drop("n_gradings", "in_season", "located"), counts


def _prepare_pest_gradings(seasons: DataFrame, pest: str, period: Period) -> DataFrame:
    return materialize(
        _deduplicate_gradings(get_dated_gradings(with_location(seasons), pest, period))
    )


def _aggregate_site_weeks(gradings: DataFrame) -> DataFrame:
    """Average the valid rows from ``_prepare_pest_gradings`` by site and week."""
    aggregates = {
        "varde": ("varde", "mean"),
        "stage": ("stage", "mean"),
        "sortnamn": ("sortnamn", "first"),
    }
    valid_gradings = gradings.filter(_cleaning_stages()["n_located"] == 1)
    site_weeks = resample(
        valid_gradings,
        [*_POSITION_COLUMNS, "skadegorare"],
        ["week"],
        aggregates,
        ["position"],
    )
    return site_weeks.withColumnRenamed("period_start", VISIT_DATE)


def crop_dataset_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    crop: str = TRITICALE,
    pests: Sequence[str] | None = None,
    start: str = STUDY_START,
    end: str = STUDY_END,
    weather: Sequence[str] = WEATHER_COLUMNS,
    weather_days: int = DAYS_PER_WEEK,
    n_stations: int = 3,
    within_m: float | None = None,
) -> DataFrame:
    """Build a crop's modelling table: one row per visit with pest values and trailing weather.

    Visits need a growth stage, and their series must span a normal season and lie in the country.
    The table is written to the crop's partition of ``crop_panel.parquet``, so training jobs can use
    the output directory as their data directory. Also writes a CSV copy and per-stage row counts.
    """
    crop, pests, period = (
        normalize_crop_name(crop),
        pests or crop_pests(crop),
        Period.between(start, end),
    )
    for table_name in ("field_seasons", "stations", "station_readings"):
        validate_table_schema(spark, data_dir, table_name)

    seasons = filter_by_crop(load_table(spark, data_dir, "field_seasons"), crop)
    visits, counts = _build_modelling_visits(seasons, pests, period)
    derived_columns = {
        "groda": lit(crop),
        "iso_week": weekofyear(VISIT_DATE),
        "geometry_wkt": format_wkt_point(col("lon"), col("lat")),
    }
    panel = (
        _with_weather(
            visits,
            data_dir,
            period,
            weather,
            k=n_stations,
            days=weather_days,
            within=within_m,
        )
        .join(seasons.drop(VISITS_FIELD, "latitud", "longitud"), SERIES_ID)
        .withColumns(derived_columns)
        .withColumnRenamed("stage", "utvecklingsstadium")
    )

    output = Output(spark, output_dir)
    saved_panel = output.table(f"crop_panel.parquet/crop={plain_name(crop)}", panel)
    output.csv(
        f"crop_panel_csv/{plain_name(crop)}", saved_panel.drop(*_POSITION_COLUMNS)
    )
    output.report(
        f"row_counts_{plain_name(crop)}", counts | {"saved": saved_panel.count()}
    )
    stage = col("utvecklingsstadium").alias("stage")
    return saved_panel.select(
        *VISIT_KEY,
        "iso_week",
        "sortnamn",
        "lat",
        "lon",
        stage,
        *map(plain_name, pests),
        *weather,
    )


def download_panel_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: str = STUDY_START,
    end: str = STUDY_END,
    n_stations: int = 3,
) -> DataFrame:
    """Build the modelling panel for all crops from raw grading responses and station files.

    Downloads are first ingested idempotently into the output directory's stores, and invalid ones
    are quarantined. The panel is built from those stores, with weather from ``start`` to ``end``.
    Series that span a normal season are published as ``crop_panel.parquet`` for the training jobs;
    the returned DataFrame also includes the other series. Per-stage row counts are reported.
    """
    output = Output(spark, output_dir)
    period = Period.between(start, end)
    ingest_jobs = [ingest.grading_response_ingest, ingest.archive_readings_upsert]
    run_concurrently(
        spark, lambda job: job(spark, data_dir, output.folder), ingest_jobs
    )
    loaded_gradings = TableStore(spark, output.path(ingest.GRADING_STORE)).read(
        ingest.LOADED_GRADINGS
    )
    readings = TableStore(spark, output.path(ingest.READING_STORE)).read(
        ingest.CURRENT_READINGS
    )

    gradings = select_modelled_gradings(loaded_gradings)
    has_stage = col("stage").isNotNull()
    visits = get_latest_visits(gradings)
    visits = materialize(visits.withColumn("full_season", in_normal_season(has_stage)))
    stations = load_table(spark, data_dir, "stations")
    measures = [Measure.named(name) for name in WEATHER_COLUMNS]
    panel = with_trailing_weather(
        visits.filter(has_stage), stations, readings, period, measures, n_stations
    )
    panel = materialize(panel.withColumn("iso_week", weekofyear(VISIT_DATE)))

    training_panel = (
        panel.filter("full_season")
        .withColumn("geometry_wkt", format_wkt_point(col("lon"), col("lat")))
        .withColumnRenamed("stage", "utvecklingsstadium")
        .select(declared_schema("crop_panel").names)
    )
    for crop in CROP_PESTS:
        crop_partition = training_panel.filter(col("groda") == crop)
        output.table(f"crop_panel.parquet/crop={plain_name(crop)}", crop_partition)
    inputs = {
        "readings": readings,
        "loaded_gradings": loaded_gradings,
        "modelled_gradings": gradings,
    }
    stages = {"visits": lit(True), "with_stage": has_stage, "saved": col("full_season")}
    counts = {name: df.count() for name, df in inputs.items()} | count_stages(
        visits, stages
    )
    output.report("download_row_counts", counts)
    detail_columns = [
        "iso_week",
        "full_season",
        "lan",
        "jordart",
        "forfrukt",
        "lat",
        "lon",
        "stage",
    ]
    return panel.select(
        *FIELD_SEASON_KEY,
        VISIT_DATE,
        SERIES_ID,
        *detail_columns,
        *PEST_COLUMNS,
        *WEATHER_COLUMNS,
    )


def pest_weekly_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH,
    start: str = EXPORT_START,
    end: str = STUDY_END,
    weather: Sequence[str] = EXPORT_WEATHER,
    n_stations: int = 4,
    within_m: float | None = None,
) -> DataFrame:
    """Export weekly means per site for one crop and pest as CSV under ``weekly_export``.

    Each week includes the variety's sensitivity and the weather for the seven days ending on its
    Monday. Duplicate gradings are counted once. Per-stage row counts are reported.
    """
    period = Period.between(start, end)
    seasons = filter_by_crop(load_table(spark, data_dir, "field_seasons"), crop)
    gradings = _prepare_pest_gradings(seasons, pest, period)
    site_weeks = _aggregate_site_weeks(gradings)
    counts = count_stages(gradings, _cleaning_stages())
    enriched = with_sensitivity(
        _with_weather(
            site_weeks, data_dir, period, weather, k=n_stations, within=within_m
        ),
        load_table(spark, data_dir, "variety_ratings"),
    )
    detail_columns = [
        "lat",
        "lon",
        "varde",
        "stage",
        "sortnamn",
        "sensitivity",
        *weather,
    ]
    export = materialize(
        enriched.select(*SITE_KEY, col(VISIT_DATE).alias("week_start"), *detail_columns)
    )

    output = Output(spark, output_dir)
    geometry = format_wkt_point(col("lon"), col("lat"))
    output.csv("weekly_export", export.withColumn("geometry_wkt", geometry))
    output.report("weekly_export_row_counts", counts | {"n_site_weeks": export.count()})
    return export


def site_trend_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH,
    start: str = EXPORT_START,
    end: str = STUDY_END,
    weather: Sequence[str] = EXPORT_WEATHER,
    n_stations: int = 4,
    strength: str = "mid",
) -> DataFrame:
    """Return chart data per site: raw and smoothed weekly severity, growth stage and weather.

    The weeks match the weekly export. Severity and stage are set to null after a long gap, so chart
    lines do not connect seasons. ``strength`` sets the smoothing level: 'low', 'mid' or 'high'.
    """
    period = Period.between(start, end)
    grading_columns = ["varde", "stage"]
    moving_averages = {
        f"{column}_smooth": (column, window_length(strength))
        for column in (*grading_columns, *weather)
    }
    seasons = filter_by_crop(load_table(spark, data_dir, "field_seasons"), crop)
    site_weeks = _aggregate_site_weeks(
        _prepare_pest_gradings(seasons, pest, period)
    ).select(*SITE_KEY, VISIT_DATE, *grading_columns)
    enriched = materialize(
        _with_weather(site_weeks, data_dir, period, weather, k=n_stations)
    )
    gap_masked = nullify_after_gaps(
        enriched, SITE_KEY, grading_columns, MAX_GAP_DAYS, tie_break=[VISIT_DATE]
    )
    smoothed = with_moving_averages(gap_masked, SITE_KEY, [VISIT_DATE], moving_averages)
    return smoothed.select(
        *SITE_KEY,
        col(VISIT_DATE).alias("week_start"),
        *grading_columns,
        *weather,
        *moving_averages,
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gradings left after each cleaning stage of the weekly export, by crop and pest.

    A sharp drop between two stages indicates which data quality issue affects a delivery.
    """
    seasons = with_location(load_table(spark, data_dir, "field_seasons"))
    stages = _cleaning_stages()
    site_week = struct(*SITE_KEY, period_start(col(VISIT_DATE), "week"))
    return (
        _deduplicate_gradings(explode_gradings(seasons))
        .groupBy("groda", "skadegorare")
        .agg(
            *[
                sum_or_zero(count_expr).alias(name)
                for name, count_expr in stages.items()
            ],
            count_distinct(when(stages["n_located"] == 1, site_week)).alias(
                "n_site_weeks"
            ),
        )
    )


def panel_csv_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the panel for analysts as CSV under ``panel_csv`` and read back its complete rows.

    The files are read with the panel's schema, and geometry is parsed into longitude and latitude.
    """
    output = Output(spark, output_dir)
    panel = load_table(spark, data_dir, "crop_panel")
    output.csv("panel_csv", panel)
    reloaded = read_csv(spark, output.path("panel_csv"), panel.schema)
    complete_rows = reloaded.dropna(
        subset=["sortnamn", "jordart", "ekologisk", *WEATHER_COLUMNS]
    )
    attribute_columns = ["groda", "sortnamn", "jordart", "plojt", "ekologisk"]
    return with_lon_lat(complete_rows).select(
        *VISIT_KEY,
        *attribute_columns,
        "lon",
        "lat",
        "utvecklingsstadium",
        "mjoldagg",
        *WEATHER_COLUMNS,
    )
