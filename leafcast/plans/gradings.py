"""Jobs that flatten, filter, clean and reshape the stored field seasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    count_distinct,
    posexplode,
    transform,
    weekofyear,
)

from leafcast.domain import (
    BLOTCH,
    SEASON_END_WEEKS,
    VISIT_DATE,
    EXPORT_START,
    GRADING_SORT_KEY,
    SEASON_START_WEEKS,
    SERIES_ID,
    SITE_KEY,
    STUDY_END,
    VISIT_KEY,
    WINTER_WHEAT,
    Period,
    crop_pests,
)
from leafcast.functions.aggregates import flatten_arrays, array_length
from leafcast.functions.parsing import to_day
from leafcast.operators.frames import compute_once
from leafcast.operators.gradings import (
    filter_nested_seasons,
    get_dated_gradings,
    explode_gradings,
    filter_by_crop,
    pivot_pests,
    spans_season,
)
from leafcast.operators.sensitivity import impute_sensitivity, with_sensitivity
from leafcast.operators.sites import filter_numeric_coordinates
from leafcast.runtime import repartition_scan
from leafcast.sources.output import Output
from leafcast.sources.responses import read_season_json
from leafcast.sources.schemas import GRADINGS_FIELD, VISITS_FIELD
from leafcast.sources.tables import load_table


def gradings_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per grading, with all series and visit fields and its list positions.

    Nothing is cleaned or merged. Only the visit date is parsed, and invalid dates become null.
    """
    gradings = explode_gradings(load_table(spark, data_dir, "field_seasons"))
    non_key_columns = [
        name for name in gradings.columns if name not in GRADING_SORT_KEY
    ]
    return gradings.select(*GRADING_SORT_KEY, *non_key_columns).withColumnRenamed(
        "stage", "utvecklingsstadium"
    )


def gradings_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: str = EXPORT_START,
    end: str = STUDY_END,
    crop: str | None = WINTER_WHEAT,
    pest: str | None = BLOTCH,
) -> DataFrame:
    """Serve a grading service request from the stored records.

    Records are filtered by date range, crop and pest (``None`` for all) and written as nested
    JSON under ``extract``. Returns a summary of each record as read back from those files.
    """
    output = Output(spark, output_dir)
    seasons = load_table(spark, data_dir, "field_seasons")
    output.json(
        "extract",
        filter_nested_seasons(seasons, Period.between(start, end), crop, pest),
    )
    visit_dates = col(VISITS_FIELD)[VISIT_DATE]
    gradings = flatten_arrays(col(VISITS_FIELD)[GRADINGS_FIELD])
    return read_season_json(spark, output.path("extract")).select(
        SERIES_ID,
        "groda",
        array_length(visit_dates).alias("n_visits"),
        array_length(gradings).alias("n_gradings"),
        array_min(visit_dates).cast("date").alias("first_date"),
        array_max(visit_dates).cast("date").alias("last_date"),
        gradings["varde"].alias("vardes"),
    )


def graded_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw crop and pest names that have gradings, with their counts and date ranges.

    Useful for checking which values can be queried, data freshness and misspellings.
    """
    gradings = explode_gradings(load_table(spark, data_dir, "field_seasons"))
    series_stats = gradings.groupBy(SERIES_ID, "groda", "skadegorare").agg(
        count("*").alias("n"),
        F.min(VISIT_DATE).alias("first"),
        F.max(VISIT_DATE).alias("last"),
    )
    codes = series_stats.withColumnsRenamed(
        {"groda": "crop", "skadegorare": "pest"}
    ).unpivot([SERIES_ID, "n", "first", "last"], ["crop", "pest"], "kind", "code")
    return (
        codes.dropna(subset="code")
        .groupBy("kind", "code")
        .agg(
            F.sum("n").alias("n_gradings"),
            count_distinct(SERIES_ID).alias("n_series"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )
    )


def gradings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated gradings that have a date, a growth stage and numeric coordinates.

    Duplicates are only removed within a series, and text values are not normalized.
    """
    seasons = repartition_scan(
        load_table(spark, data_dir, "field_seasons"), [SERIES_ID]
    )
    valid_gradings = get_dated_gradings(filter_numeric_coordinates(seasons)).dropna(
        subset="stage"
    )
    return valid_gradings.select(
        *VISIT_KEY, "stage", "skadegorare", "matmetod", "varde", *SITE_KEY
    ).distinct()


def pest_visit_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pests: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot a crop's gradings to one row per series and date, with one column per pest.

    Ungraded pests are 0 and same-day visits are merged. The modelling table builds on this layout.
    """
    seasons = repartition_scan(
        load_table(spark, data_dir, "field_seasons"), [SERIES_ID]
    )
    gradings = get_dated_gradings(filter_by_crop(seasons, crop))
    return pivot_pests(gradings, pests or crop_pests(crop)).drop("n_gradings")


def season_span_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    opening_weeks: Sequence[int] = SEASON_START_WEEKS,
    closing_weeks: Sequence[int] = SEASON_END_WEEKS,
) -> DataFrame:
    """Return dated visits of series that start in ``opening_weeks`` and end in ``closing_weeks``.

    Each record contains all visits of its series, so the filter needs no shuffle.
    """
    seasons = load_table(spark, data_dir, "field_seasons")
    series_dates = compute_once(
        seasons.select(SERIES_ID, col(VISITS_FIELD)[VISIT_DATE].alias("texts")),
        days=transform("texts", to_day),
    )
    first_day = array_min("days")
    last_day = array_max("days")
    week_columns = {
        "first_week": weekofyear(first_day),
        "last_week": weekofyear(last_day),
    }
    return (
        series_dates.filter(
            spans_season(first_day, last_day, opening_weeks, closing_weeks)
        )
        .withColumns(week_columns)
        .select(
            SERIES_ID, posexplode("days").alias("visit_pos", VISIT_DATE), *week_columns
        )
        .dropna(subset=VISIT_DATE)
        .select(
            SERIES_ID,
            "visit_pos",
            VISIT_DATE,
            weekofyear(VISIT_DATE).alias("iso_week"),
            *week_columns,
        )
    )


def variety_sensitivity_fill(
    spark: SparkSession, data_dir: str, *, fill: str = "median"
) -> DataFrame:
    """Return the variety's sensitivity rating for each series and graded pest.

    For pests that have ratings, a missing rating is imputed with the ``fill`` statistic of that
    pest's ratings across all varieties.
    """
    ratings = load_table(spark, data_dir, "variety_ratings")
    grading_counts = (
        explode_gradings(load_table(spark, data_dir, "field_seasons"))
        .groupBy(SERIES_ID, "skadegorare", "sortnamn")
        .agg(count("*").alias("n_gradings"))
    )
    imputed = impute_sensitivity(
        with_sensitivity(grading_counts, ratings), ratings, fill
    )
    return imputed.select(*grading_counts.columns, "sensitivity", "was_filled")
