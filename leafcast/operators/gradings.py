"""Flatten, filter and pivot the gradings in nested field season records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    shiftleft,
    transform,
    weekofyear,
    when,
)

from leafcast.domain import (
    SEASON_END_WEEKS,
    VISIT_DATE,
    MODELLED_METHODS,
    SEASON_START_WEEKS,
    SERIES_ID,
    VISIT_KEY,
    Period,
    plain_name,
)
from leafcast.functions.aggregates import first_non_null, row_mean
from leafcast.functions.dates import is_date_in_period
from leafcast.functions.parsing import equals_ignore_case, to_day
from leafcast.operators.frames import compute_once
from leafcast.sources.schemas import GRADINGS_FIELD, VISITS_FIELD


def filter_by_crop(seasons: DataFrame, crop: str | None) -> DataFrame:
    """Filter series by crop (case-insensitive), or return all series if ``crop`` is ``None``."""
    return (
        seasons
        if crop is None
        else seasons.filter(equals_ignore_case(col("groda"), crop))
    )


def explode_gradings(
    seasons: DataFrame, gradings_key: str = GRADINGS_FIELD
) -> DataFrame:
    """Flatten to one row per grading, with its series columns, visit fields and array positions.

    ``graderingsdatum`` is parsed as a date (null if invalid), and the growth stage is
    renamed to ``stage``.
    """
    series_cols = [name for name in seasons.columns if name != VISITS_FIELD]
    visits = seasons.select(
        *series_cols, posexplode(VISITS_FIELD).alias("visit_pos", "visit")
    ).select(
        *series_cols,
        "visit_pos",
        to_day(col("visit")[VISIT_DATE]).alias(VISIT_DATE),
        "visit.graderingstyp",
        col("visit.utvecklingsstadium").alias("stage"),
        col("visit")[gradings_key].alias("gradings"),
    )
    gradings = visits.select(
        "*", posexplode("gradings").alias("grading_pos", "grading")
    )
    return gradings.select("*", "grading.*").drop("gradings", "grading")


def get_dated_gradings(
    seasons: DataFrame, pest: str | None = None, period: Period | None = None
) -> DataFrame:
    """Return gradings with a valid date, optionally filtered by pest and period (inclusive)."""
    visit_date = col(VISIT_DATE)
    condition = (
        is_date_in_period(visit_date, period) if period else visit_date.isNotNull()
    )
    if pest is not None:
        condition &= col("skadegorare") == pest
    return explode_gradings(seasons).filter(condition)


def filter_nested_seasons(
    seasons: DataFrame, period: Period, crop: str | None = None, pest: str | None = None
) -> DataFrame:
    """Filter nested records by period, crop and pest, preserving their schema and array order.

    Visits left without gradings and series left without visits are dropped.
    """

    def filter_gradings_by_pest(visit: Column) -> Column:
        pest_gradings = F.filter(
            visit[GRADINGS_FIELD], lambda grading: grading["skadegorare"] == pest
        )
        return visit.withField(GRADINGS_FIELD, pest_gradings)

    visits = F.filter(
        VISITS_FIELD, lambda visit: is_date_in_period(to_day(visit[VISIT_DATE]), period)
    )
    if pest is not None:
        visits = transform(visits, filter_gradings_by_pest)
    graded_visits = F.filter(
        visits, lambda visit: array_size(visit[GRADINGS_FIELD]) > 0
    )
    filtered_df = compute_once(
        filter_by_crop(seasons, crop), kept=graded_visits
    ).filter(array_size("kept") > 0)
    return filtered_df.withColumn(VISITS_FIELD, col("kept")).drop("kept")


def list_position() -> Column:
    """Pack the visit and grading positions into one sort key, which aggregates faster than two."""
    return shiftleft(col("visit_pos").cast("long"), 32) + col("grading_pos")


def pivot_pests(
    gradings: DataFrame,
    pests: Sequence[str],
    methods: Sequence[str] = MODELLED_METHODS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per series and date, with each pest's first non-null value (default 0).

    ``stage`` is the mean of the per-pest mean stages, ``graderingstyp`` and ``matmetod`` take their
    first non-null values, and ``n_gradings`` counts the merged gradings. Series-level columns in
    ``carry`` are passed through.
    """
    pest = col("skadegorare")
    position = list_position()
    stage = row_mean([avg(when(pest == name, col("stage"))) for name in pests])

    def pest_value(name: str) -> Column:
        value = first_non_null(when(pest == name, col("varde")), position)
        return coalesce(value, lit(0.0)).alias(plain_name(name))

    return (
        gradings.filter(pest.isin(*pests) & col("matmetod").isin(*methods))
        .groupBy(*VISIT_KEY, *carry)
        .agg(
            first_non_null(col("graderingstyp"), position).alias("graderingstyp"),
            first_non_null(col("matmetod"), position).alias("matmetod"),
            stage.alias("stage"),
            *map(pest_value, pests),
            count("*").alias("n_gradings"),
        )
    )


def spans_season(
    first_date: Column,
    last_date: Column,
    start_weeks: Sequence[int] = SEASON_START_WEEKS,
    end_weeks: Sequence[int] = SEASON_END_WEEKS,
) -> Column:
    """Check whether a series' first and last dates fall in the given ISO week ranges."""
    starts_in_range = weekofyear(first_date).between(*start_weeks)
    return starts_in_range & weekofyear(last_date).between(*end_weeks)


def in_normal_season(
    is_valid: Column,
    start_weeks: Sequence[int] = SEASON_START_WEEKS,
    end_weeks: Sequence[int] = SEASON_END_WEEKS,
) -> Column:
    """Flag valid visits in series whose valid visits span a season. Expects one row per visit."""
    series_window = Window.partitionBy(SERIES_ID)
    visit_date = when(is_valid, col(VISIT_DATE))
    first_date = F.min(visit_date).over(series_window)
    last_date = F.max(visit_date).over(series_window)
    return is_valid & spans_season(first_date, last_date, start_weeks, end_weeks)
