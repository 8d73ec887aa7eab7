"""Jobs that resample each series to a regular frequency."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafcast.domain import BLOTCH, BLOTCH_COLUMN, SERIES_ID, VISIT_KEY, WINTER_WHEAT
from leafcast.functions.aggregates import first_non_null
from leafcast.operators.features import target_column
from leafcast.operators.gradings import (
    get_dated_gradings,
    list_position,
    filter_by_crop,
)
from leafcast.operators.interpolation import (
    interpolate_daily_linear,
    interpolate_daily_quadratic,
)
from leafcast.operators.timeseries import resample
from leafcast.runtime import repartition_for_fan_out, repartition_scan
from leafcast.sources.tables import load_panel, load_table

DEFAULT_AGGREGATES = {
    "varde_mean": ("varde", "mean"),
    "varde_min": ("varde", "min"),
    "varde_max": ("varde", "max"),
    "varde_sum": ("varde", "sum"),
    "stage_mean": ("stage", "mean"),
    "matmetod": ("matmetod", "first"),
}


def series_weekly_align(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "week",
    aggregates: Mapping[str, Sequence[str]] = DEFAULT_AGGREGATES,
) -> DataFrame:
    """Resample each series and pest to weeks starting on Monday, or to another ``period``.

    Each period is labelled by its first day. ``aggregates`` maps each output column to a grading
    column and an aggregate function: min, max, mean, sum, count or first.
    """
    gradings = get_dated_gradings(
        repartition_scan(load_table(spark, data_dir, "field_seasons"), [SERIES_ID])
    )
    pest_gradings = gradings.dropna(subset="skadegorare")
    resampled = resample(
        pest_gradings, [SERIES_ID, "skadegorare"], [period], aggregates
    ).drop("grain")
    return resampled.withColumnsRenamed(
        {"period_start": f"{period}_start", "n_rows": "n_gradings"}
    )


def series_daily_linear(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH,
    per_day: int = 1,
) -> DataFrame:
    """Upsample weekly gradings to daily series, linearly interpolating severity and stage.

    Labels are forward-filled. Use ``per_day=24`` for hourly series.
    """
    value_columns = ["varde", "stage"]
    label_columns = ["graderingstyp"]
    gradings = get_dated_gradings(
        filter_by_crop(load_table(spark, data_dir, "field_seasons"), crop), pest
    )
    # Partition by series so the per-date aggregation and later window functions share one shuffle.
    visits = (
        repartition_for_fan_out(gradings, [SERIES_ID])
        .groupBy(*VISIT_KEY)
        .agg(
            *[
                first_non_null(col(name), list_position()).alias(name)
                for name in value_columns + label_columns
            ]
        )
    )
    return interpolate_daily_linear(visits, value_columns, label_columns, per_day)


def series_daily_quadratic(
    spark: SparkSession,
    data_dir: str,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
) -> DataFrame:
    """Compute daily severity by quadratic interpolation between each series' visits.

    Disease growth is nonlinear, so linear interpolation fits poorly. Values are not clipped at 0.
    """
    column = target_column(crop, pest)
    daily = interpolate_daily_quadratic(load_panel(spark, data_dir, crop), column)
    return daily.withColumnRenamed(column, "severity")
