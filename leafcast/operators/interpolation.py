"""Resample visits to daily frequency by interpolation.

Inputs have at most one row per series and day, so series size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    desc,
    explode,
    get,
    last,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from leafcast.domain import VISIT_DATE, SERIES_ID


def _explode_time_steps(
    df: DataFrame, next_date: Column, steps_per_day: int = 1
) -> DataFrame:
    """Explode each visit into one row per ``_step``, up to but excluding the next visit."""
    last_step = coalesce(datediff(next_date, VISIT_DATE) * steps_per_day - 1, lit(0))
    return df.withColumn("_step", explode(sequence(lit(0), last_step)))


def _step_columns(steps_per_day: int = 1) -> list[Column]:
    step = col("_step")
    step_date = date_add(VISIT_DATE, (step / steps_per_day).cast("int")).alias(
        VISIT_DATE
    )
    time_of_day = (
        [(step % steps_per_day * 24 / steps_per_day).alias("hour")]
        if steps_per_day > 1
        else []
    )
    return [col(SERIES_ID), step_date, *time_of_day, (step == 0).alias("measured")]


def interpolate_daily_linear(
    visits: DataFrame,
    values: Sequence[str],
    labels: Sequence[str] = (),
    steps_per_day: int = 1,
) -> DataFrame:
    """Resample each series to daily rows from first to last visit; ``measured`` flags the visits.

    Missing ``values`` are linearly interpolated and missing ``labels`` are forward-filled. Nothing
    is filled before a column's first or after its last non-null value. If ``steps_per_day`` is
    greater than 1, an ``hour`` column is added and visits are treated as occurring at midnight.
    """
    series_window = Window.partitionBy(SERIES_ID)
    preceding_window = series_window.orderBy(VISIT_DATE).rowsBetween(
        Window.unboundedPreceding, 0
    )
    # Sort descending so later rows form an expanding frame, which Spark evaluates in linear time.
    following_window = series_window.orderBy(desc(VISIT_DATE)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_exprs = {"_next": last(VISIT_DATE).over(following_window)}
    for name in (*values, *labels):
        epoch_day = unix_date(VISIT_DATE).alias("day")
        observation = when(
            col(name).isNotNull(), struct(epoch_day, col(name).alias("value"))
        )
        boundary_exprs[f"_before_{name}"] = last(observation, ignorenulls=True).over(
            preceding_window
        )
        boundary_exprs[f"_after_{name}"] = last(observation, ignorenulls=True).over(
            following_window
        )
    resampled_df = _explode_time_steps(
        visits.withColumns(boundary_exprs), col("_next"), steps_per_day
    )
    current_day = unix_date(VISIT_DATE) + col("_step") / steps_per_day

    def fill_column(name: str) -> Column:
        before = col(f"_before_{name}")
        after = col(f"_after_{name}")
        fill_value = before["value"]
        if name in values:
            scaled_delta = (after["value"] - before["value"]) * (
                current_day - before["day"]
            )
            fill_value += scaled_delta / (after["day"] - before["day"])
        observed_value = when(before["day"] == current_day, before["value"])
        return observed_value.when(after.isNotNull(), fill_value).alias(name)

    return resampled_df.select(
        *_step_columns(steps_per_day), *map(fill_column, (*values, *labels))
    )


def spline_slopes(days: np.ndarray, values: np.ndarray) -> np.ndarray | None:
    """Return the interpolating quadratic spline's slope at each point, or None below three points.

    The derivative is piecewise linear between interval midpoints. The first and last intervals each
    lie on a single parabola, so their midpoint slopes equal their secant slopes. The rest come from
    a diagonally dominant tridiagonal system, solved with the Thomas algorithm.
    """
    if len(days) < 3:
        return None
    widths = np.diff(days)
    mid_slopes = np.diff(values) / widths
    # The slope at interior point i + 1 is weights[i] * mid_slopes[i] + (1 - weights[i]) * mid_slopes[i + 1].
    weights = widths[1:] / (widths[:-1] + widths[1:])
    upper_diag = np.zeros(len(mid_slopes))
    interior_indices = range(1, len(mid_slopes) - 1)
    for i in interior_indices:
        pivot = 3 + weights[i] - weights[i - 1] * (1 + upper_diag[i - 1])
        upper_diag[i] = (1 - weights[i]) / pivot
        mid_slopes[i] = (4 * mid_slopes[i] - weights[i - 1] * mid_slopes[i - 1]) / pivot
    for i in reversed(interior_indices):
        mid_slopes[i] -= upper_diag[i] * mid_slopes[i + 1]
    slopes = weights * mid_slopes[:-1] + (1 - weights) * mid_slopes[1:]
    return np.concatenate(
        [[2 * mid_slopes[0] - slopes[0]], slopes, [2 * mid_slopes[-1] - slopes[-1]]]
    )


def _batch_spline_slopes(days: pd.Series, values: pd.Series) -> pd.Series:
    return pd.Series(list(map(spline_slopes, days, values)), dtype=object)


def interpolate_daily_quadratic(visits: DataFrame, value_col: str) -> DataFrame:
    """Interpolate one row per day between each series' non-null values using a quadratic spline.

    Results are not clipped. Series with fewer than three values are null between observations.
    """
    points = sort_array(collect_list(struct(VISIT_DATE, col(value_col).alias("value"))))
    series_df = (
        visits.dropna(subset=value_col).groupBy(SERIES_ID).agg(points.alias("points"))
    )
    epoch_days = transform(col("points")[VISIT_DATE], unix_date)
    slopes = pandas_udf(_batch_spline_slopes, "array<double>")(
        epoch_days, "points.value"
    )
    point_index = col("at")
    intervals_df = (
        series_df.withColumn("slopes", slopes)
        .select("*", posexplode("points").alias("at", "point"))
        .select(
            SERIES_ID,
            "point.*",
            get("points", point_index + 1).alias("next"),
            get("slopes", point_index).alias("slope"),
            get("slopes", point_index + 1).alias("next_slope"),
        )
    )
    step = col("_step")
    width = datediff(col("next")[VISIT_DATE], VISIT_DATE)
    start_value = col("value")
    end_value = col("next.value")
    slope = col("slope")
    next_slope = col("next_slope")
    mid_slope = 2 * (end_value - start_value) / width - (slope + next_slope) / 2
    steps_left = width - step
    interpolated_value = (
        when(step == 0, start_value)
        .when(
            step <= steps_left,
            start_value + step * (slope + (mid_slope - slope) * step / width),
        )
        .otherwise(
            end_value
            - steps_left * (next_slope + (mid_slope - next_slope) * steps_left / width)
        )
    )
    resampled_df = _explode_time_steps(intervals_df, col("next")[VISIT_DATE])
    return resampled_df.select(*_step_columns(), interpolated_value.alias(value_col))
