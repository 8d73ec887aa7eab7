"""Time series resampling, gap detection and smoothing."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    floor,
    greatest,
    inline,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from leafcast.domain import VISIT_DATE, GRADING_SORT_KEY
from leafcast.functions.aggregates import aggregate_by_name
from leafcast.functions.dates import period_start
from leafcast.operators.frames import skew_safe_join
from leafcast.operators.ordering import with_running_totals
from leafcast.runtime import materialize

# Maps a group's row count to its window length in rows.
WindowLength = Callable[[Column], Column]

# Smoothing strength -> (minimum window length, rows of history per window row).
SMOOTHING_WINDOWS = {"low": (3, 50), "mid": (5, 45), "high": (7, 40)}

# A longer gap marks a boundary between seasons.
MAX_GAP_DAYS = 30


def resample(
    df: DataFrame,
    group_cols: Sequence[str],
    grains: Sequence[str],
    aggregates: Mapping[str, Sequence[str]],
    order_by: Sequence[str] = GRADING_SORT_KEY,
) -> DataFrame:
    """Aggregate to one row per ``grain``, group and ``period_start``, with an ``n_rows`` count.

    ``aggregates`` maps each output column to a source column and an aggregate name;
    'first' means the first non-null value by ``order_by``. Empty periods are omitted.
    """
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start(col(VISIT_DATE), grain).alias("period_start"),
        )
        for grain in grains
    ]
    agg_exprs = [
        aggregate_by_name(agg_name, col(source), struct(*order_by)).alias(name)
        for name, (source, agg_name) in aggregates.items()
    ]
    return (
        df.select("*", inline(array(*periods)))
        .groupBy("grain", *group_cols, "period_start")
        .agg(count("*").alias("n_rows"), *agg_exprs)
    )


def nullify_after_gaps(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    max_gap_days: int,
    tie_break: Sequence[str] = GRADING_SORT_KEY,
) -> DataFrame:
    """Add ``gap_days`` since the group's previous row; null ``value_cols`` if over ``max_gap_days``.

    Only the first row of a day can follow a gap, so the window runs over a group's distinct dates
    rather than its rows, which keeps the window partitions bounded.
    """
    sort_key = struct(*tie_break)
    days_since_prev = datediff(
        VISIT_DATE,
        lag(VISIT_DATE).over(Window.partitionBy(*group_cols).orderBy(VISIT_DATE)),
    )
    daily_gaps = (
        df.groupBy(*group_cols, VISIT_DATE)
        .agg(F.min(sort_key).alias("_opener"))
        .withColumn("_since", days_since_prev)
    )
    gap = when(sort_key == col("_opener"), col("_since")).otherwise(0)
    masked_cols = {
        name: when(gap > max_gap_days, None).otherwise(col(name)) for name in value_cols
    }
    joined = skew_safe_join(df, daily_gaps, [*group_cols, VISIT_DATE]).withColumns(
        {"gap_days": gap, **masked_cols}
    )
    return joined.select(*df.columns, "gap_days")


def window_length(strength: str) -> WindowLength:
    """Return the window length function for the given smoothing strength."""
    if strength not in SMOOTHING_WINDOWS:
        raise ValueError(
            f"unknown strength {strength!r}; choose from {list(SMOOTHING_WINDOWS)}"
        )
    min_length, rows_per_step = SMOOTHING_WINDOWS[strength]
    return lambda n_rows: greatest(lit(min_length), floor(n_rows / rows_per_step))


def with_moving_averages(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    averages: Mapping[str, tuple[str, WindowLength]],
) -> DataFrame:
    """Add ``group_size`` and trailing moving averages whose window lengths scale with it.

    ``averages`` maps each output column to a source column and a window length function. A null
    value counts towards the window length and gets a null average itself. Each average comes from
    the difference of two running totals, so its cost is independent of the window length and a
    group may span any number of tasks.
    """
    amounts = {"_place": lit(1)}
    for source, _ in averages.values():
        amounts[f"_sum_{source}"] = coalesce(source, lit(0.0))
        amounts[f"_known_{source}"] = col(source).isNotNull().cast("int")
    totals = with_running_totals(df, group_cols, order_by, amounts)
    group_size = col("_place_total")
    totals = materialize(totals.select(*df.columns, *amounts, group_size))

    # Lag via a self-join: shift each row's totals to the rows whose windows start just after it.
    shifted_structs = [
        struct(
            lit(name).alias("mean"),
            (col("_place") + length_fn(group_size)).alias("_place"),
            col(f"_sum_{source}").alias("sum"),
            col(f"_known_{source}").alias("known"),
        )
        for name, (source, length_fn) in averages.items()
    ]
    pivot_exprs = [
        F.max(when(col("mean") == name, col(stat))).alias(f"_{stat}_before_{name}")
        for name in averages
        for stat in ("sum", "known")
    ]
    lagged = totals.select(
        *group_cols, group_size, inline(array(*shifted_structs))
    ).filter(col("_place") <= group_size)
    joined = totals.join(
        lagged.groupBy(*group_cols, "_place").agg(*pivot_exprs),
        [*group_cols, "_place"],
        "left",
    )

    def moving_average_expr(name: str, source: str) -> Column:
        window_sum, non_null_count = (
            col(f"_{stat}_{source}") - coalesce(f"_{stat}_before_{name}", lit(0))
            for stat in ("sum", "known")
        )
        return when(col(source).isNotNull(), window_sum / non_null_count).alias(name)

    average_cols = [
        moving_average_expr(name, source) for name, (source, _) in averages.items()
    ]
    return joined.select(*df.columns, group_size.alias("group_size"), *average_cols)


def trailing_days_window(group_cols: Sequence[str], date_col: str, days: int) -> Window:
    """Return a window of ``days`` calendar days ending on the row's date; expects one row per day."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(unix_date(date_col))
        .rangeBetween(1 - days, 0)
    )


def full_window_aggregate(
    agg_name: str, value: Column, window: Window, days: int
) -> Column:
    """Aggregate over a window of ``days`` days, returning null unless every day has a value."""
    agg_expr = F.sum(value) if agg_name == "sum" else aggregate_by_name(agg_name, value)
    return when(count(value).over(window) == days, agg_expr.over(window))
