"""Forecast features for the modelling panel.

The panel has one row per series and date, so window partitions are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lag,
    lit,
    struct,
    year,
)

from leafcast.domain import (
    VISIT_DATE,
    SERIES_ID,
    VISIT_KEY,
    normalize_crop_name,
    pest_columns,
    plain_name,
)
from leafcast.operators.frames import MAX_BROADCAST_ROWS
from leafcast.operators.ordering import with_row_numbers

# Weather columns accumulated over a season, mapped to their aggregate functions.
SEASON_WEATHER = {
    "rain_sum": "sum",
    "sun_sum": "sum",
    "dew_mean": "mean",
    "humidity_mean": "mean",
    "temp_max": "mean",
}
SEASON_COLUMNS = tuple(f"cum_{name}" for name in SEASON_WEATHER)
SEASON_VISITS = 52


def lag_name(column: str, visits_back: int = 1) -> str:
    """Return the lag column name: ``lag_COLUMN`` for one visit back, ``lag2_COLUMN`` for two, etc."""
    return f"lag{visits_back if visits_back > 1 else ''}_{column}"


def with_lags(panel: DataFrame, columns: Sequence[str], num_lags: int = 1) -> DataFrame:
    """Add ``previous_date`` and the values of ``columns`` at the previous ``num_lags`` visits."""
    series_window = Window.partitionBy(SERIES_ID).orderBy(VISIT_DATE)
    lag_exprs = {
        lag_name(column, offset): lag(column, offset).over(series_window)
        for offset in range(1, num_lags + 1)
        for column in columns
    }
    return panel.withColumns(
        {"previous_date": lag(VISIT_DATE).over(series_window), **lag_exprs}
    )


def with_season_weather(panel: DataFrame) -> DataFrame:
    """Add ``cum_`` weather aggregates over each series' last 52 visits in the calendar year."""
    season_window = (
        Window.partitionBy(SERIES_ID, "_year")
        .orderBy(VISIT_DATE)
        .rowsBetween(1 - SEASON_VISITS, 0)
    )
    agg_exprs = {
        f"cum_{name}": call_function(agg_func, name).over(season_window)
        for name, agg_func in SEASON_WEATHER.items()
    }
    return (
        panel.withColumn("_year", year(VISIT_DATE)).withColumns(agg_exprs).drop("_year")
    )


def feature_names(crop: str) -> list[str]:
    """Return a crop's feature names: ISO week, season-to-date weather and lagged pest values."""
    return ["iso_week", *SEASON_COLUMNS, *map(lag_name, pest_columns(crop))]


def target_column(crop: str, pest: str) -> str:
    """Return the panel column name for a target pest, which must be one of the crop's pests."""
    if plain_name(pest) not in pest_columns(crop):
        raise ValueError(
            f"{pest!r} is not a pest of {crop}; choose from {pest_columns(crop)}"
        )
    return plain_name(pest)


def build_visit_features(panel: DataFrame, crop: str) -> DataFrame:
    """Add forecast features to a crop's visits and drop rows with any missing feature."""
    visits = panel.filter(col("groda") == normalize_crop_name(crop))
    features_df = with_season_weather(with_lags(visits, pest_columns(crop)))
    return features_df.dropna(subset=feature_names(crop))


def build_forecast_samples(panel: DataFrame, crop: str, pest: str) -> DataFrame:
    """Return one row per visit with complete features and a ``target``, all as doubles."""
    target = col(target_column(crop, pest))
    features = [col(name).cast("double").alias(name) for name in feature_names(crop)]
    labelled_df = build_visit_features(panel, crop).filter(target.isNotNull())
    return labelled_df.select(*VISIT_KEY, *features, target.alias("target"))


def build_category_vocabulary(
    df: DataFrame, columns: Sequence[str], without: Sequence[str] = ()
) -> DataFrame:
    """Assign a zero-based ``position`` to each distinct non-null ``value`` of each ``source`` column.

    Positions follow the order of ``columns``, then code point order. Entries whose ``name``
    is in ``without`` are excluded.
    """
    entries = [
        struct(
            lit(rank).alias("rank"),
            lit(name).alias("source"),
            col(name).cast("string").alias("value"),
        )
        for rank, name in enumerate(columns)
    ]
    feature_name = concat_ws("_", "source", "value")
    categories_df = df.select(inline(array(*entries))).dropna().distinct()
    categories_df = categories_df.filter(~feature_name.isin(*without))
    return with_row_numbers(categories_df, [], ["rank", "value"]).select(
        col("row_no").cast("int").alias("position"),
        feature_name.alias("name"),
        "source",
        "value",
    )


def _one_hot_flags(position: Column, start: int, end: int) -> Column:
    """Return a boolean array for positions ``[start, end)`` that is true only at ``position``."""
    prefix = array_repeat(lit(False), position - start)
    suffix = array_repeat(lit(False), end - position - 1)
    flags = concat(prefix, lit([True]), suffix)
    return coalesce(flags, array_repeat(lit(False), end - start))


def one_hot(df: DataFrame, columns: Sequence[str], vocabulary: DataFrame) -> DataFrame:
    """Add one-hot ``indicators`` (one boolean per vocabulary entry) and their ``active_names``."""
    vocab_sizes = dict(vocabulary.groupBy("source").count().collect())
    joined_df = df
    join_hint = (
        "broadcast" if sum(vocab_sizes.values()) <= MAX_BROADCAST_ROWS else "merge"
    )
    for name in columns:
        lookup_df = vocabulary.filter(col("source") == name).select(
            col("value").alias("_value"),
            struct("position", "name").alias(f"_entry_{name}"),
        )
        keyed_df = joined_df.withColumn("_value", col(name).cast("string"))
        joined_df = keyed_df.join(lookup_df.hint(join_hint), "_value", "left")
    active_entries = array_compact(array(*[f"_entry_{name}" for name in columns]))
    ranges = pairwise(
        accumulate((vocab_sizes.get(name, 0) for name in columns), initial=0)
    )
    vectors = [
        _one_hot_flags(col(f"_entry_{name}.position"), *bounds)
        for name, bounds in zip(columns, ranges)
    ]
    return joined_df.select(
        *df.columns,
        concat(*vectors).alias("indicators"),
        active_entries["name"].alias("active_names"),
    )
