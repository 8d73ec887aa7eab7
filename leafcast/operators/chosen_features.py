"""Configurable forecast features: lags, stored columns, one-hot indicators and context features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, get, lit
from pyspark.sql.types import BooleanType, NumericType

from leafcast.domain import (
    RATED_PESTS,
    SITE_KEY,
    VISIT_KEY,
    WEATHER_COLUMNS,
    pest_columns,
    normalize_pest_name,
)
from leafcast.functions.aggregates import row_mean
from leafcast.operators.features import (
    build_category_vocabulary,
    lag_name,
    one_hot,
    with_lags,
    with_season_weather,
)
from leafcast.operators.frames import create_small_dataframe
from leafcast.operators.geodesy import project_to_grid
from leafcast.operators.neighbours import with_recent_neighbours
from leafcast.operators.sensitivity import impute_sensitivity, with_sensitivity
from leafcast.operators.sites import with_lon_lat
from leafcast.runtime import materialize

NUM_NEIGHBOURS = 3
NEIGHBOUR_DAYS = 7


@dataclass(frozen=True)
class FeatureSelection:
    """Feature configuration for forecasting the panel column ``target`` for one crop."""

    crop: str
    target: str
    lags: int = 1
    also_lag: Sequence[str] = ()
    encode: Sequence[str] = ()
    add: Sequence[str] = ()
    drop: Sequence[str] = ()

    @property
    def lagged(self) -> list[str]:
        """The columns to build lag features from."""
        return [*pest_columns(self.crop), *self.also_lag]

    @property
    def numbers(self) -> list[str]:
        """Ordered feature names, excluding one-hot indicators. Only rated pests have a sensitivity."""
        lag_cols = [
            lag_name(name, offset)
            for offset in range(1, self.lags + 1)
            for name in self.lagged
        ]
        sensitivity_cols = (
            ["sensitivity"] if normalize_pest_name(self.target) in RATED_PESTS else []
        )
        names = [
            "iso_week",
            *WEATHER_COLUMNS,
            *lag_cols,
            *sensitivity_cols,
            "nearby_mean",
            *self.add,
        ]
        return [name for name in dict.fromkeys(names) if name not in self.drop]


def _with_neighbour_mean(panel: DataFrame, column: str) -> DataFrame:
    """Add the mean severity in the nearest neighbouring fields, as of the previous visit."""
    projected_df = project_to_grid(with_lon_lat(panel), col("lon"), col("lat")).dropna(
        subset=SITE_KEY
    )
    observations = projected_df.select(*VISIT_KEY, *SITE_KEY, column)
    neighbours_df = with_recent_neighbours(
        observations, column, NUM_NEIGHBOURS, NEIGHBOUR_DAYS
    )
    mean = row_mean([get("neighbours", i)[column] for i in range(NUM_NEIGHBOURS)])
    joined_df = panel.join(
        neighbours_df.select(*VISIT_KEY, mean.alias("around")), list(VISIT_KEY), "left"
    )
    return with_lags(joined_df, ["around"]).withColumnRenamed(
        lag_name("around"), "nearby_mean"
    )


def with_selected_features(
    panel: DataFrame, variety_ratings: DataFrame, selection: FeatureSelection
) -> tuple[DataFrame, DataFrame]:
    """Return one crop's visits with a ``target`` and complete ``features``, and the feature names.

    The names are a DataFrame of ``position`` and ``name``. The one-hot vocabulary is built from all
    of the crop's rows, including those dropped for missing values.
    """
    numeric_cols, df = selection.numbers, panel
    if "nearby_mean" in numeric_cols:
        df = _with_neighbour_mean(df, selection.target)
    df = with_lags(with_season_weather(df), selection.lagged, selection.lags)
    if "sensitivity" in numeric_cols:
        df = df.withColumn("skadegorare", lit(normalize_pest_name(selection.target)))
        df = impute_sensitivity(with_sensitivity(df, variety_ratings), variety_ratings)
    valid_cols = {
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, BooleanType))
    }
    if invalid_cols := [
        name for name in numeric_cols if name not in valid_cols - {selection.target}
    ]:
        raise ValueError(
            f"{invalid_cols} must be numeric columns other than the target"
        )

    names_df = create_small_dataframe(
        panel.sparkSession, enumerate(numeric_cols), "position int, name string"
    )
    features = array(*[col(name).cast("double") for name in numeric_cols]).cast(
        "array<double>"
    )
    df = df.dropna(subset=[*numeric_cols, selection.target])
    if selection.encode:
        vocabulary = materialize(
            build_category_vocabulary(panel, selection.encode, without=selection.drop)
        )
        df = one_hot(df, selection.encode, vocabulary)
        features = concat(features, col("indicators").cast("array<double>"))
        names_df = names_df.union(
            vocabulary.select(col("position") + len(numeric_cols), "name")
        )
    target = col(selection.target).alias("target")
    return (
        materialize(
            df.select(*VISIT_KEY, *numeric_cols, features.alias("features"), target)
        ),
        names_df,
    )
