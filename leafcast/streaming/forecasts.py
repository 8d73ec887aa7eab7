"""Streaming jobs that compute forecast features and forecast error metrics.

Data can arrive years late and must not be dropped, so these streams set no watermark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    get,
    unix_date,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from leafcast.domain import (
    BLOTCH_COLUMN,
    VISIT_DATE,
    SERIES_ID,
    WINTER_WHEAT,
    normalize_crop_name,
)
from leafcast.functions import scores
from leafcast.functions.dates import period_start
from leafcast.operators.features import (
    SEASON_COLUMNS,
    SEASON_VISITS,
    SEASON_WEATHER,
    target_column,
)
from leafcast.sources.output import Output
from leafcast.sources.schemas import columns_of_type
from leafcast.sources.store import StoredTable, TableStore
from leafcast.sources.tables import stream_table
from leafcast.streaming.runner import upsert_stream

_SEASON_FEATURE_COLUMNS = ("last_severity", "previous_severity", *SEASON_COLUMNS)
_SEASON_FEATURE_SCHEMA = columns_of_type(_SEASON_FEATURE_COLUMNS, "double")

SEASON_FEATURES = StoredTable(
    "season_features",
    f"series_id bigint, n_visits bigint, last_date date, {_SEASON_FEATURE_SCHEMA}",
    key=(SERIES_ID,),
)
WEEKLY_ERRORS = StoredTable(
    "weekly_errors",
    """model_name string, week_start date, n_scored bigint, n_unscored bigint, bias double,
    mae double, mse double""",
    lambda: F.year("week_start"),
    key=("model_name", "week_start"),
)


def _compute_season_features(visits: np.ndarray) -> list[float]:
    """Return the last visit's epoch day followed by the ``_SEASON_FEATURE_COLUMNS`` values.

    ``visits`` holds rows of (epoch day, year, severity, *weather), sorted by day.
    """
    epoch_day, year, severity = visits[-1, :3]
    features = [epoch_day, severity, visits[-2, 2] if len(visits) > 1 else np.nan]
    for values, agg_name in zip(
        visits[visits[:, 1] == year, 3:].T, SEASON_WEATHER.values()
    ):
        valid_values = values[~np.isnan(values)]
        features.append(
            getattr(valid_values, agg_name)() if valid_values.size else np.nan
        )
    return features


def _update_series_state(
    key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new visits into a series' state in date order and yield its updated features.

    The state holds only the visit count and the latest ``SEASON_VISITS`` visits.
    """
    n_visits, serialized_visits = state.get if state.exists else (0, b"")
    latest_visits = np.frombuffer(serialized_visits).reshape(
        -1, 3 + len(SEASON_WEATHER)
    )
    for batch in batches:
        n_visits += len(batch)
        visits = np.vstack([latest_visits, *batch["visit"]])
        latest_visits = visits[np.argsort(visits[:, 0])[-SEASON_VISITS:]]
    state.update((n_visits, latest_visits.tobytes()))
    yield pd.DataFrame(
        {
            SERIES_ID: key,
            "n_visits": n_visits,
            "figures": [_compute_season_features(latest_visits)],
        }
    )


def stream_season_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    crop: str = WINTER_WHEAT,
    pest: str = BLOTCH_COLUMN,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each field's forecast features: latest severities and season-to-date weather.

    Late-arriving visits are inserted in visit date order.
    """
    visit = array(
        unix_date(VISIT_DATE),
        F.year(VISIT_DATE),
        target_column(crop, pest),
        *SEASON_WEATHER,
    )
    features_df = (
        stream_table(spark, data_dir, "crop_panel", files_per_batch)
        .where(col("groda") == normalize_crop_name(crop))
        .select(SERIES_ID, visit.alias("visit"))
        .groupBy(SERIES_ID)
        .applyInPandasWithState(
            _update_series_state,
            "series_id bigint, n_visits bigint, figures array<double>",
            "n_visits bigint, latest binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    updates = features_df.select(
        SERIES_ID,
        "n_visits",
        date_from_unix_date(get("figures", 0).cast("int")).alias("last_date"),
        *[
            get("figures", i).alias(name)
            for i, name in enumerate(_SEASON_FEATURE_COLUMNS, start=1)
        ],
    )
    store = TableStore(spark, Output(spark, output_dir).path("season_stream"))
    return upsert_stream(updates, store, SEASON_FEATURES, every)


def stream_forecast_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each model's weekly bias and error metrics as forecasts are logged."""
    actual = col("actual")
    predicted = col("predicted")
    residual = predicted - actual
    weekly_metrics = (
        stream_table(spark, data_dir, "forecast_log", files_per_batch)
        .groupBy(
            "model_name", period_start(col(VISIT_DATE), "week").alias("week_start")
        )
        .agg(
            count(residual).alias("n_scored"),
            count_if(residual.isNull()).alias("n_unscored"),
            avg(residual).alias("bias"),
            scores.mean_absolute_error(actual, predicted).alias("mae"),
            scores.mean_squared_error(actual, predicted).alias("mse"),
        )
    )
    store = TableStore(spark, Output(spark, output_dir).path("error_stream"))
    return upsert_stream(weekly_metrics, store, WEEKLY_ERRORS, every)
