"""Streaming jobs for grading service responses and field records.

Data can arrive years late and must not be dropped, so these streams set no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, year

from leafcast.domain import VISIT_DATE, LEAF_METHOD, SERIES_ID, SITE_KEY
from leafcast.functions.dates import month_number, period_start
from leafcast.operators.gradings import get_dated_gradings
from leafcast.runtime import materialize, repartition_scan
from leafcast.sources.output import Output
from leafcast.sources.responses import (
    QUARANTINE,
    parse_responses,
    get_rejected_responses,
    explode_response_gradings,
)
from leafcast.sources.store import StoredTable, TableStore
from leafcast.sources.tables import stream_table
from leafcast.streaming.runner import run_stream

GRADING_KEY = ("groda", *SITE_KEY, VISIT_DATE, "skadegorare", "matmetod")
CURRENT_GRADINGS = StoredTable(
    "current_gradings",
    """groda string, northing double, easting double, graderingsdatum date, skadegorare string,
    matmetod string, varde double, stage double, response_id bigint, fetched_at timestamp_ntz""",
    lambda: month_number(col(VISIT_DATE)),
)

WEEK_KEY = ("lan", "groda", "skadegorare", "week_start")
WEEKLY_SEVERITY = StoredTable(
    "weekly_severity",
    """lan string, groda string, skadegorare string, week_start date, n_gradings bigint,
    n_series bigint, varde_sum double, varde_max double""",
    lambda: year("week_start"),
)


def _merge_latest_gradings(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge stored and incoming gradings, keeping the most recently fetched row per key.

    Ties are broken by the highest response ID, then the earliest position in the body. A response
    never spans micro-batches, so stored rows do not need the position columns.
    """
    position_tiebreakers = [
        -col(name) for name in ("record_pos", "visit_pos", "grading_pos")
    ]
    latest_grading = max_by(
        struct("varde", "stage", "response_id", "fetched_at"),
        struct("fetched_at", "response_id", *position_tiebreakers),
    )
    combined_df = stored.unionByName(arriving, allowMissingColumns=True)
    return (
        combined_df.groupBy(*GRADING_KEY)
        .agg(latest_grading.alias("winner"))
        .select(*GRADING_KEY, "winner.*")
    )


def stream_grading_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest grading per crop, site, date, pest and method as responses arrive.

    The latest fetch takes precedence regardless of arrival order. Invalid responses are quarantined.
    """
    store = TableStore(spark, Output(spark, output_dir).path("grading_stream"))

    def process_batch(responses: DataFrame) -> None:
        parsed_df = materialize(parse_responses(repartition_scan(responses)))
        gradings = explode_response_gradings(parsed_df).dropna(subset=GRADING_KEY)
        store.upsert(CURRENT_GRADINGS, gradings, _merge_latest_gradings)
        store.append(QUARANTINE, get_rejected_responses(parsed_df))

    responses = stream_table(spark, data_dir, "grading_responses", files_per_batch)
    run_stream(responses, store, process_batch, every)
    return store.read(CURRENT_GRADINGS)


def _merge_weekly_totals(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_gradings", "n_series", "varde_sum")
    ]
    grouped = stored.unionByName(arriving).groupBy(*WEEK_KEY)
    return grouped.agg(*sum_exprs, F.max("varde_max").alias("varde_max"))


def _aggregate_series_weeks(seasons: DataFrame) -> DataFrame:
    """Compute partial aggregates of leaf gradings, with one row per series, pest and week."""
    return (
        get_dated_gradings(seasons)
        .filter((col("matmetod") == LEAF_METHOD) & col("varde").isNotNull())
        .withColumn("week_start", period_start(col(VISIT_DATE), "week"))
        .groupBy(SERIES_ID, *WEEK_KEY)
        .agg(
            count("*").alias("n_gradings"),
            lit(1).alias("n_series"),
            F.sum("varde").alias("varde_sum"),
            F.max("varde").alias("varde_max"),
        )
        .drop(SERIES_ID)
    )


def stream_weekly_severity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain weekly leaf disease aggregates per county, crop and pest as field records arrive.

    Each record contains a complete series and each micro-batch is applied exactly once, so distinct
    series counts are additive across batches and no series IDs need to be kept in state.
    """
    store = TableStore(spark, Output(spark, output_dir).path("severity_stream"))

    def process_batch(seasons: DataFrame) -> None:
        store.upsert(
            WEEKLY_SEVERITY,
            _aggregate_series_weeks(repartition_scan(seasons, [SERIES_ID])),
            _merge_weekly_totals,
        )

    seasons = stream_table(spark, data_dir, "field_seasons", files_per_batch)
    run_stream(seasons, store, process_batch, every)
    mean_severity = (col("varde_sum") / col("n_gradings")).alias("varde_mean")
    weekly_totals = store.read(WEEKLY_SEVERITY)
    return weekly_totals.select(
        *WEEK_KEY, "n_gradings", "n_series", mean_severity, "varde_max"
    )
